"""The alarm monitor: decode the topic, keep an events table and an hourly snapshot."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stormwatch.operators.alarms import decode_alarms, dedupe_record_stream
from stormwatch.operators.impact import hourly_impact, with_lateness
from stormwatch.operators.quality import check_contract, eligible_alarms, passes, rejected_alarms
from stormwatch.sources.tables import Target
from stormwatch.streaming.sinks import ChangeLogWriter, NewEventsWriter, RejectsWriter, ShowAndKeep, SnapshotWriter

DETAIL_KEEP = ("topic_partition", "record_offset", "msg_timestamp", "msg_value")


@dataclass(frozen=True)
class MonitorTargets:
    """Where the monitor writes: tables, rejects and one checkpoint folder per query."""

    events: Target
    hourly: Target
    rejected_records: Target | None
    rejected_groups: Target | None
    checkpoints: str


def decoded_stream(raw: DataFrame, published_as_text: bool = False, field_names: Mapping[str, str] | None = None,
                   copies: bool = False) -> DataFrame:
    """Decoded alarms, one per broker record; ``field_names`` maps columns to a topic's own JSON keys.

    With ``copies``, records delivered twice stay, for a query whose result they do not
    change: it then needs no state and no shuffle to find them.
    """
    records = raw if copies else dedupe_record_stream(raw)
    return decode_alarms(records, field_names, keep=DETAIL_KEEP, published_as_text=published_as_text)


def decode_once(raw: DataFrame, path: str, checkpoint: str, field_names: Mapping[str, str] | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode the records that are available into files below ``path``; return those as a stream.

    Parsing costs more than anything else a monitor does, so several queries that drain a
    topic had better share it.  Copies of a record stay.  The message itself is kept only
    where it breaks the events contract.  Running it again decodes only newer records.
    """
    checked = check_contract(decoded_stream(raw, field_names=field_names, copies=True))
    decoded = checked.withColumn("msg_value", F.when(~passes(), F.col("msg_value"))).drop("violations")
    # Packed in one column: a batch of a grouped stream cannot be cached if the key is a column of the files.
    decoded = decoded.select(F.struct("*").alias("alarm"))
    writer = with_trigger(with_checkpoint(decoded.writeStream.format("parquet"), checkpoint), None)
    run_until_done([writer.start(path)])
    reader = raw.sparkSession.readStream.schema(decoded.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select("alarm.*")


def rejected_stream(raw: DataFrame, field_names: Mapping[str, str] | None = None) -> DataFrame:
    """Decoded records that break the events contract, one per broker record."""
    return rejected_once(decoded_stream(raw, field_names=field_names, copies=True))


def rejected_once(decoded: DataFrame) -> DataFrame:
    """The rejected ones of decoded records, without copies.

    Copies are removed last, so only rejected records are shuffled and remembered.
    """
    return dedupe_record_stream(rejected_alarms(decoded).drop("violations"))


def impact_stream(
    raw: DataFrame,
    mode: str = "complete",
    lateness: str = "2 hours",
    exact: bool = False,
    keep_window: bool = False,
    field_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Hourly impact of a record stream for an output ``mode``.

    In complete mode every window is re-emitted and late alarms still count,
    however the records are split into micro-batches.  In update and append
    modes the event-time watermark (``lateness``) drops alarms whose window has
    closed and bounds the state; copies are then removed under that same
    watermark, since a query keeps a single watermark definition.
    """
    if mode == "complete":
        decoded = decode_alarms(dedupe_record_stream(raw), field_names)
    else:
        decoded = with_lateness(decode_alarms(raw, field_names), lateness).dropDuplicates(
            ["topic_partition", "record_offset", "event_time"]
        )
    return hourly_impact(decoded, exact=exact, keep_window=keep_window)


def with_trigger(writer: DataStreamWriter, every: str | None = "10 seconds") -> DataStreamWriter:
    """Micro-batches on a timer, or drain what is available and stop when ``every`` is None."""
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def with_checkpoint(writer: DataStreamWriter, path: str) -> DataStreamWriter:
    """Offsets and state are kept here; restarting on the same folder resumes."""
    return writer.option("checkpointLocation", path)


_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def emit(df: DataFrame, mode: str, fn, checkpoint: str, every: str | None, name: str | None = None,
         no_data_batches: bool | None = None) -> StreamingQuery:
    """Start ``fn`` as the query's micro-batch writer.

    In complete mode a batch without new records would only re-emit the same
    aggregate (and rewrite the snapshot), so by default such batches are
    switched off for that query; state clean-up then happens with the next
    batch that has data.  Other modes keep them unless told otherwise, since
    windowed aggregates emit closed windows there.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(fn)
    if name:
        writer = writer.queryName(name)
    writer = with_trigger(with_checkpoint(writer, checkpoint), every)
    if no_data_batches is None:
        no_data_batches = mode != "complete"
    if no_data_batches:
        return writer.start()
    spark = df.sparkSession
    previous = spark.conf.get(_NO_DATA_BATCHES, "true")
    spark.conf.set(_NO_DATA_BATCHES, "false")
    try:
        return writer.start()
    finally:
        spark.conf.set(_NO_DATA_BATCHES, previous)


def per_batch(df: DataFrame, fn, mode: str = "append") -> DataStreamWriter:
    """Hand each micro-batch and its id to a batch writer."""
    return df.writeStream.outputMode(mode).foreachBatch(fn)


def emit_hourly(hourly: DataFrame, mode: str = "complete") -> DataStreamWriter:
    """The hourly aggregate's writer in an output mode (complete keeps late alarms)."""
    if mode not in ("complete", "update", "append"):
        raise ValueError(f"unknown output mode {mode!r}")
    return hourly.writeStream.outputMode(mode)


ARRIVAL = ("msg_timestamp", "topic_partition", "record_offset")


def first_arrivals(decoded: DataFrame) -> DataFrame:
    """Per alarm id, its earliest valid record, the batch that brought it and the last batch.

    A keyed streaming aggregate: the minimum of a struct that leads with
    (broker time, partition, offset) is the earliest arrival, and the batch
    time (constant within a micro-batch) tells which ids are new in a batch or
    got an earlier record from it.  The ids already written live in the query's state store,
    partitioned by id and checkpointed, so a batch costs work in proportion to
    its own records - the events table is never scanned.  State holds one row
    per id; use the RocksDB state store provider for large tables.  Copies of a
    record change neither the minimum nor the batch that brought it.
    """
    # estimated_end is derived again when writing, so the state stays smaller
    ok = eligible_alarms(decoded).drop("msg_value", "station_key", "malformed", "estimated_end")
    payload = [c for c in ok.columns if c not in ("alarm_id", *ARRIVAL)]
    return (
        ok.withColumn("_batch_time", F.current_timestamp())
        .groupBy("alarm_id")
        .agg(
            F.min(F.struct(*ARRIVAL, *payload, "_batch_time")).alias("_first"),
            F.max("_batch_time").alias("_last_batch"),
        )
    )


def append_events(decoded: DataFrame, events: Target, checkpoint: str,
                  every: str | None = "10 seconds", now: dt.datetime | None = None) -> StreamingQuery:
    """Append each batch's valid alarms whose id is new to the events table (replay-safe)."""
    # the keyed aggregate has no watermark, so a batch without records has nothing to emit
    return emit(first_arrivals(decoded), "update", NewEventsWriter(events, now), checkpoint, every,
                no_data_batches=False)


def quarantine_records(decoded: DataFrame, rejects: Target, checkpoint: str,
                       every: str | None = "10 seconds") -> StreamingQuery:
    """Write every record that breaks the events contract, with its rules, per batch."""
    return emit(decoded, "append", RejectsWriter(rejects), checkpoint, every)


def replace_snapshot(hourly: DataFrame, target: Target, checkpoint: str, rejects: Target | None = None,
                     every: str | None = "10 seconds", now: dt.datetime | None = None) -> StreamingQuery:
    """Replace the hourly table with the complete aggregate after each non-empty batch."""
    return emit(hourly, "complete", SnapshotWriter(target, rejects, now), checkpoint, every)


def console_events(decoded: DataFrame, checkpoint: str, rows: int = 10, every: str | None = "10 seconds") -> StreamingQuery:
    """Print the first ``rows`` new alarms per batch by topic position, untruncated.

    Spark's console sink would gather the whole batch on the driver to print them.
    """
    return emit(decoded, "append", ShowAndKeep(None, ["topic_partition", "record_offset"], rows), checkpoint, every)


def console_hourly(hourly: DataFrame, checkpoint: str, keep: Target | None = None, rows: int = 20,
                   every: str | None = "10 seconds") -> StreamingQuery:
    """Print the first ``rows`` of the sorted complete aggregate each batch (and keep it)."""
    return emit(hourly, "complete", ShowAndKeep(keep, ["window", "municipality", "state"], rows), checkpoint, every)


def run_monitor(
    raw: DataFrame,
    targets: MonitorTargets,
    every: str | None = "10 seconds",
    exact: bool = False,
    now: dt.datetime | None = None,
    field_names: Mapping[str, str] | None = None,
) -> list[StreamingQuery]:
    """Start the detail, quarantine and aggregate queries side by side.

    The detail query appends valid alarms with new ids to the events table;
    the quarantine query writes records breaking the events contract; the
    aggregate query replaces the hourly table with the complete aggregate
    after every non-empty batch.  Each query has its own checkpoint folder.
    A topic with other JSON keys is read with ``field_names`` (for example
    ``schemas.LEGACY_FIELD_NAMES``).
    """
    decoded = decoded_stream(raw, field_names=field_names, copies=True)
    hourly = impact_stream(raw, "complete", exact=exact, field_names=field_names)
    return _start_monitor(decoded, hourly, targets, every, now)


def drain_monitor(raw: DataFrame, targets: MonitorTargets, decoded_files: str, exact: bool = False, now: dt.datetime | None = None,
                  field_names: Mapping[str, str] | None = None, max_files_per_trigger: int | None = None) -> None:
    """Take the records that are available into the monitor's tables, decoding each only once.

    The three queries are those of ``run_monitor``, but read the decoded records from
    ``decoded_files``.
    """
    decoded = decode_once(raw, decoded_files, f"{targets.checkpoints}/decoded", field_names, max_files_per_trigger)
    hourly = hourly_impact(dedupe_record_stream(decoded), exact=exact)
    run_until_done(_start_monitor(decoded, hourly, targets, None, now))


def _start_monitor(decoded: DataFrame, hourly: DataFrame, targets: MonitorTargets, every: str | None,
                   now: dt.datetime | None) -> list[StreamingQuery]:
    queries = [append_events(decoded, targets.events, f"{targets.checkpoints}/events", every, now)]
    if targets.rejected_records is not None:
        queries.append(quarantine_records(rejected_once(decoded), targets.rejected_records, f"{targets.checkpoints}/rejects", every))
    return queries + [replace_snapshot(hourly, targets.hourly, f"{targets.checkpoints}/hourly", targets.rejected_groups, every, now)]


def await_any(queries: list[StreamingQuery]) -> None:
    """Block until one of the queries stops (the long-running service), then stop the rest."""
    if not queries:
        return
    spark = queries[0].sparkSession
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
        spark.streams.resetTerminated()


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop (all drain with an available-now trigger)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def run_impact_log(raw: DataFrame, mode: str, target: Target, checkpoint: str, every: str | None = None,
                   lateness: str = "2 hours", exact: bool = False) -> StreamingQuery:
    """Hourly impact in update or append mode, every emitted row logged with its batch id."""
    if mode == "complete":
        raise ValueError("use the snapshot writer for complete mode")
    return emit(impact_stream(raw, mode, lateness=lateness, exact=exact), mode, ChangeLogWriter(target), checkpoint, every)


def run_console_monitor(raw: DataFrame, checkpoints: str, keep: Target | None = None,
                        every: str | None = "10 seconds") -> list[StreamingQuery]:
    """Print up to 10 new alarms per batch, untruncated, and the sorted aggregate.

    The aggregate is printed 20 rows at a time, ordered by window, municipality
    and state; with ``keep`` the complete aggregate is also saved each batch.
    """
    alarms = decoded_stream(raw, published_as_text=True).drop("msg_value", "msg_timestamp")
    detail = console_events(alarms, f"{checkpoints}/console-events", 10, every)
    aggregate = console_hourly(impact_stream(raw, "complete", keep_window=True), f"{checkpoints}/console-hourly",
                               keep, 20, every)
    return [detail, aggregate]
