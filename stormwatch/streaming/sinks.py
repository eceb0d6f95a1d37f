"""Micro-batch writers for ``foreachBatch``: replay-safe events and snapshot tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormwatch.functions.codec import payload_text
from stormwatch.functions.time import audit_time, estimated_end
from stormwatch.operators.events import as_event_rows, first_arrival_per_id, new_event_rows
from stormwatch.operators.quality import check_contract, passes
from stormwatch.schemas import EVENTS_CONTRACT, HOURLY_CONTRACT, IMPACT_COLUMNS
from stormwatch.sources.tables import (
    ParquetTable,
    Target,
    append_new,
    append_rows,
    drop_version,
    for_database,
    merge_rows,
    read_events_table,
    replace_rows,
    table_exists,
)

REJECT_COLUMNS = ["topic_partition", "record_offset", "raw_value", "malformed", "violations"]


def rejects_of(checked: DataFrame) -> DataFrame:
    """Rejected records: position, raw text, malformed flag and broken rules."""
    return checked.filter(~passes()).select(
        "topic_partition", "record_offset", payload_text("msg_value").alias("raw_value"), "malformed", "violations"
    )


class EventsWriter:
    """Append each micro-batch's valid, new alarms to the events table.

    * records breaking the events contract go to ``rejects`` with their rules,
      one partition per batch, replaced if the batch runs again;
    * among the batch's copies of an id the earliest arrival is kept, and ids
      the table already holds are skipped, so a replayed batch (same id, same
      rows) adds nothing and records arriving in broker-time order keep the
      first one;
    * an empty batch writes nothing.
    """

    def __init__(self, events: Target, rejects: Target | None = None, now: dt.datetime | None = None):
        self.events = events
        self.rejects = rejects
        self.now = now

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            checked = check_contract(batch, EVENTS_CONTRACT)
            if isinstance(self.rejects, ParquetTable):
                bad = rejects_of(checked).withColumn("batch_id", F.lit(batch_id))
                append_rows(bad, self.rejects, partition_by=["batch_id"])
            elif self.rejects is not None:
                append_new(for_database(rejects_of(checked)), self.rejects, ["topic_partition", "record_offset"])
            eligible = checked.filter(passes()).drop("violations", "msg_value", "station_key", "malformed")
            first = first_arrival_per_id(eligible)
            if table_exists(spark, self.events):
                first = new_event_rows(first, read_events_table(spark, self.events))
            append_rows(as_event_rows(first, audit_time(self.now)), self.events)
        finally:
            batch.unpersist()


class SnapshotWriter:
    """Replace the hourly table with the whole aggregate of each non-empty batch.

    Use with complete output mode only: every batch then carries the full
    aggregate, so replacing is both correct and replay-safe.  Groups that the
    hourly contract rejects are written, with their rules, to ``rejects``.

    Of a versioned table the last ``KEPT_VERSIONS`` stay for those who still read them;
    older ones that this writer made are deleted.
    """

    KEPT_VERSIONS = 3

    def __init__(self, hourly: Target, rejects: Target | None = None, now: dt.datetime | None = None):
        self.hourly = hourly
        self.rejects = rejects
        self.now = now
        self.versions: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            checked = check_contract(batch, HOURLY_CONTRACT)
            good = checked.filter(passes()).select(*IMPACT_COLUMNS).withColumn("updated_at", audit_time(self.now))
            version = replace_rows(good, self.hourly)
            if version:
                self.versions.append(version)
                while len(self.versions) > self.KEPT_VERSIONS:
                    drop_version(batch.sparkSession, self.hourly, self.versions.pop(0))
            if isinstance(self.rejects, ParquetTable):
                replace_rows(checked.filter(~passes()), self.rejects)
            elif self.rejects is not None:
                replace_rows(for_database(checked.filter(~passes())), self.rejects)
        finally:
            batch.unpersist()


class ChangeLogWriter:
    """Append each batch's emitted rows with their batch id (update / append modes).

    The batch id is a partition, replaced if the batch runs again.
    """

    def __init__(self, target: Target):
        self.target = target

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        append_rows(batch.withColumn("batch_id", F.lit(batch_id)), self.target, partition_by=["batch_id"])


class ShowAndKeep:
    """Print the first rows of each batch in a fixed order and, with a target, keep the batch."""

    def __init__(self, target: Target | None, order: list, rows: int = 20):
        self.target = target
        self.order = order
        self.rows = rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        if self.target is None:
            batch.orderBy(*self.order).show(self.rows, truncate=False)
            return
        batch = batch.persist()
        try:
            batch.orderBy(*self.order).show(self.rows, truncate=False)
            if not batch.isEmpty():
                replace_rows(batch, self.target)
        finally:
            batch.unpersist()


def by_date(rows: DataFrame) -> DataFrame:
    """Bring a date's rows into an eighth of the tasks.

    Otherwise every task would write a file for every date.  More than one task per date keeps
    the work spread on days with most of the alarms.
    """
    shares = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    return rows.repartition("event_date", F.pmod(F.xxhash64("alarm_id"), F.lit(shares)))


class NewEventsWriter:
    """Append the alarms whose earliest record a micro-batch brings (see ``first_arrivals``).

    An id whose earlier record arrives in a later batch is written again; reading the
    table (``read_events_table``) keeps the row of the latest batch, and a database
    replaces the row it has.

    Parquet targets are partitioned by event date and batch id; a batch's
    partitions are replaced if it runs again, so a replayed batch writes no
    row twice; database targets merge
    each batch by alarm id.  An empty batch writes nothing.
    """

    def __init__(self, events: Target, now: dt.datetime | None = None):
        self.events = events
        self.now = now

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fresh = batch.filter(F.col("_first._batch_time") == F.col("_last_batch")).select("alarm_id", "_first.*")
            if "estimated_end" not in fresh.columns:
                fresh = fresh.withColumn("estimated_end", estimated_end("event_time", "duration_min"))
            if fresh.isEmpty():
                return
            rows = as_event_rows(fresh, audit_time(self.now))
            if isinstance(self.events, ParquetTable):
                # by event date, so time-ranged reads prune; by batch, so a replay replaces its own rows
                laid_out = rows.withColumns({"event_date": F.to_date("event_time"), "batch_id": F.lit(batch_id)})
                append_rows(by_date(laid_out), self.events, partition_by=["event_date", "batch_id"])
            else:
                merge_rows(rows, self.events, "alarm_id")
        finally:
            batch.unpersist()


class RejectsWriter:
    """Write records that break the events contract, with the rules they break."""

    def __init__(self, rejects: Target):
        self.rejects = rejects

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        bad = rejects_of(check_contract(batch, EVENTS_CONTRACT))
        if isinstance(self.rejects, ParquetTable):
            append_rows(bad.withColumn("batch_id", F.lit(batch_id)), self.rejects, partition_by=["batch_id"])
        else:
            append_new(for_database(bad), self.rejects, ["topic_partition", "record_offset"])
