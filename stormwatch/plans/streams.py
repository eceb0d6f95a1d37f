"""Streaming jobs over the alarm topic.

Each job streams the topic's records (here: the ``alarm_messages`` record
files) through Structured Streaming with an available-now trigger, writes to
tables below a fresh folder of the shared work area, and returns the table it
wrote.  Pointing the same code at a Kafka topic (``read_alarm_stream``) and a
timed trigger gives the long-running service.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.schemas import HOURLY_COLUMNS, IMPACT_COLUMNS, LEGACY_FIELD_NAMES
from stormwatch.session import new_work_dir
from stormwatch.sources.records import read_records
from stormwatch.sources.tables import ParquetTable, VersionedTable, read_events_table, read_table, table_exists
from stormwatch.streaming import monitor as mon


def _topic(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_records(spark, f"{data_dir.rstrip('/')}/alarm_messages.parquet", stream=True,
                        max_files_per_trigger=max_files_per_trigger)


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table a query wrote, or an empty one if the topic gave it nothing to write."""
    if not table_exists(spark, ParquetTable(path)):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def stream_alarm_events(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        now: dt.datetime | None = None) -> DataFrame:
    """Stream valid alarms into a new events table (one row per id) and return it."""
    work = work_dir or new_work_dir(spark, "stream-events")
    events = mon.append_events(mon.decoded_stream(_topic(spark, data_dir), copies=True), ParquetTable(f"{work}/events"),
                               f"{work}/checkpoints/events", None, now)
    rejects = mon.quarantine_records(mon.rejected_stream(_topic(spark, data_dir)),
                                     ParquetTable(f"{work}/rejected_records"), f"{work}/checkpoints/rejects", None)
    mon.run_until_done([events, rejects])
    return read_events_table(spark, ParquetTable(f"{work}/events"))


def stream_hourly_impact_exact(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Complete-mode hourly impact with exact station counts, kept as a snapshot."""
    work = work_dir or new_work_dir(spark, "stream-hourly")
    agg = mon.impact_stream(_topic(spark, data_dir), "complete", exact=True)
    q = mon.emit(agg, "complete", _Keep(f"{work}/hourly"), f"{work}/checkpoints/hourly", None)
    mon.run_until_done([q])
    return _written(spark, f"{work}/hourly", _IMPACT_SCHEMA).select(*IMPACT_COLUMNS)


def _impact_log(spark, data_dir, mode, work_dir) -> DataFrame:
    work = work_dir or new_work_dir(spark, f"stream-hourly-{mode}")
    q = mon.run_impact_log(_topic(spark, data_dir), mode, ParquetTable(f"{work}/log"), f"{work}/checkpoints/{mode}")
    mon.run_until_done([q])
    return _written(spark, f"{work}/log", f"{_IMPACT_SCHEMA}, batch_id long").select(*IMPACT_COLUMNS, F.col("batch_id").cast("long").alias("batch_id"))


def hourly_impact_update_mode(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows emitted in update mode (two-hour watermark), with the batch that emitted them."""
    return _impact_log(spark, data_dir, "update", work_dir)


def hourly_impact_append_mode(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Windows emitted once closed in append mode (two-hour watermark), with their batch."""
    return _impact_log(spark, data_dir, "append", work_dir)


def _run_monitor(spark: SparkSession, topic: DataFrame, work: str, now: dt.datetime | None, names: Mapping[str, str],
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain ``topic`` into the tables below ``work`` and return the hourly one, under its own column names."""
    hourly = VersionedTable(f"{work}/hourly", names)
    targets = mon.MonitorTargets(
        events=ParquetTable(f"{work}/events", names),
        hourly=hourly,
        rejected_records=ParquetTable(f"{work}/rejected_records"),
        rejected_groups=ParquetTable(f"{work}/rejected_groups"),
        checkpoints=f"{work}/checkpoints",
    )
    mon.drain_monitor(topic, targets, f"{work}/decoded", now=now, field_names=names, max_files_per_trigger=max_files_per_trigger)
    if table_exists(spark, hourly):
        rows = read_table(spark, hourly)
    else:
        rows = spark.createDataFrame([], f"{_IMPACT_SCHEMA}, updated_at timestamp")
    return rows.select(*HOURLY_COLUMNS).withColumnsRenamed(dict(names))


def monitor_alarms(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                   now: dt.datetime | None = None) -> DataFrame:
    """Run the monitor (events table + hourly snapshot) over the topic; return the hourly table."""
    return _run_monitor(spark, _topic(spark, data_dir), work_dir or new_work_dir(spark, "monitor"), now, {})


def monitor_existing_topic(spark: SparkSession, topic: str, work_dir: str | None = None, now: dt.datetime | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the monitor on a topic and tables that already use the Portuguese field names.

    ``topic`` is a folder of record files.  Running it again on the same ``work_dir``
    resumes behind the records already taken.  Returns the hourly table as it is stored.
    """
    raw = read_records(spark, topic, stream=True, max_files_per_trigger=max_files_per_trigger)
    return _run_monitor(spark, raw, work_dir or new_work_dir(spark, "monitor-existing"), now, LEGACY_FIELD_NAMES,
                        max_files_per_trigger)


def console_alarm_monitor(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Print alarms and the sorted aggregate per batch; return the final aggregate, sorted."""
    work = work_dir or new_work_dir(spark, "console")
    keep = ParquetTable(f"{work}/hourly")
    mon.run_until_done(mon.run_console_monitor(_topic(spark, data_dir), f"{work}/checkpoints", keep, every=None))
    schema = _IMPACT_SCHEMA.replace("window_start timestamp, window_end timestamp", "window struct<start: timestamp, end: timestamp>")
    return _written(spark, keep.path, schema).orderBy("window", "municipality", "state")


class _Keep:
    """Replace a Parquet folder with each non-empty complete-mode batch."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                batch.write.mode("overwrite").parquet(self.path)
        finally:
            batch.unpersist()


_IMPACT_SCHEMA = (
    "window_start timestamp, window_end timestamp, municipality string, state string, "
    "affected_stations bigint, alarm_count bigint, avg_duration_min double, max_rain_mm double"
)
