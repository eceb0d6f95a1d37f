"""Batch alarm jobs: decode the topic, check it, merge it, rebuild the hourly table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.functions.codec import payload_text
from stormwatch.functions.time import audit_time
from stormwatch.operators import quality
from stormwatch.operators.alarms import decode_alarms, dedupe_records
from stormwatch.operators.events import new_events
from stormwatch.operators.impact import hourly_impact
from stormwatch.schemas import DECODED_COLUMNS, EVENTS_COLUMNS, HOURLY_COLUMNS, IMPACT_COLUMNS
from stormwatch.session import new_work_dir
from stormwatch.sources.tables import ParquetTable, append_new, append_rows, load, read_events_table, replace_rows

_WITH_ARRIVAL = ("topic_partition", "record_offset", "msg_timestamp", "msg_value")


def decoded_records(spark: SparkSession, data_dir: str, keep=("topic_partition", "record_offset")) -> DataFrame:
    """One decoded row per broker record (copies of a record removed)."""
    return decode_alarms(dedupe_records(load(spark, data_dir, "alarm_messages")), keep=keep)


def decode_alarm_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_records(spark, data_dir).select(*DECODED_COLUMNS)


def rejected_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decoded_records(spark, data_dir, keep=("topic_partition", "record_offset", "msg_value"))
    return quality.rejected_alarms(decoded).select(
        "topic_partition", "record_offset", payload_text("msg_value").alias("raw_value"), "malformed", "violations"
    )


def hourly_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly groups with a missing or too long municipality or state, with their record counts."""
    decoded = decoded_records(spark, data_dir).filter(F.col("event_time").isNotNull())
    groups = decoded.groupBy(
        F.window("event_time", "1 hour")["start"].alias("window_start"), "municipality", "state"
    ).agg(F.count(F.lit(1)).alias("records"))
    return quality.hourly_contract_violations(groups).select(
        "window_start", "municipality", "state", "records", "violations"
    )


def duplicate_alarm_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = load(spark, data_dir, "alarm_events").select("alarm_id")
    return quality.duplicate_alarm_ids(decoded_records(spark, data_dir), stored)


def append_alarm_events(spark: SparkSession, data_dir: str, target: str | None = None,
                        now: dt.datetime | None = None) -> DataFrame:
    """Merge new valid alarms into the events table; return the table after the merge.

    The table is the stored rows plus ``target``, the folder of what earlier
    merges added (a fresh one by default).  Only rows whose id neither holds are
    appended to ``target``, so a second run with the same records adds nothing and
    one with other records keeps what the first added.  Records breaking the events
    contract are added once to ``<target>_rejected_records`` with their rules.
    """
    target = target or new_work_dir(spark, "events-new-part")
    added = ParquetTable(target)
    stored = load(spark, data_dir, "alarm_events").select(*EVENTS_COLUMNS)
    held = stored.select("alarm_id").unionByName(read_events_table(spark, added).select("alarm_id"))
    decoded = decoded_records(spark, data_dir, keep=_WITH_ARRIVAL)
    # decode and check once; both outputs below read the checked records
    checked = quality.check_contract(decoded).persist()
    try:
        eligible = checked.filter(quality.passes()).drop("violations", "msg_value", "station_key", "malformed")
        append_rows(new_events(held, eligible, audit_time(now)), added)
        # records that break the events contract are quarantined beside the new part
        rejected = checked.filter(~quality.passes()).select(
            "topic_partition", "record_offset", payload_text("msg_value").alias("raw_value"), "malformed",
            "violations",
        )
        append_new(rejected, ParquetTable(f"{target}_rejected_records"), ["topic_partition", "record_offset"])
    finally:
        checked.unpersist()
    return stored.unionByName(read_events_table(spark, added))


def refresh_hourly_table(spark: SparkSession, data_dir: str, target: str | None = None,
                         now: dt.datetime | None = None) -> DataFrame:
    """Rebuild the hourly table from the stored events, replacing its contents.

    Groups the hourly contract rejects are left out of the table and written
    beside it (``<target>_rejected_groups``); ``hourly_groups_rejected`` lists
    them too.
    """
    events = load(spark, data_dir, "alarm_events")
    impact = hourly_impact(events, exact=True)
    checked = quality.check_contract(impact, quality.HOURLY_CONTRACT).persist()
    good = checked.filter(quality.passes()).select(*IMPACT_COLUMNS).withColumn("updated_at", audit_time(now))
    target = target or new_work_dir(spark, "hourly-table")
    try:
        replace_rows(good, ParquetTable(target))
        # the groups the table cannot hold are reported beside it, with their rules
        replace_rows(checked.filter(~quality.passes()), ParquetTable(f"{target}_rejected_groups"))
    finally:
        checked.unpersist()
    return spark.read.parquet(target).select(*HOURLY_COLUMNS)


def hourly_groups_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly groups of the stored events that the hourly table cannot hold, with the rules broken."""
    events = load(spark, data_dir, "alarm_events")
    rejected = quality.hourly_contract_violations(hourly_impact(events, exact=True))
    return rejected.select("window_start", "municipality", "state", "alarm_count", "violations")
