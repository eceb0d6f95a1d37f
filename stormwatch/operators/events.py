"""Merging decoded alarms into the events table, one row per alarm id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormwatch.schemas import EVENTS_COLUMNS

ARRIVAL_ORDER = ("msg_timestamp", "topic_partition", "record_offset")


def first_arrival_per_id(alarms: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    """The earliest record of each alarm id by (broker time, partition, offset).

    ``min`` of a struct that leads with the ordering fields is a partial
    aggregate: copies of one id are reduced before the shuffle.
    """
    payload = [c for c in alarms.columns if c not in order and c != "alarm_id"]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    first = alarms.groupBy("alarm_id").agg(F.min(packed).alias("_first"))
    return first.select("alarm_id", *[F.col("_first")[c].alias(c) for c in list(order) + payload])


def as_event_rows(alarms: DataFrame, inserted_at: Column) -> DataFrame:
    """The events-table layout, stamped with the write time."""
    return alarms.withColumn("inserted_at", inserted_at).select(*EVENTS_COLUMNS)


def new_event_rows(candidates: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Candidates whose id the table does not hold yet (stored rows always win)."""
    return candidates.join(stored_ids.select("alarm_id"), "alarm_id", "left_anti")


def new_events(stored: DataFrame, eligible: DataFrame, inserted_at: Column) -> DataFrame:
    """Rows to append: the earliest arrival of each eligible id the table does not hold."""
    return as_event_rows(new_event_rows(first_arrival_per_id(eligible), stored), inserted_at)


def merge_events(stored: DataFrame, eligible: DataFrame, inserted_at: Column) -> DataFrame:
    """The events table after adding eligible decoded alarms that are new.

    Stored rows are kept unchanged; among incoming copies of a new id the
    earliest arrival wins.  Running it again with the same input adds nothing.
    """
    return stored.select(*EVENTS_COLUMNS).unionByName(new_events(stored, eligible, inserted_at))
