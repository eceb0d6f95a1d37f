"""The whole chain for one storm: from rain and stations to the hourly table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.functions.time import audit_time
from stormwatch.operators import exposure as ex
from stormwatch.operators import quality
from stormwatch.operators import weather as wx
from stormwatch.operators.alarms import decode_alarms, dedupe_records, encode_alarms
from stormwatch.operators.events import new_events
from stormwatch.operators.impact import hourly_impact
from stormwatch.plans.exposure import SEED, score_exposure_all_regions
from stormwatch.schemas import IMPACT_COLUMNS
from stormwatch.session import new_work_dir
from stormwatch.sources.files import read_outages, write_outages
from stormwatch.sources.records import publish_alarms, read_records
from stormwatch.sources.tables import ParquetTable, VersionedTable, append_rows, read_events_table, read_table, replace_rows


def drawn_outages(scored: DataFrame, seed: int = SEED) -> DataFrame:
    """The station-hours whose draw says outage, one per station and hour.

    An hour can be scored more than once, by a second reading or a second gauge; the
    smallest (gauge_code, line_no) among the drawn ones counts.
    """
    drawn = ex.sample_by_probability(scored, "outage_probability", keys=["station_id", "observed_at"], seed=seed)
    rest = [c for c in drawn.columns if c not in ("station_id", "observed_at", "gauge_code", "line_no")]
    first = drawn.groupBy("station_id", "observed_at").agg(F.min(F.struct("gauge_code", "line_no", *rest)).alias("_first"))
    return ex.outage_records(first.select("station_id", "observed_at", "_first.*"))


def storm_drill(spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = SEED,
                start=wx.STORM_START, end=wx.STORM_END, now: dt.datetime | None = None) -> DataFrame:
    """Rehearse a storm: stage its likely outages, publish and decode their alarms, load both tables.

    Everything is written below ``work_dir``: ``staged`` (CSV), ``topic`` (records), ``events``
    and ``hourly``.  Draws and alarm ids depend on the data and ``seed`` alone, so every run
    gives the same rows, and a second run in the same folder, which publishes all alarms
    again, adds none to the events table.  Returns the hourly table.
    """
    work = work_dir or new_work_dir(spark, "storm-drill")
    write_outages(drawn_outages(score_exposure_all_regions(spark, data_dir, start, end), seed), f"{work}/staged")
    publish_alarms(encode_alarms(read_outages(spark, f"{work}/staged"), published_at=now), f"{work}/topic")

    events, hourly = ParquetTable(f"{work}/events"), VersionedTable(f"{work}/hourly")
    records = dedupe_records(read_records(spark, f"{work}/topic"))
    decoded = quality.eligible_alarms(decode_alarms(records, keep=("topic_partition", "record_offset", "msg_timestamp")))
    append_rows(new_events(read_events_table(spark, events), decoded.drop("station_key", "malformed"), audit_time(now)), events)
    replace_rows(hourly_impact(read_events_table(spark, events), exact=True), hourly)
    return read_table(spark, hourly).select(*IMPACT_COLUMNS)
