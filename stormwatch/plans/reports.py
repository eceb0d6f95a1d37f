"""Reporting jobs over the stored events table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.operators import reports as rp
from stormwatch.operators.impact import hourly_impact
from stormwatch.schemas import EVENTS_COLUMNS
from stormwatch.session import new_work_dir
from stormwatch.sources.tables import load

_LOG = logging.getLogger(__name__)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "alarm_events").select(*EVENTS_COLUMNS)


def municipality_report(spark, data_dir, municipality: str | None = None) -> DataFrame:
    """Headline figures for one municipality; an empty events table gives a notice and no row.

    The other parts of the report (see ``report_bundle``) are written as one table
    each below a fresh work folder, which is logged.
    """
    if _events(spark, data_dir).isEmpty():
        _LOG.warning("the events table is empty: no municipality to report on")
        return rp.municipality_report(_events(spark, data_dir), municipality).limit(0)
    parts = report_bundle(spark, data_dir, municipality)
    headline, folder = parts.pop("headline"), new_work_dir(spark, "municipality-report")
    for name, part in parts.items():
        part.write.parquet(f"{folder}/{name}")
    _LOG.info("series, carriers and latest alarms are in %s", folder)
    return headline


def municipality_list(spark, data_dir) -> DataFrame:
    return rp.list_municipalities(_events(spark, data_dir))


def municipality_kpis(spark, data_dir) -> DataFrame:
    return rp.municipality_kpis(_events(spark, data_dir))


def state_kpis(spark, data_dir) -> DataFrame:
    return rp.impact_kpis(_events(spark, data_dir), "state")


def peak_affected(spark, data_dir) -> DataFrame:
    return rp.peak_affected(_events(spark, data_dir))


def carrier_breakdown(spark, data_dir, municipality: str | None = None) -> DataFrame:
    rows = rp.filter_municipality(_events(spark, data_dir), municipality)
    return rp.carrier_breakdown(rows, by=()).select("position", "carrier", "alarms", "stations", "mean_duration_min")


def carrier_breakdown_all(spark, data_dir) -> DataFrame:
    events = _events(spark, data_dir).filter("municipality IS NOT NULL")
    return rp.carrier_breakdown(events, by=("municipality",))


def latest_events(spark, data_dir, municipality: str | None = None, n: int = 200) -> DataFrame:
    return rp.latest_events(rp.filter_municipality(_events(spark, data_dir), municipality), n)


def affected_series(spark, data_dir, municipality: str | None = None) -> DataFrame:
    return rp.hourly_series(rp.filter_municipality(_events(spark, data_dir), municipality), "affected_stations")


def rain_series(spark, data_dir, municipality: str | None = None) -> DataFrame:
    return rp.hourly_series(rp.filter_municipality(_events(spark, data_dir), municipality), "max_rain_mm")


def municipality_events(spark, data_dir, municipality: str | None = None) -> DataFrame:
    return rp.filter_municipality(_events(spark, data_dir), municipality)


def top_alarming_stations(spark, data_dir, n: int = 15) -> DataFrame:
    return rp.top_alarming_stations(_events(spark, data_dir), n)


def hourly_impact_exact(spark, data_dir) -> DataFrame:
    return hourly_impact(_events(spark, data_dir), exact=True)


def hourly_impact_approx(spark, data_dir) -> DataFrame:
    return hourly_impact(_events(spark, data_dir), exact=False)


def daily_impact(spark, data_dir) -> DataFrame:
    return hourly_impact(_events(spark, data_dir), size="1 day", exact=True)


def carrier_daily_impact(spark, data_dir) -> DataFrame:
    """Alarms and distinct stations hit per carrier and UTC day; alarms without a carrier are left out."""
    events = _events(spark, data_dir).where("carrier IS NOT NULL")
    return events.groupBy("carrier", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("alarms"), F.count_distinct("station_id").alias("stations")
    )


def report_bundle(spark, data_dir, municipality: str | None = None) -> dict[str, DataFrame]:
    """Everything a municipality page shows: headline figures, both hourly series,
    the carrier table and the latest 200 alarms, all over the same filtered rows."""
    events = _events(spark, data_dir)
    if municipality is None:
        # resolve the default name once (one small aggregate), so every part
        # filters on a literal that reaches the Parquet scan
        municipality = rp.default_municipality(events)
    rows = rp.filter_municipality(events, municipality)
    return {
        "headline": rp.municipality_report(events, municipality),
        "affected_series": rp.hourly_series(rows, "affected_stations"),
        "rain_series": rp.hourly_series(rows, "max_rain_mm"),
        "carriers": rp.carrier_breakdown(rows, by=()).select("position", "carrier", "alarms", "stations", "mean_duration_min"),
        "latest": rp.latest_events(rows, 200),
    }



# Reference SQL (DuckDB, tables as views).
_FIRST_NAME = "(SELECT min(municipality) FROM alarm_events)"

MUNICIPALITY_LIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY municipality) AS INTEGER) AS position, municipality
FROM (SELECT DISTINCT municipality FROM alarm_events WHERE municipality IS NOT NULL)
"""

MUNICIPALITY_KPIS_SQL = """
WITH hourly AS (
  SELECT municipality, state, date_trunc('hour', event_time) AS h, count(DISTINCT station_id) AS n
  FROM alarm_events WHERE municipality IS NOT NULL GROUP BY ALL
), peaks AS (SELECT municipality, max(n) AS peak FROM hourly GROUP BY municipality)
SELECT e.municipality, count(*) AS total_alarms, count(DISTINCT station_id) AS distinct_stations,
       round_even(avg(duration_min), 0) AS mean_duration_min, CAST(any_value(p.peak) AS BIGINT) AS peak_affected
FROM alarm_events e JOIN peaks p USING (municipality)
GROUP BY e.municipality
"""

MUNICIPALITY_REPORT_SQL = f"""
WITH rows AS (SELECT * FROM alarm_events WHERE municipality = {_FIRST_NAME}),
hourly AS (SELECT state, date_trunc('hour', event_time) AS h, count(DISTINCT station_id) AS n FROM rows GROUP BY ALL)
SELECT {_FIRST_NAME} AS municipality, count(*) AS total_alarms, count(DISTINCT station_id) AS distinct_stations,
       round_even(avg(duration_min), 0) AS mean_duration_min,
       CAST(coalesce((SELECT max(n) FROM hourly), 0) AS BIGINT) AS peak_affected
FROM rows
"""

STATE_KPIS_SQL = """
SELECT state, count(*) AS total_alarms, count(DISTINCT station_id) AS distinct_stations,
       round_even(avg(duration_min), 0) AS mean_duration_min
FROM alarm_events GROUP BY state
"""

PEAK_AFFECTED_SQL = """
SELECT CAST(coalesce(max(n), 0) AS BIGINT) AS peak_affected FROM (
  SELECT count(DISTINCT station_id) AS n FROM alarm_events
  GROUP BY date_trunc('hour', event_time), municipality, state)
"""

_CARRIER_AGG = """
  SELECT municipality, carrier, count(alarm_id) AS alarms, count(DISTINCT station_id) AS stations,
         round_even(avg(duration_min), 1) AS mean_duration_min
  FROM alarm_events WHERE municipality IS NOT NULL AND carrier IS NOT NULL GROUP BY ALL
"""

CARRIER_BREAKDOWN_ALL_SQL = f"""
SELECT municipality,
       CAST(row_number() OVER (PARTITION BY municipality ORDER BY alarms DESC, carrier) AS INTEGER) AS position,
       carrier, alarms, stations, mean_duration_min
FROM ({_CARRIER_AGG})
"""

CARRIER_BREAKDOWN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY alarms DESC, carrier) AS INTEGER) AS position,
       carrier, alarms, stations, mean_duration_min
FROM ({_CARRIER_AGG}) WHERE municipality = {_FIRST_NAME}
"""

LATEST_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, alarm_id) AS INTEGER) AS position,
       alarm_id, station_id, carrier, municipality, state, event_time, estimated_end, rain_mm, duration_min
FROM alarm_events WHERE municipality = {_FIRST_NAME}
ORDER BY position LIMIT 200
"""

AFFECTED_SERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY h, state NULLS FIRST) AS INTEGER) AS position,
       h AS window_start, state, n AS affected_stations
FROM (SELECT date_trunc('hour', event_time) AS h, state, count(DISTINCT station_id) AS n
      FROM alarm_events WHERE municipality = {_FIRST_NAME} GROUP BY ALL)
"""

RAIN_SERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY h, state NULLS FIRST) AS INTEGER) AS position,
       h AS window_start, state, m AS max_rain_mm
FROM (SELECT date_trunc('hour', event_time) AS h, state, max(rain_mm) AS m
      FROM alarm_events WHERE municipality = {_FIRST_NAME} GROUP BY ALL)
"""

MUNICIPALITY_EVENTS_SQL = f"SELECT * FROM alarm_events WHERE municipality = {_FIRST_NAME}"

TOP_ALARMING_STATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, station_id) AS INTEGER) AS position,
       station_id, count(*) AS alarms, min(event_time) AS first_event, max(event_time) AS last_event
FROM alarm_events GROUP BY station_id ORDER BY position LIMIT 15
"""

CARRIER_DAILY_IMPACT_SQL = """
SELECT carrier, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS alarms, count(DISTINCT station_id) AS stations
FROM alarm_events WHERE carrier IS NOT NULL GROUP BY ALL
"""

_IMPACT_SQL = """
SELECT date_trunc('{unit}', event_time) AS window_start,
       date_trunc('{unit}', event_time) + INTERVAL 1 {unit} AS window_end,
       municipality, state, count(DISTINCT station_id) AS affected_stations,
       count(alarm_id) AS alarm_count, avg(duration_min) AS avg_duration_min, max(rain_mm) AS max_rain_mm
FROM alarm_events WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

HOURLY_IMPACT_EXACT_SQL = _IMPACT_SQL.format(unit="hour")
DAILY_IMPACT_SQL = _IMPACT_SQL.format(unit="day")
