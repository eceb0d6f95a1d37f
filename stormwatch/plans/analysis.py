"""Analysis jobs joining weather, exposure and the stored alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormwatch.operators import analysis as an
from stormwatch.operators import weather as wx
from stormwatch.plans.exposure import score_exposure_all_regions
from stormwatch.plans.weather import _lines
from stormwatch.sources.tables import load


def rain_vs_alarms(spark: SparkSession, data_dir: str, start=wx.STORM_START, end=wx.STORM_END) -> DataFrame:
    lines = _lines(spark, data_dir)
    readings = wx.filter_period(wx.clean_rain(lines), "observed_at", start, end)
    return an.rain_vs_alarms(readings, wx.gauge_metadata(lines), load(spark, data_dir, "alarm_events"))


def expected_vs_observed(spark: SparkSession, data_dir: str, start=wx.STORM_START, end=wx.STORM_END) -> DataFrame:
    scored = score_exposure_all_regions(spark, data_dir, start, end, once_per_hour=True)
    return an.expected_vs_observed(scored, load(spark, data_dir, "alarm_events"))


def station_outage_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.station_outage_minutes(load(spark, data_dir, "alarm_events"))


# Reference SQL (DuckDB, tables as views).
STATION_OUTAGE_MINUTES_SQL = """
SELECT station_id, date_trunc('day', event_time) AS day, count(*) AS alarms,
       CAST(sum(duration_min) AS BIGINT) AS outage_minutes
FROM alarm_events GROUP BY ALL
"""


def _rain_vs_alarms_sql() -> str:
    from stormwatch.plans.weather import GAUGE_METADATA_SQL, _CLEAN_RAIN_CTE

    return _CLEAN_RAIN_CTE + f"""
, meta AS ({GAUGE_METADATA_SQL}),
places AS (SELECT gauge_code, state, station_name AS place FROM meta WHERE state IS NOT NULL AND station_name IS NOT NULL),
rain AS (SELECT gauge_code, observed_at AS hour, max(rain_mm) AS max_rain_mm FROM clean
         WHERE observed_at BETWEEN TIMESTAMP '2026-02-21 00:00:00' AND TIMESTAMP '2026-02-25 00:00:00' GROUP BY ALL),
hits AS (SELECT state, upper(municipality) AS place, date_trunc('hour', event_time) AS hour,
                count(alarm_id) AS alarms, count(DISTINCT station_id) AS stations_hit
         FROM alarm_events WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT r.gauge_code, p.state, p.place AS municipality, r.hour, r.max_rain_mm,
       CAST(coalesce(h.alarms, 0) AS BIGINT) AS alarms, CAST(coalesce(h.stations_hit, 0) AS BIGINT) AS stations_hit
FROM rain r JOIN places p USING (gauge_code)
LEFT JOIN hits h ON h.state = p.state AND h.place = p.place AND h.hour = r.hour
"""


RAIN_VS_ALARMS_SQL = _rain_vs_alarms_sql()


def tier_hit_rate(spark: SparkSession, data_dir: str, start=wx.STORM_START, end=wx.STORM_END) -> DataFrame:
    """Observed alarm rate of exposed station-hours per rain tier, beside the modelled probability."""
    scored = score_exposure_all_regions(spark, data_dir, start, end, once_per_hour=True)
    return an.tier_hit_rate(scored, load(spark, data_dir, "alarm_events"))


def _with_exposure(select: str) -> str:
    from stormwatch.plans.exposure import _all_regions_sql

    hourly = """
, once AS (SELECT * FROM scored QUALIFY row_number() OVER (
             PARTITION BY gauge_code, station_id, observed_at ORDER BY rain_mm DESC, line_no) = 1)
"""
    return _all_regions_sql() + hourly + select


EXPECTED_VS_OBSERVED_SQL = _with_exposure("""
, hits AS (SELECT state, upper(municipality) AS place, date_trunc('hour', event_time) AS hour,
                  count(DISTINCT station_id) AS stations_hit
           FROM alarm_events WHERE event_time IS NOT NULL GROUP BY ALL),
expected AS (SELECT gauge_code, state, upper(municipality) AS place, observed_at AS hour,
                    count(DISTINCT station_id) AS stations_exposed, sum(outage_probability) AS expected_outages
             FROM once GROUP BY ALL)
SELECT e.gauge_code, e.state, e.place AS municipality, e.hour, e.stations_exposed, e.expected_outages,
       CAST(coalesce(h.stations_hit, 0) AS BIGINT) AS stations_hit
FROM expected e LEFT JOIN hits h ON h.state = e.state AND h.place = e.place AND h.hour = e.hour
""")

TIER_HIT_RATE_SQL = _with_exposure("""
, hits AS (SELECT DISTINCT station_id, date_trunc('hour', event_time) AS hour FROM alarm_events
           WHERE event_time IS NOT NULL)
SELECT tier, count(*) AS station_hours, count(h.station_id) AS hit_station_hours,
       count(h.station_id) / count(*) AS observed_rate, max(outage_probability) AS modelled_probability
FROM once s LEFT JOIN hits h ON h.station_id = s.station_id AND h.hour = s.observed_at
GROUP BY tier
""")
