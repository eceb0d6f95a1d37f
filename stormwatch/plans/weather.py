"""Weather jobs: clean readings, gauge metadata, rain tiers and scored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.operators import weather as wx
from stormwatch.sources.tables import load


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "weather_lines").select("gauge_code", "line_no", "line")


def clean_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean hourly reading per data line of every gauge's export."""
    return wx.clean_rain(_lines(spark, data_dir))


def gauge_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.gauge_metadata(_lines(spark, data_dir))


def rain_tier_hours(spark: SparkSession, data_dir: str, start=wx.STORM_START, end=wx.STORM_END) -> DataFrame:
    readings = wx.filter_period(wx.clean_rain(_lines(spark, data_dir)), "observed_at", start, end)
    return wx.rain_tier_hours(readings)


def score_rain_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.score_readings(wx.clean_rain(_lines(spark, data_dir)))


def default_region(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """(gauge, state, municipality) of the first gauge in code order with both names.

    Used as the default region of the single-region jobs; only this one small
    row reaches the driver.
    """
    meta = gauge_metadata(spark, data_dir).filter(F.col("state").isNotNull() & F.col("station_name").isNotNull())
    row = meta.orderBy("gauge_code").select("gauge_code", "state", "station_name").first()
    if row is None:
        raise ValueError("no weather gauge names a state and a municipality")
    return row["gauge_code"], row["state"], row["station_name"]


# Reference SQL (DuckDB, tables as views).
_CLEAN_RAIN_CTE = """
WITH fields AS (
  SELECT gauge_code, line_no,
         split_part(line, ';', 1) AS d, split_part(line, ';', 2) AS h,
         trim(replace(split_part(line, ';', 3), ',', '.')) AS r
  FROM weather_lines
), clean AS (
  SELECT gauge_code, line_no,
         CAST(try_strptime(d || ' ' || substr(h, 1, 2), '%Y/%m/%d %H') AS TIMESTAMP) AS observed_at,
         CASE WHEN regexp_full_match(r, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(r AS DOUBLE) ELSE 0.0 END AS rain_mm
  FROM fields
  WHERE regexp_full_match(d, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND regexp_full_match(substr(h, 1, 2), '[0-9]{2}')
)
"""

CLEAN_RAIN_SQL = _CLEAN_RAIN_CTE + """
SELECT gauge_code, line_no, observed_at, rain_mm FROM clean WHERE observed_at IS NOT NULL
"""

RAIN_TIER_HOURS_SQL = _CLEAN_RAIN_CTE + """
SELECT gauge_code,
       CASE WHEN rain_mm >= 50 THEN 4 WHEN rain_mm >= 30 THEN 3 WHEN rain_mm >= 20 THEN 2 ELSE 1 END AS tier,
       count(*) AS hours, max(rain_mm) AS max_rain_mm
FROM clean
WHERE observed_at BETWEEN TIMESTAMP '2026-02-21 00:00:00' AND TIMESTAMP '2026-02-25 00:00:00'
GROUP BY ALL
"""

SCORE_RAIN_READINGS_SQL = _CLEAN_RAIN_CTE + """
SELECT gauge_code, line_no, observed_at, rain_mm,
       CASE WHEN rain_mm >= 50 THEN 0.70 WHEN rain_mm >= 30 THEN 0.40 WHEN rain_mm >= 20 THEN 0.15 ELSE 0.005 END::DOUBLE AS outage_probability,
       b AS base_duration_min, b - 10 AS min_duration_min, b + 60 AS max_duration_min
FROM (SELECT *, CASE WHEN rain_mm >= 50 THEN 180 WHEN rain_mm >= 30 THEN 90 WHEN rain_mm >= 20 THEN 45 ELSE 20 END::INTEGER AS b
      FROM clean WHERE observed_at IS NOT NULL)
"""

_NUMBER = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def _metadata_number(label: str) -> str:
    raw = f"trim(replace(min(value) FILTER (WHERE label = '{label}'), ',', '.'))"
    return f"CASE WHEN regexp_full_match({raw}, '{_NUMBER}') THEN CAST({raw} AS DOUBLE) END"


GAUGE_METADATA_SQL = f"""
WITH head AS (
  SELECT gauge_code, split_part(line, ';', 1) AS label, split_part(line, ';', 2) AS value
  FROM weather_lines WHERE line_no BETWEEN 1 AND 8 AND contains(line, ';')
)
SELECT g.gauge_code,
       min(value) FILTER (WHERE label = 'REGION:') AS region,
       min(value) FILTER (WHERE label = 'STATE:') AS state,
       min(value) FILTER (WHERE label = 'STATION:') AS station_name,
       min(value) FILTER (WHERE label = 'WMO CODE:') AS wmo_code,
       {_metadata_number('LATITUDE:')} AS latitude,
       {_metadata_number('LONGITUDE:')} AS longitude,
       {_metadata_number('ALTITUDE:')} AS altitude
FROM (SELECT DISTINCT gauge_code FROM weather_lines) g LEFT JOIN head USING (gauge_code)
GROUP BY g.gauge_code
"""
