"""Exposure jobs: score station-hours, sample outages and stage them as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.operators import exposure as ex
from stormwatch.operators import weather as wx
from stormwatch.plans.registry import _registry
from stormwatch.plans.weather import _lines, default_region
from stormwatch.session import new_work_dir
from stormwatch.sources.files import read_outages, write_outages

SEED = 42


def _readings(spark, data_dir, start, end) -> DataFrame:
    return wx.filter_period(wx.clean_rain(_lines(spark, data_dir)), "observed_at", start, end)


def _region(spark: SparkSession, data_dir: str, gauge: str | None, state: str | None, municipality: str | None) -> tuple:
    """The caller's gauge, state and municipality, or the default region when none is given."""
    given = (gauge, state, municipality)
    if all(part is None for part in given):
        return default_region(spark, data_dir)
    if any(part is None for part in given):
        raise ValueError("give gauge, state and municipality together, or none of them")
    return given


def score_exposure(spark: SparkSession, data_dir: str, state: str | None = None, municipality: str | None = None,
                   gauge: str | None = None, start=wx.STORM_START, end=wx.STORM_END) -> DataFrame:
    """Every station of one municipality paired with every reading of one gauge in a period."""
    gauge, state, municipality = _region(spark, data_dir, gauge, state, municipality)
    # The chosen region is one assignment row (gauge, state, name), so the
    # stations meet the gauge's readings through the same equi-joins as in
    # the all-regions job rather than through a product with constants.
    assignment = spark.createDataFrame([(gauge, state, municipality)], "gauge_code string, state string, station_name string")
    stations = ex.gauge_stations(_registry(spark, data_dir), assignment)
    readings = _readings(spark, data_dir, start, end).filter(F.col("gauge_code") == F.lit(gauge))
    return ex.score_exposure(stations, readings)


def score_exposure_all_regions(spark: SparkSession, data_dir: str, start=wx.STORM_START, end=wx.STORM_END,
                               once_per_hour: bool = False) -> DataFrame:
    """Exposure of every municipality that has a gauge, each against its own gauge.

    Hours that a gauge exported twice give two rows, or one with ``once_per_hour``.
    """
    gauges = wx.gauge_metadata(_lines(spark, data_dir))
    stations = ex.gauge_stations(_registry(spark, data_dir), gauges)
    readings = _readings(spark, data_dir, start, end)
    return ex.score_exposure(stations, wx.one_reading_per_hour(readings) if once_per_hour else readings)


def sampled_outages(spark: SparkSession, data_dir: str, seed: int = SEED, **region) -> DataFrame:
    scored = score_exposure(spark, data_dir, **region)
    kept = ex.sample_by_probability(scored, "outage_probability", keys=["station_id", "observed_at"], seed=seed)
    return ex.outage_records(kept)


def stage_outage_records(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED,
                         **region) -> DataFrame:
    """Draw outages repeatably and stage them as headed CSV part files; return the staged rows."""
    out_dir = out_dir or new_work_dir(spark, "staged-outages")
    write_outages(sampled_outages(spark, data_dir, seed=seed, **region), out_dir)
    return read_outages(spark, out_dir)


# Reference SQL (DuckDB, tables as views) for the default region and period.
def _exposure_sql() -> str:
    from stormwatch.plans.weather import _CLEAN_RAIN_CTE

    return _CLEAN_RAIN_CTE + """
, region AS (
  SELECT gauge_code, min(value) FILTER (WHERE label = 'STATE:') AS state,
         min(value) FILTER (WHERE label = 'STATION:') AS station_name
  FROM (SELECT gauge_code, split_part(line, ';', 1) AS label, split_part(line, ';', 2) AS value
        FROM weather_lines WHERE line_no BETWEEN 1 AND 8 AND contains(line, ';'))
  GROUP BY gauge_code HAVING state IS NOT NULL AND station_name IS NOT NULL
  ORDER BY gauge_code LIMIT 1
), stations AS (
  SELECT station_id, carrier, municipality, state, municipality_code, gauge_code FROM (
    SELECT r.station_id, r.carrier, r.municipality, r.state, r.municipality_code, g.gauge_code,
           row_number() OVER (PARTITION BY r.station_id ORDER BY r.station_id NULLS FIRST, r.carrier NULLS FIRST,
                              r.municipality NULLS FIRST, r.state NULLS FIRST, r.municipality_code NULLS FIRST) AS rn
    FROM station_registry r JOIN region g ON r.state = g.state AND upper(r.municipality) = g.station_name)
  WHERE rn = 1
), scored AS (
  SELECT s.station_id, s.carrier, s.municipality, s.state, s.municipality_code, c.gauge_code, c.line_no,
         c.observed_at, c.rain_mm,
         CASE WHEN c.rain_mm >= 50 THEN 0.70 WHEN c.rain_mm >= 30 THEN 0.40 WHEN c.rain_mm >= 20 THEN 0.15 ELSE 0.005 END::DOUBLE AS outage_probability,
         CASE WHEN c.rain_mm >= 50 THEN 180 WHEN c.rain_mm >= 30 THEN 90 WHEN c.rain_mm >= 20 THEN 45 ELSE 20 END::INTEGER AS base_duration_min
  FROM stations s JOIN clean c ON c.gauge_code = s.gauge_code
  WHERE c.observed_at BETWEEN TIMESTAMP '2026-02-21 00:00:00' AND TIMESTAMP '2026-02-25 00:00:00'
)
"""


SCORE_EXPOSURE_SQL = _exposure_sql() + """
SELECT station_id, carrier, municipality, state, municipality_code, gauge_code, line_no, observed_at, rain_mm,
       outage_probability, base_duration_min, base_duration_min - 10 AS min_duration_min,
       base_duration_min + 60 AS max_duration_min,
       observed_at + to_minutes(base_duration_min) AS estimated_end
FROM scored
"""

STAGE_OUTAGE_RECORDS_SQL = _exposure_sql() + """
SELECT station_id, carrier, municipality, state, observed_at AS event_time, rain_mm,
       base_duration_min AS duration_min, observed_at + to_minutes(base_duration_min) AS estimated_end
FROM scored
WHERE CAST(('0x' || substr(md5('42:' || station_id || ':' || CAST(epoch(observed_at) AS BIGINT)), 1, 8)) AS BIGINT)
      / 4294967296.0 < outage_probability
"""


def _all_regions_sql() -> str:
    from stormwatch.plans.weather import GAUGE_METADATA_SQL, _CLEAN_RAIN_CTE

    return _CLEAN_RAIN_CTE + f"""
, meta AS ({GAUGE_METADATA_SQL}),
places AS (SELECT gauge_code, state AS g_state, station_name AS g_name FROM meta
           WHERE state IS NOT NULL AND station_name IS NOT NULL),
stations AS (
  SELECT gauge_code, station_id, carrier, municipality, state, municipality_code FROM (
    SELECT p.gauge_code, r.station_id, r.carrier, r.municipality, r.state, r.municipality_code,
           row_number() OVER (PARTITION BY p.gauge_code, r.station_id ORDER BY r.station_id NULLS FIRST,
                              r.carrier NULLS FIRST, r.municipality NULLS FIRST, r.state NULLS FIRST,
                              r.municipality_code NULLS FIRST) AS rn
    FROM station_registry r JOIN places p ON r.state = p.g_state AND upper(r.municipality) = p.g_name)
  WHERE rn = 1
), scored AS (
  SELECT s.station_id, s.carrier, s.municipality, s.state, s.municipality_code, c.gauge_code, c.line_no,
         c.observed_at, c.rain_mm,
         CASE WHEN c.rain_mm >= 50 THEN 0.70 WHEN c.rain_mm >= 30 THEN 0.40 WHEN c.rain_mm >= 20 THEN 0.15 ELSE 0.005 END::DOUBLE AS outage_probability,
         CASE WHEN c.rain_mm >= 50 THEN 180 WHEN c.rain_mm >= 30 THEN 90 WHEN c.rain_mm >= 20 THEN 45 ELSE 20 END::INTEGER AS base_duration_min,
         CASE WHEN c.rain_mm >= 50 THEN 4 WHEN c.rain_mm >= 30 THEN 3 WHEN c.rain_mm >= 20 THEN 2 ELSE 1 END AS tier
  FROM stations s JOIN clean c ON c.gauge_code = s.gauge_code
  WHERE c.observed_at BETWEEN TIMESTAMP '2026-02-21 00:00:00' AND TIMESTAMP '2026-02-25 00:00:00'
)
"""


SCORE_EXPOSURE_ALL_REGIONS_SQL = _all_regions_sql() + """
SELECT station_id, carrier, municipality, state, municipality_code, gauge_code, line_no, observed_at, rain_mm,
       outage_probability, base_duration_min, base_duration_min - 10 AS min_duration_min,
       base_duration_min + 60 AS max_duration_min, observed_at + to_minutes(base_duration_min) AS estimated_end
FROM scored
"""
