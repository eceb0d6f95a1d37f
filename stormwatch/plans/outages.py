"""Outage jobs: time without power, share of a network, storm risk and checks of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormwatch.operators import outages as ou
from stormwatch.operators import weather as wx
from stormwatch.operators.positions import storm_risk
from stormwatch.plans.streams import monitor_alarms
from stormwatch.plans.weather import _CLEAN_RAIN_CTE, GAUGE_METADATA_SQL, _lines
from stormwatch.session import new_work_dir
from stormwatch.sources.tables import ParquetTable, Target, load, read_events_table, read_hourly_table


def continuous_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping alarms of a station merged into outages, so that no minute counts twice."""
    return ou.continuous_outages(load(spark, data_dir, "alarm_events"))


def network_outage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each municipality's stations without power in every hour."""
    return ou.network_outage_share(load(spark, data_dir, "alarm_events"), load(spark, data_dir, "station_registry"))


def storm_risk_all_stations(spark: SparkSession, data_dir: str, start=wx.STORM_START, end=wx.STORM_END) -> DataFrame:
    """Expected outages of every registered station during the storm, by its nearest gauge."""
    lines = _lines(spark, data_dir)
    readings = wx.one_reading_per_hour(wx.filter_period(wx.clean_rain(lines), "observed_at", start, end))
    return storm_risk(load(spark, data_dir, "station_registry"), wx.gauge_metadata(lines), wx.score_readings(readings))


def reconcile_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor over the topic and compare the two tables it leaves."""
    work = new_work_dir(spark, "reconcile")
    hourly = monitor_alarms(spark, data_dir, work)
    return ou.reconcile_hourly(hourly, read_events_table(spark, ParquetTable(f"{work}/events")))


def hourly_table_report(spark: SparkSession, table: Target, series_dir: str, municipality: str | None = None) -> DataFrame:
    """Report on a stored hourly table; the hourly series of one municipality is written to ``series_dir``.

    The municipality defaults to the first name in code-point order.
    """
    hourly = read_hourly_table(spark, table)
    if municipality is None:
        municipality = hourly.agg({"municipality": "min"}).first()[0]
    ou.hourly_table_series(hourly, municipality).write.parquet(series_dir)
    return ou.hourly_table_report(hourly)


# Reference SQL (DuckDB, tables as views).
CONTINUOUS_OUTAGES_SQL = """
WITH spans AS (SELECT station_id, event_time AS s, greatest(event_time, coalesce(estimated_end, event_time)) AS e FROM alarm_events),
marked AS (SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY station_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                          THEN 0 ELSE 1 END AS fresh FROM spans),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY station_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS outage FROM marked)
SELECT station_id, min(s) AS outage_start, max(e) AS outage_end, count(*) AS alarms,
       (epoch_us(max(e)) - epoch_us(min(s))) / 60e6 AS minutes
FROM numbered GROUP BY station_id, outage
"""

NETWORK_OUTAGE_SHARE_SQL = """
WITH home AS (SELECT station_id, min(municipality_code) AS municipality_code FROM station_registry
              GROUP BY station_id HAVING min(municipality_code) IS NOT NULL),
size AS (SELECT municipality_code, count(*) AS registered_stations FROM home GROUP BY ALL),
hours AS (SELECT station_id, unnest(generate_series(date_trunc('hour', event_time),
                 CASE WHEN estimated_end > event_time THEN estimated_end - INTERVAL 1 MICROSECOND ELSE event_time END,
                 INTERVAL 1 HOUR)) AS hour_start FROM alarm_events),
down AS (SELECT municipality_code, hour_start, count(DISTINCT station_id) AS stations_down
         FROM hours JOIN home USING (station_id) GROUP BY ALL)
SELECT municipality_code, hour_start, stations_down, registered_stations, stations_down / registered_stations AS share_down
FROM down JOIN size USING (municipality_code)
"""


def _coordinate_sql(name: str) -> str:
    text = f"trim(replace({name}, ',', '.'))"
    part = "regexp_extract({0}, '^\\s*([0-9]{{1,3}})([NSEW])([0-9]{{2}})([0-9]{{2}})\\s*$', {1})"
    degrees, side, minutes, seconds = (part.format(name, k) for k in range(1, 5))
    return f"""CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST({text} AS DOUBLE)
        WHEN {side} <> '' THEN (CASE WHEN {side} IN ('S', 'W') THEN -1 ELSE 1 END)
             * (CAST({degrees} AS INT) + CAST({minutes} AS INT) / 60 + CAST({seconds} AS INT) / 3600) END"""


STORM_RISK_ALL_STATIONS_SQL = _CLEAN_RAIN_CTE + f"""
, gauges AS (SELECT gauge_code, latitude AS glat, longitude AS glon FROM ({GAUGE_METADATA_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
read AS (SELECT station_id, {_coordinate_sql('latitude')} AS lat, {_coordinate_sql('longitude')} AS lon FROM station_registry),
placed AS (SELECT station_id, lat, lon FROM read WHERE lat IS NOT NULL AND lon IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY lat, lon) = 1),
near AS (SELECT station_id, gauge_code, 2 * 6371 * asin(sqrt(pow(sin(radians(lat - glat) / 2), 2)
                + cos(radians(lat)) * cos(radians(glat)) * pow(sin(radians(lon - glon) / 2), 2))) AS distance_km
         FROM placed, gauges QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, gauge_code) = 1),
hours AS (SELECT gauge_code, observed_at, max(rain_mm) AS rain_mm FROM clean
          WHERE observed_at BETWEEN TIMESTAMP '2026-02-21 00:00:00' AND TIMESTAMP '2026-02-25 00:00:00' GROUP BY ALL),
rain AS (SELECT gauge_code, max(rain_mm) AS max_rain_mm,
                sum(CASE WHEN rain_mm >= 50 THEN 0.70 WHEN rain_mm >= 30 THEN 0.40 WHEN rain_mm >= 20 THEN 0.15 ELSE 0.005 END::DOUBLE) AS expected_outages
         FROM hours GROUP BY ALL)
SELECT s.station_id, gauge_code, distance_km, max_rain_mm,
       CASE WHEN gauge_code IS NOT NULL THEN coalesce(expected_outages, 0) END AS expected_outages
FROM (SELECT DISTINCT station_id FROM station_registry) s LEFT JOIN near USING (station_id) LEFT JOIN rain USING (gauge_code)
"""
