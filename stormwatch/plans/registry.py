"""Registry jobs: profile, counts, rankings and the station dimension."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.operators import registry as reg
from stormwatch.schemas import REGISTRY_COLUMNS
from stormwatch.session import new_work_dir
from stormwatch.sources.tables import load

_LOG = logging.getLogger(__name__)

TOP_CARRIERS = 15
TOP_STATES = 30
PREVIEW_ROWS = 5


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.rename_positional(load(spark, data_dir, "station_registry").select(*REGISTRY_COLUMNS))


def registry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, masked/unmasked latitudes, distinct stations and municipality codes.

    Sample rows and the top carriers and states are written as one table each below a
    fresh work folder, which is logged together with the schema.
    """
    side, folder = registry_profile_side_outputs(spark, data_dir), new_work_dir(spark, "registry-profile")
    _LOG.info("schema: %s; sample rows, top carriers and states are in %s", side.pop("schema"), folder)
    for name, part in side.items():
        part.write.parquet(f"{folder}/{name}")
    return reg.profile_registry(_registry(spark, data_dir)).select(
        "total_rows",
        F.col("masked_latitude"),
        F.col("unmasked_latitude"),
        "distinct_stations",
        "distinct_municipality_codes",
    )


def registry_profile_side_outputs(spark: SparkSession, data_dir: str) -> dict:
    """The profile's side outputs: schema, sample rows, top carriers and states."""
    registry = _registry(spark, data_dir)
    return {
        "schema": [(f.name, f.dataType.simpleString()) for f in registry.schema.fields],
        "sample": registry.limit(PREVIEW_ROWS),
        "top_carriers": reg.top_values(registry, "carrier", TOP_CARRIERS),
        "top_states": reg.top_values(registry, "state", TOP_STATES),
    }


def registry_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """A handful of raw registry rows (which ones is open); the schema travels with them."""
    return _registry(spark, data_dir).limit(n)


def top_carriers(spark: SparkSession, data_dir: str, n: int = TOP_CARRIERS) -> DataFrame:
    return reg.top_values(_registry(spark, data_dir), "carrier", n)


def top_states(spark: SparkSession, data_dir: str, n: int = TOP_STATES) -> DataFrame:
    return reg.top_values(_registry(spark, data_dir), "state", n)


def registry_rows_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.value_counts(_registry(spark, data_dir), "carrier")


def registry_rows_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.value_counts(_registry(spark, data_dir), "state")


def one_row_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.one_row_per_station(_registry(spark, data_dir), order=REGISTRY_COLUMNS, keep=REGISTRY_COLUMNS)


def stations_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.stations_per(_registry(spark, data_dir), "municipality_code", drop_null_key=True)


def stations_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.stations_per(_registry(spark, data_dir), "carrier")


def station_dimension(spark: SparkSession, data_dir: str, state: str | None = None,
                      municipality: str | None = None) -> DataFrame:
    """Stations of one municipality; by default the one of the first weather gauge."""
    if (state is None) != (municipality is None):
        raise ValueError("give state and municipality together, or neither")
    if state is None:
        from stormwatch.plans.weather import default_region

        _, state, municipality = default_region(spark, data_dir)
    return reg.station_dimension(_registry(spark, data_dir), state, municipality)


# Reference SQL (DuckDB, tables as views) for the registry jobs.
REGISTRY_PROFILE_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE latitude = '*') AS masked_latitude,
       count(*) FILTER (WHERE latitude <> '*') AS unmasked_latitude,
       count(DISTINCT station_id) AS distinct_stations,
       count(DISTINCT municipality_code) AS distinct_municipality_codes
FROM station_registry
"""

TOP_CARRIERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, carrier ASC NULLS LAST) AS INTEGER) AS position,
       carrier, count(*) AS "rows"
FROM station_registry GROUP BY carrier
ORDER BY position LIMIT 15
"""

TOP_STATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, state ASC NULLS LAST) AS INTEGER) AS position,
       state, count(*) AS "rows"
FROM station_registry GROUP BY state
ORDER BY position LIMIT 30
"""

ROWS_BY_CARRIER_SQL = 'SELECT carrier, count(*) AS "rows" FROM station_registry GROUP BY carrier'

ROWS_BY_STATE_SQL = 'SELECT state, count(*) AS "rows" FROM station_registry GROUP BY state'

STATIONS_PER_MUNICIPALITY_SQL = """
SELECT municipality_code, count(DISTINCT station_id) AS stations, count(*) AS "rows"
FROM station_registry WHERE municipality_code IS NOT NULL GROUP BY municipality_code
"""

STATIONS_PER_CARRIER_SQL = """
SELECT carrier, count(DISTINCT station_id) AS stations, count(*) AS "rows"
FROM station_registry GROUP BY carrier
"""

ONE_ROW_PER_STATION_SQL = """
SELECT carrier, carrier_tax_id, station_id, station_type, state, state_code, municipality,
       municipality_code, street, latitude, longitude, freq_start_mhz, freq_end_mhz, azimuth, emission
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY station_id
      ORDER BY carrier NULLS FIRST, carrier_tax_id NULLS FIRST, station_id NULLS FIRST,
               station_type NULLS FIRST, state NULLS FIRST, state_code NULLS FIRST,
               municipality NULLS FIRST, municipality_code NULLS FIRST, street NULLS FIRST,
               latitude NULLS FIRST, longitude NULLS FIRST, freq_start_mhz NULLS FIRST,
               freq_end_mhz NULLS FIRST, azimuth NULLS FIRST, emission NULLS FIRST) AS rn
  FROM station_registry)
WHERE rn = 1
"""

# The station dimension of the default region: the first gauge (in code order)
# that names a state and a municipality.
STATION_DIMENSION_SQL = """
WITH region AS (
  SELECT min(value) FILTER (WHERE label = 'STATE:') AS state,
         min(value) FILTER (WHERE label = 'STATION:') AS station_name, gauge_code
  FROM (SELECT gauge_code, split_part(line, ';', 1) AS label, split_part(line, ';', 2) AS value
        FROM weather_lines WHERE line_no BETWEEN 1 AND 8 AND contains(line, ';'))
  GROUP BY gauge_code
  HAVING state IS NOT NULL AND station_name IS NOT NULL
  ORDER BY gauge_code LIMIT 1
)
SELECT station_id, carrier, municipality, state, municipality_code FROM (
  SELECT r.station_id, r.carrier, r.municipality, r.state, r.municipality_code,
         row_number() OVER (PARTITION BY r.station_id ORDER BY r.station_id NULLS FIRST, r.carrier NULLS FIRST,
                            r.municipality NULLS FIRST, r.state NULLS FIRST, r.municipality_code NULLS FIRST) AS rn
  FROM station_registry r JOIN region g ON r.state = g.state AND upper(r.municipality) = g.station_name)
WHERE rn = 1
"""
