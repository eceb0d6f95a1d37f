"""Outage exposure: pair stations with their gauge's hourly readings and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormwatch.functions.risk import DEFAULT_TIERS, uniform_draw
from stormwatch.functions.text import fold_case
from stormwatch.functions.time import epoch_seconds, estimated_end
from stormwatch.operators.weather import score_readings
from stormwatch.schemas import STATION_COLUMNS

EXPOSURE_COLUMNS = STATION_COLUMNS + [
    "gauge_code", "line_no", "observed_at", "rain_mm", "outage_probability",
    "base_duration_min", "min_duration_min", "max_duration_min", "estimated_end",
]


def assign_gauges(registry: DataFrame, gauges: DataFrame) -> DataFrame:
    """Registry rows with the gauge of their municipality.

    A row belongs to a gauge when its state equals the gauge's state and its
    upper-cased municipality equals the gauge's station name.  ``gauges`` holds
    one row per gauge (gauge_code, state, station_name).  It is an equi-join,
    so the strategy is left to the planner: adaptive execution measures the
    aggregated gauge rows at runtime and broadcasts them when they are small,
    falling back to a sort-merge join otherwise.
    """
    keyed = gauges.filter(F.col("state").isNotNull() & F.col("station_name").isNotNull()).select(
        F.col("gauge_code"), F.col("state").alias("_g_state"), F.col("station_name").alias("_g_name")
    )
    rows = registry.select(*STATION_COLUMNS, fold_case("municipality").alias("_name"))
    joined = rows.join(
        keyed, (rows["state"] == keyed["_g_state"]) & (rows["_name"] == keyed["_g_name"]), "inner"
    )
    return joined.select("gauge_code", *STATION_COLUMNS)


def gauge_stations(registry: DataFrame, gauges: DataFrame) -> DataFrame:
    """One row per (gauge, station), columns from the station's smallest matching row."""
    assigned = assign_gauges(registry, gauges)
    packed = F.struct(*[F.col(c) for c in STATION_COLUMNS])
    smallest = assigned.groupBy("gauge_code", "station_id").agg(F.min(packed).alias("_row"))
    return smallest.select("gauge_code", *[F.col("_row")[c].alias(c) for c in STATION_COLUMNS])


def exposure_grid(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Pair every station with every reading of its gauge (join on ``gauge_code``).

    The output is the full station x hour grid by definition, so it is produced
    by an equi-join on the gauge.  Adaptive execution broadcasts the readings
    when they are small and splits a gauge whose stations dominate otherwise.
    """
    r = readings.select(F.col("gauge_code").alias("_r_gauge"), "line_no", "observed_at", "rain_mm")
    pairs = stations.join(r, stations["gauge_code"] == r["_r_gauge"], "inner")
    return pairs.drop("_r_gauge")


def score_exposure(stations: DataFrame, readings: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Score each station-hour pair with outage probability and duration estimates."""
    grid = exposure_grid(stations, readings)
    scored = score_readings(grid, tiers)
    return scored.select(
        *STATION_COLUMNS, "gauge_code", "line_no", "observed_at", "rain_mm",
        "outage_probability", "base_duration_min", "min_duration_min", "max_duration_min",
        estimated_end("observed_at", "base_duration_min").alias("estimated_end"),
    )


def sample_by_probability(df: DataFrame, prob_col: str, keys=None, seed: int = 42) -> DataFrame:
    """Keep a row when its draw is strictly below its probability.

    With ``keys`` the draw is a hash of the seed and the keys (timestamps as
    epoch seconds), so the same rows are kept at any partitioning; without keys
    it falls back to ``rand(seed)``.
    """
    if keys:
        parts = [epoch_seconds(F.col(k)) if dict(df.dtypes)[k] == "timestamp" else F.col(k) for k in keys]
        draw = uniform_draw(seed, *parts)
    else:
        draw = F.rand(seed)
    return df.filter(draw < F.col(prob_col))


def outage_records(sampled: DataFrame) -> DataFrame:
    """The staged outage layout of sampled station-hour pairs."""
    return sampled.select(
        "station_id", "carrier", "municipality", "state",
        F.col("observed_at").alias("event_time"),
        "rain_mm",
        F.col("base_duration_min").alias("duration_min"),
        estimated_end("observed_at", "base_duration_min").alias("estimated_end"),
    )
