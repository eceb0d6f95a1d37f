"""Reporting queries over the events table (headline figures, series, breakdowns)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormwatch.functions.time import round_half_even, truncate_to_window


def default_municipality(events: DataFrame) -> str | None:
    """The first non-NULL municipality in code-point order."""
    return events.agg(F.min("municipality")).first()[0]


def filter_municipality(events: DataFrame, name: str | None = None, state: str | None = None) -> DataFrame:
    """Rows of one municipality name (exact match), in every state unless one is given.

    With no name, the first name in code-point order is used.  It is looked up
    first, so that the filter on it reaches the Parquet scan.
    """
    if name is None:
        name = default_municipality(events)
    rows = events.filter(F.col("municipality") == F.lit(name).cast("string"))
    if state is not None:
        rows = rows.filter(F.col("state") == F.lit(state))
    return rows


def list_municipalities(events: DataFrame) -> DataFrame:
    """Distinct non-NULL names with their 1-based position in code-point order."""
    names = events.filter(F.col("municipality").isNotNull()).select("municipality").distinct()
    return names.select(F.row_number().over(Window.orderBy("municipality")).alias("position"), "municipality")


def _with_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("window_start", truncate_to_window("event_time", "1 hour"))


def peak_by_municipality(events: DataFrame) -> DataFrame:
    """Largest distinct-station count in one (hour, state) per municipality."""
    hourly = (
        _with_hour(events)
        .groupBy("municipality", "state", "window_start")
        .agg(F.count_distinct("station_id").alias("_stations"))
    )
    return hourly.groupBy("municipality").agg(F.max("_stations").alias("peak_affected"))


def impact_kpis(events: DataFrame, by: str = "municipality") -> DataFrame:
    """Alarm rows, distinct stations and whole-number mean duration per ``by`` value."""
    return events.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_alarms"),
        F.count_distinct("station_id").alias("distinct_stations"),
        round_half_even(F.avg("duration_min"), 0).alias("mean_duration_min"),
    )


def municipality_kpis(events: DataFrame) -> DataFrame:
    """Headline figures for every municipality; same-named towns' states are merged."""
    named = events.filter(F.col("municipality").isNotNull())
    kpis = impact_kpis(named, "municipality")
    peaks = peak_by_municipality(named)
    return kpis.join(peaks, "municipality", "left").select(
        "municipality", "total_alarms", "distinct_stations", "mean_duration_min",
        F.coalesce(F.col("peak_affected"), F.lit(0)).cast("long").alias("peak_affected"),
    )


def municipality_report(events: DataFrame, name: str | None = None) -> DataFrame:
    """Headline figures for one municipality (one row, also when it has no alarms).

    The figures are those of ``municipality_kpis`` over the chosen name's
    rows - aggregates that reduce map-side, so a storm hour holding a large
    share of the alarms is never gathered into one task - and a final
    one-row aggregate keeps the row when there is nothing to report.
    """
    kpis = municipality_kpis(filter_municipality(events, name))
    label = F.lit(name) if name is not None else F.max("municipality")
    return kpis.agg(
        label.alias("municipality"),
        F.coalesce(F.max("total_alarms"), F.lit(0)).cast("long").alias("total_alarms"),
        F.coalesce(F.max("distinct_stations"), F.lit(0)).cast("long").alias("distinct_stations"),
        F.max("mean_duration_min").alias("mean_duration_min"),
        F.coalesce(F.max("peak_affected"), F.lit(0)).cast("long").alias("peak_affected"),
    )


def peak_affected(events: DataFrame) -> DataFrame:
    """The most distinct stations hit in one (hour, municipality, state); 0 if none."""
    hourly = (
        _with_hour(events)
        .groupBy("window_start", "municipality", "state")
        .agg(F.count_distinct("station_id").alias("_stations"))
    )
    return hourly.agg(F.coalesce(F.max("_stations"), F.lit(0)).cast("long").alias("peak_affected"))


def carrier_breakdown(events: DataFrame, by=("municipality",)) -> DataFrame:
    """Alarms, distinct stations and mean duration (1 decimal) per carrier.

    NULL carriers are left out.  ``position`` numbers carriers within each
    ``by`` group, most alarms first, ties by carrier; the ranking window runs
    over the aggregated rows, a handful of carriers per group.
    """
    by = list(by)
    rows = events.filter(F.col("carrier").isNotNull())
    agg = rows.groupBy(*by, "carrier").agg(
        F.count("alarm_id").alias("alarms"),
        F.count_distinct("station_id").alias("stations"),
        round_half_even(F.avg("duration_min"), 1).alias("mean_duration_min"),
    )
    w = Window.partitionBy(*by).orderBy(F.col("alarms").desc(), F.col("carrier").asc())
    return agg.select(*by, F.row_number().over(w).alias("position"), "carrier", "alarms", "stations", "mean_duration_min")


def latest_events(events: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` newest alarms, newest first, ties by alarm id (a top-k, not a sort)."""
    top = events.orderBy(F.col("event_time").desc(), F.col("alarm_id").asc()).limit(n)
    w = Window.orderBy(F.col("event_time").desc(), F.col("alarm_id").asc())
    return top.select(
        F.row_number().over(w).alias("position"),
        "alarm_id", "station_id", "carrier", "municipality", "state",
        "event_time", "estimated_end", "rain_mm", "duration_min",
    )


def hourly_series(events: DataFrame, value: str) -> DataFrame:
    """One row per (hour, state) that had alarms, ordered and numbered from 1.

    ``value`` is 'affected_stations' (exact distinct stations) or
    'max_rain_mm' (peak non-NULL rain).  Quiet hours are absent, not zero.
    """
    measure = {
        "affected_stations": F.count_distinct("station_id").alias("affected_stations"),
        "max_rain_mm": F.max("rain_mm").alias("max_rain_mm"),
    }[value]
    series = _with_hour(events).groupBy("window_start", "state").agg(measure)
    w = Window.orderBy(F.col("window_start"), F.col("state").asc_nulls_first())
    return series.select(F.row_number().over(w).alias("position"), "window_start", "state", value)


def top_alarming_stations(events: DataFrame, n: int = 15) -> DataFrame:
    """Stations with the most alarms, with their first and last event time."""
    per_station = events.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("alarms"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    top = per_station.orderBy(F.col("alarms").desc(), F.col("station_id").asc()).limit(n)
    w = Window.orderBy(F.col("alarms").desc(), F.col("station_id").asc())
    return top.select(F.row_number().over(w).alias("position"), "station_id", "alarms", "first_event", "last_event")
