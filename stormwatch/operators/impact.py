"""Impact of alarms per time window, municipality and state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormwatch.schemas import IMPACT_COLUMNS

GROUP = ["municipality", "state"]


def with_lateness(df: DataFrame, delay: str = "2 hours", time_col: str = "event_time") -> DataFrame:
    """Declare how late an alarm may arrive and still count (event-time watermark)."""
    return df.withWatermark(time_col, delay)


def tumbling_window(df: DataFrame, size: str = "1 hour", time_col: str = "event_time") -> DataFrame:
    """Add the epoch-aligned ``[start, end)`` window holding each alarm's start time."""
    return df.withColumn("window", F.window(time_col, size))


def affected_stations(c: str = "station_id", exact: bool = False, streaming: bool = False, rsd: float = 0.05) -> Column:
    """Distinct stations of a group: an HLL sketch, or exact (a set in streams)."""
    if not exact:
        return F.approx_count_distinct(c, rsd).cast("long")
    return F.size(F.collect_set(c)).cast("long") if streaming else F.count_distinct(c)


def alarm_count(c: str = "alarm_id") -> Column:
    """Non-NULL alarm ids; repeated ids count again."""
    return F.count(c)


def avg_duration(c: str = "duration_min") -> Column:
    """Mean outage minutes, NULLs skipped, unrounded."""
    return F.avg(c)


def max_rain(c: str = "rain_mm") -> Column:
    """Highest rain among the group's alarms."""
    return F.max(c)


def sorted_hourly(hourly: DataFrame) -> DataFrame:
    """The aggregate in window, municipality, state order (NULLs first)."""
    order = ["window"] if "window" in hourly.columns else ["window_start"]
    return hourly.orderBy(*order, "municipality", "state")


def peak_from_hourly(hourly: DataFrame, municipality: str | None = None) -> DataFrame:
    """Largest ``affected_stations`` in the hourly table (0 when empty), optionally for one name."""
    rows = hourly if municipality is None else hourly.filter(F.col("municipality") == F.lit(municipality))
    return rows.agg(F.coalesce(F.max("affected_stations"), F.lit(0)).cast("long").alias("peak_affected"))


def hourly_impact(
    alarms: DataFrame,
    size: str = "1 hour",
    exact: bool = False,
    keep_window: bool = False,
    rsd: float = 0.05,
) -> DataFrame:
    """Stations hit, alarms, mean duration and peak rain per window and place.

    Groups are (window, municipality, state); text matches exactly and NULL
    forms its own group; alarms without a time drop out.  ``alarm_count``
    counts non-NULL ids; mean and maximum skip NULLs.

    ``exact=False`` keeps a HyperLogLog sketch of the stations (bounded state,
    relative error ``rsd``).  ``exact=True`` counts distinct stations exactly:
    in batch by first reducing to one row per (group, station) - a partial
    aggregate that also absorbs a station sending a large share of the
    alarms - and in a stream with a per-group set, since streams cannot chain
    aggregates in complete mode.
    """
    timed = alarms.filter(F.col("event_time").isNotNull())
    if not alarms.isStreaming and not keep_window:
        # Batch: group on the window start (a plain timestamp key); for exact
        # counts reduce to one row per (group, station) first.
        keyed = timed.select(
            F.window("event_time", size)["start"].alias("window_start"), *GROUP,
            "station_id", "alarm_id", "duration_min", "rain_mm",
        )
        keys = ["window_start", *GROUP]
        if exact:
            per_station = keyed.groupBy(*keys, "station_id").agg(
                F.count("alarm_id").alias("_alarms"),
                F.sum("duration_min").alias("_dur_sum"),
                F.count("duration_min").alias("_dur_n"),
                F.max("rain_mm").alias("_rain"),
            )
            grouped = per_station.groupBy(*keys).agg(
                F.count("station_id").alias("affected_stations"),
                F.sum("_alarms").alias("alarm_count"),
                (F.sum("_dur_sum") / F.sum("_dur_n")).alias("avg_duration_min"),
                F.max("_rain").alias("max_rain_mm"),
            )
        else:
            grouped = keyed.groupBy(*keys).agg(
                affected_stations(exact=False, rsd=rsd).alias("affected_stations"),
                alarm_count().alias("alarm_count"),
                avg_duration().alias("avg_duration_min"),
                max_rain().alias("max_rain_mm"),
            )
        return grouped.select(
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {size}")).alias("window_end"),
            *GROUP,
            F.col("affected_stations").cast("long").alias("affected_stations"),
            F.col("alarm_count").cast("long").alias("alarm_count"),
            F.col("avg_duration_min").cast("double").alias("avg_duration_min"),
            "max_rain_mm",
        )
    windowed = tumbling_window(timed, size)
    keys = [F.col("window")] + [F.col(c) for c in GROUP]
    grouped = windowed.groupBy(*keys).agg(
        affected_stations(exact=exact, streaming=True, rsd=rsd).alias("affected_stations"),
        alarm_count().alias("alarm_count"),
        avg_duration().alias("avg_duration_min"),
        max_rain().alias("max_rain_mm"),
    )
    if keep_window:
        return grouped.select(
            "window", *GROUP, "affected_stations", "alarm_count", "avg_duration_min", "max_rain_mm"
        )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *GROUP,
        F.col("affected_stations").cast("long").alias("affected_stations"),
        F.col("alarm_count").cast("long").alias("alarm_count"),
        F.col("avg_duration_min").cast("double").alias("avg_duration_min"),
        "max_rain_mm",
    ).select(*IMPACT_COLUMNS)
