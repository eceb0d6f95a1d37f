"""Outages as spans of time: merged per station, and their share of a network per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormwatch.functions.time import truncate_to_window


def _merge_touching(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge spans (outage_start, outage_end, alarms) of one key that overlap or touch."""
    in_order = Window.partitionBy(*keys).orderBy("outage_start", "outage_end")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    reached = spans.withColumn("_reached", F.max("outage_end").over(earlier))
    starts = F.when(F.col("outage_start") <= F.col("_reached"), 0).otherwise(1)
    numbered = reached.withColumn("_starts", starts).withColumn("_outage", F.sum("_starts").over(in_order))
    return numbered.groupBy(*keys, "_outage").agg(
        F.min("outage_start").alias("outage_start"), F.max("outage_end").alias("outage_end"), F.sum("alarms").alias("alarms")
    ).drop("_outage")


def continuous_outages(events: DataFrame) -> DataFrame:
    """One row per station and stretch of time without power.

    An alarm covers event_time to estimated_end, or only event_time when the end is
    missing or earlier.  Spans are merged within each day first, so that a station with
    very many alarms is spread over many tasks before its days are joined up.
    """
    end = F.greatest("event_time", "estimated_end")
    spans = events.groupBy("station_id", F.col("event_time").alias("outage_start"), end.alias("outage_end")).agg(F.count(F.lit(1)).alias("alarms"))
    by_day = _merge_touching(spans.withColumn("_day", F.to_date("outage_start")), "station_id", "_day").drop("_day")
    minutes = (F.unix_micros("outage_end") - F.unix_micros("outage_start")) / 60e6
    return _merge_touching(by_day, "station_id").select("station_id", "outage_start", "outage_end", "alarms", minutes.alias("minutes"))


def network_outage_share(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Per municipality code and hour: stations without power, all stations, and the share.

    A station belongs to its smallest municipality code.  An outage touches every hour
    from event_time up to, but not including, estimated_end, and at least the first.
    """
    stations = registry.groupBy("station_id").agg(F.min("municipality_code").alias("municipality_code")).dropna()
    size = stations.groupBy("municipality_code").agg(F.count(F.lit(1)).alias("registered_stations"))
    last = F.greatest(F.col("event_time"), F.col("estimated_end") - F.expr("INTERVAL 1 MICROSECOND"))
    spans = events.groupBy("station_id", truncate_to_window("event_time").alias("first_hour")).agg(
        F.date_trunc("hour", F.max(last)).alias("last_hour")
    )
    hours = spans.join(stations, "station_id").select(
        "municipality_code", "station_id", F.explode(F.sequence("first_hour", "last_hour", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    down = hours.groupBy("municipality_code", "hour_start").agg(F.count_distinct("station_id").alias("stations_down"))
    return down.join(size, "municipality_code").select(
        "municipality_code", "hour_start", "stations_down", "registered_stations",
        (F.col("stations_down") / F.col("registered_stations")).alias("share_down"),
    )


def reconcile_hourly(hourly: DataFrame, events: DataFrame) -> DataFrame:
    """Hours and places for which the hourly table and the events table count different alarms."""
    counted = hourly.select("window_start", "municipality", "state", F.col("alarm_count").alias("hourly_alarms"), F.lit(0).cast("long").alias("stored_alarms"))
    stored = events.groupBy(truncate_to_window("event_time").alias("window_start"), "municipality", "state").agg(F.count(F.lit(1)).alias("stored_alarms"))
    both = counted.unionByName(stored.withColumn("hourly_alarms", F.lit(0).cast("long")))
    sums = both.groupBy("window_start", "municipality", "state").agg(F.sum("hourly_alarms").alias("hourly_alarms"), F.sum("stored_alarms").alias("stored_alarms"))
    return sums.withColumn("difference", F.col("hourly_alarms") - F.col("stored_alarms")).where("difference <> 0")


def hourly_table_report(hourly: DataFrame) -> DataFrame:
    """Per municipality of the hourly table: hours hit, its worst hour and its wettest one."""
    early = -F.unix_micros("window_start")
    wettest = F.when(F.col("max_rain_mm").isNotNull(), F.struct("max_rain_mm", early))
    return hourly.groupBy("municipality").agg(
        F.count_distinct("window_start").alias("hours_hit"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.max("affected_stations").alias("peak_affected"),
        F.max_by("window_start", F.struct("affected_stations", early)).alias("peak_window"),
        F.max("max_rain_mm").alias("max_rain_mm"),
        F.max_by("window_start", wettest).alias("rain_peak_window"),
    )


def hourly_table_series(hourly: DataFrame, municipality: str) -> DataFrame:
    """Affected stations and peak rain of one municipality by hour, oldest first."""
    chosen = hourly.where(F.col("municipality") == F.lit(municipality))
    return chosen.select("window_start", "state", "affected_stations", "max_rain_mm").orderBy("window_start", "state")
