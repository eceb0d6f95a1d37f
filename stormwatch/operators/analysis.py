"""Rain versus impact: how alarms line up with the rain their municipality's gauge saw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormwatch.functions.text import fold_case
from stormwatch.functions.time import truncate_to_window


def alarms_by_place_hour(events: DataFrame) -> DataFrame:
    """Alarms and distinct stations per (state, upper-cased municipality, UTC hour)."""
    keyed = events.filter(F.col("event_time").isNotNull()).select(
        "state", fold_case("municipality").alias("place"),
        truncate_to_window("event_time", "1 hour").alias("hour"), "station_id", "alarm_id",
    )
    return keyed.groupBy("state", "place", "hour").agg(
        F.count("alarm_id").alias("alarms"), F.count_distinct("station_id").alias("stations_hit")
    )


def gauge_places(gauges: DataFrame) -> DataFrame:
    """(gauge_code, state, place) for gauges naming both a state and a municipality."""
    return gauges.filter(F.col("state").isNotNull() & F.col("station_name").isNotNull()).select(
        "gauge_code", "state", F.col("station_name").alias("place")
    )


def rain_vs_alarms(readings: DataFrame, gauges: DataFrame, events: DataFrame) -> DataFrame:
    """Per gauge and hour with a reading: peak rain, and the alarms of the gauge's municipality.

    Hours without alarms show 0.  The alarm side is aggregated before the
    join, so both sides are at most one row per (place, hour).
    """
    rain = readings.groupBy("gauge_code", F.col("observed_at").alias("hour")).agg(F.max("rain_mm").alias("max_rain_mm"))
    rain = rain.join(gauge_places(gauges), "gauge_code")
    hits = alarms_by_place_hour(events)
    joined = rain.join(hits, ["state", "place", "hour"], "left")
    return joined.select(
        "gauge_code", "state", F.col("place").alias("municipality"), "hour", "max_rain_mm",
        F.coalesce("alarms", F.lit(0)).cast("long").alias("alarms"),
        F.coalesce("stations_hit", F.lit(0)).cast("long").alias("stations_hit"),
    )


def expected_vs_observed(scored: DataFrame, events: DataFrame) -> DataFrame:
    """Per gauge and hour: stations exposed, expected outages (sum of probabilities)
    and the stations that actually raised alarms in that municipality and hour."""
    expected = scored.groupBy("gauge_code", "state", fold_case("municipality").alias("place"),
                              F.col("observed_at").alias("hour")).agg(
        F.count_distinct("station_id").alias("stations_exposed"),
        F.sum("outage_probability").alias("expected_outages"),
    )
    hits = alarms_by_place_hour(events)
    joined = expected.join(hits, ["state", "place", "hour"], "left")
    return joined.select(
        "gauge_code", "state", F.col("place").alias("municipality"), "hour", "stations_exposed",
        "expected_outages", F.coalesce("stations_hit", F.lit(0)).cast("long").alias("stations_hit"),
    )


def station_outage_minutes(events: DataFrame) -> DataFrame:
    """Per station and UTC day: alarms and the sum of their estimated outage minutes."""
    return events.groupBy("station_id", truncate_to_window("event_time", "1 day").alias("day")).agg(
        F.count(F.lit(1)).alias("alarms"),
        F.sum("duration_min").cast("long").alias("outage_minutes"),
    )


def tier_hit_rate(scored: DataFrame, events: DataFrame) -> DataFrame:
    """Per rain tier: exposed station-hours, how many raised an alarm, and the
    observed rate beside the tier's modelled probability.

    A station-hour counts as hit when the station has an alarm starting in that
    UTC hour; the alarm side is reduced to distinct (station, hour) first.
    """
    from stormwatch.functions.risk import rain_tier

    hits = events.filter(F.col("event_time").isNotNull()).select(
        "station_id", truncate_to_window("event_time", "1 hour").alias("observed_at"), F.lit(True).alias("_hit")
    ).distinct()
    exposed = scored.select("station_id", "observed_at", "outage_probability", rain_tier("rain_mm").alias("tier"))
    joined = exposed.join(hits, ["station_id", "observed_at"], "left")
    return joined.groupBy("tier").agg(
        F.count(F.lit(1)).alias("station_hours"),
        F.count("_hit").alias("hit_station_hours"),
        (F.count("_hit") / F.count(F.lit(1))).alias("observed_rate"),
        F.max("outage_probability").alias("modelled_probability"),
    )
