"""Hourly weather exports: cleaning, gauge metadata and rain tiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormwatch.functions.risk import DEFAULT_TIERS, outage_duration, outage_probability, rain_tier
from stormwatch.functions.text import fill_missing, parse_decimal_comma
from stormwatch.functions.time import hourly_timestamp, instant

# The storm the reports focus on: 21 Feb 2026 00:00 to 25 Feb 2026 00:00 UTC,
# both ends inclusive.
STORM_START = dt.datetime(2026, 2, 21, tzinfo=dt.timezone.utc)
STORM_END = dt.datetime(2026, 2, 25, tzinfo=dt.timezone.utc)

# Metadata labels of an export file's header block and the columns they fill.
METADATA_TEXT_LABELS = {
    "REGION:": "region",
    "STATE:": "state",
    "STATION:": "station_name",
    "WMO CODE:": "wmo_code",
}
METADATA_NUMBER_LABELS = {
    "LATITUDE:": "latitude",
    "LONGITUDE:": "longitude",
    "ALTITUDE:": "altitude",
}
METADATA_LINES = 8


def pick_fields(lines: DataFrame, line_col: str = "line", positions=(0, 1, 2), sep: str = ";") -> DataFrame:
    """Split each export line and keep the date, hour and rain fields by position."""
    line = F.col(line_col)
    names = ("date_text", "hour_text", "rain_text")
    picked = [F.split_part(line, F.lit(sep), F.lit(p + 1)).alias(n) for p, n in zip(positions, names)]
    return lines.select("*", *picked)


def clean_fields(fields: DataFrame, keep=("gauge_code", "line_no")) -> DataFrame:
    """Hourly readings from (date_text, hour_text, rain_text) columns.

    ``observed_at`` is the date at the hour of 'HHmm UTC' (minutes ignored);
    rows that do not give a valid time (metadata, header, blank) are dropped.
    ``rain_mm`` reads a decimal comma; blank or unreadable text counts as 0.0
    and negative sentinels pass through.  Every kept line gives one row.
    """
    readings = fields.select(
        *[F.col(k) for k in keep],
        hourly_timestamp("date_text", "hour_text").alias("observed_at"),
        fill_missing(parse_decimal_comma("rain_text"), 0.0).alias("rain_mm"),
    )
    return drop_untimed(readings, "observed_at")


def drop_untimed(df: DataFrame, time_col: str) -> DataFrame:
    """Drop rows whose time did not parse."""
    return df.filter(F.col(time_col).isNotNull())


def clean_rain(lines: DataFrame, positions=(0, 1, 2), keep=("gauge_code", "line_no")) -> DataFrame:
    """Hourly rain readings from raw export lines (one row per line of a file)."""
    return clean_fields(pick_fields(lines, positions=positions), keep)


def filter_period(df: DataFrame, time_col: str, start=STORM_START, end=STORM_END) -> DataFrame:
    """Rows with ``start <= time_col <= end`` (both ends inclusive; without a zone they are UTC)."""
    return df.filter(F.col(time_col).between(instant(start), instant(end)))


def one_reading_per_hour(readings: DataFrame) -> DataFrame:
    """The wettest reading of each gauge and hour, so that an hour exported twice counts once."""
    wettest = F.max_by(F.struct("line_no", "rain_mm"), F.struct("rain_mm", -F.col("line_no")))
    return readings.groupBy("gauge_code", "observed_at").agg(wettest.alias("_reading")).select("gauge_code", "observed_at", "_reading.*")


def gauge_metadata(lines: DataFrame) -> DataFrame:
    """One row per gauge from the 'LABEL:;value' lines at the top of each file.

    The label is the text before the first ';', the value the text up to the
    next ';'.  Numbers read ',' as the decimal point; unreadable ones are NULL.
    A single grouped aggregate (partial per partition, then merged) gives every
    gauge a row, even one whose header block lacks some labels.
    """
    in_head = F.col("line_no").between(1, METADATA_LINES) & F.col("line").contains(";")
    head = lines.select(
        "gauge_code",
        F.when(in_head, F.split_part("line", F.lit(";"), F.lit(1))).alias("label"),
        F.when(in_head, F.split_part("line", F.lit(";"), F.lit(2))).alias("value"),
    )
    aggs = []
    for label, name in {**METADATA_TEXT_LABELS, **METADATA_NUMBER_LABELS}.items():
        value = F.min(F.when(F.col("label") == F.lit(label), F.col("value")))
        if label in METADATA_NUMBER_LABELS:
            value = parse_decimal_comma(value)
        aggs.append(value.alias(name))
    return head.groupBy("gauge_code").agg(*aggs)


def score_readings(readings: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Add outage probability and duration estimates to rain readings."""
    duration = outage_duration("rain_mm", tiers)
    return readings.select(
        "*",
        outage_probability("rain_mm", tiers).alias("outage_probability"),
        duration["base"].alias("base_duration_min"),
        duration["low"].alias("min_duration_min"),
        duration["high"].alias("max_duration_min"),
    )


def rain_tier_hours(readings: DataFrame, tiers=DEFAULT_TIERS) -> DataFrame:
    """Readings and peak rain per gauge and rain tier."""
    return (
        readings.withColumn("tier", rain_tier("rain_mm", tiers))
        .groupBy("gauge_code", "tier")
        .agg(F.count(F.lit(1)).alias("hours"), F.max("rain_mm").alias("max_rain_mm"))
    )
