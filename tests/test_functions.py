"""Column functions: parsing, time, tiers, draws and ids, on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from stormwatch.functions import (
    alarm_id,
    estimated_end,
    fill_missing,
    hourly_timestamp,
    outage_duration,
    outage_probability,
    parse_decimal_comma,
    parse_iso_timestamp,
    rain_tier,
    round_half_even,
    uniform_draw,
)


def test_decimal_comma_rain(spark):
    rows = [(",2",), ("50,5",), ("",), (None,), ("x",), ("1.234,5",), ("-9999",), ("0,0",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(fill_missing(parse_decimal_comma("t"))).collect()]
    assert got == [0.2, 50.5, 0.0, 0.0, 0.0, 0.0, -9999.0, 0.0]


def test_hourly_timestamp_ignores_minutes_and_drops_junk(spark):
    rows = [("2026/02/21", "0330 UTC"), ("2026/02/21", "2300 UTC"), ("STATION:", "VILA"), ("Data", "Hora UTC"), ("", None)]
    df = spark.createDataFrame(rows, "d string, h string")
    got = [r[0] for r in df.select(hourly_timestamp("d", "h")).collect()]
    assert got == [dt.datetime(2026, 2, 21, 3), dt.datetime(2026, 2, 21, 23), None, None, None]


def test_iso_timestamps_convert_zones_to_utc(spark):
    rows = [("2026-02-21T00:00:00.000-03:00",), ("2026-02-21T03:00:00Z",), ("2026-02-21T03:00:00.000+00:00",),
            ("2026-02-21T03:00:00.000000",), ("x",), ("2026-02-30T10:00:00",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp("t")).collect()]
    three = dt.datetime(2026, 2, 21, 3)
    assert got == [three, three, three, three, None, None, None]


def test_estimated_end_adds_minutes(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 23, 23, 30), 45), (dt.datetime(2026, 2, 23, 23, 30), None)],
                               "s timestamp, m int")
    got = [r[0] for r in df.select(estimated_end("s", "m")).collect()]
    assert got == [dt.datetime(2026, 2, 24, 0, 15), None]


def test_tier_edges(spark):
    rains = [None, 19.9, 20.0, 29.9, 30.0, 49.9, 50.0, -9999.0]
    df = spark.createDataFrame([(r,) for r in rains], "r double")
    d = outage_duration("r")
    got = df.select(outage_probability("r"), d["base"], d["low"], d["high"], rain_tier("r")).collect()
    assert [r[0] for r in got] == [0.005, 0.005, 0.15, 0.15, 0.40, 0.40, 0.70, 0.005]
    assert [r[1] for r in got] == [20, 20, 45, 45, 90, 90, 180, 20]
    assert [(r[2], r[3]) for r in got][:3] == [(10, 80), (10, 80), (35, 105)]
    assert [r[4] for r in got] == [1, 1, 2, 2, 3, 3, 4, 1]


def test_uniform_draw_matches_hash_rule(spark):
    df = spark.createDataFrame([("0000000007", 1771632000)], "s string, e long")
    got = df.select(uniform_draw(42, F.col("s"), F.col("e"))).first()[0]
    assert abs(got - 0.34273) < 1e-5


def test_round_half_even(spark):
    df = spark.createDataFrame([(20.25, 2.5, 91.5, 90.5, 20.35)], "a double, b double, c double, d double, e double")
    r = df.select(round_half_even("a", 1), round_half_even("b", 0), round_half_even("c", 0),
                  round_half_even("d", 0), round_half_even("e", 1)).first()
    assert tuple(r) == (20.2, 2.0, 92.0, 90.0, 20.4)


def test_alarm_id_is_stable_and_distinct(spark):
    rows = [("s1", "2026-02-21 00:00:00", "POWER_LOSS"), ("s1", "2026-02-21 00:00:00", "POWER_LOSS"),
            ("s1", "2026-02-21 01:00:00", "POWER_LOSS"), ("s1:2026", "-02-21 00:00:00", "POWER_LOSS"),
            (None, "2026-02-21 00:00:00", "POWER_LOSS")]
    df = spark.createDataFrame(rows, "s string, t string, a string")
    ids = [r[0] for r in df.select(alarm_id("s", "t", "a")).collect()]
    assert ids[0] == ids[1]
    assert len(set(ids)) == 4
    assert all(len(i) == 36 for i in ids)


def test_pick_columns_by_name_and_position(spark):
    from stormwatch.operators.common import flatten_struct, pick_columns, row_count

    df = spark.createDataFrame([("2026/02/21", "0300 UTC", "1,5", "x")], "Data string, `Hora UTC` string, r string, z string")
    got = pick_columns(df, {"date_text": "Data", "hour_text": "Hora UTC", "rain_text": 2}).first()
    assert tuple(got) == ("2026/02/21", "0300 UTC", "1,5")
    nested = spark.createDataFrame([(1, (2, 3))], "a int, s struct<x:int,y:int>")
    assert flatten_struct(nested, "s", "s_").columns == ["a", "s_x", "s_y"]
    assert row_count(df).first()[0] == 1
