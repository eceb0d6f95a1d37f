"""Outage spans, nearest gauges and checks of the stored tables, on small made-up rows."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from stormwatch.operators import outages as ou
from stormwatch.operators.positions import nearest_gauge, parse_coordinate
from stormwatch.plans import outages as jobs
from stormwatch.plans.alarms import refresh_hourly_table
from stormwatch.plans.reports import municipality_kpis
from stormwatch.plans.streams import monitor_alarms, stream_alarm_events
from stormwatch.sources.tables import ParquetTable


def _at(text):
    return dt.datetime.strptime(f"2026-02-{text}", "%Y-%m-%d %H:%M")


def test_alarms_that_touch_form_one_outage_across_midnight(spark):
    rows = [("a", "21 23:30", "22 00:10"), ("a", "22 00:10", "22 01:00"), ("a", "21 23:40", "21 23:50"), ("a", "22 01:01", None),
            ("a", "22 05:00", "22 04:00"), ("b", "21 10:00", "23 10:00"), ("b", "22 09:00", "22 10:00"), ("b", "23 10:00", "23 11:00")]
    events = spark.createDataFrame([(s, _at(a), b and _at(b)) for s, a, b in rows], "station_id string, event_time timestamp, estimated_end timestamp")
    found = sorted((r.station_id, r.outage_start, r.outage_end, r.alarms, r.minutes) for r in ou.continuous_outages(events).collect())
    assert found == [
        ("a", _at("21 23:30"), _at("22 01:00"), 3, 90.0), ("a", _at("22 01:01"), _at("22 01:01"), 1, 0.0),
        ("a", _at("22 05:00"), _at("22 05:00"), 1, 0.0), ("b", _at("21 10:00"), _at("23 11:00"), 3, 49 * 60.0),
    ]


def test_coordinates_in_all_spellings(spark):
    texts = ["-6,5", "-6.5", "06S3853", "53W3436", "10N3000", "*", "", None, "6S99"]
    rows = spark.createDataFrame([(t,) for t in texts], "latitude string").select(parse_coordinate("latitude")).collect()
    expected = [-6.5, -6.5, -(6 + 38 / 60 + 53 / 3600), -(53 + 34 / 60 + 36 / 3600), 10.5, None, None, None, None]
    assert [r[0] and round(r[0], 9) for r in rows] == [e and round(e, 9) for e in expected]


def test_nearest_gauge_equals_comparing_all(spark):
    draw = random.Random(5)
    # Dense towns, far islands, both sides of the date line, a pole, and two gauges in one place.
    gauges = [(f"g{k:03}", draw.gauss(-20, 1), draw.gauss(-45, 1)) for k in range(80)]
    gauges += [(f"h{k:03}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for k in range(15)] + [("z1", -20.0, 179.9), ("z0", -20.0, 179.9)]
    stations = [(f"s{k}", draw.gauss(-20, 2), draw.gauss(-45, 2)) for k in range(120)]
    stations += [(f"t{k}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for k in range(80)] + [("u", -20.0, -179.9), ("v", 90.0, 0.0)]

    def far(a, b):
        (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
        return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)))

    for some in (gauges, gauges[:1]):
        found = nearest_gauge(
            spark.createDataFrame(stations, "station_id string, latitude double, longitude double"),
            spark.createDataFrame(some, "gauge_code string, latitude double, longitude double"),
        ).collect()
        expected = {s[0]: min((far(s[1:], g[1:]), g[0]) for g in some) for s in stations}
        assert {r.station_id: r.gauge_code for r in found} == {s: code for s, (_, code) in expected.items()}
        assert all(abs(r.distance_km - expected[r.station_id][0]) < 1e-6 for r in found)


def test_hourly_table_report_agrees_with_the_events(spark, sf001, work_dir):
    table = ParquetTable(f"{work_dir}/hourly")
    hourly = refresh_hourly_table(spark, sf001, table.path)
    report = jobs.hourly_table_report(spark, table, f"{work_dir}/series")
    assert report.count() == hourly.select("municipality").distinct().count()
    kpis = municipality_kpis(spark, sf001).select("municipality", F.col("peak_affected").alias("expected"))
    # A group without a state is not in the hourly table, so it can only lower the peak.
    both = report.join(kpis, "municipality")
    assert both.count() == report.count() and both.where("peak_affected > expected").count() == 0
    name = report.agg(F.min("municipality")).first()[0]
    series = spark.read.parquet(f"{work_dir}/series")
    row = report.where(F.col("municipality") == name).first()
    assert series.agg(F.max("affected_stations")).first()[0] == row.peak_affected
    assert series.select("window_start").distinct().count() == row.hours_hit


def test_reconciled_differences_add_up(spark, sf001):
    found = jobs.reconcile_hourly_table(spark, sf001)
    assert found.where("difference = 0").count() == 0
    counted = monitor_alarms(spark, sf001).agg(F.sum("alarm_count")).first()[0]
    assert found.agg(F.sum("difference")).first()[0] == counted - stream_alarm_events(spark, sf001).count()
