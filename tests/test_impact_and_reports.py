"""Hourly impact and reports on a small hand-made events table."""

import datetime as dt

import pytest

from stormwatch.functions import estimated_end
from stormwatch.operators import reports as rp
from stormwatch.operators.impact import hourly_impact

SCHEMA = ("alarm_id string, station_id string, carrier string, municipality string, state string, "
          "event_time timestamp, rain_mm double, duration_min int")


def _t(h, m=0, s=0):
    return dt.datetime(2026, 2, 23, h, m, s)


ROWS = [
    ("a1", "s1", "A", "Alfa", "MG", _t(10), 55.0, 200),
    ("a2", "s1", "A", "Alfa", "MG", _t(10, 59, 59), 30.0, 100),
    ("a3", "s2", "B", "Alfa", "MG", _t(10, 30), None, None),
    ("a4", "s3", None, "Alfa", "MG", _t(11), 20.0, 45),
    ("a5", "s4", "A", "Alfa", "SP", _t(10, 15), 0.0, 21),
    (None, "s5", "B", "Beta", "MG", _t(10, 20), 5.0, 20),
    ("a7", "s6", "B", "Beta", "MG", None, 5.0, 20),
]

EXPECTED = {
    (_t(10), "Alfa", "MG"): (2, 3, 150.0, 55.0),
    (_t(10), "Alfa", "SP"): (1, 1, 21.0, 0.0),
    (_t(10), "Beta", "MG"): (1, 0, 20.0, 5.0),
    (_t(11), "Alfa", "MG"): (1, 1, 45.0, 20.0),
}


@pytest.fixture
def events(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("estimated_end", estimated_end("event_time", "duration_min"))


@pytest.mark.parametrize("exact", [True, False])
def test_hourly_impact(events, exact):
    got = {(r.window_start, r.municipality, r.state): (r.affected_stations, r.alarm_count, r.avg_duration_min, r.max_rain_mm)
           for r in hourly_impact(events, exact=exact).collect()}
    assert got == EXPECTED


def test_hourly_impact_window_end_is_one_hour_later(events):
    for r in hourly_impact(events, exact=True).collect():
        assert r.window_end - r.window_start == dt.timedelta(hours=1)


def test_report_for_alfa_merges_states(events):
    r = rp.municipality_report(events, "Alfa").first()
    assert (r.total_alarms, r.distinct_stations, r.mean_duration_min, r.peak_affected) == (5, 4, 92.0, 2)


def test_report_for_unknown_name_is_one_empty_row(events):
    r = rp.municipality_report(events, "Nowhere").first()
    assert (r.total_alarms, r.distinct_stations, r.mean_duration_min, r.peak_affected) == (0, 0, None, 0)


def test_kpis_equal_report(events):
    kpis = {r.municipality: tuple(r) for r in rp.municipality_kpis(events).collect()}
    assert kpis["Alfa"] == ("Alfa", 5, 4, 92.0, 2)


def test_carrier_breakdown_skips_null_carrier(events):
    rows = rp.carrier_breakdown(rp.filter_municipality(events, "Alfa"), by=()).collect()
    assert [(r.position, r.carrier, r.alarms, r.stations, r.mean_duration_min) for r in rows] == [
        (1, "A", 3, 2, 107.0), (2, "B", 1, 1, None)]


def test_default_municipality_is_first_name(events):
    names = {r.municipality for r in rp.filter_municipality(events).collect()}
    assert names == {"Alfa"}


def test_latest_events_order(events):
    rows = rp.latest_events(rp.filter_municipality(events, "Alfa"), 2).collect()
    assert [(r.position, r.alarm_id) for r in rows] == [(1, "a4"), (2, "a2")]


def test_series_keep_states_apart(events):
    rows = rp.hourly_series(rp.filter_municipality(events, "Alfa"), "affected_stations").collect()
    assert [(r.position, r.window_start, r.state, r.affected_stations) for r in rows] == [
        (1, _t(10), "MG", 2), (2, _t(10), "SP", 1), (3, _t(11), "MG", 1)]


def test_peak_affected_zero_when_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert rp.peak_affected(empty).first()[0] == 0


def test_hourly_table_helpers(events):
    from stormwatch.operators.impact import peak_from_hourly, sorted_hourly

    hourly = hourly_impact(events, exact=True)
    assert peak_from_hourly(hourly).first()[0] == 2
    assert peak_from_hourly(hourly, "Beta").first()[0] == 1
    assert peak_from_hourly(hourly.limit(0)).first()[0] == 0
    order = [(r.window_start.hour, r.municipality, r.state) for r in sorted_hourly(hourly).collect()]
    assert order == sorted(order)


def test_project_records(events):
    from stormwatch.operators.common import project_records

    out = project_records(events, ["id", "station_id"], {"alarm_id": "id"})
    assert out.columns == ["id", "station_id"] and out.count() == 7
