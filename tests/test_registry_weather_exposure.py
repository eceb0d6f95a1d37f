"""Registry, weather and exposure operators on small built rows and on the sample tables."""

import datetime as dt

from pyspark.sql import functions as F

from stormwatch.operators import exposure as ex
from stormwatch.operators import registry as reg
from stormwatch.operators import weather as wx
from stormwatch.plans import exposure as exposure_jobs
from stormwatch.plans import weather as weather_jobs
from stormwatch.schemas import REGISTRY_COLUMNS, STATION_COLUMNS
from stormwatch.sources.tables import load


def _registry_rows(spark, rows):
    full = [tuple(r.get(c) for c in REGISTRY_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in REGISTRY_COLUMNS))


def test_mask_profile_counts(spark):
    df = _registry_rows(spark, [{"station_id": "1", "latitude": v} for v in ["*", "*", "21S", None, " *"]])
    r = reg.profile_registry(df).first()
    assert (r.total_rows, r.masked_latitude, r.unmasked_latitude, r.distinct_stations) == (5, 2, 2, 1)


def test_top_values_ties_and_nulls(spark):
    df = _registry_rows(spark, [{"station_id": "1", "carrier": c} for c in ["B", "A", None, "A", "B", None, "C"]])
    got = [tuple(r) for r in reg.top_values(df, "carrier", 3).collect()]
    assert got == [(1, "A", 2), (2, "B", 2), (3, None, 2)]


def test_station_dimension_matches_exactly_and_keeps_smallest_row(spark):
    df = _registry_rows(spark, [
        {"station_id": "0007", "carrier": "B", "state": "GV", "municipality": "São João"},
        {"station_id": "0007", "carrier": "A", "state": "GV", "municipality": "SÃO JOÃO"},
        {"station_id": "0007", "carrier": None, "state": "ZZ", "municipality": "SÃO JOÃO"},
        {"station_id": "0008", "carrier": "A", "state": "GV", "municipality": " SÃO JOÃO"},
        {"station_id": "0009", "carrier": "A", "state": None, "municipality": "SÃO JOÃO"},
    ])
    got = [tuple(r) for r in reg.station_dimension(df, "GV", "SÃO JOÃO").collect()]
    assert got == [("0007", "A", "SÃO JOÃO", "GV", None)]


def test_one_row_per_station_ignores_order_and_repeats(spark):
    rows = [{"station_id": "1", "carrier": c, "street": s} for c, s in [("B", "x"), ("A", "y"), ("A", None)]]
    a = reg.one_row_per_station(_registry_rows(spark, rows), order=REGISTRY_COLUMNS, keep=REGISTRY_COLUMNS)
    b = reg.one_row_per_station(_registry_rows(spark, rows[::-1] + rows), order=REGISTRY_COLUMNS, keep=REGISTRY_COLUMNS)
    assert a.collect() == b.collect()
    assert (a.first().carrier, a.first().street) == ("A", None)


def test_clean_rain_rules(spark):
    lines = spark.createDataFrame([
        ("G", 1, "STATE:;GV"), ("G", 2, "STATION:;VILA X"), ("G", 3, "LATITUDE:;-24,5"),
        ("G", 9, "Data;Hora UTC;RAIN"), ("G", 10, "2026/02/21;0330 UTC;50,5;1;2"),
        ("G", 11, "2026/02/21;0400 UTC;;"), ("G", 12, "2026/02/21;0500 UTC;-9999"),
        ("G", 13, "2026/02/21;0500 UTC;-9999"), ("G", 14, ""),
    ], "gauge_code string, line_no int, line string")
    got = [(r.line_no, r.observed_at.hour, r.rain_mm) for r in wx.clean_rain(lines).orderBy("line_no").collect()]
    assert got == [(10, 3, 50.5), (11, 4, 0.0), (12, 5, -9999.0), (13, 5, -9999.0)]
    meta = wx.gauge_metadata(lines).first()
    assert (meta.state, meta.station_name, meta.latitude, meta.wmo_code) == ("GV", "VILA X", -24.5, None)


def test_period_is_inclusive(spark):
    df = spark.createDataFrame([(wx.STORM_START,), (wx.STORM_END,), (wx.STORM_END + dt.timedelta(seconds=1),)], "t timestamp")
    assert wx.filter_period(df, "t").count() == 2


def test_exposure_grid_is_every_pair(spark, sf001):
    scored = exposure_jobs.score_exposure(spark, sf001)
    gauge, state, name = weather_jobs.default_region(spark, sf001)
    registry = load(spark, sf001, "station_registry")
    stations = reg.station_dimension(registry, state, name).count()
    readings = wx.filter_period(wx.clean_rain(load(spark, sf001, "weather_lines")), "observed_at") \
        .filter(F.col("gauge_code") == gauge).count()
    assert scored.count() == stations * readings
    wrong = scored.filter(F.col("estimated_end") != F.col("observed_at") + F.make_dt_interval(mins=F.col("base_duration_min")))
    assert wrong.count() == 0


def test_all_regions_contains_single_region(spark, sf001):
    single = exposure_jobs.score_exposure(spark, sf001)
    everything = exposure_jobs.score_exposure_all_regions(spark, sf001)
    assert single.subtract(everything).count() == 0


def test_sample_is_the_same_at_any_partitioning(spark):
    rows = [(f"{i:010d}", dt.datetime(2026, 2, 21) + dt.timedelta(hours=i % 97), (i % 10) / 10) for i in range(3000)]
    df = spark.createDataFrame(rows, "station_id string, observed_at timestamp, p double")
    keys = ["station_id", "observed_at"]
    one = ex.sample_by_probability(df.coalesce(1), "p", keys).collect()
    many = ex.sample_by_probability(df.repartition(7), "p", keys).collect()
    assert sorted(one) == sorted(many)
    edge = spark.createDataFrame([("a", dt.datetime(2026, 2, 21), 0.0), ("b", dt.datetime(2026, 2, 21), 1.0)],
                                 "station_id string, observed_at timestamp, p double")
    assert [r.station_id for r in ex.sample_by_probability(edge, "p", keys).collect()] == ["b"]


def test_exposure_columns(spark, sf001):
    cols = exposure_jobs.score_exposure(spark, sf001).columns
    assert cols[:5] == STATION_COLUMNS and cols[-1] == "estimated_end"


def test_profile_side_outputs(spark, sf001):
    from stormwatch.plans import registry as registry_jobs

    side = registry_jobs.registry_profile_side_outputs(spark, sf001)
    assert [n for n, _ in side["schema"]] == REGISTRY_COLUMNS
    assert all(t == "string" for _, t in side["schema"])
    assert side["sample"].count() == 5
    assert side["top_carriers"].count() <= 15 and side["top_states"].count() <= 30
    positions = [r.position for r in side["top_states"].collect()]
    assert positions == list(range(1, len(positions) + 1))
