"""The storm drill against its parts computed in plain Python."""

from collections import defaultdict

import pytest

from stormwatch.functions.risk import uniform_draw
from stormwatch.functions.time import epoch_seconds
from stormwatch.plans.drill import drawn_outages, storm_drill
from stormwatch.plans.exposure import score_exposure_all_regions
from stormwatch.sources.tables import ParquetTable, read_events_table
from tests.conftest import spark_rows


def _expected(scored):
    draw = uniform_draw(42, scored.station_id, epoch_seconds(scored.observed_at))
    first = {}
    for r in scored.withColumn("draw", draw).collect():
        if r.draw < r.outage_probability:
            key = (r.station_id, r.observed_at)
            first[key] = min(first.get(key, r), r, key=lambda x: (x.gauge_code, x.line_no))
    groups = defaultdict(list)
    for r in first.values():
        if len(r.state) <= 2:
            groups[(r.observed_at, r.municipality, r.state)].append(r)
    return {key: (len(rows), len(rows), pytest.approx(sum(r.base_duration_min for r in rows) / len(rows)), max(r.rain_mm for r in rows))
            for key, rows in groups.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_run_gives_the_same_rows(spark, data_root, scale, work_dir):
    folder = f"{data_root}/{scale}"
    once = storm_drill(spark, folder, work_dir)
    rows = spark_rows(once)
    found = {(r.window_start, r.municipality, r.state): (r.affected_stations, r.alarm_count, r.avg_duration_min, r.max_rain_mm) for r in once.collect()}
    assert found == _expected(score_exposure_all_regions(spark, folder)) and found
    stored = read_events_table(spark, ParquetTable(f"{work_dir}/events")).count()
    assert spark_rows(storm_drill(spark, folder, work_dir)) == rows  # again in the same folder
    assert read_events_table(spark, ParquetTable(f"{work_dir}/events")).count() == stored == sum(r[5] for r in rows)
    assert spark_rows(storm_drill(spark, folder)) == rows


def test_an_hour_scored_twice_gives_one_outage(spark):
    rows = [("s1", "g2", 9, 60.0), ("s1", "g1", 12, 70.0), ("s1", "g1", 11, 55.0), ("s2", "g1", 11, 0.0)]
    scored = spark.createDataFrame(rows, "station_id string, gauge_code string, line_no int, rain_mm double").selectExpr(
        "*", "'C' AS carrier", "'M' AS municipality", "'GV' AS state", "TIMESTAMP '2026-02-21 10:00:00' AS observed_at",
        "if(rain_mm > 0, 1.0D, 0.0D) AS outage_probability", "180 AS base_duration_min")
    assert [(r.station_id, r.rain_mm) for r in drawn_outages(scored).collect()] == [("s1", 55.0)]
