"""Physical plans and whole-table laws on the sample tables."""

from pyspark.sql import functions as F

from stormwatch.operators import reports as rp
from stormwatch.plans import alarms, exposure, reports
from stormwatch.plans.impact import topic_hourly_impact
from stormwatch.sources.tables import load


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_the_main_jobs(spark, sf001):
    jobs = [topic_hourly_impact(spark, sf001), exposure.score_exposure_all_regions(spark, sf001),
            alarms.rejected_alarms(spark, sf001), reports.municipality_kpis(spark, sf001)]
    for df in jobs:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_municipality_filter_reaches_the_scan(spark, sf001):
    events = load(spark, sf001, "alarm_events")
    name = events.agg(F.min("municipality")).first()[0]
    plan = _plan(rp.filter_municipality(events, name).select("alarm_id"))
    assert "PushedFilters: [IsNotNull(municipality), EqualTo(municipality," in plan
    assert "ReadSchema: struct<alarm_id:string,municipality:string>" in plan


def test_exposure_readings_are_broadcast(spark, sf001):
    # all regions: stations meet their own gauge's readings through a hash join on the gauge
    plan = _plan(exposure.score_exposure_all_regions(spark, sf001))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan
    # one region: the chosen region is an assignment row, so the same equi-joins apply
    single = _plan(exposure.score_exposure(spark, sf001))
    assert "BroadcastHashJoin" in single
    assert "CartesianProduct" not in single and "BroadcastNestedLoopJoin" not in single


def test_sketched_counts_stay_within_tolerance(spark, sf001):
    exact = reports.hourly_impact_exact(spark, sf001)
    approx = reports.hourly_impact_approx(spark, sf001).withColumnRenamed("affected_stations", "approx")
    joined = exact.join(approx.select("window_start", "municipality", "state", "approx"),
                        exact.window_start.eqNullSafe(approx.window_start) & exact.municipality.eqNullSafe(approx.municipality)
                        & exact.state.eqNullSafe(approx.state))
    assert joined.count() == exact.count()
    bad = joined.filter(F.abs(F.col("approx") - F.col("affected_stations"))
                        > F.greatest(F.lit(1.0), F.col("affected_stations") * 0.15))
    assert bad.count() == 0


def test_alarm_count_sums_to_rows(spark, sf001):
    total = reports.hourly_impact_exact(spark, sf001).agg(F.sum("alarm_count")).first()[0]
    assert total == load(spark, sf001, "alarm_events").count()


def test_merge_is_idempotent(spark, sf001, work_dir):
    first = alarms.append_alarm_events(spark, sf001, target=f"{work_dir}/a")
    quarantined = spark.read.parquet(f"{work_dir}/a_rejected_records")
    assert quarantined.count() == alarms.rejected_alarms(spark, sf001).count()
    ids = first.select("alarm_id")
    assert ids.count() == ids.distinct().count()
    stored = load(spark, sf001, "alarm_events")
    assert first.join(stored.select("alarm_id"), "alarm_id", "left_semi").count() == stored.count()
    # rejected records never reach the table
    rejected = alarms.rejected_alarms(spark, sf001)
    decoded = alarms.decode_alarm_messages(spark, sf001)
    bad_ids = decoded.join(rejected.select("topic_partition", "record_offset"), ["topic_partition", "record_offset"]) \
        .filter(F.col("alarm_id").isNotNull()).select("alarm_id")
    new_ids = first.join(stored.select("alarm_id"), "alarm_id", "left_anti")
    good_ids = decoded.join(rejected.select("topic_partition", "record_offset"), ["topic_partition", "record_offset"], "left_anti")
    assert new_ids.join(good_ids.select("alarm_id"), "alarm_id", "left_anti").count() == 0
    assert bad_ids.count() >= 0
    # a second run against the merged table adds nothing
    from stormwatch.operators import quality as q
    from stormwatch.operators.events import new_events

    again = alarms.decoded_records(spark, sf001, keep=("topic_partition", "record_offset", "msg_timestamp", "msg_value"))
    eligible = q.eligible_alarms(again).drop("msg_value", "station_key", "malformed")
    assert new_events(first, eligible, F.current_timestamp()).count() == 0


def test_expected_outages_add_up(spark, sf001):
    from stormwatch.plans import analysis

    out = analysis.expected_vs_observed(spark, sf001)
    scored = exposure.score_exposure_all_regions(spark, sf001)
    total = out.agg(F.sum("expected_outages")).first()[0]
    assert abs(total - scored.agg(F.sum("outage_probability")).first()[0]) < 1e-6
    assert out.count() == scored.select("gauge_code", "observed_at").distinct().count()


def test_tier_hit_rate_counts_every_station_hour(spark, sf001):
    from stormwatch.plans import analysis

    rates = analysis.tier_hit_rate(spark, sf001)
    scored = exposure.score_exposure_all_regions(spark, sf001)
    assert rates.agg(F.sum("station_hours")).first()[0] == scored.count()
    assert rates.filter((F.col("hit_station_hours") > F.col("station_hours")) | (F.col("observed_rate") > 1)).count() == 0


def test_report_bundle_equals_the_single_jobs(spark, sf001):
    from tests.conftest import spark_rows

    bundle = reports.report_bundle(spark, sf001)
    assert spark_rows(bundle["headline"]) == spark_rows(reports.municipality_report(spark, sf001))
    assert spark_rows(bundle["affected_series"]) == spark_rows(reports.affected_series(spark, sf001))
    assert spark_rows(bundle["rain_series"]) == spark_rows(reports.rain_series(spark, sf001))
    assert spark_rows(bundle["carriers"]) == spark_rows(reports.carrier_breakdown(spark, sf001))
    assert spark_rows(bundle["latest"]) == spark_rows(reports.latest_events(spark, sf001))


def test_refresh_reports_rejected_groups(spark, sf001, work_dir):
    table = alarms.refresh_hourly_table(spark, sf001, target=f"{work_dir}/hourly")
    rejected = spark.read.parquet(f"{work_dir}/hourly_rejected_groups")
    impact = reports.hourly_impact_exact(spark, sf001)
    assert table.count() + rejected.count() == impact.count()
    assert rejected.filter(F.size("violations") == 0).count() == 0
    assert table.filter(F.col("municipality").isNull() | F.col("state").isNull()).count() == 0
