"""Streaming jobs over the sample topic equal their batch counterparts."""

import pytest
from pyspark.sql import functions as F

from stormwatch.operators import quality
from stormwatch.plans import alarms, streams
from stormwatch.plans.impact import topic_hourly_impact
from stormwatch.streaming import monitor as mon

KEY = ["window_start", "municipality", "state"]


def test_stream_events_hold_each_valid_id_once(spark, sf001, work_dir):
    table = streams.stream_alarm_events(spark, sf001, work_dir=work_dir)
    decoded = alarms.decoded_records(spark, sf001)
    valid_ids = quality.eligible_alarms(decoded).select("alarm_id").distinct()
    assert table.count() == table.select("alarm_id").distinct().count()
    assert table.select("alarm_id").subtract(valid_ids).count() == 0
    assert valid_ids.subtract(table.select("alarm_id")).count() == 0
    assert table.filter(F.col("inserted_at").isNull()).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_hourly_equals_batch(spark, data_root, scale, work_dir):
    data_dir = f"{data_root}/{scale}"
    streamed = streams.stream_hourly_impact_exact(spark, data_dir, work_dir=work_dir)
    batch = topic_hourly_impact(spark, data_dir)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_monitor_hourly_table_matches_batch(spark, sf001, work_dir):
    hourly = streams.monitor_alarms(spark, sf001, work_dir=work_dir)
    batch = quality.check_contract(topic_hourly_impact(spark, sf001), quality.HOURLY_CONTRACT) \
        .filter(quality.passes()).drop("violations")
    assert hourly.count() == batch.count()
    joined = hourly.alias("h").join(batch.alias("b"), KEY)
    assert joined.count() == batch.count()
    assert joined.filter(F.col("h.alarm_count") != F.col("b.alarm_count")).count() == 0
    assert joined.filter(~F.col("h.max_rain_mm").eqNullSafe(F.col("b.max_rain_mm"))).count() == 0
    far = joined.filter(F.abs(F.col("h.affected_stations") - F.col("b.affected_stations"))
                        > F.greatest(F.lit(1.0), F.col("b.affected_stations") * 0.15))
    assert far.count() == 0
    events = spark.read.parquet(f"{work_dir}/events")
    assert events.count() == events.select("alarm_id").distinct().count()


def test_monitor_parses_each_message_once(spark, sf001, work_dir, monkeypatch):
    parsed = []
    decode = mon.decode_alarms
    monkeypatch.setattr(mon, "decode_alarms", lambda records, *a, **k: parsed.append(records) or decode(records, *a, **k))
    streams.monitor_alarms(spark, sf001, work_dir=work_dir)
    assert len(parsed) == 1
