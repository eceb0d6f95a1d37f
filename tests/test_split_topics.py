"""A topic gives the same tables however it is split, merged again or published again."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stormwatch.plans import alarms, exposure, registry
from stormwatch.operators.alarms import decode_alarms
from stormwatch.operators.weather import filter_period
from stormwatch.schemas import LEGACY_FIELD_NAMES
from stormwatch.sources.records import RECORD_COLUMNS, publish_alarms, read_records
from stormwatch.sources.tables import ParquetTable, read_events_table
from stormwatch.streaming import monitor as mon

START = dt.datetime(2026, 2, 21, 12)


def _records(spark, rows):
    """Made-up alarms: (partition, offset, hours after START, alarm id, station)."""
    out = []
    for part, offset, hours, alarm, station in rows:
        value = json.dumps({
            "alarm_id": alarm, "station_id": station, "carrier": "C", "municipality": "M", "state": "GV",
            "alarm_type": "POWER_LOSS", "event_time": "2026-02-21T10:00:00Z", "rain_mm": 25.0, "duration_min": 45,
            "published_at": "2026-02-21T11:00:00",
        })
        out.append((offset, part, station.encode(), value.encode(), "alarms", START + dt.timedelta(hours=hours), 0))
    return spark.createDataFrame(out, "record_offset long, topic_partition int, msg_key binary, msg_value binary, "
                                      "topic string, msg_timestamp timestamp, timestamp_type int").select(RECORD_COLUMNS)


def _stream(spark, folder):
    return read_records(spark, folder, stream=True, max_files_per_trigger=1)


def test_a_lagging_partition_loses_nothing(spark, work_dir):
    ahead = [(0, k, 48 + k, f"a{k}", f"s{k}") for k in range(5)]
    behind = [(1, k, k, f"b{k}", f"t{k}") for k in range(5)]
    for part in (ahead, behind, ahead[:2]):
        _records(spark, part).coalesce(1).write.mode("append").parquet(f"{work_dir}/topic")
    events = ParquetTable(f"{work_dir}/events")
    mon.run_until_done([mon.append_events(mon.decoded_stream(_stream(spark, f"{work_dir}/topic")), events, f"{work_dir}/c1", None)])
    assert sorted(r.alarm_id for r in read_events_table(spark, events).collect()) == sorted(r[3] for r in ahead + behind)
    hourly = mon.impact_stream(_stream(spark, f"{work_dir}/topic"), exact=True)
    mon.run_until_done([mon.replace_snapshot(hourly, ParquetTable(f"{work_dir}/hourly"), f"{work_dir}/c2", every=None)])
    assert spark.read.parquet(f"{work_dir}/hourly").agg(F.sum("alarm_count")).first()[0] == 10


def test_an_earlier_record_in_a_later_batch_wins(spark, work_dir):
    events = ParquetTable(f"{work_dir}/events")
    for row in ((0, 5, 9, "same", "late"), (1, 1, 2, "same", "early"), (0, 6, 12, "same", "last")):
        _records(spark, [row]).write.mode("append").parquet(f"{work_dir}/topic")
        stream = mon.decoded_stream(_stream(spark, f"{work_dir}/topic"))
        mon.run_until_done([mon.append_events(stream, events, f"{work_dir}/checkpoint", None)])
    assert [r.station_id for r in read_events_table(spark, events).collect()] == ["early"]


def test_two_merges_keep_both_parts(spark, work_dir, sf001):
    for name, ids in (("one", "a"), ("two", "b")):
        spark.read.parquet(f"{sf001}/alarm_events.parquet").limit(5).write.parquet(f"{work_dir}/{name}/alarm_events.parquet")
        _records(spark, [(0, k, k, f"{ids}{k}", "s") for k in range(3)]).write.parquet(f"{work_dir}/{name}/alarm_messages.parquet")
    target = f"{work_dir}/target"
    assert alarms.append_alarm_events(spark, f"{work_dir}/one", target).count() == 8
    assert alarms.append_alarm_events(spark, f"{work_dir}/two", target).count() == 11
    assert alarms.append_alarm_events(spark, f"{work_dir}/two", target).count() == 11


def test_a_second_publish_continues_the_offsets(spark, work_dir):
    for name in ("x", "y"):
        messages = spark.createDataFrame([(f"k{i}", name, START) for i in range(20)], "msg_key string, msg_value string, event_time timestamp")
        publish_alarms(messages, f"{work_dir}/topic")
    records = read_records(spark, f"{work_dir}/topic")
    assert records.select("topic_partition", "record_offset").distinct().count() == records.count() == 40


@pytest.mark.parametrize("value, malformed, alarm_id", [
    ('{"alarm_id": "a"} trailing', True, None),
    ('{"alarm_id": "a"}{"alarm_id": "b"}', True, None),
    ("{'alarm_id': 'a'}", True, None),
    ('{"alarm_id": 1.50}', False, "1.50"),
    ('{"alarm_id": "a", "event_time": "12:30"}', False, "a"),
    ('{"alarm_id": "a", "rain_mm": "NaN"}', True, "a"),
    ('{"alarm_id": "a", "rain_mm": "Infinity"}', True, "a"),
    ('{"alarm_id": "a", "rain_mm": NaN}', False, "a"),
])
def test_values_that_are_not_as_agreed(spark, value, malformed, alarm_id):
    records = spark.createDataFrame([(0, 0, b"k", value.encode())], "topic_partition int, record_offset long, msg_key binary, msg_value binary")
    row = decode_alarms(records).first()
    assert (row.malformed, row.alarm_id, row.event_time, row.rain_mm) == (malformed, alarm_id, None, None)


def test_a_topic_with_other_field_names(spark, work_dir):
    names = {ours: LEGACY_FIELD_NAMES.get(ours, ours) for ours in ("alarm_id", "station_id", "event_time", "state", "municipality", "alarm_type")}
    message = dict(zip(names.values(), ("a", "s", "2026-02-21T10:00:00Z", "GV", "M", "POWER_LOSS")))
    records = _records(spark, [(0, 0, 0, "x", "s")]).withColumn("msg_value", F.lit(json.dumps(message)).cast("binary"))
    records.write.parquet(f"{work_dir}/topic")
    targets = mon.MonitorTargets(*(ParquetTable(f"{work_dir}/{t}") for t in ("events", "hourly", "r1", "r2")), f"{work_dir}/checkpoints")
    mon.run_until_done(mon.run_monitor(_stream(spark, f"{work_dir}/topic"), targets, None, field_names=LEGACY_FIELD_NAMES))
    assert [r.alarm_id for r in read_events_table(spark, targets.events).collect()] == ["a"]
    assert spark.read.parquet(f"{work_dir}/hourly").first().alarm_count == 1


def test_the_period_is_utc_without_a_zone(spark):
    hours = spark.range(3).select((F.lit(1771628400) + F.col("id") * 3600).cast("timestamp").alias("at"))  # 20 Feb 23:00 UTC on
    naive = filter_period(hours, "at", dt.datetime(2026, 2, 21), dt.datetime(2026, 2, 21))
    assert [r[0] for r in naive.select(F.unix_seconds("at")).collect()] == [1771632000]


def test_half_a_region_is_refused(spark, sf001):
    with pytest.raises(ValueError):
        exposure.score_exposure(spark, sf001, state="ZZ", municipality="NOWHERE")
    with pytest.raises(ValueError):
        registry.station_dimension(spark, sf001, state="ZZ")
