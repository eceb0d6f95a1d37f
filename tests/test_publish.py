"""Publishing staged outages to a file topic and reading them back as alarms."""

import datetime as dt
import json

from pyspark.sql import functions as F

from stormwatch.operators.alarms import decode_alarms, encode_alarms
from stormwatch.schemas import OUTAGE_SCHEMA
from stormwatch.sources.records import publish_alarms, read_records


def test_publish_then_decode(spark, work_dir):
    base = dt.datetime(2026, 2, 21, 3)
    rows = []
    for i in range(40):
        station = "0000000007" if i % 3 else f"{i:010d}"  # one station sends most messages
        rows.append((station, "AURORA MÓVEL", "SÃO JOÃO", "GV", base + dt.timedelta(hours=(i * 7) % 40),
                     float(i), 20 + i, base))
    staged = spark.createDataFrame(rows, OUTAGE_SCHEMA).repartition(5)
    publish_alarms(encode_alarms(staged), f"{work_dir}/topic")
    topic = read_records(spark, f"{work_dir}/topic")
    assert topic.count() == 40
    assert topic.select("topic_partition", "record_offset").distinct().count() == 40
    # within one key, offsets follow event time
    decoded = decode_alarms(topic, keep=("topic_partition", "record_offset"))
    hot = decoded.filter(F.col("station_key") == "0000000007").orderBy("topic_partition", "record_offset").collect()
    assert len({r.topic_partition for r in hot}) == 1
    times = [r.event_time for r in hot]
    assert times == sorted(times)
    got = sorted((r.station_id, r.event_time, r.rain_mm, r.duration_min, r.municipality) for r in decoded.collect())
    want = sorted((r[0], r[4], r[5], r[6], r[2]) for r in rows)
    assert got == want
    assert all(not r.malformed for r in decoded.collect())
    assert all(len(json.loads(r.msg_value.decode())) == 10 for r in topic.collect())
