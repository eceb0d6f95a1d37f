"""The monitor's writers against a database table (embedded, in-memory Derby)."""

import datetime as dt
import json
import uuid

from stormwatch.operators.alarms import decode_alarms
from stormwatch.schemas import RECORD_SCHEMA
from stormwatch.sources.tables import JdbcTable, read_table
from stormwatch.streaming import monitor as mon
from stormwatch.streaming.sinks import EventsWriter, SnapshotWriter

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
BASE = dt.datetime(2026, 2, 23, 10)


def _db():
    return f"jdbc:derby:memory:sw{uuid.uuid4().hex[:8]};create=true"


def _batch(spark):
    recs = []
    for i in range(6):
        body = {"alarm_id": f"id-{i % 4}", "station_id": f"s{i % 3}", "carrier": None, "municipality": "M",
                "state": "GV", "alarm_type": "POWER_LOSS", "event_time": (BASE + dt.timedelta(minutes=i)).isoformat(),
                "rain_mm": 1.0, "duration_min": 10, "published_at": BASE.isoformat()}
        recs.append((i, 0, b"s", json.dumps(body).encode(), "t", BASE + dt.timedelta(seconds=i), 0))
    recs.append((7, 0, b"s", b'{"alarm_id": null}', "t", BASE, 0))  # made-up record breaking the rules
    return decode_alarms(spark.createDataFrame(recs, RECORD_SCHEMA), keep=mon.DETAIL_KEEP)


def test_events_append_is_replay_safe_in_a_database(spark):
    url = _db()
    events, rejects = JdbcTable(url, "EVENTS", DERBY), JdbcTable(url, "REJECTS", DERBY)
    writer = EventsWriter(events, rejects, dt.datetime(2026, 3, 1))
    batch = _batch(spark)
    writer(batch.limit(0), 0)
    writer(batch, 1)
    writer(batch, 1)
    ids = sorted(r.alarm_id for r in read_table(spark, events).collect())
    assert ids == ["id-0", "id-1", "id-2", "id-3"]
    assert read_table(spark, rejects).count() == 1


def test_snapshot_replace_in_a_database(spark):
    url = _db()
    hourly = JdbcTable(url, "HOURLY", DERBY)
    from stormwatch.operators.impact import hourly_impact

    agg = hourly_impact(_batch(spark), exact=True)
    writer = SnapshotWriter(hourly, JdbcTable(url, "HOURLY_REJECTS", DERBY), dt.datetime(2026, 3, 1))
    writer(agg, 0)
    writer(agg, 0)
    writer(agg.limit(0), 1)
    rows = read_table(spark, hourly).collect()
    assert len(rows) == 1 and rows[0].alarm_count == 6 and rows[0].affected_stations == 3


def test_partitioned_database_read(spark):
    url = _db()
    events = JdbcTable(url, "EVENTS", DERBY)
    EventsWriter(events, None, dt.datetime(2026, 3, 1))(_batch(spark), 0)
    parted = JdbcTable(url, "EVENTS", DERBY, partition_column="duration_min", lower_bound="0",
                       upper_bound="100", num_partitions=3)
    df = read_table(spark, parted)
    assert df.rdd.getNumPartitions() == 3 and df.count() == 4


def test_kafka_options():
    from stormwatch.sources.records import KafkaTopic, kafka_source_options

    opts = kafka_source_options(KafkaTopic("broker:9092", "alarms", {"kafka.security.protocol": "SSL"}),
                                max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "alarms" and opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["kafka.security.protocol"] == "SSL"
