"""Alarm decoding, encoding, contracts and merges on small built records."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stormwatch.functions.time import parse_iso_timestamp
from stormwatch.functions import estimated_end
from stormwatch.operators import quality
from stormwatch.operators.alarms import decode_alarms, dedupe_records, encode_alarms
from stormwatch.operators.events import merge_events
from stormwatch.schemas import EVENTS_COLUMNS, EVENTS_SCHEMA, RECORD_SCHEMA

GOOD = {
    "alarm_id": "id-1", "station_id": "0000000007", "carrier": "AURORA MÓVEL S.A.", "municipality": "SÃO JOÃO",
    "state": "GV", "alarm_type": "POWER_LOSS", "event_time": "2026-02-21T00:00:00.000-03:00", "rain_mm": 55.5,
    "duration_min": 45, "published_at": "2026-02-21T03:00:05.123456",
}


def _record(offset, value, key=b"0000000007", partition=0, ts=None):
    raw = value if value is None or isinstance(value, bytes) else value.encode("utf-8")
    return (offset, partition, key, raw, "alarms", ts or dt.datetime(2026, 2, 21, 3, 0, offset), 0)


def _records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_decode_types_and_flags(spark):
    # every record below is made up for the test; some are deliberately broken
    rows = [
        _record(0, json.dumps(GOOD, ensure_ascii=False)),
        _record(1, json.dumps({**GOOD, "duration_min": 3.5, "extra": "x" * 500})),
        _record(2, '{"alarm_id": "id-3", "rain_mm": NaN, "duration_min": 10, "station_id": 7}'),
        _record(3, "{bad"),
        _record(4, '{"alarm_id": "id-5", "station_id": "00'),
        _record(5, None, key=None),
        _record(6, json.dumps({**GOOD, "duration_min": "56", "event_time": "junk"})),
        _record(7, '{"alarm_id": "id-8", "municipality": "NOVA \\u00d3PI", "event_time": "2026-02-21T03:00:00Z"}'),
    ]
    got = {r.record_offset: r for r in decode_alarms(_records(spark, rows)).collect()}
    g = got[0]
    assert (g.alarm_id, g.station_id, g.carrier, g.municipality, g.state) == (
        "id-1", "0000000007", "AURORA MÓVEL S.A.", "SÃO JOÃO", "GV")
    assert g.event_time == dt.datetime(2026, 2, 21, 3)
    assert g.published_at == dt.datetime(2026, 2, 21, 3, 0, 5, 123456)
    assert g.estimated_end == dt.datetime(2026, 2, 21, 3, 45)
    assert (g.rain_mm, g.duration_min, g.malformed, g.station_key) == (55.5, 45, False, "0000000007")
    assert got[1].duration_min is None and got[1].malformed and got[1].alarm_id == "id-1"
    assert got[2].rain_mm is None and got[2].station_id == "7" and not got[2].malformed
    for off in (3, 4):
        r = got[off]
        assert r.malformed and r.alarm_id is None and r.station_id is None and r.event_time is None
    assert got[5].malformed and got[5].station_key is None
    assert got[6].duration_min is None and got[6].event_time is None and got[6].malformed
    assert got[7].municipality == "NOVA ÓPI" and not got[7].malformed


def test_copies_of_a_record_give_one_row(spark):
    row = _record(0, json.dumps(GOOD))
    df = _records(spark, [row, row, _record(1, json.dumps(GOOD))])
    assert dedupe_records(df).count() == 2


def test_encode_then_decode_is_lossless(spark):
    events = spark.createDataFrame([
        ("id-1", "0000000007", "AURORA MÓVEL S.A.", " São  João ", "GV", "POWER_LOSS",
         dt.datetime(2026, 2, 21, 3, 0, 0, 123456), None, 12.25, 45, dt.datetime(2026, 2, 21, 3, 5, 0, 1), None),
        ("id-2", "0000000008", None, None, None, None,
         dt.datetime(2026, 2, 21, 4), None, None, None, None, None),
    ], EVENTS_SCHEMA)
    msgs = encode_alarms(events, published_at=F.col("published_at"), alarm_type=None, id_keys=None)
    values = [json.loads(r.msg_value) for r in msgs.collect()]
    assert all(len(v) == 10 for v in values)
    assert "AURORA MÓVEL" in msgs.first().msg_value
    recs = msgs.select(F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("record_offset"),
                       F.col("msg_key").cast("binary").alias("msg_key"), F.col("msg_value").cast("binary").alias("msg_value"))
    back = {r.alarm_id: r for r in decode_alarms(recs).collect()}
    for src in events.collect():
        r = back[src.alarm_id]
        for c in ("station_id", "carrier", "municipality", "state", "alarm_type", "event_time", "rain_mm",
                  "duration_min", "published_at"):
            assert getattr(r, c) == getattr(src, c), c
        assert r.station_key == src.station_id and not r.malformed


def test_encode_ids_are_deterministic(spark):
    staged = spark.createDataFrame([
        ("007", "A", "X", "GV", dt.datetime(2026, 2, 21, 3), 55.0, 180),
        ("007", "A", "X", "GV", dt.datetime(2026, 2, 21, 3), 55.0, 180),
        ("007", "A", "X", "GV", dt.datetime(2026, 2, 21, 4), 55.0, 180),
    ], "station_id string, carrier string, municipality string, state string, event_time timestamp, rain_mm double, duration_min int")
    first = [json.loads(r.msg_value)["alarm_id"] for r in encode_alarms(staged).collect()]
    again = [json.loads(r.msg_value)["alarm_id"] for r in encode_alarms(staged).collect()]
    assert first == again and first[0] == first[1] != first[2]
    assert encode_alarms(staged).first().msg_key == "007"


def test_events_contract_rules(spark):
    df = spark.createDataFrame([
        ("a" * 37, None, "GVX", None),
        ("ok", "s1", "GV", dt.datetime(2026, 2, 21)),
    ], "alarm_id string, station_id string, state string, event_time timestamp")
    df = df.withColumns({"carrier": F.lit(None).cast("string"), "municipality": F.lit("É" * 200),
                         "alarm_type": F.lit("POWER_LOSS")})
    got = [r.violations for r in quality.check_contract(df).collect()]
    assert got == [["alarm_id_too_long", "station_id_null", "state_too_long", "event_time_null"], []]


def test_duplicate_ids(spark):
    decoded = spark.createDataFrame([("x",), ("x",), ("y",), ("z",), (None,), (None,)], "alarm_id string")
    stored = spark.createDataFrame([("z",), ("w",)], "alarm_id string")
    got = sorted(tuple(r) for r in quality.duplicate_alarm_ids(decoded, stored).collect())
    assert got == [("x", 2, False), ("z", 1, True)]


def test_merge_keeps_stored_rows_and_first_arrival(spark):
    now = dt.datetime(2026, 3, 1)
    stored = spark.createDataFrame([
        ("a", "s1", None, "M", "GV", "POWER_LOSS", dt.datetime(2026, 2, 21), None, 1.0, 10, None, dt.datetime(2026, 2, 22)),
    ], EVENTS_SCHEMA)
    incoming = spark.createDataFrame([
        ("a", "s9", "M", dt.datetime(2026, 2, 21, 5), 0, 1, dt.datetime(2026, 2, 21, 6)),
        ("b", "s2", "M", dt.datetime(2026, 2, 21, 5), 0, 2, dt.datetime(2026, 2, 21, 7)),
        ("b", "s3", "M", dt.datetime(2026, 2, 21, 5), 1, 0, dt.datetime(2026, 2, 21, 6)),
    ], "alarm_id string, station_id string, municipality string, event_time timestamp, topic_partition int, "
       "record_offset long, msg_timestamp timestamp")
    incoming = incoming.withColumns({
        "carrier": F.lit(None).cast("string"), "state": F.lit("GV"), "alarm_type": F.lit("POWER_LOSS"),
        "rain_mm": F.lit(2.0), "duration_min": F.lit(30), "published_at": F.lit(None).cast("timestamp"),
        "estimated_end": estimated_end("event_time", F.lit(30)),
    })
    merged = merge_events(stored, incoming, F.lit(now).cast("timestamp"))
    rows = {r.alarm_id: r for r in merged.collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"].station_id == "s1" and rows["a"].inserted_at == dt.datetime(2026, 2, 22)
    assert rows["b"].station_id == "s3" and rows["b"].inserted_at == now
    again = merge_events(merged, incoming, F.lit(now).cast("timestamp"))
    assert again.count() == 2 and merged.columns == EVENTS_COLUMNS


@pytest.mark.parametrize("value, station, rain, malformed", [
    # Made-up messages whose nested fields carry the names of top-level ones.
    ('{"meta":{"station_id": 7.25},"station_id":"1.50"}', "1.50", None, False),
    ('{"meta":{"station_id": 7.25},"station_id":1.50}', "1.50", None, False),
    ('{"note":"\\"station_id\\": 9.90 \\\\","station_id":-0}', "-0", None, False),
    ('{"station_id":1e3,"rain_mm":2.5}', "1e3", 2.5, False),
    ('{"station_id":"0","rain_mm":NaN,"meta":{"rain_mm":"NaN"}}', "0", None, False),
    ('{"station_id":"0","rain_mm":"NaN"}', "0", None, True),
    ('{"station_id":120}', "120", None, False),
])
def test_only_top_level_values_count(spark, value, station, rain, malformed):
    records = spark.createDataFrame([(0, 0, None, value.encode())], "topic_partition int, record_offset long, msg_key binary, msg_value binary")
    row = decode_alarms(records).first()
    assert (row.station_id, row.rain_mm, row.malformed) == (station, rain, malformed)


def test_times_that_are_not_iso_give_null(spark):
    bad = ["2026-2-1 3:4:5", "2026-02-21T10:00:00 America/Sao_Paulo", "2026-02-21T10:00:00Z\n", " 2026-02-21", "10:00", "2026-02-21T10", "2026-13-01"]
    good = ["2026-02-21T10:00:00.123456Z", "2026-02-21T07:00:00-03:00", "2026-02-21 10:00:00", "2026-02-21T10:00"]
    rows = spark.createDataFrame([(t,) for t in bad + good], "t string").select(parse_iso_timestamp("t")).collect()
    assert [r[0] is None for r in rows] == [True] * len(bad) + [False] * len(good)


def test_filters_on_decoded_fields_do_not_parse_messages_again(spark):
    decoded = decode_alarms(_records(spark, [_record(0, json.dumps(GOOD)), _record(1, "{}")]))
    rejected = quality.rejected_alarms(decoded)
    assert [r.record_offset for r in rejected.collect()] == [1]
    filters = [line for line in rejected._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Filter " in line[:20]]
    assert filters and not any("from_json" in line for line in filters)
