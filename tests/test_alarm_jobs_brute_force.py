"""Alarm jobs on the sample topic against plain-Python versions of their rules."""

import collections
import datetime as dt

import pytest

from stormwatch.plans import alarms, streams
from stormwatch.sources.tables import load
from tests.test_decode_brute_force import _decode

LIMITS = [("alarm_id", True, 36), ("station_id", True, 20), ("carrier", False, 200),
          ("municipality", False, 200), ("state", False, 2), ("alarm_type", False, 50), ("event_time", True, None)]


def _rules(row, limits):
    out = []
    for col, required, n in limits:
        v = row[col]
        if required and v is None:
            out.append(f"{col}_null")
        if n is not None and v is not None and len(v) > n:
            out.append(f"{col}_too_long")
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def records(spark, data_root, request):
    data_dir = f"{data_root}/{request.param}"
    out = {}
    for r in load(spark, data_dir, "alarm_messages").collect():
        fields, bad = _decode(r.msg_value)
        out[(r.topic_partition, r.record_offset)] = dict(fields, malformed=bad, msg_timestamp=r.msg_timestamp,
                                                         raw=None if r.msg_value is None else bytes(r.msg_value).decode())
    return data_dir, out


def test_rejected_alarms(spark, records):
    data_dir, recs = records
    want = {k: (v["raw"], v["malformed"], _rules(v, LIMITS)) for k, v in recs.items() if _rules(v, LIMITS)}
    got = {(r.topic_partition, r.record_offset): (r.raw_value, r.malformed, list(r.violations))
           for r in alarms.rejected_alarms(spark, data_dir).collect()}
    assert got == want


def test_duplicate_alarm_ids(spark, records):
    data_dir, recs = records
    stored = {r.alarm_id for r in load(spark, data_dir, "alarm_events").select("alarm_id").collect()}
    counts = collections.Counter(v["alarm_id"] for v in recs.values() if v["alarm_id"] is not None)
    want = {i: (n, i in stored) for i, n in counts.items() if n >= 2 or i in stored}
    got = {r.alarm_id: (r.records, r.already_stored) for r in alarms.duplicate_alarm_ids(spark, data_dir).collect()}
    assert got == want


def test_hourly_contract_violations(spark, records):
    data_dir, recs = records
    groups = collections.Counter()
    for v in recs.values():
        if v["event_time"] is not None:
            groups[(v["event_time"].replace(minute=0, second=0, microsecond=0), v["municipality"], v["state"])] += 1
    limits = [("municipality", True, 200), ("state", True, 2)]
    want = {}
    for (h, m, s), n in groups.items():
        rules = _rules({"municipality": m, "state": s}, limits)
        if rules:
            want[(h, m, s)] = (n, rules)
    got = {(r.window_start, r.municipality, r.state): (r.records, list(r.violations))
           for r in alarms.hourly_contract_violations(spark, data_dir).collect()}
    assert got == want


def test_streamed_events_keep_the_earliest_arrival(spark, records, work_dir):
    data_dir, recs = records
    best = {}
    for (p, o), v in recs.items():
        if _rules(v, LIMITS):
            continue
        order = (v["msg_timestamp"], p, o)
        if v["alarm_id"] not in best or order < best[v["alarm_id"]][0]:
            best[v["alarm_id"]] = (order, v)
    table = {r.alarm_id: r for r in streams.stream_alarm_events(spark, data_dir, work_dir=work_dir).collect()}
    assert set(table) == set(best)
    for i, (_, v) in best.items():
        r = table[i]
        for f in ["station_id", "carrier", "municipality", "state", "alarm_type", "event_time", "rain_mm",
                  "duration_min", "published_at"]:
            assert getattr(r, f) == v[f], (i, f)
        want_end = None if v["duration_min"] is None else v["event_time"] + dt.timedelta(minutes=v["duration_min"])
        assert r.estimated_end == want_end
