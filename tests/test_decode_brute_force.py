"""The decoder against a plain-Python reading of the same rules, record by record."""

import datetime as dt
import json
import math

import pytest

from stormwatch.plans import alarms
from stormwatch.sources.tables import load

TEXT = ["alarm_id", "station_id", "carrier", "municipality", "state", "alarm_type"]


class _Num:
    def __init__(self, text, kind):
        self.text, self.kind = text, kind


def _loads(text):
    return json.loads(text, parse_int=lambda s: _Num(s, "int"), parse_float=lambda s: _Num(s, "float"),
                      parse_constant=lambda s: _Num(s, "const"))


def _iso(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v)
    except ValueError:
        return None
    if len(v) < 19 or v[10] != "T":
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _decode(value):
    """Expected decoded fields and the malformed flag for one message value."""
    empty = {f: None for f in TEXT + ["event_time", "rain_mm", "duration_min", "published_at"]}
    if value is None:
        return empty, True
    try:
        obj = _loads(bytes(value).decode("utf-8"))
    except ValueError:
        return empty, True
    if not isinstance(obj, dict):
        return empty, True
    out, bad = dict(empty), False
    for f in TEXT:
        v = obj.get(f)
        out[f] = v.text if isinstance(v, _Num) else v
    rain = obj.get("rain_mm")
    if isinstance(rain, _Num):
        x = float(rain.text)
        out["rain_mm"] = None if math.isnan(x) else x
    elif rain is not None:
        bad = True
    dur = obj.get("duration_min")
    if isinstance(dur, _Num) and dur.kind == "int" and -2**31 <= int(dur.text) < 2**31:
        out["duration_min"] = int(dur.text)
    elif dur is not None:
        bad = True
    out["event_time"] = _iso(obj.get("event_time"))
    out["published_at"] = _iso(obj.get("published_at"))
    return out, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoder_matches_plain_python(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    raw = {}
    for r in load(spark, data_dir, "alarm_messages").collect():
        raw[(r.topic_partition, r.record_offset)] = r
    got = {(r.topic_partition, r.record_offset): r for r in alarms.decode_alarm_messages(spark, data_dir).collect()}
    assert set(got) == set(raw)
    for key, rec in raw.items():
        want, bad = _decode(rec.msg_value)
        row = got[key]
        assert row.malformed == bad, (key, rec.msg_value)
        for f, v in want.items():
            assert getattr(row, f) == v, (key, f, getattr(row, f), v)
        key_text = None if rec.msg_key is None else bytes(rec.msg_key).decode("utf-8")
        assert row.station_key == key_text
        if want["event_time"] is not None and want["duration_min"] is not None:
            assert row.estimated_end == want["event_time"] + dt.timedelta(minutes=want["duration_min"])
        else:
            assert row.estimated_end is None
