"""Property checks of the text rules against plain-Python readings of them."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from stormwatch.functions import fill_missing, hourly_timestamp, parse_decimal_comma

_DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def _rain(text):
    if text is None:
        return 0.0
    t = text.replace(",", ".").strip()
    return float(t) if _DECIMAL.fullmatch(t) else 0.0


def _hour(date_text, hour_text):
    if date_text is None or hour_text is None:
        return None
    if not re.fullmatch(r"[0-9]{4}/[0-9]{2}/[0-9]{2}", date_text) or not re.fullmatch(r"[0-9]{2}", hour_text[:2]):
        return None
    try:
        return dt.datetime.strptime(f"{date_text} {hour_text[:2]}", "%Y/%m/%d %H")
    except ValueError:
        return None


rain_texts = st.one_of(st.none(), st.text(alphabet="0123456789,.-+ x", max_size=8))
dates = st.one_of(st.none(), st.builds(lambda y, m, d: f"{y:04d}/{m:02d}/{d:02d}",
                                       st.integers(2025, 2027), st.integers(0, 13), st.integers(0, 32)),
                  st.text(alphabet="0123456789/", max_size=10))
hours = st.one_of(st.none(), st.builds(lambda h, m: f"{h:02d}{m:02d} UTC", st.integers(0, 25), st.integers(0, 59)),
                  st.text(alphabet="0123456789 UTC", max_size=8))


@settings(max_examples=25, deadline=None)
@given(st.lists(rain_texts, min_size=1, max_size=40))
def test_rain_text_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fill_missing(parse_decimal_comma("t"))).collect()]
    assert got == [_rain(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(dates, hours), min_size=1, max_size=40))
def test_hour_stamp_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "d string, h string")
    got = [r[0] for r in df.select(hourly_timestamp("d", "h")).collect()]
    assert got == [_hour(d, h) for d, h in pairs]
