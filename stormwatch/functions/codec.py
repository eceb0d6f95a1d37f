"""Helpers for alarm messages: payload text, time text and stable ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(c: Column | str) -> Column:
    """Message bytes as UTF-8 text."""
    return _c(c).cast("string")


def iso_instant_text(c: Column | str) -> Column:
    """ISO-8601 text with zone, to the microsecond ('2026-02-21T03:00:00.000000Z')."""
    return F.date_format(_c(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def iso_local_text(c: Column | str) -> Column:
    """ISO-8601 text in UTC without zone, to the microsecond."""
    return F.date_format(_c(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def alarm_id(*keys: Column | str) -> Column:
    """A 36-character id derived from the keys, the same on every run.

    The keys are serialised as a JSON array (so NULLs and separators cannot
    collide), hashed with MD5 and laid out as 8-4-4-4-12 hex digits.  With no
    keys, a random UUID is returned instead.
    """
    if not keys:
        return F.expr("uuid()")
    text = F.to_json(F.array(*[_c(k).cast("string") for k in keys]))
    h = F.md5(text)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
