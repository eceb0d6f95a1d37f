"""Time columns. The session runs in UTC (see ``stormwatch.session``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hourly_timestamp(date_c: Column | str, hour_c: Column | str) -> Column:
    """Join 'yyyy/MM/dd' with the first two characters of 'HHmm UTC'.

    Minutes are ignored ('0330 UTC' is 03:00).  Anything that does not form a
    valid time this way (metadata, headers, empty lines) gives NULL.
    """
    text = F.concat(_c(date_c), F.lit(" "), F.substring(_c(hour_c), 1, 2))
    return F.try_to_timestamp(text, F.lit("yyyy/MM/dd HH"))


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to an instant: zoned text is converted, zone-less text is UTC.

    The whole text has to be a date, or a date and time with two-digit fields and ``Z``, a
    numeric offset or no zone; anything else gives NULL.
    """
    return F.when(_c(c).rlike(_ISO_TIME), F.try_to_timestamp(_c(c)))


def estimated_end(start_c: Column | str, minutes_c: Column | str) -> Column:
    """Start plus N whole minutes; NULL when either side is NULL."""
    return _c(start_c) + F.make_dt_interval(mins=_c(minutes_c))


def add_hours(start_c: Column | str, hours_c: Column | str) -> Column:
    """Start plus a fractional number of hours (minutes / 60)."""
    return _c(start_c) + F.expr("INTERVAL 1 HOUR") * _c(hours_c)


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    return F.unix_seconds(_c(c))


def instant(moment: dt.datetime) -> Column:
    """A fixed instant; one without a zone is UTC wherever the job is started."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)).cast("timestamp")


def audit_time(now: dt.datetime | None = None) -> Column:
    """The write time of a row; a fixed instant can be given for repeatable runs."""
    return F.current_timestamp() if now is None else instant(now)


def truncate_to_window(c: Column | str, size: str = "1 hour") -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` holding the instant."""
    return F.window(_c(c), size)["start"]


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round half to even, as report figures are shown (91.5 -> 92, 90.5 -> 90)."""
    return F.bround(_c(c), digits)
