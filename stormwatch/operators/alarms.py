"""Alarm messages: decode broker records into typed rows, encode rows as messages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormwatch.functions.codec import alarm_id, iso_instant_text, iso_local_text, payload_text
from stormwatch.functions.time import audit_time, estimated_end, parse_iso_timestamp
from stormwatch.schemas import ALARM_WIRE_FIELDS

POWER_LOSS = "POWER_LOSS"
_CORRUPT = "_corrupt_record"
# Whole strings and signs up to the next number outside a string, and that number.
_UP_TO_NUMBER = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


def _wire_names(field_names: Mapping[str, str] | None) -> dict[str, str]:
    names = dict(field_names or {})
    return {f: names.get(f, f) for f, _ in ALARM_WIRE_FIELDS}


def alarm_message_schema(field_names: Mapping[str, str] | None = None) -> T.StructType:
    """The JSON schema of a message; text fields take any JSON value as its text."""
    names = _wire_names(field_names)
    fields = [T.StructField(names[f], t) for f, t in ALARM_WIRE_FIELDS]
    return T.StructType(fields + [T.StructField(_CORRUPT, T.StringType())])


def _as_written(value: Column, name: str) -> Column:
    """Text of a top-level field, where a JSON number keeps its digits (1.50 stays 1.50).

    The parser gives numbers with a fraction or exponent, and -0, in its own spelling; such
    rows are parsed once more with every number outside a string put in quotes.
    """
    respelled = value.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$") & (value.rlike("[.eE]") | (value == "0"))
    quoted = F.regexp_replace("_text", _UP_TO_NUMBER, '$1"$2"')
    return F.when(respelled, F.from_json(quoted, _one_text(name))[name]).otherwise(value)


def _one_text(name: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType())])


def decode_alarms(
    records: DataFrame,
    field_names: Mapping[str, str] | None = None,
    value_col: str = "msg_value",
    key_col: str | None = "msg_key",
    keep: tuple[str, ...] = ("topic_partition", "record_offset"),
    published_as_text: bool = False,
) -> DataFrame:
    """Typed alarm rows from message bytes, with ``estimated_end`` and ``malformed``.

    Missing keys and JSON null give NULL, unknown keys are ignored and ``\\u``
    escapes are decoded.  A JSON number in a text field keeps its text.  NaN
    rain becomes NULL.  A mistyped number (``3.5`` or ``"56"`` as duration,
    text as rain) is NULL while the other fields survive, and the row is
    flagged as malformed; a value that is not one complete JSON object gives
    all-NULL fields and is flagged too.  Times are ISO-8601, converted to UTC
    when zoned and read as UTC otherwise; junk gives NULL.
    """
    names = _wire_names(field_names)
    text = payload_text(value_col)
    strict = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}
    # The parser stops behind the first value, so what follows it is only seen
    # when the whole text has to be the one element of a list.
    one_value = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})) == 1
    parsed = F.when(one_value, F.from_json(text, alarm_message_schema(field_names), strict))
    staged = records.select(
        *[F.col(k) for k in keep],
        (F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")).alias("station_key"),
        F.col(value_col).isNull().alias("_no_value"),
        parsed.alias("_m"),
        text.alias("_text"),
    )
    m = F.col("_m")
    # Quoted "NaN" and "Infinity" are text, but the parser takes them for numbers.
    special = F.isnan(m[names["rain_mm"]]) | (F.abs(m[names["rain_mm"]]) == float("inf"))
    as_text = F.from_json("_text", _one_text(names["rain_mm"]), {"allowNonNumericNumbers": "false"})[names["rain_mm"]]
    rain_is_text = F.coalesce(special, F.lit(False)) & as_text.isNotNull()
    rain = F.when(~rain_is_text, m[names["rain_mm"]])
    published = m[names["published_at"]]
    fields = F.struct(
        "station_key",
        *[_as_written(m[names[f]], names[f]).alias(f) for f in ("alarm_id", "station_id", "carrier", "municipality", "state", "alarm_type")],
        parse_iso_timestamp(m[names["event_time"]]).alias("event_time"),
        F.when(~F.isnan(rain), rain).alias("rain_mm"),
        m[names["duration_min"]].alias("duration_min"),
        (published if published_as_text else parse_iso_timestamp(published)).alias("published_at"),
        (F.col("_no_value") | m.isNull() | m[_CORRUPT].isNotNull() | rain_is_text).alias("malformed"),
    )
    # Unpacked from a list of one, the fields are results that a filter on them can only read.
    # Filters on plain columns would be moved below and parse the message again for every use.
    decoded = staged.select(*[F.col(k) for k in keep], F.inline(F.array(fields)))
    out = [*keep, "station_key", "alarm_id", "station_id", "carrier", "municipality", "state",
           "alarm_type", "event_time", "rain_mm", "duration_min", "published_at", "estimated_end", "malformed"]
    return decoded.withColumn("estimated_end", estimated_end("event_time", "duration_min")).select(*out)


def dedupe_records(records: DataFrame, columns=("topic_partition", "record_offset", "msg_key", "msg_value", "msg_timestamp")) -> DataFrame:
    """One row per (topic_partition, record_offset) of a batch table.

    Rows that share partition and offset are copies of one record.  The
    aggregate is keyed on the record position only (offsets are unique per
    partition, so the shuffle is evenly spread and reduced map-side); keeping
    the payload out of the key also stops filters on decoded fields from being
    pushed below it and parsing every message twice.
    """
    return records.select(*columns).dropDuplicates(["topic_partition", "record_offset"])


def dedupe_record_stream(records: DataFrame) -> DataFrame:
    """One row per record of a stream, however the records are split into micro-batches.

    There is no watermark: one would also discard first copies of records from a
    partition that lags behind the newest one.  The state therefore holds one
    small row per record; use the RocksDB state store provider for long topics.
    """
    return records.dropDuplicates(["topic_partition", "record_offset"])


def alarm_fields(df: DataFrame, alarm_type: str = POWER_LOSS) -> DataFrame:
    """Station id as text, duration as integer, and the constant alarm type."""
    return df.withColumns({
        "station_id": F.col("station_id").cast("string"),
        "duration_min": F.col("duration_min").cast("int"),
        "alarm_type": F.lit(alarm_type),
    })


def encode_alarms(
    df: DataFrame,
    field_names: Mapping[str, str] | None = None,
    published_at: dt.datetime | Column | None = None,
    alarm_type: str | None = POWER_LOSS,
    id_keys: tuple[str, ...] | None = ("station_id", "event_time", "alarm_type"),
) -> DataFrame:
    """Keyed JSON messages: ``msg_key`` = station id, ``msg_value`` = the ten fields.

    Every key is present (null for NULL), non-ASCII text is written as is,
    ``event_time`` is zoned ISO text to the microsecond and ``published_at``
    zone-less UTC text.  With ``alarm_type`` set the type is that constant;
    with ``id_keys`` set the id is derived from those columns, so a re-run
    gives the same ids; pass ``None`` to keep the row's own value.
    """
    names = _wire_names(field_names)
    rows = df
    if alarm_type is not None:
        rows = alarm_fields(rows, alarm_type)
    if id_keys:
        rows = rows.withColumn("alarm_id", alarm_id(*[F.col(k) for k in id_keys]))
    if isinstance(published_at, Column):
        sent = published_at
    elif published_at is not None or "published_at" not in rows.columns:
        sent = audit_time(published_at)
    else:
        sent = F.col("published_at")
    value = F.struct(
        F.col("alarm_id").alias(names["alarm_id"]),
        F.col("station_id").alias(names["station_id"]),
        F.col("carrier").alias(names["carrier"]),
        F.col("municipality").alias(names["municipality"]),
        F.col("state").alias(names["state"]),
        F.col("alarm_type").alias(names["alarm_type"]),
        iso_instant_text("event_time").alias(names["event_time"]),
        F.col("rain_mm").cast("double").alias(names["rain_mm"]),
        F.col("duration_min").cast("int").alias(names["duration_min"]),
        iso_local_text(sent).alias(names["published_at"]),
    )
    return rows.select(
        F.col("station_id").alias("msg_key"),
        F.to_json(value, {"ignoreNullFields": "false"}).alias("msg_value"),
        F.col("event_time"),
    )


def outages_to_alarms(outages: DataFrame, published_at: dt.datetime | None = None) -> DataFrame:
    """Staged outage records as keyed alarm messages with stable ids, ready to publish."""
    return encode_alarms(outages, published_at=published_at)
