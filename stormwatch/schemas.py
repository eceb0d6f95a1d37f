"""Schemas, column orders, field-name maps and table contracts."""

from __future__ import annotations

from pyspark.sql import types as T

# The registry export's 15 columns, bound by position (its header text varies).
REGISTRY_COLUMNS = [
    "carrier", "carrier_tax_id", "station_id", "station_type", "state",
    "state_code", "municipality", "municipality_code", "street", "latitude",
    "longitude", "freq_start_mhz", "freq_end_mhz", "azimuth", "emission",
]
REGISTRY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REGISTRY_COLUMNS])

# Station dimension: the columns a scored station keeps.
STATION_COLUMNS = ["station_id", "carrier", "municipality", "state", "municipality_code"]

# Staged outage records, as written to and read from CSV part files.
OUTAGE_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("rain_mm", T.DoubleType()),
    T.StructField("duration_min", T.IntegerType()),
    T.StructField("estimated_end", T.TimestampType()),
])

# The ten fields of an alarm message, in wire order, with the type each takes.
ALARM_WIRE_FIELDS = [
    ("alarm_id", T.StringType()),
    ("station_id", T.StringType()),
    ("carrier", T.StringType()),
    ("municipality", T.StringType()),
    ("state", T.StringType()),
    ("alarm_type", T.StringType()),
    ("event_time", T.StringType()),
    ("rain_mm", T.DoubleType()),
    ("duration_min", T.IntegerType()),
    ("published_at", T.StringType()),
]

# Records as a message broker delivers them (the Kafka source's columns, renamed).
RECORD_SCHEMA = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])
RECORD_KEY = ["topic_partition", "record_offset"]

# Decoded alarm rows.
DECODED_COLUMNS = [
    "topic_partition", "record_offset", "station_key", "alarm_id", "station_id",
    "carrier", "municipality", "state", "alarm_type", "event_time", "rain_mm",
    "duration_min", "published_at", "estimated_end", "malformed",
]

# The events table, one row per alarm id.
EVENTS_COLUMNS = [
    "alarm_id", "station_id", "carrier", "municipality", "state", "alarm_type",
    "event_time", "estimated_end", "rain_mm", "duration_min", "published_at",
    "inserted_at",
]
EVENTS_SCHEMA = T.StructType([
    T.StructField("alarm_id", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("alarm_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("estimated_end", T.TimestampType()),
    T.StructField("rain_mm", T.DoubleType()),
    T.StructField("duration_min", T.IntegerType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("inserted_at", T.TimestampType()),
])

# The hourly impact table, keyed by (window_start, municipality, state).
IMPACT_COLUMNS = [
    "window_start", "window_end", "municipality", "state", "affected_stations",
    "alarm_count", "avg_duration_min", "max_rain_mm",
]
HOURLY_COLUMNS = IMPACT_COLUMNS + ["updated_at"]
HOURLY_KEY = ["window_start", "municipality", "state"]

# Table contracts: the columns that must be present (NOT NULL) and the
# maximum length of text columns, as the target tables declare them.  Rule
# names are reported in this order: for each column in contract order, its
# null rule then its length rule.
EVENTS_CONTRACT = [
    # (column, required, max characters)
    ("alarm_id", True, 36),
    ("station_id", True, 20),
    ("carrier", False, 200),
    ("municipality", False, 200),
    ("state", False, 2),
    ("alarm_type", False, 50),
    ("event_time", True, None),
]
HOURLY_CONTRACT = [
    ("municipality", True, 200),
    ("state", True, 2),
]

# Portuguese field names that existing producers and tables of this alarm
# format use, so such topics and tables can be read and written: ours -> theirs.
LEGACY_FIELD_NAMES = {
    "alarm_id": "id_alarme",
    "station_id": "numero_estacao",
    "carrier": "prestadora",
    "municipality": "municipio",
    "state": "uf",
    "alarm_type": "tipo_alarme",
    "event_time": "timestamp_evento",
    "rain_mm": "chuva_mm_no_momento",
    "duration_min": "duracao_estimada_minutos",
    "published_at": "timestamp_publicacao",
    "estimated_end": "timestamp_fim_estimado",
    "inserted_at": "inserido_em",
    "window_start": "janela_inicio",
    "window_end": "janela_fim",
    "affected_stations": "erbs_afetadas",
    "alarm_count": "total_alarmes",
    "avg_duration_min": "duracao_media_minutos",
    "max_rain_mm": "chuva_maxima_mm",
    "updated_at": "atualizado_em",
}
