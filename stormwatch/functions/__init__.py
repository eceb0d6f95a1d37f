"""Column expressions shared by the jobs; all are built-in Spark functions."""

from stormwatch.functions.codec import alarm_id, iso_instant_text, iso_local_text, payload_text
from stormwatch.functions.risk import (
    DEFAULT_TIERS,
    RiskTier,
    outage_duration,
    outage_probability,
    rain_tier,
    uniform_draw,
)
from stormwatch.functions.text import fill_missing, fold_case, parse_decimal_comma, too_long
from stormwatch.functions.time import (
    add_hours,
    audit_time,
    epoch_seconds,
    estimated_end,
    hourly_timestamp,
    parse_iso_timestamp,
    round_half_even,
    truncate_to_window,
)

__all__ = [
    "DEFAULT_TIERS", "RiskTier", "add_hours", "alarm_id", "audit_time", "epoch_seconds",
    "estimated_end", "fill_missing", "fold_case", "hourly_timestamp", "iso_instant_text",
    "iso_local_text", "outage_duration", "outage_probability", "parse_decimal_comma",
    "parse_iso_timestamp", "payload_text", "rain_tier", "round_half_even", "too_long",
    "truncate_to_window", "uniform_draw",
]
