"""Rain-risk tiers: outage probability, duration estimate, and a keyed draw."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RiskTier:
    """Rain at or above ``min_rain_mm`` (mm/h) maps to these estimates."""

    tier: int
    min_rain_mm: float | None
    probability: float
    base_minutes: int


# Rain tiers, wettest first; the last one catches everything else (negative
# sentinels and NULL included).  Duration bounds are base - 10 and base + 60.
DEFAULT_TIERS = (
    RiskTier(tier=4, min_rain_mm=50.0, probability=0.70, base_minutes=180),
    RiskTier(tier=3, min_rain_mm=30.0, probability=0.40, base_minutes=90),
    RiskTier(tier=2, min_rain_mm=20.0, probability=0.15, base_minutes=45),
    RiskTier(tier=1, min_rain_mm=None, probability=0.005, base_minutes=20),
)
DURATION_BELOW_MIN = 10
DURATION_ABOVE_MAX = 60


def _choose(rain: Column, tiers, value) -> Column:
    expr = None
    fallback = None
    for t in tiers:
        if t.min_rain_mm is None:
            fallback = value(t)
            continue
        cond = rain >= F.lit(t.min_rain_mm)
        expr = F.when(cond, value(t)) if expr is None else expr.when(cond, value(t))
    if expr is None:
        return fallback
    return expr.otherwise(fallback)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rain_tier(rain_c: Column | str, tiers=DEFAULT_TIERS) -> Column:
    """Tier number of a reading, 1 (dry) to 4 (storm)."""
    return _choose(_c(rain_c), tiers, lambda t: F.lit(t.tier))


def outage_probability(rain_c: Column | str, tiers=DEFAULT_TIERS) -> Column:
    """Probability that a station loses power in an hour with this rain."""
    return _choose(_c(rain_c), tiers, lambda t: F.lit(t.probability))


def outage_duration(rain_c: Column | str, tiers=DEFAULT_TIERS) -> Column:
    """struct(base, low, high) outage minutes expected for this rain."""
    return _choose(
        _c(rain_c),
        tiers,
        lambda t: F.struct(
            F.lit(t.base_minutes).alias("base"),
            F.lit(t.base_minutes - DURATION_BELOW_MIN).alias("low"),
            F.lit(t.base_minutes + DURATION_ABOVE_MAX).alias("high"),
        ),
    )


def uniform_draw(seed: int, *keys: Column) -> Column:
    """A repeatable number in [0, 1) from the row's keys.

    The first 8 hex digits of md5('<seed>:<key1>:<key2>...') over 2^32, so the
    same row always gets the same draw, whatever the partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2**32))
