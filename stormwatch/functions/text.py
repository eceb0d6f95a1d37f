"""Text columns: case folding, decimal-comma numbers, defaults, length checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number once commas are read as points: optional sign,
# digits with an optional fraction, or a bare fraction such as ".2".
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def fold_case(c: Column | str) -> Column:
    """Unicode upper case, used to match municipality names."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


def parse_decimal_comma(c: Column | str) -> Column:
    """Read '50,5' or ',2' as a double; thousands separators and junk give NULL."""
    text = F.trim(F.regexp_replace(F.col(c) if isinstance(c, str) else c, ",", "."))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def fill_missing(c: Column | str, default: float = 0.0) -> Column:
    """Missing values take ``default`` (rain that was not read counts as dry)."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(default))


def too_long(c: Column | str, max_chars: int) -> Column:
    """True when the text has more than ``max_chars`` Unicode characters."""
    return F.char_length(F.col(c) if isinstance(c, str) else c) > F.lit(max_chars)
