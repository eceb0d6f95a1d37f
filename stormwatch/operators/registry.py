"""Station registry: positional naming, profiling, region filter, one row per station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormwatch.functions.text import fold_case
from stormwatch.schemas import REGISTRY_COLUMNS, STATION_COLUMNS


def rename_positional(df: DataFrame, names: Sequence[str] = REGISTRY_COLUMNS) -> DataFrame:
    """Name columns by position, whatever the file's header said."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def filter_region(df: DataFrame, state: str, municipality: str) -> DataFrame:
    """Rows whose state equals ``state`` and whose upper-cased municipality equals it.

    Accents, spaces and punctuation count; NULL never matches.
    """
    return df.filter((F.col("state") == F.lit(state)) & (fold_case("municipality") == F.lit(municipality)))


def mask_profile(df: DataFrame, column: str = "latitude", mask: str = "*") -> list[Column]:
    """Aggregates counting masked and unmasked values; NULL counts as neither."""
    c = F.col(column)
    return [
        F.count_if(c == F.lit(mask)).alias(f"masked_{column}"),
        F.count_if(c != F.lit(mask)).alias(f"unmasked_{column}"),
    ]


def distinct_counts(columns: Sequence[str]) -> list[Column]:
    """Exact distinct non-NULL values of each column."""
    return [F.count_distinct(F.col(c)).alias(f"distinct_{c}") for c in columns]


def profile_registry(registry: DataFrame) -> DataFrame:
    """One row: total rows, masked/unmasked latitudes, distinct stations and codes.

    All five figures come from a single aggregate, so the registry is scanned once.
    """
    return registry.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *mask_profile(registry, "latitude"),
        F.count_distinct("station_id").alias("distinct_stations"),
        F.count_distinct("municipality_code").alias("distinct_municipality_codes"),
    )


def value_counts(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Rows per value of ``column``; NULL is a group of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def top_values(df: DataFrame, column: str, n: int, count_name: str = "rows") -> DataFrame:
    """The ``n`` most frequent values with a 1-based position.

    Ties go by value in code-point order, NULL after any text.  The ranking is
    over one row per distinct value, so the window runs on an aggregated (small)
    input; ``limit`` keeps it a top-k.
    """
    counts = value_counts(df, column, count_name)
    ordered = counts.orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last()).limit(n)
    w = _rank_window(count_name, column)
    return ordered.select(F.row_number().over(w).alias("position"), column, count_name)


def _rank_window(count_name: str, column: str):
    from pyspark.sql import Window

    return Window.orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_last())


def stations_per(df: DataFrame, column: str, drop_null_key: bool = False) -> DataFrame:
    """Distinct stations and registry rows per value of ``column``."""
    if drop_null_key:
        df = df.filter(F.col(column).isNotNull())
    return df.groupBy(column).agg(
        F.count_distinct("station_id").alias("stations"),
        F.count(F.lit(1)).alias("rows"),
    )


def one_row_per_station(
    df: DataFrame,
    key: str = "station_id",
    order: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Collapse repeated rows of a station to its smallest one.

    Rows are compared column by column in ``order`` (NULL first, text in
    code-point order), which makes the result independent of input order and
    of repeated rows.  ``min`` of a struct is an ordinary partial aggregate, so
    a station with many rows is reduced map-side before the shuffle.
    """
    order = list(order) if order is not None else list(df.columns)
    keep = list(keep) if keep is not None else list(df.columns)
    extra = [c for c in keep if c not in order]
    packed = F.struct(*[F.col(c) for c in order + extra])
    smallest = df.groupBy(key).agg(F.min(packed).alias("_row"))
    return smallest.select(*[F.col("_row")[c].alias(c) for c in keep])


def station_dimension(registry: DataFrame, state: str, municipality: str) -> DataFrame:
    """One row per station of one municipality, columns from its smallest matching row."""
    matching = filter_region(registry, state, municipality).select(*STATION_COLUMNS)
    return one_row_per_station(matching, order=STATION_COLUMNS, keep=STATION_COLUMNS)
