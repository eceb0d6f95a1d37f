"""Small table helpers shared by jobs: counts, emptiness, ordering and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows (a stage, a table or a micro-batch)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def is_empty(df: DataFrame) -> bool:
    """True when there are no rows; reads at most one row."""
    return df.isEmpty()


def chronological(df: DataFrame, time_col: str, *tie_keys: str) -> DataFrame:
    """Rows in ascending time order, ties broken by ``tie_keys``."""
    return df.orderBy(F.col(time_col).asc(), *[F.col(k).asc() for k in tie_keys])


def preview(df: DataFrame, n: int = 5) -> tuple[list[tuple[str, str]], DataFrame]:
    """Column names and types, with the first ``n`` rows (a limit, never a full read)."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields], df.limit(n)


def flatten_struct(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """Lift a struct column's fields to top-level columns."""
    fields = df.schema[column].dataType.fieldNames()
    others = [c for c in df.columns if c != column]
    return df.select(*others, *[F.col(f"{column}.{f}").alias(f"{prefix}{f}") for f in fields])


def pick_columns(df: DataFrame, picks: dict[str, str | int]) -> DataFrame:
    """Select columns by name or by position, under new names.

    ``picks`` maps the new name to a column name or a 0-based index; names
    with spaces or dots are quoted, so export headers such as 'Hora UTC' work.
    """
    cols = []
    for alias, which in picks.items():
        name = df.columns[which] if isinstance(which, int) else which
        cols.append(F.col(f"`{name}`").alias(alias))
    return df.select(*cols)


def project_records(df: DataFrame, columns, renames: dict[str, str] | None = None) -> DataFrame:
    """Narrow to a layout: ``columns`` in order, after renaming ``renames`` (old -> new)."""
    renames = renames or {}
    source = {renames.get(c, c): c for c in df.columns}
    return df.select(*[F.col(f"`{source[c]}`").alias(c) for c in columns])
