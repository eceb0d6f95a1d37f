"""Data checks derived from the target tables' constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormwatch.functions.text import too_long
from stormwatch.schemas import EVENTS_CONTRACT, HOURLY_CONTRACT


def violations(contract: Sequence[tuple[str, bool, int | None]]) -> Column:
    """Array of broken rules, in contract order: '<col>_null', '<col>_too_long'.

    Lengths count Unicode characters without trimming.
    """
    rules = []
    for column, required, max_chars in contract:
        c = F.col(column)
        if required:
            rules.append(F.when(c.isNull(), F.lit(f"{column}_null")))
        if max_chars is not None:
            rules.append(F.when(too_long(c, max_chars), F.lit(f"{column}_too_long")))
    return F.array_compact(F.array(*rules))


def check_contract(df: DataFrame, contract=EVENTS_CONTRACT, name: str = "violations") -> DataFrame:
    """Add the list of broken rules as a column (empty when the row is fine)."""
    return df.withColumn(name, violations(contract))


def passes(name: str = "violations") -> Column:
    return F.size(F.col(name)) == 0


def rejected_alarms(decoded: DataFrame, contract=EVENTS_CONTRACT) -> DataFrame:
    """Decoded records that the events table cannot hold, with every rule they break."""
    checked = check_contract(decoded, contract)
    return checked.filter(~passes())


def eligible_alarms(decoded: DataFrame, contract=EVENTS_CONTRACT) -> DataFrame:
    """Decoded records that satisfy the events table's rules."""
    checked = check_contract(decoded, contract)
    return checked.filter(passes()).drop("violations")


def hourly_contract_violations(impact: DataFrame, contract=HOURLY_CONTRACT) -> DataFrame:
    """Hourly groups the hourly table cannot hold (missing or too long names)."""
    return check_contract(impact, contract).filter(~passes())


def check_unique_key(df: DataFrame, keys: Sequence[str], count_name: str = "records") -> DataFrame:
    """Key values that occur more than once, with their number of rows."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def duplicate_alarm_ids(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids that arrive in two or more records, or in one record and the stored table.

    ``decoded`` must hold one row per record.  Both sides are reduced to one
    row per id by aggregates keyed on ``alarm_id``; the join then reuses that
    hash partitioning, so the ids shuffle once per side.
    """
    incoming = (
        decoded.filter(F.col("alarm_id").isNotNull())
        .groupBy("alarm_id")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    known = stored.groupBy("alarm_id").agg(F.lit(True).alias("already_stored"))
    joined = incoming.join(known, "alarm_id", "left")
    stored_flag = F.coalesce(F.col("already_stored"), F.lit(False))
    return joined.filter((F.col("records") >= 2) | stored_flag).select(
        "alarm_id", "records", stored_flag.alias("already_stored")
    )
