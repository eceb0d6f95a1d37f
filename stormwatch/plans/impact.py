"""The flagship job: hourly impact per municipality and state from the alarm topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormwatch.operators.impact import hourly_impact
from stormwatch.plans.alarms import decoded_records


def topic_hourly_impact(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """How many stations lost power in each municipality in each hour, and for how long.

    The batch form of the streaming aggregate: the topic's records, copies
    removed, decoded, and aggregated by UTC hour, municipality and state.
    """
    return hourly_impact(decoded_records(spark, data_dir), exact=exact)
