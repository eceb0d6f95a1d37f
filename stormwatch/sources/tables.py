"""Input tables and the two output tables (events, hourly impact), in Parquet or JDBC.

A target may hold its columns under other names than this library's: ``names`` maps ours
to the table's, for reading and writing alike.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.schemas import EVENTS_COLUMNS, EVENTS_SCHEMA, HOURLY_COLUMNS
from stormwatch.session import configure


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table named ``name`` in ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ParquetTable:
    """A table kept as Parquet files under ``path``."""

    path: str
    names: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A table that is only ever replaced whole, under ``path``.

    Each replacement is a folder of its own, which readers see once a marker names it.  So
    they find the old rows or the new ones, never an empty or half-written table.
    """

    path: str
    names: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class JdbcTable:
    """A database table reached over JDBC; ``properties`` hold user, driver ..."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    # Partitioned reads: a numeric/time column and its bounds.
    partition_column: str | None = None
    lower_bound: str | None = None
    upper_bound: str | None = None
    num_partitions: int | None = None
    names: Mapping[str, str] = field(default_factory=dict)


Target = ParquetTable | VersionedTable | JdbcTable


def _in_table(df: DataFrame, target: Target) -> DataFrame:
    """``df`` with the target's own column names."""
    return df.withColumnsRenamed(dict(target.names))


def _hadoop(spark: SparkSession, path: str) -> tuple:
    """The Hadoop path and its file system (local, HDFS, S3 ...)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, table: VersionedTable) -> str | None:
    """Name of the newest complete version; None before the first."""
    markers, fs = _hadoop(spark, f"{table.path}/current")
    found = [status.getPath().getName() for status in fs.listStatus(markers)] if fs.exists(markers) else []
    return max(found, default=None)


def drop_version(spark: SparkSession, table: VersionedTable, version: str) -> None:
    """Delete one version; only for its writer, once newer ones are there."""
    for folder in ("current", "versions"):
        hpath, fs = _hadoop(spark, f"{table.path}/{folder}/{version}")
        fs.delete(hpath, True)


def read_table(spark: SparkSession, target: Target) -> DataFrame:
    """Read a target lazily, so filters and column choices reach the storage."""
    configure(spark)
    ours = {theirs: name for name, theirs in target.names.items()}
    if isinstance(target, ParquetTable):
        return spark.read.parquet(target.path).withColumnsRenamed(ours)
    if isinstance(target, VersionedTable):
        return spark.read.parquet(f"{target.path}/versions/{current_version(spark, target)}").withColumnsRenamed(ours)
    reader = spark.read.format("jdbc").option("url", target.url).option("dbtable", target.table)
    reader = reader.options(**target.properties)
    if target.partition_column:
        reader = (
            reader.option("partitionColumn", target.partition_column)
            .option("lowerBound", target.lower_bound)
            .option("upperBound", target.upper_bound)
            .option("numPartitions", str(target.num_partitions or 8))
        )
    return reader.load().withColumnsRenamed(ours)


def _latest_rows(rows: DataFrame) -> DataFrame:
    """Of each alarm id the row of the latest batch."""
    latest = F.max_by(F.struct(*EVENTS_COLUMNS), F.col("batch_id").cast("long"))
    return rows.groupBy("alarm_id").agg(latest.alias("_row")).select("_row.*")


def _compacted(events: ParquetTable) -> VersionedTable:
    return VersionedTable(f"{events.path.rstrip('/')}_compacted")


def _batches_merged(spark: SparkSession, events: ParquetTable, before: int | None = None) -> DataFrame:
    """One row per alarm id of a streamed table, of all batches or those ``before`` one."""
    rows = read_table(spark, events).withColumn("batch_id", F.col("batch_id").cast("long"))
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    if current_version(spark, _compacted(events)) is None:
        return _latest_rows(rows)
    base = read_table(spark, _compacted(events))
    recent = _latest_rows(rows.where(F.col("batch_id") > base.first().through_batch))
    return base.select(*EVENTS_COLUMNS).join(recent.select("alarm_id"), "alarm_id", "left_anti").unionByName(recent)


def read_events_table(spark: SparkSession, target: Target) -> DataFrame:
    """The events table's twelve columns, one row per alarm id.

    A table written by a stream can hold an id several times, when an earlier
    record arrived in a later batch; the row of the latest batch counts.  After
    ``compact_events`` only the batches since then are compared.
    """
    if isinstance(target, ParquetTable) and not _exists(spark, target.path):
        return spark.createDataFrame([], EVENTS_SCHEMA)
    rows = read_table(spark, target)
    if isinstance(target, ParquetTable) and "batch_id" in rows.columns:
        return _batches_merged(spark, target)
    return rows.select(*EVENTS_COLUMNS)


def compact_events(spark: SparkSession, events: ParquetTable) -> None:
    """Fold the batches of a streamed events table into one row per alarm id, kept beside it.

    Readers then compare only newer batches.  The newest batch is left out, since the stream
    may still be writing it, so this can run at any time.  The batches themselves stay.
    """
    if not _exists(spark, events.path):
        return
    newest = read_table(spark, events).agg(F.max(F.col("batch_id").cast("long"))).first()[0]
    rows = _batches_merged(spark, events, before=newest).withColumn("through_batch", F.lit(newest - 1).cast("long"))
    if not rows.isEmpty():
        replace_rows(rows, _compacted(events))


def read_hourly_table(spark: SparkSession, target: Target) -> DataFrame:
    """The hourly impact table's columns."""
    return read_table(spark, target).select(*HOURLY_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop(spark, path)
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, target: Target) -> bool:
    """Whether the target has been created (a Parquet folder, or a database table)."""
    if isinstance(target, ParquetTable):
        return _exists(spark, target.path)
    if isinstance(target, VersionedTable):
        return current_version(spark, target) is not None
    try:
        read_table(spark, target).schema
        return True
    except Exception as error:
        # Any other failure (a lost connection, say) must not pass for a missing table.
        if re.search(r"does not exist|doesn't exist|not found|no such table|unknown table|42P01|42X05|42S02", str(error), re.I):
            return False
        raise


def for_database(df: DataFrame) -> DataFrame:
    """Arrays become comma-joined text, since plain JDBC tables hold no arrays."""
    cols = [F.concat_ws(",", F.col(f.name)).alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def append_new(df: DataFrame, target: Target, keys: list[str]) -> None:
    """Append only rows whose ``keys`` the target does not hold yet (replay-safe)."""
    spark = df.sparkSession
    if table_exists(spark, target):
        df = df.join(read_table(spark, target).select(*keys).distinct(), keys, "left_anti")
    append_rows(df, target)


def append_rows(df: DataFrame, target: Target, partition_by: list[str] | None = None) -> None:
    """Append rows.  Parquet partitions named in ``partition_by`` are replaced
    wholesale when written again (dynamic overwrite), which makes re-running
    the same batch idempotent."""
    df = _in_table(df, target)
    if isinstance(target, VersionedTable):
        raise TypeError("a versioned table is replaced whole, not appended to")
    if isinstance(target, ParquetTable):
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        if partition_by:
            writer.partitionBy(*partition_by).mode("overwrite").parquet(target.path)
        else:
            writer.mode("append").parquet(target.path)
        return
    df.write.format("jdbc").option("url", target.url).option("dbtable", target.table).options(
        **target.properties
    ).mode("append").save()


def replace_rows(df: DataFrame, target: Target) -> str | None:
    """Replace a table's whole contents, keeping a database table's definition.

    Returns the name of the new version of a ``VersionedTable``.  Readers of other targets
    can meet an empty table between the delete and the insert.
    """
    df = _in_table(df, target)
    if isinstance(target, VersionedTable):
        spark = df.sparkSession
        latest = current_version(spark, target)
        version = f"{int(latest.split('-')[0]) + 1 if latest else 0:012d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{target.path}/versions/{version}")
        marker, fs = _hadoop(spark, f"{target.path}/current/{version}")
        fs.create(marker, False).close()
        return version
    if isinstance(target, ParquetTable):
        df.write.mode("overwrite").parquet(target.path)
        return None
    df.write.format("jdbc").option("url", target.url).option("dbtable", target.table).option(
        "truncate", "true"
    ).options(**target.properties).mode("overwrite").save()
    return None


def merge_rows(df: DataFrame, target: JdbcTable, key: str, key_type: str = "VARCHAR(36)") -> None:
    """Insert or update the rows of a database table by ``key``, in one statement of the database.

    The rows are first written to ``<table>_incoming``; the database then looks up their keys
    by its own index, so Spark never reads what is stored.  Running it again changes nothing.
    The database needs the standard MERGE statement.
    """
    spark, rows = df.sparkSession, _in_table(df, target)
    key = target.names.get(key, key)
    if not table_exists(spark, target):
        rows.limit(0).write.format("jdbc").option("url", target.url).option("dbtable", target.table).option(
            "createTableColumnTypes", f"{key} {key_type}").options(**target.properties).mode("append").save()
    incoming = f"{target.table}_incoming"
    rows.write.format("jdbc").option("url", target.url).option("dbtable", incoming).option(
        "createTableColumnTypes", f"{key} {key_type}").options(**target.properties).mode("overwrite").save()
    others = [c for c in rows.columns if c != key]
    statement = (
        f'MERGE INTO {target.table} t USING {incoming} s ON t."{key}" = s."{key}" '
        f"WHEN MATCHED THEN UPDATE SET {', '.join(f'"{c}" = s."{c}"' for c in others)} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(f'"{c}"' for c in rows.columns)}) "
        f"VALUES ({', '.join(f's."{c}"' for c in rows.columns)})"
    )
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    for name, value in target.properties.items():
        settings.setProperty(name, str(value))
    if "driver" in target.properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(target.properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(target.url, settings)
    try:
        connection.createStatement().execute(statement)
    finally:
        connection.close()


def with_write_time(df: DataFrame, column: str, now=None) -> DataFrame:
    return df.withColumn(column, F.current_timestamp() if now is None else F.lit(now).cast("timestamp"))
