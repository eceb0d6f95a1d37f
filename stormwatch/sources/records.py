"""Alarm topic records: from a broker, or from files holding the broker's columns."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.schemas import RECORD_SCHEMA
from stormwatch.session import configure, path_is_dir

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; ``options`` pass through (security, back-pressure ...)."""

    servers: str
    topic: str
    options: dict = field(default_factory=dict)


def kafka_source_options(topic: KafkaTopic, starting: str = "earliest", max_offsets_per_trigger: int | None = None) -> dict:
    """Options for ``readStream.format('kafka')``: whole topic on first start."""
    opts = {
        "kafka.bootstrap.servers": topic.servers,
        "subscribe": topic.topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(topic.options)
    return opts


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the record layout."""
    return df.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("topic"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("timestampType").alias("timestamp_type"),
    )


def read_alarm_stream(
    spark: SparkSession, topic: KafkaTopic, starting: str = "earliest", max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Subscribe to the alarm topic (needs the spark-sql-kafka package on the classpath)."""
    configure(spark)
    raw = spark.readStream.format("kafka").options(**kafka_source_options(topic, starting, max_offsets_per_trigger)).load()
    return from_kafka_columns(raw)


def read_records(
    spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files in the record layout, as a batch or as a stream.

    ``path`` may be a folder of files or a single file; a single file is
    streamed by watching its folder with a file-name filter.  Streams take
    whole files per micro-batch, at most ``max_files_per_trigger``.
    """
    configure(spark)
    if not stream:
        return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not path_is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path).select(*RECORD_COLUMNS)


def publish_ordered(messages: DataFrame) -> DataFrame:
    """Put each key's messages in one task, oldest first, so a key stays ordered."""
    return messages.repartition("msg_key").sortWithinPartitions("msg_key", "event_time")


def publish_alarms(messages: DataFrame, target: KafkaTopic | str, topic: str = "station-power-alarms") -> None:
    """Send keyed messages to a Kafka topic, or append them as record files to a folder.

    In a folder, each task plays one topic partition: its messages get offsets in
    publishing order, behind those that the partition already has, so the folder
    reads back (``read_records``) as a topic whose records of one key are in
    event-time order.  All messages of a key go through one task, which that order asks for.
    """
    ordered = publish_ordered(messages)
    if isinstance(target, KafkaTopic):
        (
            ordered.select(F.col("msg_key").cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.servers)
            .option("topic", target.topic)
            .options(**target.options)
            .save()
        )
        return
    part = F.spark_partition_id()
    numbered = ordered.select(
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("record_offset"),
        part.alias("topic_partition"),
        F.col("msg_key").cast("binary").alias("msg_key"),
        F.col("msg_value").cast("binary").alias("msg_value"),
        F.lit(topic).alias("topic"),
        F.current_timestamp().alias("msg_timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
    if path_is_dir(messages.sparkSession, target):
        stored = messages.sparkSession.read.schema(RECORD_SCHEMA).parquet(target)
        taken = stored.groupBy("topic_partition").agg((F.max("record_offset") + 1).alias("_taken"))
        # One row per topic partition, so it is small enough to send to every task.
        numbered = numbered.join(F.broadcast(taken), "topic_partition", "left").withColumn(
            "record_offset", F.col("record_offset") + F.coalesce("_taken", F.lit(0))
        ).select(*RECORD_COLUMNS)
    numbered.write.mode("append").parquet(target)
