"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest.  A new
batch of documents is reduced to one row per digest, anti-joined with the index
(the index side is neither shuffled nor sorted again), and what is new is
appended in the same layout.  Only digests move: texts are read once and never
shuffled.

Two texts are equal when they are identical after lower-casing A-Z only.  The
row with the largest ``doc_id`` of a batch stays, unless an earlier batch already
brought the text: then that batch's row stays.

Null texts count as empty, so they are equal to each other and to empty texts; a
null ``doc_id`` is smaller than any other; of rows repeated with one ``doc_id``
exactly one stays; an empty batch adds nothing; further columns are ignored.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.session import new_work_dir

INDEX_COLUMNS = "digest binary, keep_id long, keep_row long, group_size long, batch string"


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


class DigestIndex:
    """The table ``name`` of digests seen so far, stored below ``folder``."""

    def __init__(self, spark: SparkSession, name: str, folder: str, buckets: int = 64):
        self.spark, self.name, self.folder, self.buckets = spark, name, folder, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({INDEX_COLUMNS}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'"
        )

    def add(self, rows: DataFrame, batch: str) -> None:
        """Append the digests of ``rows`` (doc_id, row, digest) that the index lacks, named for ``batch``."""
        groups = rows.groupBy("digest").agg(
            F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
        )
        new = groups.join(self.spark.table(self.name), "digest", "left_anti")
        (
            new.select("digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.row").alias("keep_row"), "group_size", F.lit(batch).alias("batch"))
            .repartition(self.buckets, "digest")
            .write.mode("append").format("parquet")
            .bucketBy(self.buckets, "digest").sortBy("digest")
            .option("path", self.folder).saveAsTable(self.name)
        )

    def rows(self) -> DataFrame:
        """The stored digests as plain files, so that a join with them may split a common digest."""
        return self.spark.read.schema(INDEX_COLUMNS).parquet(self.folder)


def digest_rows(docs: DataFrame, folder: str) -> DataFrame:
    """Write and reread doc_id, a row number and the digest of every text."""
    docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(folded(F.col("text")), 256)).alias("digest"),
    ).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Mark every row of ``docs`` and add its new texts to ``index``.

    Returns doc_id, keep_id (the row that stays), group_size (equal texts in the
    batch that brought the text), kept, text_sha256.
    """
    batch = uuid.uuid4().hex
    rows = digest_rows(docs, new_work_dir(docs.sparkSession, "digests"))
    index.add(rows, batch)
    return rows.join(index.rows(), "digest").select(
        "doc_id", "keep_id", "group_size",
        ((F.col("batch") == batch) & (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
