"""Prepare a corpus for training: from the ``documents`` table to packed sequences.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written to the
shared work folder and read again as the next stage's ``docs``.  All but the last return
the columns of ``documents``.

Rows with nulls, repeated rows and repeated ids are treated as each operator states; an
empty table passes through all stages.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.llm import exact_dedup, language, mixing, packing, simhash
from stormwatch.llm.batches import release_finished, text_key
from stormwatch.llm.queries import QUALITY_WEIGHTS
from stormwatch.llm.tokens import tokenizer_file
from stormwatch.session import new_work_dir


USED = ("doc_id", "text", "lang")


def whole_rows(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``stage`` see only the columns it uses; all others return unchanged, whatever their names."""

    @functools.wraps(stage)
    def run_aside(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_finished(spark)
        others = [c for c in docs.columns if c not in USED]
        packed = docs.select(*USED, F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(others)]).alias("others"))
        found = stage(spark, packed, sf_dir)
        return found.select(*[F.col(c) if c in USED else F.col(f"others.c{others.index(c)}").alias(c) for c in docs.columns])

    return run_aside


@whole_rows
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and fill in missing language labels."""
    found = language.identify(docs, language.fit(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


@whole_rows
def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of all equal texts.

    Texts are shuffled once, whatever the number of rows that go; of a row that is there
    several times, one stays.
    """
    index = exact_dedup.DigestIndex(spark, f"digest_index_{uuid.uuid4().hex}", new_work_dir(spark, "digest-index"))
    marked = exact_dedup.deduplicate(docs, index)
    per_row = marked.groupBy(F.concat_ws(":", "doc_id", "text_sha256").alias("row")).agg(F.max("kept").alias("stays"))
    per_row.where("NOT stays").select("row").write.parquet(folder := new_work_dir(spark, "equal-texts"))
    digest = F.sha2(exact_dedup.folded(F.col("text")), 256)
    rows = docs.withColumn("row", F.concat_ws(":", "doc_id", digest)).dropDuplicates(["row"])
    return rows.join(spark.read.parquet(folder), "row", "left_anti").select(docs.columns)


@whole_rows
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    rows = simhash.near_duplicates(docs)
    rows.write.parquet(folder := new_work_dir(spark, "near-copies"))
    rows = spark.read.parquet(folder)
    first = rows.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component_id").agg(F.min("text_key").alias("first_key"))
    others = rows.join(first.withColumnRenamed("component_id", "component"), F.col("component_id").eqNullSafe(F.col("component"))).where(
        ~(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("first_key")))
    )
    others.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).write.parquet(folder := new_work_dir(spark, "dropped-copies"))
    dropped = spark.read.parquet(folder)
    return docs.join(dropped, docs.doc_id.eqNullSafe(F.col("id")) & (text_key() == F.col("key")), "left_anti")


@whole_rows
def mix_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until good and poor texts have their shares of the tokens; none is dropped."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rates = mixing.mixture(docs, labels, QUALITY_WEIGHTS, least_rate=1.0)
    often = rates.where("copies > 1").groupBy("doc_id", "text_key").agg(F.max("copies").alias("copies"))
    often.write.parquet(folder := new_work_dir(spark, "copies"))
    often = spark.read.parquet(folder).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "copies")
    met = docs.join(often, docs.doc_id.eqNullSafe(F.col("id")) & (text_key() == F.col("key")), "left")
    return met.withColumn("copy", F.explode(F.expr("sequence(1, coalesce(copies, 1))"))).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 2048."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("mixing", mix_by_quality),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(folder := new_work_dir(spark, f"corpus-{name.replace(' ', '-')}"))
        docs = spark.read.parquet(folder)
    return docs
