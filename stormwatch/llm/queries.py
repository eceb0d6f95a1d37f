"""Jobs over a folder of corpus tables (``documents``, ``labels``, ``pages``, ``embeddings``).

Each takes a session and the folder, applies one operator to the whole table with
production settings, and returns its full result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.llm import (
    exact_dedup, fill_in_middle, language, long_repeats, main_text, mixing, neighbours, packing, repeats, simhash, token_files, toxicity, whitening,
)
from stormwatch.llm.tokens import tokenizer_file
from stormwatch.session import new_work_dir

# Shares of the tokens that poor and good documents should have.
QUALITY_WEIGHTS = [0.1, 0.9]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids as Arrow sequence files and describe them from the files."""
    folder = new_work_dir(spark, "token-files")
    files = token_files.write_token_files(_table(spark, sf_dir, "documents"), folder, tokenizer_file())
    return token_files.read_token_documents(spark, files)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates of every document, through a new digest index."""
    index = exact_dedup.DigestIndex(spark, f"digest_index_{uuid.uuid4().hex}", new_work_dir(spark, "digest-index"))
    return exact_dedup.deduplicate(_table(spark, sf_dir, "documents"), index)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's ids packed into sequences of at most 2048."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file())


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by fingerprints at most two bits apart."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents")).drop("text_key")


def domain_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates at which all documents are used so that 90% of the tokens are of good quality.

    The two domains are the quality labels: 0 for poor and 1 for good texts.
    """
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return mixing.mixture(_table(spark, sf_dir, "documents"), labels, QUALITY_WEIGHTS).drop("text_key")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang", F.coalesce(fold == 2, F.lit(False)).alias("held_out"))
    model = language.fit(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).drop("text")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document: 0 harmless, 1 toxic, 2 among the worse half of toxic texts."""
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    docs = _table(spark, sf_dir, "documents")
    return toxicity.grade_severity(docs, toxicity.fit(docs, labels))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth row, searched among all rows."""
    return neighbours.nearest(_table(spark, sf_dir, "embeddings"), "vec_id % 20 = 0")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier one holds."""
    return repeats.remove_repeats(_table(spark, sf_dir, "documents")).drop("kept")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_table(spark, sf_dir, "pages"))


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document arranged for fill-in-the-middle training, checked by restoring its text."""
    return fill_in_middle.check_pieces(fill_in_middle.output_pieces(_table(spark, sf_dir, "documents")))


def long_repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the bytes of 200-byte strings that also stand elsewhere."""
    return long_repeats.remove_long_repeats(_table(spark, sf_dir, "documents")).drop("kept")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their 32 leading principal components, each with variance one."""
    return whitening.whiten(_table(spark, sf_dir, "embeddings"))
