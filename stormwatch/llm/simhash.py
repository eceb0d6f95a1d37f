"""Near-duplicates by SimHash fingerprints that differ in at most two bits.

A 64-bit fingerprint is cut into two halves.  If two fingerprints differ in at
most two bits, one half differs in at most one, so the two share at least one of
the 64 variants made by blanking one bit of one half.  Distinct fingerprints are
indexed under their variants, joined on equal variants and verified.

Very many fingerprints of near copies can meet under one variant.  Instead of
comparing all of these with each other, each is filed under the 65 values at most
one bit away from it: two fingerprints share such a value exactly when they differ
in at most two bits, and at most 65 can share one, so every link is found through
groups of bounded size.

Words are runs without ASCII white space, A-Z lower-cased.  A text with fewer
words than a shingle gives its whole word sequence; a text without words (null or
empty) has the fingerprint zero and is linked like any other.  Repeated or null
``doc_id`` values are allowed (null only when no other id is in the group); an
empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormwatch.llm.batches import map_batches, slices, text_key, with_bytes
from stormwatch.llm.components import connected_components
from stormwatch.session import new_work_dir

SHINGLES_AT_ONCE = 1 << 15

# Fingerprints under one variant beyond which they are linked through shared
# neighbouring values instead of pair by pair.  Both ways give the same links.
COMPARED_PAIRWISE = 16


def fingerprint(data: bytes, shingle: int = 3) -> int:
    """SimHash of a text: a bit is set if it is set in over half the shingle hashes."""
    from xxhash import xxh64_intdigest

    words = data.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxh64_intdigest(b" ".join(words), 42)
    count = len(words) - shingle + 1
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, count, SHINGLES_AT_ONCE):
        n = min(SHINGLES_AT_ONCE, count - k)
        shingles = map(b" ".join, zip(*(words[k + i : k + i + n] for i in range(shingle))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_key and the fingerprint (as a signed long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            found = [fingerprint(x, shingle) for x in batch.column("data").to_pylist()]
            prints = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), prints], names=["doc_id", "text_key", "fingerprint"])

    keyed = with_bytes(docs.withColumn("text_key", text_key()), "doc_id", "text_key")
    return map_batches(keyed, compute, "doc_id long, text_key long, fingerprint long")


def variants(prints: DataFrame) -> DataFrame:
    """fingerprint, variant: each half with one of its bits blanked, 64 in all."""
    each = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("k"))
    return each.select("fingerprint", F.expr(
        "(CAST(k AS BIGINT) << 32) | "
        "(((fingerprint >> (32 * (k DIV 32))) & 4294967295L) & ~(1L << (k % 32)))"
    ).alias("variant"))


def shared_variants(prints: DataFrame) -> DataFrame:
    """fingerprint, variant and size of every variant that ``size`` > 1 fingerprints share.

    Spark takes the 64 variants of a fingerprint for one small row and would send their table
    whole through the driver, so a merge join is asked for.
    """
    # Few tasks read the small table of fingerprints, but 64 times as many rows leave it.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = variants(prints.repartition(tasks, "fingerprint"))
    shared = every.groupBy("variant").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return every.hint("merge").join(shared, "variant")


def close_pairs(met: DataFrame) -> DataFrame:
    """Pairs (a, b) at most two bits apart among the fingerprints under each variant.

    Stored variants repeat so much that their files are far smaller than their rows, hence
    the merge join here too.
    """
    left, right = (met.select("variant", F.col("fingerprint").alias(name)) for name in "ab")
    return left.hint("merge").join(right, "variant").where("a < b AND bit_count(a ^ b) <= 2").select("a", "b")


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that connect all at most two bits apart."""
    spark = prints.sparkSession
    shared_variants(prints).write.parquet(folder := new_work_dir(spark, "variants"))
    met = spark.read.parquet(folder)
    pairs = close_pairs(met.where(F.col("size") <= COMPARED_PAIRWISE))
    many = met.where(F.col("size") > COMPARED_PAIRWISE).select("fingerprint").distinct()
    near = many.select("fingerprint", F.explode(F.expr(
        "concat(array(fingerprint), transform(sequence(0, 63), k -> fingerprint ^ (1L << k)))"
    )).alias("value"))
    met_near = near.groupBy("value").agg(F.collect_list("fingerprint").alias("group"), F.min("fingerprint").alias("a")).where("size(group) > 1")
    return pairs.unionByName(met_near.select("a", F.explode("group").alias("b")).where("a <> b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_key, fingerprint (16 hex digits) and component_id of every row.

    ``component_id`` is the smallest doc_id that can be reached through links.
    """
    spark = docs.sparkSession
    fingerprints(docs, shingle).write.parquet(folder := new_work_dir(spark, "fingerprints"))
    rows = spark.read.parquet(folder)
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    prints.write.parquet(folder := new_work_dir(spark, "distinct-fingerprints"))
    prints = spark.read.parquet(folder)
    parts = connected_components(links(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    named = prints.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
