"""Approximate nearest neighbours by inner product: a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again at the median of a
random direction, that between two of them.  The forest is sent to all tasks and files every vector under one
leaf per tree.  A query walks all trees through one shared priority queue, nearest
split first, until it has collected enough leaves; queries and vectors then meet leaf
by leaf, each query keeps its best candidates, and these are ranked by their exact inner product.

Equal vectors are searched once.  Of each distinct vector only as many ids are kept as
an answer can hold, smallest first, so a vector that a third of the rows share costs no
more than any other.  To serve the largest inner product rather than the smallest angle,
vectors of unequal length get one more coordinate that makes them equally long.

Vectors that are null or all zero, or that hold null or non-finite numbers, and vectors of
another dimension than most, take no part; neither do rows with a null id.  Of rows
repeated with one id and vector one counts.  Ties go to the smaller id.  With fewer
candidates than asked for, all of the visited ones are returned; a table that fits the
sample of one leaf is searched in full.  An empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormwatch.llm.batches import map_batches
from stormwatch.session import new_work_dir

# About so many queries of one leaf, and so many of its vectors, are in memory at once.
QUERIES_AT_ONCE = 4096
VECTORS_AT_ONCE = 16384
# Scores computed in another order differ by less than this share of the largest.
ROUNDING = 1e-12


@dataclass
class Forest:
    """Splits of all trees in flat arrays; a child below zero is leaf -child - 1."""

    directions: np.ndarray
    cuts: np.ndarray
    children: np.ndarray  # splits x 2
    roots: list[int]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree: vectors x trees."""
        out = np.empty((len(vectors), len(self.roots)), dtype=np.int64)
        for tree, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                node = at[inner]
                side = np.einsum("ij,ij->i", vectors[inner], self.directions[node]) > self.cuts[node]
                at[inner] = self.children[node, side.astype(int)]
            out[:, tree] = -at - 1
        return out

    def search(self, query: np.ndarray, leaves: int) -> list[int]:
        """The ``leaves`` most promising leaves of all trees together."""
        margins = (self.directions @ query - self.cuts).tolist()
        children = self.children.tolist()
        queue = [(0.0, root) for root in self.roots]
        heapq.heapify(queue)
        found: list[int] = []
        while queue and len(found) < leaves:
            worst, node = heapq.heappop(queue)
            while node >= 0:
                side = margins[node] > 0
                heapq.heappush(queue, (max(worst, abs(margins[node])), children[node][not side]))
                node = children[node][side]
            found.append(-node - 1)
        return found


def grow(sample: np.ndarray, trees: int, leaf_size: int, seed: int = 7) -> Forest:
    """A forest over ``sample``; equal vectors always share their leaves."""
    random = np.random.default_rng(seed)
    directions, cuts, children, roots, leaves = [], [], [], [], 0
    for _ in range(trees):
        root: list[int] = []
        todo = [(np.arange(len(sample)), root, 0)]
        while todo:
            rows, parent, side = todo.pop()
            if len(rows) > leaf_size:
                one, other = sample[random.choice(rows, 2, replace=False)]
                direction = (one - other) / np.linalg.norm(one - other)
            else:
                direction = np.zeros(sample.shape[1])
            along = sample[rows] @ direction
            cut = np.median(along) if len(rows) else 0.0
            above = along > cut
            if len(rows) <= leaf_size or not above.any():
                leaves += 1
                node = -leaves
            else:
                node = len(cuts)
                directions.append(direction)
                cuts.append(cut)
                children.append([0, 0])
                todo += [(rows[~above], children[node], 0), (rows[above], children[node], 1)]
            if parent is root:
                root.append(node)
            else:
                parent[side] = node
        roots += root
    width = sample.shape[1]
    return Forest(np.array(directions).reshape(-1, width), np.array(cuts), np.array(children, dtype=np.int64).reshape(-1, 2), roots)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def meetings(visits: DataFrame, filed: DataFrame, parts: int, most: int = QUERIES_AT_ONCE) -> tuple[DataFrame, DataFrame]:
    """Queries and stored vectors with leaf, part and block, the groups in which they meet.

    ``visits`` has number, vector and the list ``leaves`` of each query, ``filed`` has leaf,
    number and vector.  A leaf's vectors are split into ``parts`` and its queries into blocks
    of about ``most``; each block meets each part once.
    """
    visits = visits.select(F.explode("leaves").alias("leaf"), "number", "vector")
    blocks = F.broadcast(visits.groupBy("leaf").agg(F.ceil(F.count("*") / most).alias("blocks")))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    asked = visits.join(blocks, "leaf").select(
        "leaf", every(F.lit(parts).cast("long")).alias("part"), F.pmod(F.xxhash64("number"), "blocks").alias("block"), "number", "vector"
    )
    stored = filed.join(blocks, "leaf").select("leaf", (F.col("number") % parts).alias("part"), every(F.col("blocks")).alias("block"), "number", "vector")
    return asked, stored


def nearest(
    vectors: DataFrame,
    queries: str,
    k: int = 20,
    trees: int = 12,
    leaf_size: int = 1024,
    search_leaves: int = 56,
    sample_rows: int = 50_000,
) -> DataFrame:
    """The ``k`` nearest other rows of every row that the condition ``queries`` selects.

    With the default settings a query is compared with about half of a table of 50,000
    evenly spread vectors, which finds over nine in ten true neighbours; clustered vectors
    need fewer leaves.

    ``vectors`` has vec_id and embedding.  At most ``sample_rows`` vectors shape the forest;
    all are filed and searched.  In a much larger table each leaf is kept in several parts of
    about ``VECTORS_AT_ONCE`` vectors, and its queries come in blocks, so that no task holds more; raise
    ``sample_rows`` with the table to have more leaves instead.
    Returns query_id, rank (from 1), vec_id and score.
    """
    spark = vectors.sparkSession
    numbers = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.expr(queries).alias("asks"))
    sound = numbers.where(
        "vec_id IS NOT NULL AND vector IS NOT NULL AND exists(vector, x -> x <> 0) "
        "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity') AND NOT isnan(x))"
    )
    usual = sound.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sound = sound.where(F.size("vector") == usual.width)
    # Adding zero turns -0.0 into 0.0, so equal vectors have equal keys.
    sound = sound.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    sound = sound.withColumn("key", F.unhex(F.sha2(F.to_json("vector"), 256)))
    smallest = Window.partitionBy("key").orderBy("vec_id")
    members = sound.dropDuplicates(["key", "vec_id"]).withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    distinct = members.groupBy("key").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = distinct.withColumn("squared", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    distinct = distinct.withColumn("number", F.monotonically_increasing_id())
    distinct.write.parquet(folder := new_work_dir(spark, "distinct-vectors"))
    distinct = spark.read.parquet(folder)
    longest, count = distinct.agg(F.max("squared"), F.count("*")).first()
    parts = -(-count * leaf_size // (sample_rows * VECTORS_AT_ONCE))
    margin = ROUNDING * longest

    sample = distinct.orderBy("key").limit(sample_rows).select("vector", "squared").toArrow().combine_chunks()
    width = usual.width

    def equally_long(rows: np.ndarray, squared: np.ndarray) -> np.ndarray:
        return np.column_stack((rows, np.sqrt(np.maximum(longest - squared, 0.0)))) / np.sqrt(longest)

    shaping = np.concatenate([_matrix(c) for c in sample["vector"].chunks])
    forest = spark.sparkContext.broadcast(grow(equally_long(shaping, sample["squared"].to_numpy()), trees, leaf_size))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.value.leaves(equally_long(_matrix(batch.column("vector")), batch.column("squared").to_numpy()))
                rows = pa.array(np.repeat(np.arange(len(leaves)), leaves.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves.ravel()), batch.column("number").take(rows), batch.column("vector").take(rows)], names=["leaf", "number", "vector"]
                )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = np.column_stack((_matrix(batch.column("vector")), np.zeros(batch.num_rows)))
                points /= np.linalg.norm(points, axis=1, keepdims=True)
                found = pa.array([forest.value.search(p, search_leaves) for p in points], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([found, batch.column("number"), batch.column("vector")], names=["leaves", "number", "vector"])

    def meet(leaf: tuple, asked: pa.Table, filed: pa.Table) -> pa.Table:
        """The best k + 1 vectors of one part of a leaf for each query of a block that visits it."""
        out = []
        if asked.num_rows and filed.num_rows:
            stored = filed["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            for begin in range(0, asked.num_rows, 1024):
                part = asked.slice(begin, 1024)
                points = part["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
                scores = points @ stored.T
                # Equal scores at the border stay in, so that ties can go to the smaller id.
                border = np.partition(scores, -min(k + 1, len(stored)), axis=1)[:, -min(k + 1, len(stored))]
                row, column = np.nonzero(scores >= border[:, None] - margin)
                out.append(pa.table({"asking": part["number"].take(pa.array(row)), "number": filed["number"].take(pa.array(column)), "near": scores[row, column]}))
        return pa.concat_tables(out) if out else pa.table({"asking": pa.array([], pa.int64()), "number": pa.array([], pa.int64()), "near": pa.array([], pa.float64())})

    asking = sound.where("asks").select("vec_id", "key").distinct().join(distinct.select("key", "number"), "key").drop("key")
    asking.write.parquet(folder := new_work_dir(spark, "queries"))
    asking = spark.read.parquet(folder)
    asked = distinct.join(asking, "number", "left_semi").select("number", "vector")
    filed = map_batches(distinct.select("number", "vector", "squared"), file, "leaf long, number long, vector array<double>")
    visits = map_batches(asked, ask, "leaves array<long>, number long, vector array<double>")
    visits.write.parquet(folder := new_work_dir(spark, "visits"))
    visits, filed = meetings(spark.read.parquet(folder), filed, parts)
    group = ["leaf", "part", "block"]
    met = visits.groupBy(*group).cogroup(filed.groupBy(*group)).applyInArrow(meet, "asking long, number long, near double")
    met.groupBy("asking", "number").agg(F.max("near").alias("near")).write.parquet(folder := new_work_dir(spark, "candidates"))
    candidates = spark.read.parquet(folder)
    # Only the best k + 1 of each query, and what ties with the last of them, can be answers.
    falling = Window.partitionBy("asking").orderBy(F.desc("near"))
    borders = candidates.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= k + 1).groupBy("asking").agg(F.min("near").alias("border"))
    good_enough = (candidates.asking == F.col("query")) & (candidates.near >= F.col("border") - 2 * margin)
    pairs = candidates.join(borders.withColumnRenamed("asking", "query"), good_enough).select("asking", "number")

    scored = (
        pairs.join(distinct.select("number", "ids", F.col("vector").alias("b")), "number")
        .join(distinct.select(F.col("number").alias("asking"), F.col("vector").alias("a")), "asking")
        .select("asking", "ids", F.aggregate(F.zip_with("a", "b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x).alias("score"))
    )
    best = Window.partitionBy("asking").orderBy(F.desc("score"), "vec_id")
    # One more than asked for, since a query is not its own neighbour.
    answers = scored.select("asking", "score", F.explode("ids").alias("vec_id")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answers = answers.groupBy("asking").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    others = asking.withColumnRenamed("number", "asking").join(answers, "asking").select(
        F.col("vec_id").alias("query_id"), F.expr(f"slice(filter(found, f -> f.vec_id <> vec_id), 1, {k})").alias("found")
    )
    return others.select("query_id", F.posexplode("found").alias("rank", "found")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score"
    )
