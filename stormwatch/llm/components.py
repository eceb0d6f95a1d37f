"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormwatch.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a long, b long) to one row per linked node: node, component.

    ``component`` is the smallest node reachable.  Large-star and small-star
    steps alternate until nothing changes: each joins the links with the
    smallest neighbour of every node, so no node's neighbours are gathered and a
    node with very many links is split by adaptive execution.  Every step is
    written to the shared work folder, which cuts the lineage.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame) -> tuple[DataFrame, tuple]:
        frame.write.parquet(folder := new_work_dir(spark, "components"))
        frame = spark.read.parquet(folder)
        return frame, tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    upper, lower = F.greatest("a", "b"), F.least("a", "b")
    current, state = stored(links.where("a <> b").select(upper.alias("a"), lower.alias("b")).distinct())
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")),
            F.struct(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b")),
        )).alias("link")).select("link.*").where("a <> b").distinct()
        current, after = stored(small)
        if after == state:
            break
        state = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
