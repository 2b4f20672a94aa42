"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is joined to) for every node
    of the links ``a``, ``b``; a node without links to others has no row.

    Every pass ties the larger neighbours of each node to its smallest
    neighbour, then each node and its smaller neighbours to the smallest of them, until nothing
    moves; chains shrink to stars in a number of passes that grows with the logarithm
    of their length.  Passes are written below ``folder``, so that a
    lost executor costs no more than the pass at hand.
    """
    ordered = lambda df: (df.where(F.col("a") != F.col("b"))
                          .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    step = 0

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        nonlocal step
        step += 1
        df.write.parquet(f"{folder}/links-{step}")
        kept = spark.read.parquet(f"{folder}/links-{step}")
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = stored(ordered(links))
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = ordered(large)
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
        edges, now = stored(ordered(small))
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
