"""Shards laid out along a Hilbert curve.

Each of several metadata columns is cut into cells of about equal numbers of rows.  A Hilbert
curve visits all combinations of cells so that neighbours on the curve are
neighbours in every dimension.  Rows are sorted by their place on the curve and
cut into runs of equal length, so that a file covers a small range of each
dimension, and a reader that filters by any of them skips most files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.session import run_folder


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points (one a row) with coordinates of ``bits`` bits."""
    x = cells.astype(np.int64).T.copy()
    dimensions = len(x)
    step = 1 << (bits - 1)
    while step > 1:  # undo the turns and flips of each smaller cube
        low = step - 1
        for i in range(dimensions):
            flip = x[i] & step != 0
            swapped = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swapped)
            x[i] ^= swapped
        step >>= 1
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        turn = np.where(x[-1] >> shift & 1, turn ^ ((1 << shift) - 1), turn)
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for i in range(dimensions):
            index = (index << 1) | (x[i] >> bit & 1)
    return index


def quantised(rows: DataFrame, dimensions: list[Column], bits: int) -> Column:
    """An array with the cell of each dimension, from approximate quantiles of all rows.
    Nulls are in cell 0."""
    at = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = rows.agg(*[F.percentile_approx(d.cast("double"), at, 2000).alias(str(i)) for i, d in enumerate(dimensions)]).first()

    def cell(dimension: Column, own: list[float] | None) -> Column:
        passed = F.filter(F.array(*map(F.lit, own or [])).cast("array<double>"), lambda cut: cut < dimension.cast("double"))
        return F.coalesce(F.size(F.when(dimension.isNotNull(), passed)), F.lit(0))

    return F.array(*[F.greatest(cell(d, own), F.lit(0)) for d, own in zip(dimensions, cuts)])


def numbered_along_curve(spark: SparkSession, rows: DataFrame, dimensions: list[Column], ties: list[str],
                         bits: int = 5) -> DataFrame:
    """``rows`` with ``curve``, their place on the Hilbert curve through the
    ``dimensions``, and ``position``, their number from 0 in the order of the curve.

    Rows in one place are ordered by the columns ``ties``, so that one place may
    hold any share of all rows.  Order and numbers come from a sort across all
    tasks and the sizes of its parts, not from one task.
    """

    count = len(dimensions)

    @F.arrow_udf("bigint")
    def curve(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for cells in batches:
            values = cells.flatten().to_numpy(zero_copy_only=False).reshape(len(cells), count)
            yield pa.array(hilbert_index(values, bits))

    folder = run_folder(spark, "curve")
    placed = rows.withColumn("curve", curve(quantised(rows, dimensions, bits)))
    (placed.repartitionByRange("curve", *ties).sortWithinPartitions("curve", *ties)
     .withColumn("_nth", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted"))
    part = F.shiftrightunsigned("_nth", 33)
    stored = spark.read.parquet(f"{folder}/sorted").withColumn("_part", part)
    sizes = sorted((r[0], r[1]) for r in stored.groupBy("_part").count().collect())  # one row a task of the sort
    starts = {p: sum(n for _, n in sizes[:i]) for i, (p, _) in enumerate(sizes)}
    if not starts:
        return stored.withColumn("position", F.lit(0).cast("bigint")).drop("_nth", "_part")
    start = F.element_at(F.create_map(*[F.lit(x) for pair in starts.items() for x in pair]), F.col("_part"))
    within = F.col("_nth") - F.shiftleft("_part", 33)
    return stored.withColumn("position", (start + within).cast("bigint")).drop("_nth", "_part")


def equal_runs(position: Column, total: int, shards: int) -> tuple[Column, Column]:
    """Shard and slot of a position if ``total`` rows are cut into ``shards``
    runs whose lengths differ by one at most."""
    short, longer = divmod(total, shards)
    edge = longer * (short + 1)
    early = position < edge
    shard = F.when(early, F.floor(position / (short + 1))).otherwise(longer + F.floor((position - edge) / max(1, short)))
    slot = F.when(early, position % (short + 1)).otherwise((position - edge) % max(1, short))
    return shard.cast("int"), slot.cast("bigint")


def shard_ranges(sharded: DataFrame, columns: list[str]) -> DataFrame:
    """Per shard its rows and the smallest and largest value of each column,
    by which a reader chooses the shards it needs."""
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *[
        f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))])
