"""Order-dependent helpers that stay parallel on skewed or unkeyed data.

A plain window over a whole table, or over one very hot key, runs in a
single task.  These helpers split the order into buckets (ranges of the
order column), do the per-row work inside ``(key, bucket)`` partitions and
stitch bucket boundaries together through a small per-bucket summary, whose
size is bounded by the number of buckets, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
                bucket_size: int = 1 << 16) -> DataFrame:
    """Adds ``out_col`` = max of ``value_col`` over all rows whose
    ``order_col`` is not above this row's (a running maximum in order).

    ``order_col`` must be an integer; rows are split into ranges of
    ``bucket_size`` values, so no task sees more than one range.  The
    per-range maxima come from the same windowed pass (both branches share
    one shuffle), and one ordered pass over those maxima gives each range
    the maximum of the ranges before it.
    """
    bucket = "_rm_bucket"
    w = Window.partitionBy(bucket).orderBy(order_col)
    windowed = (df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(bucket_size)))
                .withColumn("_rm_within", F.max(value_col).over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .withColumn("_rm_first", F.lag(F.lit(1)).over(w).isNull())
                .withColumn("_rm_bucket_max", F.max(value_col).over(Window.partitionBy(bucket))))
    per_bucket = windowed.where("_rm_first").select(bucket, "_rm_bucket_max")
    # One row per range: a single ordered pass over them is cheap.
    earlier = per_bucket.select(
        bucket,
        F.max("_rm_bucket_max").over(
            Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)).alias("_rm_before"))
    return (windowed.join(earlier, bucket, "left")
            .withColumn(out_col, F.greatest("_rm_within", "_rm_before"))
            .drop(bucket, "_rm_within", "_rm_before", "_rm_first", "_rm_bucket_max"))


def next_in_sequence(df: DataFrame, keys: list[str], order: list[str], value_col: str,
                     out_col: str, bucket: Column) -> DataFrame:
    """Adds ``out_col`` = ``value_col`` of the next row of the same key in
    ``order``; null for the last row of a key.

    ``bucket`` must not decrease along ``order`` (a range of the leading
    order column, such as its day).  Rows are windowed per ``(key, bucket)``;
    the last row of a bucket takes the first value of the key's next bucket
    from a per-bucket summary, which is taken from the same windowed pass so
    the input is read once.
    """
    b = "_seq_bucket"
    w = Window.partitionBy(*keys, b).orderBy(*order)
    windowed = (df.withColumn(b, bucket)
                .withColumn("_seq_next", F.lead(F.struct(F.col(value_col).alias("v"))).over(w))
                .withColumn("_seq_first_row", F.lag(F.lit(1)).over(w).isNull()))
    # The first row of each (key, bucket) is marked with lag rather than a
    # rank filter, which Catalyst would push below the shuffle as a
    # per-group limit; this way both branches share one shuffle of the input.
    firsts = windowed.where("_seq_first_row").select(*keys, b, F.col(value_col).alias("_seq_first"))
    following = firsts.select(
        *keys, b,
        F.lead("_seq_first").over(Window.partitionBy(*keys).orderBy(b)).alias("_seq_following"))
    joined = windowed.join(following, keys + [b], "left")
    return (joined.withColumn(out_col, F.when(F.col("_seq_next").isNotNull(), F.col("_seq_next.v"))
                              .otherwise(F.col("_seq_following")))
            .drop(b, "_seq_next", "_seq_following", "_seq_first_row"))
