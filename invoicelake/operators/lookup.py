"""Many-to-one lookups of probes against versioned dimension tables.

A version is valid on ``[valid_from, valid_to)`` (``valid_to`` null for the
current one) and versions of one key never overlap, so each probe matches
at most one version and a left join never drops or multiplies a probe.

Join strategy: the version table is materialised (which also cuts its
lineage) and measured: its row count and the bytes of its values.  A table
within ``broadcast_bytes`` is broadcast, so the probes are never shuffled.  Beyond that the join is a sort-merge join
on ``(key, salt)``: the probes of each key are counted, and those of a key with more than
``hot_probes`` get a salt from a hash of their identity.  Only the versions of such keys are
copied, once per salt, so a hot key is spread over ``salt_buckets`` tasks and the others
cost no more than in a plain join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.session import shared_root

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_SALT_BUCKETS = 32
DEFAULT_HOT_PROBES = 1_000_000
# Per-row overhead assumed on top of the value bytes (row header, offsets).
ROW_OVERHEAD_BYTES = 64


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so
    later actions neither recompute it nor depend on its lineage.  The
    output partitioning is kept.  ``df`` is cached while the checkpoint is
    written, because writing it is a second job that would otherwise
    compute ``df`` again."""
    shared_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


# Bytes of a fixed-width value by Spark type name.
_FIXED_SIZES = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4, "long": 8,
                "double": 8, "timestamp": 8, "timestamp_ntz": 8, "decimal": 16}


def table_bytes(df: DataFrame) -> int:
    """Upper estimate of the in-memory size of ``df``: value bytes (strings
    and binaries by length, other columns by their fixed size) plus a fixed
    overhead per row, from one aggregate over the table."""
    sizes = []
    for f in df.schema.fields:
        name = f.dataType.typeName()
        if name in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        else:
            sizes.append(F.lit(_FIXED_SIZES.get(name, 16)))
    total = F.lit(ROW_OVERHEAD_BYTES)
    for size in sizes:
        total = total + size
    value = df.agg(F.sum(total.cast("bigint"))).first()[0]
    return int(value or 0)


def hot_keys(probes: DataFrame, key: str, hot_probes: int) -> DataFrame:
    """``hot_key``: the keys of more than ``hot_probes`` probes.  There is at most one for
    every ``hot_probes`` probes, which keeps the table small enough to broadcast."""
    counts = probes.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("hot_key")).count()
    return materialize(counts.where(F.col("count") > hot_probes).select("hot_key"))


def salted_versions(versions: DataFrame, key: str, hot: DataFrame, salt_buckets: int) -> DataFrame:
    """The versions with ``_lk_vsalt``: one copy per salt for a hot key, one row with salt 0 for any other."""
    last = F.when(F.col("hot_key").isNotNull(), salt_buckets - 1).otherwise(0)
    return (versions.join(F.broadcast(hot), F.col(key) == F.col("hot_key"), "left")
            .withColumn("_lk_vsalt", F.explode(F.sequence(F.lit(0), last))).drop("hot_key"))


def interval_lookup(probes: DataFrame, versions: DataFrame, probe_key: Column, version_key: str,
                    at: Column, salt_of: list[str], broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                    salt_buckets: int = DEFAULT_SALT_BUCKETS, measured: int | None = None,
                    hot_probes: int = DEFAULT_HOT_PROBES) -> DataFrame:
    """Left-join every probe to the version of its key valid at ``at``.

    ``versions`` needs ``version_key``, ``valid_from`` and ``valid_to``; its
    other columns are the payload and must not clash with probe columns.
    ``salt_of`` names probe columns that identify a probe (used only on the
    salted path).  ``measured`` is :func:`table_bytes` of the versions when
    already known.
    """
    n = table_bytes(versions) if measured is None else measured
    pk, t = "_lk_key", "_lk_at"
    p = probes.withColumn(pk, probe_key).withColumn(t, at)
    in_range = ((F.col("valid_from") <= F.col(t))
                & (F.col("valid_to").isNull() | (F.col(t) < F.col("valid_to"))))
    if n <= broadcast_bytes:
        v = F.broadcast(versions.withColumnRenamed(version_key, "_lk_vkey"))
        cond = (F.col(pk) == F.col("_lk_vkey")) & in_range
        out = p.join(v, cond, "left")
    else:
        hot = hot_keys(p.select(pk), pk, hot_probes)
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_of]), F.lit(salt_buckets)).cast("int")
        p = (p.join(F.broadcast(hot.withColumnRenamed("hot_key", "_lk_hot")), F.col(pk) == F.col("_lk_hot"), "left")
             .withColumn("_lk_salt", F.when(F.col("_lk_hot").isNotNull(), salt).otherwise(0)).drop("_lk_hot"))
        v = salted_versions(versions.withColumnRenamed(version_key, "_lk_vkey"), "_lk_vkey", hot, salt_buckets)
        cond = ((F.col(pk) == F.col("_lk_vkey")) & (F.col("_lk_salt") == F.col("_lk_vsalt"))
                & in_range)
        out = p.join(v, cond, "left").drop("_lk_salt", "_lk_vsalt")
    return out.withColumn("_lk_found", F.col("_lk_vkey").isNotNull()).drop(
        pk, t, "_lk_vkey", "valid_from", "valid_to")
