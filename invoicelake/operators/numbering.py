"""Gaps in the numbering of invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.operators.lookup import materialize
from invoicelake.operators.sequence import next_in_sequence

NUMBERED = r"\A([0-9]{4})-([0-9]{1,18})\z"  # such as 2026-0001: series and number


def missing_invoice_numbers(invoices: DataFrame) -> DataFrame:
    """Each unbroken run of numbers that no ``invoice_id`` of its series has, between two that ids have.

    Leading zeros of a number don't count, and ids of another form are left out.  One series may hold most invoices, so
    the numbers are sorted in ranges, and only the ends of the ranges are compared in one place.
    """
    part = lambda group: F.regexp_extract("invoice_id", NUMBERED, group)
    numbers = (invoices.where(F.col("invoice_id").rlike(NUMBERED)).select(part(1).alias("series"), part(2).cast("bigint").alias("number"))
               .distinct().repartitionByRange("series", "number").withColumn("range", F.spark_partition_id()))
    following = next_in_sequence(materialize(numbers), ["series"], ["number"], "number", "next", F.col("range"))
    return following.where("next > number + 1").select(
        "series", (F.col("number") + 1).alias("first_missing"), (F.col("next") - 1).alias("last_missing"),
        (F.col("next") - F.col("number") - 1).alias("missing"))
