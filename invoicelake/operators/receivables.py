"""Reports on the invoice register, in which every invoice counts once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.operators.reports import money_sum


def receivables_aging(register: DataFrame, as_of: date | None = None) -> DataFrame:
    """Open invoices and their amount for each seller, currency and stretch of days overdue.

    An invoice is open unless its status is PAID, in any letter case.  Days count from the due date to ``as_of``, by
    default the day on which the last invoice came; without a real due date the bucket is ``unknown``.
    """
    if as_of is None:
        day = register.agg(F.to_date(F.max("modified_at")).alias("as_of"))
        dated = register.crossJoin(F.broadcast(day))  # a single row
    else:
        dated = register.withColumn("as_of", F.lit(as_of))
    due = F.when(F.col("due_date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("due_date").try_cast("date"))
    days = F.date_diff("as_of", due)
    bucket = (F.when(days.isNull(), "unknown").when(days <= 0, "not due").when(days <= 30, "1-30").when(days <= 60, "31-60")
              .when(days <= 90, "61-90").otherwise(">90"))
    is_open = F.coalesce(F.upper("status") != "PAID", F.lit(True))
    return dated.where(is_open).groupBy("seller_ssn", "currency", bucket.alias("bucket")).agg(
        F.count("*").alias("invoices"), money_sum(F.coalesce("total_amount", F.lit(0.0))).alias("open_amount"))


def seller_sales_reconciliation(versions: DataFrame, register: DataFrame) -> DataFrame:
    """For each seller and currency the sales that the seller reported and those invoiced.

    ``versions`` has one row a seller message; an amount in it that isn't a plain decimal number adds nothing.
    Both sides are added up in one grouping, in which a missing currency is a group like any other.
    """
    amount = F.when(F.col("totalAmount").rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), F.col("totalAmount").cast("double"))
    no_amount = F.lit(0.0)
    reported = versions.select("ssn", "currency", F.lit(1).alias("sale"), F.coalesce(amount, no_amount).alias("reported"),
                               F.lit(0).alias("invoice"), no_amount.alias("invoiced"))
    invoiced = register.where(F.col("seller_ssn").isNotNull()).select(
        F.col("seller_ssn").alias("ssn"), "currency", F.lit(0).alias("sale"), no_amount.alias("reported"),
        F.lit(1).alias("invoice"), F.coalesce("total_amount", no_amount).alias("invoiced"))
    return reported.unionByName(invoiced).groupBy("ssn", "currency").agg(
        F.sum("sale").alias("reported_sales"), money_sum("reported").alias("reported_amount"),
        F.sum("invoice").alias("invoices"), money_sum("invoiced").alias("invoiced_amount"))
