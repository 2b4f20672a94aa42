"""Sales and data-quality reports over envelopes and results rows.

Money is summed through DECIMAL(38, 10) and cast back to DOUBLE, so a total
does not depend on the order in which partitions are combined; amounts too
large for that are summed as they are.  Every
aggregation is a plain ``groupBy``, combined map-side before the shuffle, so
a hot city or seller costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.functions import json as J
from invoicelake.operators.envelopes import PROCESSED

MONEY_SCALE = 10
LARGEST_EXACT = 1e15  # leaves room for 10^13 such amounts in a sum


def money_sum(c: str | Column) -> Column:
    """Sum of a DOUBLE money column, independent of the order of its rows but
    for amounts beyond ``LARGEST_EXACT``."""
    col = F.col(c) if isinstance(c, str) else c
    ordinary = F.abs(col) < LARGEST_EXACT
    exact = F.sum(F.when(ordinary, col).cast(f"decimal(38,{MONEY_SCALE})")).cast("double")
    rest = F.sum(F.when(~ordinary, col))
    return F.coalesce(exact + rest, exact, rest)


def top_sales_per_city(results: DataFrame) -> DataFrame:
    """Total per seller city (null city is a group), largest first, ties by
    city with null last."""
    return (results.groupBy("city").agg(money_sum("totalAmount").alias("totalAmount"))
            .orderBy(F.desc("totalAmount"), F.asc_nulls_last("city")))


def top_salesman_country(results: DataFrame) -> DataFrame:
    """Total per salesperson name and country (names, not SSNs, group)."""
    return (results.groupBy("salesman", "country").agg(money_sum("totalAmount").alias("totalAmount"))
            .orderBy(F.desc("totalAmount"), F.asc_nulls_last("salesman"), F.asc_nulls_last("country")))


def sales_by_city_daily(env: DataFrame) -> DataFrame:
    """Rows and total per arrival day and city, ERROR rows included."""
    return (env.groupBy(F.to_date("modified_at").alias("day"), "city")
            .agg(F.count("*").alias("invoices"), money_sum("totalAmount").alias("totalAmount")))


def sales_by_city_currency(env: DataFrame) -> DataFrame:
    """PROCESSED rows and total per city and invoice currency."""
    return (env.where(F.col("status") == PROCESSED).groupBy("city", "currency")
            .agg(F.count("*").alias("invoices"), money_sum("totalAmount").alias("totalAmount")))


def daily_rates(rates: DataFrame) -> DataFrame:
    """US dollars for one unit of a ``currency`` from ``from_day`` until before
    ``until_day`` (null: for good): the last published usable rate of each day, kept until the next."""
    last = F.max_by("usd_per_unit", F.struct("published_at", "rate_id")).cast("double").alias("rate")
    daily = (rates.where((F.col("usd_per_unit") > 0) & (F.col("currency") != "USD"))
             .groupBy("currency", F.col("rate_date").alias("from_day")).agg(last))
    return daily.withColumn("until_day", F.lead("from_day").over(Window.partitionBy("currency").orderBy("from_day")))


def sales_by_city_converted(env: DataFrame, rates: DataFrame) -> DataFrame:
    """PROCESSED rows per city with their total in US dollars at the rate of
    their arrival day; rows without a known rate are counted as ``unconverted``.

    Sales are summed per city, currency and day first, so rates meet sums, not invoices.
    """
    sales = (env.where(F.col("status") == PROCESSED)
             .groupBy("city", F.col("currency").alias("sold_in"), F.to_date("modified_at").alias("day"))
             .agg(F.count("*").alias("n"), money_sum("totalAmount").alias("amount")))
    valid = ((F.col("sold_in") == F.col("currency")) & (F.col("day") >= F.col("from_day"))
             & (F.col("until_day").isNull() | (F.col("day") < F.col("until_day"))))
    rate = F.when(F.col("sold_in") == "USD", F.lit(1.0)).otherwise(F.col("rate"))
    return (sales.join(daily_rates(rates), valid, "left").withColumn("rate", rate).groupBy("city")
            .agg(F.sum("n").alias("invoices"),
                 F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("n"))), F.lit(0)).alias("unconverted"),
                 F.coalesce(F.sum(F.col("amount") * F.col("rate")), F.lit(0.0)).alias("total_usd")))


def duplicate_invoice_ids(env: DataFrame) -> DataFrame:
    """Invoice ids held by two or more PROCESSED envelopes."""
    return (env.where(F.col("status") == PROCESSED).groupBy(F.col("original_invoice_id").alias("invoice_id"))
            .agg(F.count("*").alias("copies"), F.min("modified_at").alias("first_arrival"),
                 F.max("modified_at").alias("last_arrival"),
                 (F.count_distinct("total_amount")
                  + F.max(F.col("total_amount").isNull().cast("int"))).alias("distinct_totals"))
            .where(F.col("copies") >= 2))


def distinct_invoices_approx(env: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct invoice ids per arrival day (HyperLogLog++)."""
    return (env.where(F.col("status") == PROCESSED).groupBy(F.to_date("modified_at").alias("day"))
            .agg(F.approx_count_distinct("original_invoice_id", rsd).cast("double").alias("approx_ids")))


def distinct_skus_per_city_approx(item_details: DataFrame, env: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products found per seller city."""
    found = item_details.where(F.col("product_lookup_status") == "FOUND").select(
        "file_name", "modified_at", "item_id")
    cities = env.select("file_name", "modified_at", "city")
    return (found.join(cities, ["file_name", "modified_at"]).groupBy("city")
            .agg(F.approx_count_distinct("item_id", rsd).cast("double").alias("approx_skus")))


def enrichment_coverage_daily(asof: DataFrame) -> DataFrame:
    """Per arrival day: invoices and how many found their seller and items."""
    s = F.col("seller_lookup_status")
    return (asof.groupBy(F.to_date("modified_at").alias("day"))
            .agg(F.count("*").alias("invoices"),
                 F.count_if(s == "FOUND").alias("seller_found"),
                 F.count_if(s == "NOT_FOUND").alias("seller_not_found"),
                 F.count_if(s.isNull()).alias("seller_unchecked"),
                 F.sum("items_found").cast("bigint").alias("items_found"),
                 F.sum("items_not_found").cast("bigint").alias("items_not_found")))


def error_breakdown(parsed: DataFrame) -> DataFrame:
    """Failed files per arrival day and kind: QUARANTINED for broken text,
    else the ERROR envelope's reason."""
    kind = (F.when(~F.col("readable"), F.lit("QUARANTINED"))
            .when(F.col("root_type") == "invalid", F.lit("MALFORMED_JSON"))
            .when(F.col("root_type") != "object", F.lit("NOT_AN_OBJECT"))
            .when(~F.col("has_invoice_id"), F.lit("MISSING_INVOICE_ID")))
    return (parsed.select(F.to_date("modified_at").alias("day"), kind.alias("kind"))
            .where(F.col("kind").isNotNull()).groupBy("day", "kind").agg(F.count("*").alias("files")))


def invoice_arrival_lag(parsed: DataFrame) -> DataFrame:
    """Invoices per arrival day by days between issue date and arrival."""
    issue = J.field(F.col("doc"), "$.issueDate")
    text = F.when(J.variant_kind(issue) == "string", F.try_variant_get(issue, "$", "string"))
    issued = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    day = F.to_date("modified_at")
    lag = F.date_diff(day, issued)
    bucket = (F.when(lag.isNull(), F.lit("unknown")).when(lag < 0, F.lit("negative"))
              .when(lag <= 7, F.lit("0-7")).when(lag <= 30, F.lit("8-30"))
              .when(lag <= 90, F.lit("31-90")).otherwise(F.lit(">90")))
    return (parsed.where(F.col("readable") & F.col("has_invoice_id"))
            .select(day.alias("day"), bucket.alias("bucket"))
            .groupBy("day", "bucket").agg(F.count("*").alias("invoices")))


def invoice_field_inventory(parsed: DataFrame) -> DataFrame:
    """Top-level keys of object documents with counts and JSON types."""
    entries = (parsed.where(F.col("readable") & (F.col("root_type") == "object"))
               .select(F.explode(J.as_map(F.col("doc"))).alias("field", "value")))
    return (entries.groupBy("field")
            .agg(F.count("*").alias("documents"),
                 F.count_if(F.is_variant_null("value")).alias("nulls"),
                 F.array_sort(F.collect_set(J.variant_kind(F.col("value")))).alias("types")))


def product_miss_report(item_details: DataFrame, latest_products: DataFrame) -> DataFrame:
    """Item ids that missed the as-of product lookup, and whether the SKU
    exists in the latest table."""
    misses = (item_details.where(F.col("product_lookup_status") == "NOT_FOUND")
              .groupBy("item_id")
              .agg(F.count("*").alias("misses"),
                   F.count_distinct("file_name", "modified_at").alias("invoices"),
                   F.min("modified_at").alias("first_seen"), F.max("modified_at").alias("last_seen")))
    known = latest_products.select(F.col("sku").alias("item_id"), F.lit(True).alias("known_later"))
    return (misses.join(known, "item_id", "left")
            .withColumn("known_later", F.coalesce("known_later", F.lit(False))))


def seller_miss_report(env: DataFrame, latest_sellers: DataFrame) -> DataFrame:
    """Seller SSNs that missed the as-of lookup, with invoice counts and
    amounts, and whether the seller is in the latest table."""
    misses = (env.where(F.col("seller_lookup_status") == "NOT_FOUND").groupBy("seller_ssn")
              .agg(F.count("*").alias("invoices"),
                   money_sum(F.coalesce("total_amount", F.lit(0.0))).alias("total_amount"),
                   F.min("modified_at").alias("first_seen"), F.max("modified_at").alias("last_seen")))
    known = latest_sellers.select(F.col("ssn").alias("seller_ssn"), F.lit(True).alias("known_later"))
    return (misses.join(known, "seller_ssn", "left")
            .withColumn("known_later", F.coalesce("known_later", F.lit(False))))


def seller_asof_drift(asof: DataFrame, latest: DataFrame) -> DataFrame:
    """Invoices whose as-of seller columns differ from the latest lookup."""
    a = asof.where(F.col("seller_lookup_status").isNotNull()).select(
        "file_name", "modified_at", "seller_ssn",
        F.col("seller_lookup_status").alias("asof_status"), F.col("seller_name").alias("asof_name"),
        F.col("seller_city").alias("asof_city"), F.col("seller_country").alias("asof_country"))
    b = latest.select("file_name", "modified_at",
                      F.col("seller_lookup_status").alias("latest_status"),
                      F.col("seller_name").alias("latest_name"),
                      F.col("seller_city").alias("latest_city"),
                      F.col("seller_country").alias("latest_country"))
    j = a.join(b, ["file_name", "modified_at"])
    differs = ~(F.col("asof_status").eqNullSafe(F.col("latest_status"))
                & F.col("asof_name").eqNullSafe(F.col("latest_name"))
                & F.col("asof_city").eqNullSafe(F.col("latest_city"))
                & F.col("asof_country").eqNullSafe(F.col("latest_country")))
    return j.where(differs).select("file_name", "modified_at", "seller_ssn", "asof_status",
                                   "latest_status", "asof_city", "latest_city")


def invoice_subtotal_mismatch(items: DataFrame, env: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """PROCESSED invoices whose stated ``subtotal`` differs from the sum of
    ``quantity * unitPrice`` over their items by more than ``tolerance``.
    Totals are trusted as sent, so this report is where such invoices show.
    Items without a numeric quantity or price add nothing; an invoice
    without a ``subtotal`` is not checked."""
    line = F.col("quantity").cast("double") * F.col("unit_price").cast("double")
    sums = (items.groupBy("file_name", "modified_at")
            .agg(money_sum(line).alias("items_total"), F.count("*").alias("items")))
    stated = env.where(F.col("status") == PROCESSED).select(
        "file_name", "modified_at", "original_invoice_id", "subtotal")
    j = stated.join(sums, ["file_name", "modified_at"], "left").withColumn(
        "items_total", F.coalesce("items_total", F.lit(0.0)))
    return (j.where(F.col("subtotal").isNotNull()
                    & (F.abs(F.col("subtotal") - F.col("items_total")) > F.lit(tolerance)))
            .select("file_name", "modified_at", F.col("original_invoice_id").alias("invoice_id"),
                    "subtotal", "items_total", (F.col("subtotal") - F.col("items_total")).alias("difference"),
                    F.coalesce("items", F.lit(0)).alias("items")))
