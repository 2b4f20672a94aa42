"""Reports on the products that invoices sell: revenue, stock, baskets, prices and withdrawn products.

They start from :func:`sold_items`, narrow rows of the items that name a product.  Items are first added up
within their invoice, where they lie together already, or per key before they meet another table, so a product or
seller with a large share of all sales costs one partial row a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invoicelake.functions import json as J
from invoicelake.operators.enrich import FILE_KEY, item_rows
from invoicelake.operators.lookup import interval_lookup, materialize
from invoicelake.operators.reports import daily_rates, money_sum

ITEM = [*FILE_KEY, "pos"]


def sold_items(invoices: DataFrame) -> DataFrame:
    """The items of parsed ``invoices`` that have an ``item_id``, compared exactly, with quantity and unit price (null where
    they are not numbers) and the currency of the invoice."""
    currency = J.json_text_or_null(J.field(F.col("doc"), "$.currency"))
    element = F.col("element")
    return item_rows(invoices.withColumn("currency", currency), keep=("currency",)).where(F.col("item_id").isNotNull()).select(
        *FILE_KEY, F.col("pos").cast("int").alias("pos"), "item_id", J.json_integral(J.field(element, "$.quantity")).alias("quantity"),
        J.json_number(J.field(element, "$.unitPrice")).alias("unit_price"), "currency")


def of_register(items: DataFrame, register: DataFrame) -> DataFrame:
    """The items of those files that the invoice register holds, so that an invoice sent again counts once."""
    return items.join(register.select(*FILE_KEY), FILE_KEY, "left_semi")


def sales_by_product(items: DataFrame, latest_products: DataFrame) -> DataFrame:
    """Invoices, units and revenue for each product and currency, with the product's current name and category.

    Each file counts, also one that sends an invoice again.  An item without a quantity or price adds no revenue.
    """
    price = F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0.0))
    in_invoice = items.groupBy(*FILE_KEY, "item_id", "currency").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).alias("units"), money_sum(price).alias("revenue"))
    sales = in_invoice.groupBy("item_id", "currency").agg(
        F.count("*").alias("invoices"), F.sum("units").alias("units"), money_sum("revenue").alias("revenue"))
    names = latest_products.select(F.col("sku").alias("item_id"), F.col("name").alias("product_name"), "category")
    return sales.join(names, "item_id", "left").select(
        "item_id", "currency", "product_name", "category", "invoices", "units", "revenue")


def stock_cover(items: DataFrame, register: DataFrame, product_versions: DataFrame, days: int = 28) -> DataFrame:
    """For each product, its stock less what was sold since it was counted, and how many days the rest lasts.

    Stock counts from the arrival of the product's last row.  Daily sales are the mean of the last ``days`` before the
    newest invoice of the register.  Products that don't sell have no end (null).
    """
    current = product_versions.where("is_current").select("sku", "stock", F.col("valid_from").alias("counted_at"))
    always = current.select("sku", "counted_at", F.lit("0001-01-01").cast("timestamp").alias("valid_from"),
                            F.lit(None).cast("timestamp").alias("valid_to"))
    newest = register.agg(F.max("modified_at").alias("newest"))  # a single row
    sold = interval_lookup(of_register(items, register), materialize(always), F.col("item_id"), "sku", F.col("modified_at"), ITEM).where("_lk_found")
    units = F.coalesce("quantity", F.lit(0))
    recent = F.col("modified_at") > F.col("newest") - F.make_dt_interval(F.lit(days))
    sums = sold.crossJoin(F.broadcast(newest)).groupBy(F.col("item_id").alias("sku")).agg(
        F.sum(F.when(F.col("modified_at") > F.col("counted_at"), units)).alias("since"), F.sum(F.when(recent, units)).alias("recent"))
    left = F.col("stock") - F.col("sold_since")
    return (current.join(sums, "sku", "left")
            .select("sku", "stock", F.coalesce("since", F.lit(0)).alias("sold_since"), (F.coalesce("recent", F.lit(0)) / F.lit(float(days))).alias("daily_units"))
            .select("sku", "stock", "sold_since", left.alias("stock_left"), "daily_units",
                    F.when(left <= 0, 0.0).when(F.col("daily_units") > 0, left / F.col("daily_units")).alias("days_left")))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products on the same invoice, and how much more often they meet than by chance (``lift``).

    A basket is the set of products of one invoice.  The pairs of a basket are made where it lies; only their partial
    counts are shuffled.
    """
    baskets = materialize(items.select(*FILE_KEY, "item_id").distinct())
    single = baskets.groupBy("item_id").agg(F.count("*").alias("baskets"))
    number = baskets.select(*FILE_KEY).distinct().agg(F.count("*").alias("all_baskets"))  # a single row
    side = lambda name: baskets.withColumnRenamed("item_id", f"item_{name}")
    pairs = side("a").join(side("b"), FILE_KEY).where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("together"))
    count_of = lambda name: single.select(F.col("item_id").alias(f"item_{name}"), F.col("baskets").alias(f"baskets_{name}"))
    lift = F.col("together").cast("double") * F.col("all_baskets") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (pairs.join(count_of("a"), "item_a").join(count_of("b"), "item_b").crossJoin(F.broadcast(number))
            .select("item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift")))


def seller_price_realisation(items: DataFrame, register: DataFrame, product_versions: DataFrame, rates: DataFrame) -> DataFrame:
    """What each seller charged for catalogue products, in US dollars, against their list prices when the invoice came.

    An item is comparable if it has a quantity, a price and a rate for its currency on that day.  Items are added up per
    seller, currency and day first, so rates meet sums.
    """
    listed = materialize(product_versions.select("sku", "valid_from", "valid_to", "price_usd"))
    found = interval_lookup(items.drop("currency"), listed, F.col("item_id"), "sku", F.col("modified_at"), ITEM).where("_lk_found")
    priced = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    sums = (found.join(register.select(*FILE_KEY, "seller_ssn", F.col("currency").alias("sold_in")), FILE_KEY)
            .groupBy("seller_ssn", "sold_in", F.to_date("modified_at").alias("day")).agg(
                F.count("*").alias("items"), F.count_if(priced).alias("priced"),
                money_sum(F.when(priced, F.col("quantity") * F.col("price_usd").cast("double"))).alias("listed"),
                money_sum(F.when(priced, F.col("quantity") * F.col("unit_price"))).alias("charged")))
    valid = ((F.col("sold_in") == F.col("currency")) & (F.col("day") >= F.col("from_day"))
             & (F.col("until_day").isNull() | (F.col("day") < F.col("until_day"))))
    rated = (sums.join(daily_rates(rates), valid, "left")
             .withColumn("rate", F.when(F.col("sold_in") == "USD", F.lit(1.0)).otherwise(F.col("rate"))))
    comparable = F.col("rate").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(comparable, value)), F.lit(0.0))
    return rated.groupBy("seller_ssn").agg(
        F.sum("items").alias("items"), F.coalesce(F.sum(F.when(comparable, F.col("priced"))), F.lit(0)).alias("comparable"),
        total(F.col("listed")).alias("list_usd"), total(F.col("charged") * F.col("rate")).alias("charged_usd")).withColumn(
        "realisation", F.when(F.col("list_usd") != 0, F.col("charged_usd") / F.col("list_usd")))


def times_off_sale(changes: DataFrame) -> DataFrame:
    """When each SKU was withdrawn (``valid_from``) and until when (``valid_to``, null: still).

    A change holds from its commit until a later change of the same product is committed.  A SKU is on sale while
    any product holds it, so its holds are counted up and down in order of time.  The history of a product, and of a
    SKU, is sorted in one task, which spills to disk if it is long.
    """
    later = Window.partitionBy("product_id").orderBy(F.desc("change_id")).rowsBetween(Window.unboundedPreceding, -1)
    holds = (changes.select("change_id", "product_id", "committed_at", F.col("after.sku").alias("sku")).dropDuplicates(["change_id"])
             .withColumn("until", F.min("committed_at").over(later))
             .where(F.col("sku").isNotNull() & (F.col("until").isNull() | (F.col("until") > F.col("committed_at")))))
    steps = holds.select("sku", F.explode(F.array(
        F.struct(F.col("committed_at").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")))).alias("e"))
    in_time = Window.partitionBy("sku").orderBy("at")
    return (steps.where("e.at is not null").groupBy("sku", F.col("e.at").alias("at")).agg(F.sum("e.step").alias("step"))
            .select("sku", F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to"), F.sum("step").over(in_time).alias("holders"))
            .where("holders = 0").drop("holders"))


def sales_after_withdrawal(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Items whose product had been on sale before, but was withdrawn when the invoice came, and since when."""
    off_sale = materialize(times_off_sale(changes).withColumn("withdrawn_at", F.col("valid_from")))
    return interval_lookup(items, off_sale, F.col("item_id"), "sku", F.col("modified_at"), ITEM).where("_lk_found").select(
        *FILE_KEY, "pos", "item_id", "quantity", "withdrawn_at")
