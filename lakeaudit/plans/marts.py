"""Tables and reports for analysts, built from the raw marketplace tables.

Raw tables hold repeated rows and older versions of a row.  Every job here first keeps
one row per key: the greatest by its columns' texts in table order.  Text that does not
parse counts as missing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.functions.expressions import double_sql, money_sql, timestamp_sql, trim_sql
from lakeaudit.operators.common import source_columns

Tables = Mapping[str, DataFrame]
TIMES = {
    "purchased_at": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "delivered_to_carrier_at": "order_delivered_carrier_date",
    "delivered_to_customer_at": "order_delivered_customer_date",
    "estimated_delivery_at": "order_estimated_delivery_date",
}


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """The greatest row of each key; partial aggregation absorbs hot keys."""
    row = F.struct(*[F.col(c) for c in source_columns(df)])
    return df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(row).alias("row")).select("row.*")


def money(column: str) -> Column:
    return F.expr(money_sql(column))


def time(column: str) -> Column:
    return F.expr(timestamp_sql(column))


def _total(*columns: Column) -> Column:
    """The sum of all values in several columns; NULL if there is none."""
    sums = [F.sum(c) for c in columns]
    total = sum((F.coalesce(s, F.lit(0)) for s in sums[1:]), F.coalesce(sums[0], F.lit(0)))
    return F.when(F.coalesce(*sums).isNotNull(), total).cast("decimal(38,2)")


def order_times(raw: Tables) -> DataFrame:
    """One row per order: order_id, customer_id, order_status and its five times."""
    return one_per_key(raw["shop_orders"], "order_id").select(
        "order_id", "customer_id", "order_status", *[time(source).alias(name) for name, source in TIMES.items()]
    )


def order_scores(raw: Tables) -> DataFrame:
    """order_id, review_score: the mean of an order's scores from 1 to 5."""
    score = F.expr(double_sql("review_score"))
    reviews = one_per_key(raw["order_reviews"], "review_id", "order_id").withColumn("score", score)
    return reviews.where("score between 1 and 5").groupBy("order_id").agg(F.avg("score").alias("review_score"))


def order_mart(raw: Tables) -> DataFrame:
    """One row per order with its customer, times, basket, payments and review score.

    Items, payments and reviews are reduced to one row per order before they are joined,
    so no join multiplies rows.
    """
    orders = one_per_key(raw["shop_orders"], "order_id")
    customers = one_per_key(raw["customers"], "customer_id").select("customer_id", "customer_unique_id", "customer_state")
    items = one_per_key(raw["order_items"], "order_id", "order_item_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), _total(money("price"), money("freight_value")).alias("items_total")
    )
    payments = one_per_key(raw["order_payments"], "order_id", "payment_sequential").groupBy("order_id").agg(
        _total(money("payment_value")).alias("payments_total")
    )
    joined = orders.join(customers, "customer_id", "left").join(items, "order_id", "left")
    joined = joined.join(payments, "order_id", "left").join(order_scores(raw), "order_id", "left")
    return joined.select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        *[time(source).alias(name) for name, source in TIMES.items()],
        F.coalesce("item_count", F.lit(0)).alias("item_count"),
        "items_total",
        "payments_total",
        "review_score",
    )


def order_mart_build(raw: Tables, target: str) -> DataFrame:
    """Write the order mart as a Parquet table and return it."""
    mart = order_mart(raw)
    mart.write.mode("errorifexists").parquet(target)
    return mart.sparkSession.read.parquet(target)


def seller_scorecard(raw: Tables) -> DataFrame:
    """Sales, punctual dispatch, cancellations, reviews and state rank of every seller.

    A seller's orders are counted from one row per seller and order, so an order of
    several items weighs once.  The rank is computed over sellers, not items.
    """
    orders = one_per_key(raw["shop_orders"], "order_id").select(
        "order_id", "order_status", time("order_delivered_carrier_date").alias("handed_over_at")
    )
    items = one_per_key(raw["order_items"], "order_id", "order_item_id").select(
        "order_id", "seller_id", money("price").alias("price"), time("shipping_limit_date").alias("limit_at")
    )
    late = F.col("handed_over_at") > F.col("limit_at")  # NULL unless both are known
    by_order = items.join(orders, "order_id").groupBy("seller_id", "order_id").agg(
        F.sum("price").alias("price"),
        F.count_if(late).alias("late"),
        F.count(late).alias("timed"),
        F.max((F.col("order_status") == "canceled").cast("int")).alias("canceled"),
    )
    sellers = by_order.join(order_scores(raw), "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.try_divide(F.sum("late"), F.sum("timed")).alias("late_dispatch_rate"),
        (F.coalesce(F.sum("canceled"), F.lit(0)) / F.count(F.lit(1))).alias("canceled_rate"),
        F.avg("review_score").alias("review_score"),
    )
    states = one_per_key(raw["sellers"], "seller_id").select("seller_id", "seller_state")
    in_state = Window.partitionBy("seller_state").orderBy(F.col("revenue").desc())
    return sellers.join(states, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "orders",
        "revenue",
        "late_dispatch_rate",
        "canceled_rate",
        "review_score",
        F.rank().over(in_state).cast("bigint").alias("state_rank"),
    )


def category_sales(raw: Tables) -> DataFrame:
    """Monthly items and revenue per product category, with share and change.

    Windows run over one row per month and category.
    """
    orders = one_per_key(raw["shop_orders"], "order_id").select(
        "order_id", F.trunc(time("order_purchase_timestamp"), "month").alias("month")
    )
    products = one_per_key(raw["products"], "product_id").select("product_id", "product_category_name")
    names = raw["product_category_name_translation"].select(
        "product_category_name", F.expr(trim_sql("product_category_name_english")).alias("english")
    )
    items = one_per_key(raw["order_items"], "order_id", "order_item_id").select("order_id", "product_id", money("price").alias("price"))
    sold = items.join(orders.where("month is not null"), "order_id").groupBy("month", "product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price")
    )
    named = sold.join(products, "product_id", "left").join(names, "product_category_name", "left")
    category = F.coalesce("english", "product_category_name").alias("category")
    sales = named.groupBy("month", category).agg(
        F.sum("items").alias("items"), F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )
    whole = F.sum("revenue").over(Window.partitionBy("month"))
    by_month = Window.partitionBy("category").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    before = F.when(follows, F.lag("revenue").over(by_month)).otherwise(0)
    return sales.select(
        "month",
        "category",
        "items",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), whole.cast("double")).alias("revenue_share"),
        (F.col("revenue") - before).cast("decimal(38,2)").alias("revenue_change"),
    )


def customer_retention(raw: Tables) -> DataFrame:
    """How many persons of each first-purchase month order again, by months since then."""
    orders = one_per_key(raw["shop_orders"], "order_id").select(
        "customer_id", F.trunc(time("order_purchase_timestamp"), "month").alias("month")
    )
    customers = one_per_key(raw["customers"], "customer_id").select("customer_id", "customer_unique_id")
    active = orders.join(customers, "customer_id").where("customer_unique_id is not null and month is not null")
    active = active.groupBy("customer_unique_id", "month").count()
    # A person has one row per month at most.
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    found = active.withColumn("cohort_month", first).groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return found.select(
        "cohort_month", "months_since", "customers", size.alias("cohort_size"), (F.col("customers") / size).alias("retention")
    )


def seller_funnel(raw: Tables) -> DataFrame:
    """Leads, deals and later sales per marketing origin.

    A deal brings in what its seller sells from the day it was won.  Where a seller has
    several deals of one origin, the first of them decides, so no item counts twice.
    """
    leads = one_per_key(raw["marketing_qualified_leads"], "mql_id").select("mql_id", "origin", time("first_contact_date").alias("contacted_at"))
    deals = one_per_key(raw["closed_deals"], "mql_id").select("mql_id", "seller_id", time("won_date").alias("won_at"), F.lit(1).alias("deal"))
    led = leads.join(deals, "mql_id", "left")
    funnel = led.groupBy("origin").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count("deal").alias("won"),
        F.median(F.date_diff("won_at", "contacted_at")).alias("median_days"),
    )
    since = led.where("won_at is not null and seller_id is not null").groupBy("origin", "seller_id").agg(F.min("won_at").alias("won_at"))
    items = one_per_key(raw["order_items"], "order_id", "order_item_id").select("order_id", "seller_id", money("price").alias("price"))
    sold = items.join(since.select("seller_id").distinct(), "seller_id", "left_semi").join(order_times(raw).select("order_id", "purchased_at"), "order_id")
    sales = sold.join(since, "seller_id").where("purchased_at >= won_at").groupBy(F.col("origin").alias("sold_by"), "seller_id").agg(F.sum("price").alias("price"))
    sales = sales.groupBy("sold_by").agg(F.count("seller_id").alias("selling_sellers"), F.sum("price").alias("revenue"))
    return funnel.join(sales, funnel["origin"].eqNullSafe(sales["sold_by"]), "left").select(
        "origin",
        "leads",
        "won",
        (F.col("won") / F.col("leads")).alias("conversion_rate"),
        "median_days",
        F.coalesce("selling_sellers", F.lit(0)).alias("selling_sellers"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
