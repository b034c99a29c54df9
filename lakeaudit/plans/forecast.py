"""Forecast how long a delivery takes from what is known when the order is placed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.expressions import double_sql
from lakeaudit.plans.marts import Tables, money, one_per_key, order_times
from lakeaudit.plans.places import distance_km, located, zip_directory

CATEGORIES = ("customer_state", "seller_state", "weekday")
NUMBERS = ("distance_known", "log_distance", "same_state", "log_weight", "log_price", "log_freight", "items", "sellers", "hour")


def order_features(raw: Tables) -> DataFrame:
    """One row per order whose purchase time is known: its times, and what a forecast may use.

    Only places, products, prices, sellers and the purchase time count, never what happens
    to the order later.  What is unknown is 0, or a category of its own.
    """
    directory = zip_directory(raw["geolocation"])
    customers = one_per_key(raw["customers"], "customer_id").select("customer_id", "customer_state", "customer_zip_code_prefix")
    sellers = one_per_key(raw["sellers"], "seller_id").select("seller_id", "seller_state", "seller_zip_code_prefix")
    weights = one_per_key(raw["products"], "product_id").select("product_id", F.expr(double_sql("product_weight_g")).alias("weight"))
    items = one_per_key(raw["order_items"], "order_id", "order_item_id").select(
        "order_id", "seller_id", "product_id", money("price").alias("price"), money("freight_value").alias("freight")
    )
    # The item of the highest price stands for where an order comes from.
    baskets = items.join(weights, "product_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
        *[F.sum(c).cast("double").alias(c) for c in ("weight", "price", "freight")],
        F.max(F.struct("price", "seller_id"))["seller_id"].alias("seller_id"),
    )
    orders = order_times(raw).where("purchased_at is not null")
    joined = orders.join(located(customers, "customer_zip_code_prefix", directory, "customer_place"), "customer_id", "left")
    joined = joined.join(baskets, "order_id", "left").join(located(sellers, "seller_zip_code_prefix", directory, "seller_place"), "seller_id", "left")
    distance = distance_km("seller_place", "customer_place")

    def log_of(column: str):
        return F.log1p(F.greatest(F.coalesce(column, F.lit(0.0)), F.lit(0.0))).alias(f"log_{column}")

    return joined.withColumn("distance", distance).select(
        "order_id", "purchased_at", "delivered_to_customer_at", "estimated_delivery_at",
        F.expr("timestampdiff(SECOND, purchased_at, delivered_to_customer_at) / 86400D").alias("actual_days"),
        F.coalesce("customer_state", F.lit("unknown")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("unknown")).alias("seller_state"),
        F.dayofweek("purchased_at").cast("string").alias("weekday"),
        F.hour("purchased_at").cast("double").alias("hour"),
        F.col("distance").isNotNull().cast("double").alias("distance_known"),
        F.coalesce(F.col("customer_state") == F.col("seller_state"), F.lit(False)).cast("double").alias("same_state"),
        *[log_of(c) for c in ("distance", "weight", "price", "freight")],
        *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("items", "sellers")],
    )


def learn(orders: DataFrame) -> PipelineModel:
    """Fit a regression to delivered orders with ``actual_days``.

    It fits the logarithm, so that few very slow deliveries do not lengthen all forecasts.
    The sums that determine it are gathered in one pass over the cluster.
    """
    indexed = [f"{c}_index" for c in CATEGORIES]
    coded = [f"{c}_code" for c in CATEGORIES]
    stages = [
        StringIndexer(inputCols=list(CATEGORIES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=coded),
        VectorAssembler(inputCols=[*NUMBERS, *coded], outputCol="features"),
        LinearRegression(labelCol="log_days", predictionCol="log_forecast", regParam=0.01, solver="normal"),
    ]
    return Pipeline(stages=stages).fit(orders.withColumn("log_days", F.log1p("actual_days")))


def delivery_time_forecast(raw: Tables, cut: dt.datetime) -> DataFrame:
    """order_id, actual_days and predicted_days of orders purchased from ``cut`` on, learnt
    from orders delivered before it.

    Only orders delivered after their purchase count.  With none to learn from, the shop's
    own estimate is the forecast.
    """
    at = F.lit(cut).cast("timestamp_ntz")
    orders = order_features(raw).where("actual_days >= 0").checkpoint()
    past, later = orders.where(F.col("delivered_to_customer_at") < at), orders.where(F.col("purchased_at") >= at)
    if past.isEmpty():
        days = F.expr("timestampdiff(SECOND, purchased_at, estimated_delivery_at) / 86400D")
    else:
        later, days = learn(past).transform(later), F.expm1("log_forecast")
    return later.select("order_id", "actual_days", F.greatest(F.coalesce(days, F.lit(0.0)), F.lit(0.0)).alias("predicted_days"))
