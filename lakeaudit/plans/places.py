"""Where zip prefixes lie, and what the distance between two of them means for deliveries."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeaudit.functions.expressions import SPACE_CHARACTERS, quote, text
from lakeaudit.operators.ranks import grouped_medians
from lakeaudit.plans.marts import Tables, money, one_per_key, order_times

# As decimal numbers elsewhere, but an exponent may follow.
COORDINATE = r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\z"
EARTH_RADIUS_KM = 6371


def zip_prefix(column: str) -> Column:
    """A zip prefix with the leading zeros it may have lost."""
    c = F.col(column)
    return F.when(F.length(c) < 5, F.lpad(c, 5, "0")).otherwise(c)


def _coordinate(column: str) -> Column:
    c = quote(column)
    return F.expr(f"CASE WHEN {c} RLIKE {text(COORDINATE)} THEN try_cast({c} AS double) END")


def plain_name(name: str) -> str:
    """A name in lower case without outer spaces and accents."""
    letters = unicodedata.normalize("NFD", name.strip(SPACE_CHARACTERS).lower())
    return "".join(c for c in letters if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def _most_frequent(counted: DataFrame, name: str) -> DataFrame:
    """The value on most rows per prefix; ties go to the least."""
    votes = counted.where(F.col(name).isNotNull()).groupBy("zip_code_prefix", name).agg(F.sum("n").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col(name)))[name]
    return votes.groupBy("zip_code_prefix").agg(best.alias(name))


def zip_directory(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: its observations, median position, city and state.

    Position is the median of each coordinate, so stray points do not move a place.  The
    city is the name on most rows once case, accents and outer spaces are gone.  Names are
    reduced after counting equal rows, so few pass through Python.
    """
    rows = geolocation.withColumn("zip_code_prefix", zip_prefix("geolocation_zip_code_prefix"))
    counted = rows.groupBy(
        "zip_code_prefix", F.col("geolocation_city").alias("spelling"), F.col("geolocation_state").alias("state")
    ).agg(F.count(F.lit(1)).alias("n"))
    sizes = counted.groupBy("zip_code_prefix").agg(
        F.sum("n").alias("observations"), F.count_distinct("spelling").alias("city_spellings")
    )
    axes = F.map_from_arrays(
        F.array(F.lit("latitude"), F.lit("longitude")), F.array(_coordinate("geolocation_lat"), _coordinate("geolocation_lng"))
    )
    medians = grouped_medians(rows.select("zip_code_prefix", F.explode(axes).alias("axis", "degrees")), ["zip_code_prefix", "axis"], F.col("degrees"))
    positions = medians.groupBy("zip_code_prefix").agg(
        *[F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis) for axis in ("latitude", "longitude")]
    )
    out = sizes
    for part in (positions, _most_frequent(counted.withColumn("city", _plain_names("spelling")), "city"), _most_frequent(counted, "state")):
        part = part.withColumnRenamed("zip_code_prefix", "prefix")
        out = out.join(part, out["zip_code_prefix"].eqNullSafe(part["prefix"]), "left").drop("prefix")
    return out.select("zip_code_prefix", "observations", "latitude", "longitude", "city", "city_spellings", "state")


def zip_directory_build(geolocation: DataFrame, target: str) -> DataFrame:
    """Write the zip directory as a Parquet table and return it."""
    zip_directory(geolocation).write.mode("errorifexists").parquet(target)
    return geolocation.sparkSession.read.parquet(target)


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two places, structs with latitude and longitude."""
    lat_a, lat_b = (F.radians(F.col(f"{p}.latitude")) for p in (a, b))
    across = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude"))
    half = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin(across / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def located(df: DataFrame, column: str, directory: DataFrame, name: str) -> DataFrame:
    """Rows with the position of their zip prefix; NULL where it is not known."""
    known = directory.where("latitude is not null and longitude is not null")
    place = known.select(F.col("zip_code_prefix").alias("_zip"), F.struct("latitude", "longitude").alias(name))
    return df.withColumn("_zip", zip_prefix(column)).join(place, "_zip", "left").drop("_zip", column)


def shipments(raw: Tables, directory: DataFrame) -> DataFrame:
    """One row per delivered order and seller, with both ends located.

    Columns: order_id, seller_id, seller_state, customer_state, purchased_at,
    delivered_to_customer_at, estimated_delivery_at, items, price, freight, distance_km.
    Customers and sellers are located before the join, once each.
    """
    customers = located(
        one_per_key(raw["customers"], "customer_id").select("customer_id", "customer_state", "customer_zip_code_prefix"),
        "customer_zip_code_prefix", directory, "customer_place",
    )
    sellers = located(
        one_per_key(raw["sellers"], "seller_id").select("seller_id", "seller_state", "seller_zip_code_prefix"),
        "seller_zip_code_prefix", directory, "seller_place",
    )
    orders = order_times(raw).where("purchased_at is not null and delivered_to_customer_at is not null")
    sold = one_per_key(raw["order_items"], "order_id", "order_item_id").groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(money("price")).alias("price"), F.sum(money("freight_value")).alias("freight")
    )
    joined = sold.join(orders, "order_id").join(customers, "customer_id").join(sellers, "seller_id")
    return joined.select(
        "order_id", "seller_id", "seller_state", "customer_state", "purchased_at", "delivered_to_customer_at", "estimated_delivery_at",
        "items", "price", "freight", distance_km("seller_place", "customer_place").alias("distance_km"),
    )


def delivery_routes(raw: Tables) -> DataFrame:
    """Shipments, distance, delivery time, lateness and freight per pair of states."""
    route = ["seller_state", "customer_state"]
    sent = shipments(raw, zip_directory(raw["geolocation"])).withColumn(
        "days", F.expr("timestampdiff(SECOND, purchased_at, delivered_to_customer_at) / 86400D")
    )
    late = F.to_date("delivered_to_customer_at") > F.to_date("estimated_delivery_at")
    totals = sent.groupBy(*route).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("distance_km").alias("distance_km"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_rate"),
        F.coalesce(F.sum("freight"), F.lit(0)).cast("decimal(38,2)").alias("freight_total"),
    )
    medians = grouped_medians(sent, route, F.col("days")).select(*[F.col(c).alias(f"_{c}") for c in route], F.col("median").alias("median_days"))
    same = totals["seller_state"].eqNullSafe(medians["_seller_state"]) & totals["customer_state"].eqNullSafe(medians["_customer_state"])
    return totals.join(medians, same).select(*route, "shipments", "distance_km", "median_days", "late_rate", "freight_total")
