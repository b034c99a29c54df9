"""Zip prefixes, distances and exact medians, on rows worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeaudit.operators.ranks import grouped_medians
from lakeaudit.plans import marts, places

GEO = "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string, geolocation_city string, geolocation_state string"


def test_medians_of_large_and_small_groups(spark):
    rng = np.random.default_rng(1)
    rows = [("hot", float(v)) for v in rng.normal(size=4001)] + [("hot", 0.5)] * 1000
    rows += [(f"k{k % 40}", float(v)) for k, v in enumerate(rng.integers(0, 9, 301))]
    rows += [(None, 1.0), (None, 4.0), ("none", None), ("nan", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r.k: r.median for r in grouped_medians(df, ["k"], F.col("v")).collect()}
    groups: dict = {}
    for k, v in rows:
        if v is not None and v == v:
            groups.setdefault(k, []).append(v)
    assert got == pytest.approx({k: float(np.median(v)) for k, v in groups.items()})
    assert grouped_medians(df.limit(0), ["k"], F.col("v")).count() == 0


def test_directory_takes_medians_and_majorities(spark):
    rows = [
        ("1001", "-23.5", "-46.0", "São Paulo", "SP"),
        ("01001", "-23.7", "-46.2", " SAO PAULO ", "SP"),
        ("01001", "-23.7", "-46.2", " SAO PAULO ", "SP"),  # a repeated row counts again
        ("01001", "40.0", "1e2", "santos", "RJ"),
        ("20000", "-1.5E-3", "n/a", "Niterói", "RJ"),
        ("20000", "2", None, "Itaboraí", "SP"),
        ("99", "north", "", "x", "AA"),
    ]
    got = {r.zip_code_prefix: tuple(r)[1:] for r in places.zip_directory(spark.createDataFrame(rows, GEO)).collect()}
    assert got == {
        "01001": (4, pytest.approx(-23.6), pytest.approx(-46.1), "sao paulo", 3, "SP"),
        "20000": (2, pytest.approx(0.99925), None, "itaborai", 2, "RJ"),
        "00099": (1, None, None, "x", 1, "AA"),
    }


def test_names_lose_case_accents_and_outer_spaces():
    assert places.plain_name("  ÁGUA  Fria　") == "agua  fria"
    assert places.plain_name("Mogi-Guaçu\t") == "mogi-guacu\t"
    assert places.plain_name("") == ""


def test_distance_of_a_quarter_circle(spark):
    df = spark.sql("select struct(0D latitude, 0D longitude) a, struct(0D latitude, 90D longitude) b, struct(90D latitude, 5D longitude) c")
    ab, ac, aa = df.select(places.distance_km("a", "b"), places.distance_km("a", "c"), places.distance_km("a", "a")).first()
    assert (ab, ac, aa) == (pytest.approx(6371 * np.pi / 2), pytest.approx(6371 * np.pi / 2), 0.0)


def tables(spark) -> dict:
    """Made-up orders: o1 ships twice from one seller and once from another; o2 is late; o3
    never arrives; o4 has no customer; one seller has no known place."""
    orders = [
        ("o1", "c1", "delivered", "2018-01-01 00:00:00", None, None, "2018-01-03 12:00:00", "2018-01-03 00:00:00"),
        ("o2", "c2", "delivered", "2018-01-01 00:00:00", None, None, "2018-01-11 00:00:00", "2018-01-10 00:00:00"),
        ("o3", "c1", "shipped", "2018-02-01 00:00:00", None, None, None, "2018-02-09 00:00:00"),
        ("o4", "c9", "delivered", "2018-01-01 00:00:00", None, None, "2018-01-02 00:00:00", "2018-01-10 00:00:00"),
    ]
    items = [
        ("o1", "1", "p", "s1", None, "10.00", "1.50"), ("o1", "2", "p", "s1", None, "5.00", "R$ 2"), ("o1", "3", "p", "s2", None, "7.00", "4.00"),
        ("o2", "1", "p", "s1", None, "1.00", "2.00"), ("o3", "1", "p", "s1", None, "100.00", "2.00"), ("o4", "1", "p", "s1", None, "1.00", "2.00"),
        ("o1", "1", "p", "s1", None, "10.00", "1.50"), ("o5", "1", "p", "s1", None, "3.00", "3.00"),
    ]
    return {
        "shop_orders": spark.createDataFrame(
            orders,
            "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
            "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string",
        ),
        "order_items": spark.createDataFrame(
            items, "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string"
        ),
        "customers": spark.createDataFrame(
            [("c1", "u", "10", "a", "SP"), ("c2", "u", "20", "b", None)],
            "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
        ),
        "sellers": spark.createDataFrame(
            [("s1", "00010", "a", "SP"), ("s2", "77777", "a", "SP")],
            "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
        ),
        "geolocation": spark.createDataFrame([("00010", "0", "0", "a", "SP"), ("00020", "0", "90", "b", "SP")], GEO),
    }


def test_routes_between_states(spark):
    got = {(r.seller_state, r.customer_state): tuple(r)[2:] for r in places.delivery_routes(tables(spark)).collect()}
    assert got == {
        ("SP", "SP"): (2, 0.0, 2.5, 0.0, Decimal("5.50")),
        ("SP", None): (1, pytest.approx(6371 * np.pi / 2), 10.0, 1.0, Decimal("2.00")),
    }


def test_sales_count_only_from_the_deal_on(spark):
    raw = tables(spark)
    leads = [("m1", "2017-12-01", "l", "ads"), ("m2", "2017-12-31", "l", "ads"), ("m3", "bad", "l", None), ("m4", "2017-12-01", "l", None), ("m1", "2017-12-01", "l", "ads")]
    raw["marketing_qualified_leads"] = spark.createDataFrame(leads, "mql_id string, first_contact_date string, landing_page_id string, origin string")
    deals = [
        ("m1", "s1", "2018-01-15 10:00:00"),  # only o3 comes later
        ("m2", "s2", "2018-01-01 00:00:00"),  # o1 on the same second counts
        ("m3", "s1", "2018-01-01 00:00:00"),
        ("m9", "s1", "2017-01-01 00:00:00"),  # no such lead
    ]
    raw["closed_deals"] = spark.createDataFrame(deals, "mql_id string, seller_id string, won_date string")
    got = {r.origin: tuple(r)[1:] for r in marts.seller_funnel(raw).collect()}
    assert got == {
        "ads": (2, 2, 1.0, 23.0, 2, Decimal("107.00")),
        None: (2, 1, 0.5, None, 1, Decimal("117.00")),
    }
