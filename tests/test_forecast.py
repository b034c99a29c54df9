"""The delivery forecast on made-up orders whose time depends on distance and weight."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from lakeaudit.plans.forecast import delivery_time_forecast

CUT = dt.datetime(2018, 4, 1)
ZIPS = {f"{10 * k:05d}": (str(-k), str(-40 - 2 * k)) for k in range(12)}


def tables(spark, orders: int, slower: int = 1) -> dict:
    """Orders over 200 days; those purchased after the cut take ``slower`` times as long."""
    rng = np.random.default_rng(3)
    rows, items, customers = [], [], []
    for i in range(orders):
        zone, product = int(rng.integers(0, 12)), int(rng.integers(0, 5))
        bought = dt.datetime(2017, 12, 1) + dt.timedelta(hours=float(rng.uniform(0, 200 * 24)))
        days = (2 + zone + 0.5 * product) * rng.lognormal(0, 0.1)
        done = bought + dt.timedelta(days=days * (slower if bought >= CUT else 1))
        rows.append((f"o{i}", f"c{i}", "delivered", str(bought)[:19], None, None, str(done)[:19], str(bought + dt.timedelta(days=30))[:19]))
        customers.append((f"c{i}", f"u{i}", f"{10 * zone:05d}", "town", f"S{zone // 4}"))
        if i % 50:
            items.append((f"o{i}", "1", f"p{product}", "s", None, "10.00", "2.00"))
    products = [(f"p{k}", str(10**k)) for k in range(5)]
    make = spark.createDataFrame
    return {
        "shop_orders": make(
            rows,
            "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
            "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string",
        ),
        "order_items": make(
            items, "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string"
        ),
        "customers": make(
            customers, "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
        ),
        "products": make(products, "product_id string, product_weight_g string"),
        "sellers": make([("s", "00000", "town", "S0")], "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"),
        "geolocation": make(
            [(z, lat, lng, "town", "S0") for z, (lat, lng) in ZIPS.items()],
            "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string, geolocation_city string, geolocation_state string",
        ),
    }


def test_it_learns_from_the_past_only(spark):
    first = delivery_time_forecast(tables(spark, 1200), CUT).toPandas().set_index("order_id").sort_index()
    error = (first.actual_days - first.predicted_days).abs().mean()
    constant = (first.actual_days - first.actual_days.median()).abs().mean()
    assert len(first) > 300 and error < 0.4 * constant
    # Later deliveries take twice as long, which no forecast can know.
    second = delivery_time_forecast(tables(spark, 1200, slower=2), CUT).toPandas().set_index("order_id").sort_index()
    assert second.actual_days.mean() == pytest.approx(2 * first.actual_days.mean(), rel=0.01)
    assert second.predicted_days.tolist() == pytest.approx(first.predicted_days.tolist())


def test_without_past_orders_the_estimate_counts(spark):
    raw = tables(spark, 30)
    raw["shop_orders"] = raw["shop_orders"].where("order_purchase_timestamp >= '2018-04-01'")
    got = delivery_time_forecast(raw, CUT).collect()
    assert got and {r.predicted_days for r in got} == {30.0}
