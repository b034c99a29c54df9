"""The order mart and its reports on made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lakeaudit.plans import marts

ORDERS = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
    "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string"
)


@pytest.fixture(scope="module")
def raw(spark):
    """o1 has a stale version and two items, one repeated; o2 is canceled and dispatched late;
    o3 has no readable purchase time; o4 is ana's next order, two months later."""
    make = spark.createDataFrame
    return {
        "shop_orders": make(
            [
                ("o1", "c1", "delivered", "2018-01-05 10:00:00", "2018-01-05", "2018-01-06 00:00:00", "bad", "2018-01-20 00:00:00"),
                ("o1", "c1", "created", "2018-01-05 10:00:00", None, None, None, "2018-01-20 00:00:00"),
                ("o2", "c2", "canceled", "2018-01-31 23:59:59", None, "2018-02-09 00:00:00", None, "2018-02-20 00:00:00"),
                ("o3", "c9", "delivered", "05/01/2018", None, None, None, "2018-02-20 00:00:00"),
                ("o4", "c3", "delivered", "2018-03-01 00:00:00", None, None, None, "2018-03-20 00:00:00"),
            ],
            ORDERS,
        ),
        "customers": make(
            [("c1", "ana", "1", "x", "SP"), ("c2", "bob", "1", "x", "RJ"), ("c3", "ana", "1", "x", "SP"), ("c1", "ana", "1", "x", "SP")],
            "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
        ),
        "order_items": make(
            [
                ("o1", "1", "p1", "s1", "2018-01-07 00:00:00", "10.00", "1.00"),
                ("o1", "1", "p1", "s1", "2018-01-07 00:00:00", "10.00", "1.00"),
                ("o1", "2", "p2", "s2", "2018-01-05 00:00:00", "129,90", "2.50"),
                ("o2", "1", "p2", "s1", "2018-02-01 00:00:00", "20.00", None),
                ("o4", "1", "p1", "s1", None, "7.00", "0.00"),
            ],
            "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string",
        ),
        "order_payments": make(
            [("o1", "1", "boleto", "1", "13.50"), ("o1", "2", "voucher", "1", "n/a"), ("o2", "1", "boleto", "1", "x")],
            "order_id string, payment_sequential string, payment_type string, payment_installments string, payment_value string",
        ),
        "order_reviews": make(
            [("r1", "o1", "5", None, None, "d", "t"), ("r2", "o1", "2.0", None, None, "d", "t"), ("r3", "o1", "0", None, None, "d", "t"), ("r4", "o2", "1", None, None, "d", "t")],
            "review_id string, order_id string, review_score string, review_comment_title string, review_comment_message string, "
            "review_creation_date string, review_answer_timestamp string",
        ),
        "sellers": make([("s1", "1", "x", "SP"), ("s2", "1", "x", "SP")], "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"),
        "products": make([("p1", "livros"), ("p2", "novo")], "product_id string, product_category_name string"),
        "product_category_name_translation": make([("livros", " books ")], "product_category_name string, product_category_name_english string"),
    }


def test_one_row_per_order(raw):
    d = dt.datetime
    got = {r.order_id: tuple(r)[1:] for r in marts.order_mart(raw).collect()}
    assert got == {
        "o1": ("ana", "SP", "delivered", d(2018, 1, 5, 10), d(2018, 1, 5), d(2018, 1, 6), None, d(2018, 1, 20), 2, Decimal("13.50"), Decimal("13.50"), 3.5),
        "o2": ("bob", "RJ", "canceled", d(2018, 1, 31, 23, 59, 59), None, d(2018, 2, 9), None, d(2018, 2, 20), 1, Decimal("20.00"), None, 1.0),
        "o3": (None, None, "delivered", None, None, None, None, d(2018, 2, 20), 0, None, None, None),
        "o4": ("ana", "SP", "delivered", d(2018, 3, 1), None, None, None, d(2018, 3, 20), 1, Decimal("7.00"), None, None),
    }


def test_scores_of_sellers(raw):
    got = {r.seller_id: tuple(r)[1:] for r in marts.seller_scorecard(raw).collect()}
    # s1 sold in o1 (in time), o2 (late, canceled) and o4 (not known); s2 in o1, late, at no readable price.
    assert got == {
        "s1": ("SP", 3, Decimal("37.00"), 0.5, pytest.approx(1 / 3), 2.25, 1),
        "s2": ("SP", 1, Decimal("0.00"), 1.0, 0.0, 3.5, 2),
    }


def test_months_of_categories(raw):
    got = {(r.month.month, r.category): tuple(r)[2:] for r in marts.category_sales(raw).collect()}
    assert got == {
        (1, "books"): (1, Decimal("10.00"), pytest.approx(1 / 3), Decimal("10.00")),
        (1, "novo"): (2, Decimal("20.00"), pytest.approx(2 / 3), Decimal("20.00")),
        (3, "books"): (1, Decimal("7.00"), 1.0, Decimal("7.00")),  # nothing was sold in February
    }


def test_persons_who_come_back(raw):
    got = {(r.cohort_month.month, r.months_since): tuple(r)[2:] for r in marts.customer_retention(raw).collect()}
    assert got == {(1, 0): (2, 2, 1.0), (1, 2): (1, 2, 0.5)}
