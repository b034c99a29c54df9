"""The marketplace preset: source registry, raw-data rules, type candidates,
staging models and staging data tests.

These are configuration, not code: the operators accept any instances, so a
different source system only needs a different preset.  The marketplace orders
table is called ``shop_orders`` here; pass ``orders_table`` to rename it.
"""

from __future__ import annotations

from lakeaudit.operators.assertions import (
    AcceptedValues,
    NonNegativeTest,
    NotNull,
    Relationship,
    Unique,
    UniqueGrain,
)
from lakeaudit.operators.checks import (
    KeyPopulated,
    KeyUnique,
    NonNegative,
    Reconciliation,
    Reference,
    Repeats,
    Rule,
    TimeOrder,
)
from lakeaudit.operators.staging import Model, StagedColumn

ORDERS = "shop_orders"

# Marketplace tables live under ecommerce/, funnel tables under seller-funnel/.
MARKETPLACE_TABLES = (
    "customers",
    "geolocation",
    "order_items",
    "order_payments",
    "order_reviews",
    ORDERS,
    "products",
    "sellers",
    "product_category_name_translation",
)
FUNNEL_TABLES = ("closed_deals", "marketing_qualified_leads")
RAW_TABLES = (
    ORDERS,
    "customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "product_category_name_translation",
    "geolocation",
    "marketing_qualified_leads",
    "closed_deals",
)


def source_registry(orders_table: str = ORDERS) -> dict[str, str]:
    """Map each source CSV, relative to the source root, to its raw table."""
    tables = [orders_table if t == ORDERS else t for t in MARKETPLACE_TABLES]
    registry = {f"ecommerce/{t}.csv": t for t in tables}
    registry.update({f"seller-funnel/{t}.csv": t for t in FUNNEL_TABLES})
    return registry


# Declared keys of the raw tables: each gets a not-null and a unique rule.
def _keys(orders: str) -> list[tuple[str, tuple[str, ...]]]:
    return [
        ("customers", ("customer_id",)),
        (orders, ("order_id",)),
        ("products", ("product_id",)),
        ("sellers", ("seller_id",)),
        ("marketing_qualified_leads", ("mql_id",)),
        ("closed_deals", ("mql_id",)),
        ("order_items", ("order_id", "order_item_id")),
        ("order_payments", ("order_id", "payment_sequential")),
        ("product_category_name_translation", ("product_category_name",)),
    ]


def key_populated_rules(orders_table: str = ORDERS) -> list[KeyPopulated]:
    return [KeyPopulated(t, cols) for t, cols in _keys(orders_table)]


def key_unique_rules(orders_table: str = ORDERS) -> list[KeyUnique]:
    return [KeyUnique(t, cols) for t, cols in _keys(orders_table)]


def reference_rules(orders_table: str = ORDERS) -> list[Reference]:
    o = orders_table
    return [
        Reference(o, "customer_id", "customers", "customer_id"),
        Reference("order_items", "order_id", o, "order_id"),
        Reference("order_items", "product_id", "products", "product_id"),
        Reference("order_items", "seller_id", "sellers", "seller_id"),
        Reference("order_payments", "order_id", o, "order_id"),
        Reference("order_reviews", "order_id", o, "order_id"),
        Reference(
            "products",
            "product_category_name",
            "product_category_name_translation",
            "product_category_name",
            enforced=False,
        ),
        Reference("closed_deals", "mql_id", "marketing_qualified_leads", "mql_id"),
        Reference("closed_deals", "seller_id", "sellers", "seller_id", enforced=False),
    ]


def time_order_rules(orders_table: str = ORDERS) -> list[TimeOrder]:
    o = orders_table
    return [
        TimeOrder(
            "orders_approval_not_before_purchase",
            o,
            "order_purchase_timestamp",
            "order_approved_at",
        ),
        TimeOrder(
            "orders_carrier_handoff_not_before_approval",
            o,
            "order_approved_at",
            "order_delivered_carrier_date",
        ),
        TimeOrder(
            "orders_customer_delivery_not_before_carrier_handoff",
            o,
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
        ),
    ]


def non_negative_rules() -> list[NonNegative]:
    return [
        NonNegative(
            "order_items_non_negative_values",
            "order_items",
            ("price", "freight_value"),
        ),
        NonNegative(
            "order_payments_non_negative_value",
            "order_payments",
            ("payment_value",),
        ),
    ]


def reconciliation_rules() -> list[Reconciliation]:
    return [
        Reconciliation(
            "orders_item_and_payment_value_reconciliation",
            items_table="order_items",
            payments_table="order_payments",
        )
    ]


def repeat_rules() -> list[Repeats]:
    return [
        Repeats(
            "orders_with_multiple_reviews",
            "order_reviews",
            "order_id",
        ),
        Repeats(
            "closed_deals_with_repeated_sellers",
            "closed_deals",
            "seller_id",
        ),
        Repeats(
            "customers_with_repeated_unique_ids",
            "customers",
            "customer_unique_id",
        ),
    ]


def raw_rules(orders_table: str = ORDERS) -> list[Rule]:
    """All 36 raw-data rules, in catalogue order."""
    keys: list[Rule] = []
    for populated, unique in zip(key_populated_rules(orders_table), key_unique_rules(orders_table)):
        keys += [populated, unique]
    return [
        *keys,
        *reference_rules(orders_table),
        *time_order_rules(orders_table),
        *non_negative_rules(),
        *reconciliation_rules(),
        *repeat_rules(),
    ]


def type_candidates(orders_table: str = ORDERS) -> list[tuple[str, str, str]]:
    """The 30 proposed (table, raw column, target type) pairs."""
    o = orders_table
    return [
        ("closed_deals", "won_date", "TIMESTAMP"),
        ("closed_deals", "has_company", "BOOLEAN"),
        ("closed_deals", "has_gtin", "BOOLEAN"),
        ("closed_deals", "declared_product_catalog_size", "INTEGER"),
        ("closed_deals", "declared_monthly_revenue", "DECIMAL(18,2)"),
        ("geolocation", "geolocation_lat", "DOUBLE"),
        ("geolocation", "geolocation_lng", "DOUBLE"),
        ("marketing_qualified_leads", "first_contact_date", "DATE"),
        ("order_items", "order_item_id", "INTEGER"),
        ("order_items", "shipping_limit_date", "TIMESTAMP"),
        ("order_items", "price", "DECIMAL(18,2)"),
        ("order_items", "freight_value", "DECIMAL(18,2)"),
        ("order_payments", "payment_sequential", "INTEGER"),
        ("order_payments", "payment_installments", "INTEGER"),
        ("order_payments", "payment_value", "DECIMAL(18,2)"),
        ("order_reviews", "review_score", "INTEGER"),
        ("order_reviews", "review_creation_date", "TIMESTAMP"),
        ("order_reviews", "review_answer_timestamp", "TIMESTAMP"),
        (o, "order_purchase_timestamp", "TIMESTAMP"),
        (o, "order_approved_at", "TIMESTAMP"),
        (o, "order_delivered_carrier_date", "TIMESTAMP"),
        (o, "order_delivered_customer_date", "TIMESTAMP"),
        (o, "order_estimated_delivery_date", "TIMESTAMP"),
        ("products", "product_name_lenght", "INTEGER"),
        ("products", "product_description_lenght", "INTEGER"),
        ("products", "product_photos_qty", "INTEGER"),
        ("products", "product_weight_g", "DOUBLE"),
        ("products", "product_length_cm", "DOUBLE"),
        ("products", "product_height_cm", "DOUBLE"),
        ("products", "product_width_cm", "DOUBLE"),
    ]


def _c(source: str, name: str | None = None, type_: str = "string") -> StagedColumn:
    return StagedColumn(source, name or source, type_)


def staging_models(orders_table: str = ORDERS) -> list[Model]:
    """The nine typed staging models, one per staged raw table."""
    ts, money, i = "timestamp_ntz", "decimal(18,2)", "int"
    return [
        Model(
            "stg_customers",
            "customers",
            (
                _c("customer_id"),
                _c("customer_unique_id"),
                _c("customer_zip_code_prefix"),
                _c("customer_city"),
                _c("customer_state"),
            ),
        ),
        Model(
            "stg_orders",
            orders_table,
            (
                _c("order_id"),
                _c("customer_id"),
                _c("order_status"),
                _c("order_purchase_timestamp", "purchased_at", ts),
                _c("order_approved_at", "approved_at", ts),
                _c("order_delivered_carrier_date", "delivered_to_carrier_at", ts),
                _c("order_delivered_customer_date", "delivered_to_customer_at", ts),
                _c("order_estimated_delivery_date", "estimated_delivery_at", ts),
            ),
        ),
        Model(
            "stg_order_items",
            "order_items",
            (
                _c("order_id"),
                _c("order_item_id", type_=i),
                _c("product_id"),
                _c("seller_id"),
                _c("shipping_limit_date", "shipping_limit_at", ts),
                _c("price", type_=money),
                _c("freight_value", type_=money),
            ),
        ),
        Model(
            "stg_order_payments",
            "order_payments",
            (
                _c("order_id"),
                _c("payment_sequential", type_=i),
                _c("payment_type"),
                _c("payment_installments", type_=i),
                _c("payment_value", type_=money),
            ),
        ),
        Model(
            "stg_order_reviews",
            "order_reviews",
            (
                _c("review_id"),
                _c("order_id"),
                _c("review_score", type_=i),
                _c("review_comment_title"),
                _c("review_comment_message"),
                _c("review_creation_date", "review_request_date", "date"),
                _c("review_answer_timestamp", "review_answered_at", ts),
            ),
        ),
        Model(
            "stg_products",
            "products",
            (
                _c("product_id"),
                _c("product_category_name"),
                _c("product_name_lenght", "product_name_length", i),
                _c("product_description_lenght", "product_description_length", i),
                _c("product_photos_qty", "product_photo_count", i),
                _c("product_weight_g", type_="double"),
                _c("product_length_cm", type_="double"),
                _c("product_height_cm", type_="double"),
                _c("product_width_cm", type_="double"),
            ),
        ),
        Model(
            "stg_sellers",
            "sellers",
            (
                _c("seller_id"),
                _c("seller_zip_code_prefix"),
                _c("seller_city"),
                _c("seller_state"),
            ),
        ),
        Model(
            "stg_product_category_name_translation",
            "product_category_name_translation",
            (_c("product_category_name"), _c("product_category_name_english")),
        ),
        Model(
            "stg_geolocation",
            "geolocation",
            (
                _c("geolocation_zip_code_prefix"),
                _c("geolocation_lat", type_="double"),
                _c("geolocation_lng", type_="double"),
                _c("geolocation_city"),
                _c("geolocation_state"),
            ),
        ),
    ]


# Accepted order statuses and payment types of the staging tests.
ORDER_STATUSES = (
    "approved",
    "canceled",
    "created",
    "delivered",
    "invoiced",
    "processing",
    "shipped",
    "unavailable",
)
PAYMENT_TYPES = ("boleto", "credit_card", "debit_card", "not_defined", "voucher")
REVIEW_SCORES = (1, 2, 3, 4, 5)


def staging_tests() -> list:
    """The 44 staging data tests: 25 not-null, 5 unique, 6 relationships,
    3 accepted-values, 3 unique-grain and 2 non-negative."""
    not_null = {
        "stg_customers": ["customer_id"],
        "stg_orders": ["order_id", "customer_id", "order_status"],
        "stg_order_items": ["order_id", "order_item_id", "product_id", "seller_id"],
        "stg_order_payments": [
            "order_id",
            "payment_sequential",
            "payment_type",
            "payment_installments",
            "payment_value",
        ],
        "stg_order_reviews": [
            "review_id",
            "order_id",
            "review_score",
            "review_request_date",
            "review_answered_at",
        ],
        "stg_products": ["product_id"],
        "stg_sellers": ["seller_id"],
        "stg_product_category_name_translation": [
            "product_category_name",
            "product_category_name_english",
        ],
        "stg_geolocation": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"],
    }
    tests: list = [NotNull(m, c) for m, cols in not_null.items() for c in cols]
    tests += [
        Unique("stg_customers", "customer_id"),
        Unique("stg_orders", "order_id"),
        Unique("stg_products", "product_id"),
        Unique("stg_sellers", "seller_id"),
        Unique("stg_product_category_name_translation", "product_category_name"),
    ]
    tests += [
        Relationship("stg_orders", "customer_id", "stg_customers", "customer_id"),
        Relationship("stg_order_items", "order_id", "stg_orders", "order_id"),
        Relationship("stg_order_items", "product_id", "stg_products", "product_id"),
        Relationship("stg_order_items", "seller_id", "stg_sellers", "seller_id"),
        Relationship("stg_order_payments", "order_id", "stg_orders", "order_id"),
        Relationship("stg_order_reviews", "order_id", "stg_orders", "order_id"),
    ]
    tests += [
        AcceptedValues("stg_orders", "order_status", ORDER_STATUSES),
        AcceptedValues("stg_order_payments", "payment_type", PAYMENT_TYPES),
        AcceptedValues("stg_order_reviews", "review_score", REVIEW_SCORES),
    ]
    tests += [
        UniqueGrain("stg_order_items", ("order_id", "order_item_id")),
        UniqueGrain("stg_order_payments", ("order_id", "payment_sequential")),
        UniqueGrain("stg_order_reviews", ("review_id", "order_id")),
    ]
    tests += [
        NonNegativeTest("stg_order_items", ("price", "freight_value")),
        NonNegativeTest("stg_order_payments", ("payment_installments", "payment_value")),
    ]
    return tests
