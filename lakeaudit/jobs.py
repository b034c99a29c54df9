"""Ready-made jobs over a folder of raw Parquet tables (``<folder>/<table>.parquet``).

Each job takes a SparkSession and the folder, opens the tables it needs with the
marketplace preset, and returns a lazy DataFrame; nothing runs until the caller
acts on it.  They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit import presets
from lakeaudit.operators import assertions, checks, discovery, profiling
from lakeaudit.operators.common import union_all
from lakeaudit.operators.staging import stage, stage_lenient
from lakeaudit.plans import forecast, marts, places
from lakeaudit.plans.history import default_root
from lakeaudit.sources.tables import read_tables

RAW = presets.RAW_TABLES


def _raw(spark: SparkSession, folder: str, names=RAW) -> dict[str, DataFrame]:
    return read_tables(spark, folder, names)


def _counts_only(df: DataFrame) -> DataFrame:
    return df.select(*checks.COUNT_COLUMNS)


def _for_rules(spark: SparkSession, folder: str, rules) -> dict[str, DataFrame]:
    """Open only the tables the rules read."""
    needed = {t for r in rules for t, _ in r.requirements()}
    return _raw(spark, folder, tuple(t for t in RAW if t in needed))


def _rule_counts(spark: SparkSession, folder: str, rules) -> DataFrame:
    return _counts_only(checks.rule_counts(_for_rules(spark, folder, rules), rules))


# Profiles ------------------------------------------------------------------


def column_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Source columns of every raw table, in order, with their types."""
    return profiling.column_inventory(_raw(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of every raw table."""
    return profiling.table_profile(_raw(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column missingness, estimated cardinality, bounds and lengths."""
    return profiling.column_profile(_raw(spark, folder))


def column_profile_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The column profile with an exact distinct count."""
    return profiling.column_profile_exact(_raw(spark, folder))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten values of columns with at most 50 distinct values (exact gate)."""
    return profiling.value_frequencies(_raw(spark, folder), gate="exact")


def value_frequencies_sketch_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten values of columns whose estimated distinct count is at most 50."""
    return profiling.value_frequencies(_raw(spark, folder), gate="sketch")


def type_compatibility(spark: SparkSession, folder: str) -> DataFrame:
    """How many populated values of each proposed typed column convert."""
    return profiling.type_compatibility(_raw(spark, folder), presets.type_candidates())


def invalid_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw value failing its proposed type, with its count."""
    return profiling.invalid_value_counts(_raw(spark, folder), presets.type_candidates())


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating another row in every column, per table."""
    return profiling.exact_duplicate_rows(_raw(spark, folder))


def top_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 columns with the highest share of NULL or blank values."""
    return profiling.top_missingness(profiling.column_profile(_raw(spark, folder)))


def type_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed column types ranked by how many raw values would fail them."""
    return profiling.type_risk_ranking(type_compatibility(spark, folder))


# Raw-data checks -----------------------------------------------------------


def check_populated(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a missing or blank key, for every declared key."""
    return _rule_counts(spark, folder, presets.key_populated_rules())


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows repeating a declared key."""
    return _rule_counts(spark, folder, presets.key_unique_rules())


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose populated key has no parent, per declared reference."""
    return _rule_counts(spark, folder, presets.reference_rules())


def check_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lifecycle timestamps run backwards."""
    return _rule_counts(spark, folder, presets.time_order_rules())


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a negative price, freight or payment value."""
    return _rule_counts(spark, folder, presets.non_negative_rules())


def check_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus occurrences of values that should usually be single."""
    return _rule_counts(spark, folder, presets.repeat_rules())


def check_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose items plus freight differ from payments by more than a cent."""
    return _rule_counts(spark, folder, presets.reconciliation_rules())


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All 36 rules, classified passed, failed, observed or skipped."""
    return checks.check_suite(_raw(spark, folder), presets.raw_rules())


def check_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Failed and observed rules of the suite, by category then name."""
    return (
        check_suite(spark, folder)
        .where(F.col("status").isin("failed", "observed"))
        .select("check_name", "category", "status", "affected_rows", "affected_rate", "description")
        .orderBy("category", "check_name")
    )


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched child key values per declared reference, with row counts."""
    rules = presets.reference_rules()
    return checks.orphan_rows(_for_rules(spark, folder, rules), rules)


def duplicate_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Key values occurring on more than one row, per declared key."""
    rules = presets.key_unique_rules()
    return checks.duplicate_key_groups(_for_rules(spark, folder, rules), rules)


def reconciliation_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Orders failing reconciliation, with item and payment totals."""
    (rule,) = presets.reconciliation_rules()
    return rule.detail(_raw(spark, folder, ("order_items", "order_payments")))


TIMELINE_FLAGS = ("approval_before_purchase", "carrier_before_approval", "delivery_before_carrier")


def order_timeline_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Orders breaking a time-order rule, with one flag per rule."""
    orders = _raw(spark, folder, (presets.ORDERS,))[presets.ORDERS]
    return checks.order_timeline_violations(orders, presets.time_order_rules(), list(TIMELINE_FLAGS))


def repeated_person_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Persons on several customer rows, with their distinct customer ids."""
    customers = _raw(spark, folder, ("customers",))["customers"]
    return checks.repeated_values_detail(
        customers, "customer_unique_id", "customer_id", "customer_ids"
    ).select("customer_unique_id", "rows", "customer_ids")


def undeclared_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest column sets that identify a row in each raw table."""
    return discovery.undeclared_keys(_raw(spark, folder), presets.key_unique_rules())


def undeclared_references(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose values refer to another raw table, with how well that holds."""
    return discovery.undeclared_references(_raw(spark, folder), presets.reference_rules())


# Staging -------------------------------------------------------------------

MODELS = {m.name: m for m in presets.staging_models()}
STAGED_SOURCES = tuple(dict.fromkeys(m.source_table for m in MODELS.values()))


def staged_model(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """One typed staging model; evaluating it fails if a value does not convert."""
    m = MODELS[model]
    return stage(_raw(spark, folder, (m.source_table,))[m.source_table], m)


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, the five source columns unchanged."""
    return staged_model(spark, folder, "stg_customers")


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with the five order times typed and renamed."""
    return staged_model(spark, folder, "stg_orders")


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order items with typed item number, shipping deadline and money."""
    return staged_model(spark, folder, "stg_order_items")


def stg_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with typed sequence, installments and value."""
    return staged_model(spark, folder, "stg_order_payments")


def stg_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with typed score, request date and answer time."""
    return staged_model(spark, folder, "stg_order_reviews")


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with corrected length names and typed measures."""
    return staged_model(spark, folder, "stg_products")


def stg_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers, the four source columns unchanged."""
    return staged_model(spark, folder, "stg_sellers")


def stg_product_category_name_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Category translation, both columns unchanged."""
    return staged_model(spark, folder, "stg_product_category_name_translation")


def stg_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Zip geography with coordinates as doubles; identical rows kept."""
    return staged_model(spark, folder, "stg_geolocation")


# Staging data tests --------------------------------------------------------


def _lenient(spark: SparkSession, folder: str, models=None) -> dict[str, DataFrame]:
    wanted = [MODELS[m] for m in (models or MODELS)]
    raw = _raw(spark, folder, tuple(dict.fromkeys(m.source_table for m in wanted)))
    return {m.name: stage_lenient(raw[m.source_table], m) for m in wanted}


def _tests(kind) -> list:
    return [t for t in presets.staging_tests() if isinstance(t, kind)]


def test_suite(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """All 44 staging tests with failures and pass, fail or error; or one model's."""
    tests = [t for t in presets.staging_tests() if model is None or t.model == model]
    needed = set()
    for t in tests:
        needed.add(t.model)
        if isinstance(t, assertions.Relationship):
            needed.add(t.to_model)
    staged = _lenient(spark, folder, sorted(needed))
    return assertions.test_outcomes(staged, list(MODELS.values()), tests)


def test_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows with a NULL in each not-null column."""
    out = assertions.test_outcomes(
        _lenient(spark, folder), list(MODELS.values()), _tests(assertions.NotNull)
    )
    return out.select("model", F.col("column_names").alias("column_name"), "failures")


def test_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Staged item and payment rows with a negative amount or installment count."""
    tests = _tests(assertions.NonNegativeTest)
    out = assertions.test_outcomes(
        _lenient(spark, folder, [t.model for t in tests]), list(MODELS.values()), tests
    )
    return out.select("model", "failures")


def test_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Staged key values occurring more than once, per unique column."""
    tests = _tests(assertions.Unique)
    staged = _lenient(spark, folder, [t.model for t in tests])
    return union_all(t.listing(staged) for t in tests)


def test_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Staged child values with no parent, per relationship."""
    tests = _tests(assertions.Relationship)
    staged = _lenient(spark, folder, sorted({t.model for t in tests} | {t.to_model for t in tests}))
    return union_all(t.listing(staged) for t in tests)


def test_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values outside their accepted lists, with counts."""
    tests = _tests(assertions.AcceptedValues)
    staged = _lenient(spark, folder, [t.model for t in tests])
    return union_all(t.listing(staged, MODELS) for t in tests)


def test_unique_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Composite staged keys on more than one row."""
    tests = _tests(assertions.UniqueGrain)
    staged = _lenient(spark, folder, [t.model for t in tests])
    return union_all(t.listing(staged, MODELS) for t in tests)


def order_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """The order mart, written as a table below the session's checkpoint folder."""
    raw = read_tables(spark, folder, ("shop_orders", "customers", "order_items", "order_payments", "order_reviews"))
    return marts.order_mart_build(raw, default_root(spark, f"order-mart-{uuid.uuid4().hex}"))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, punctual dispatch, cancellations, reviews and state rank of every seller."""
    return marts.seller_scorecard(read_tables(spark, folder, ("shop_orders", "order_items", "order_reviews", "sellers")))


def category_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per product category with share of the month and change."""
    tables = ("shop_orders", "order_items", "products", "product_category_name_translation")
    return marts.category_sales(read_tables(spark, folder, tables))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Persons who order again, by month of their first order and months since."""
    return marts.customer_retention(read_tables(spark, folder, ("shop_orders", "customers")))


def seller_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Leads, deals and what the won sellers sold afterwards, per marketing origin."""
    tables = ("marketing_qualified_leads", "closed_deals", "shop_orders", "order_items")
    return marts.seller_funnel(read_tables(spark, folder, tables))


def zip_directory_build(spark: SparkSession, folder: str) -> DataFrame:
    """One row per zip prefix, written as a table below the session's checkpoint folder."""
    geolocation = read_tables(spark, folder, ("geolocation",))["geolocation"]
    return places.zip_directory_build(geolocation, default_root(spark, f"zip-directory-{uuid.uuid4().hex}"))


def delivery_route_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, delivery time, lateness and freight between states."""
    tables = ("shop_orders", "customers", "order_items", "sellers", "geolocation")
    return places.delivery_routes(read_tables(spark, folder, tables))


def delivery_time_forecast(spark: SparkSession, folder: str, cut: dt.datetime = dt.datetime(2018, 4, 1)) -> DataFrame:
    """Forecast delivery days of orders from the cut on, learnt from those delivered before."""
    tables = ("shop_orders", "customers", "order_items", "products", "sellers", "geolocation")
    return forecast.delivery_time_forecast(read_tables(spark, folder, tables), cut)
