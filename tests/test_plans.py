"""Plan shapes that matter at scale: one scan per table, no Python in hot
paths, no cartesian products, filters and projections pushed into the scan."""

from __future__ import annotations

import os
import re

from lakeaudit import jobs, presets
from lakeaudit.operators import profiling
from lakeaudit.sources.tables import read_tables


def physical(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scans(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M))


def test_column_and_type_profiles_scan_each_table_once(spark, data_dir):
    raw = read_tables(spark, os.path.join(data_dir, "sf0.001"), presets.RAW_TABLES)
    plan = physical(profiling.column_profile(raw))
    assert scans(plan) == len(raw)
    plan = physical(profiling.type_compatibility(raw, presets.type_candidates()))
    assert scans(plan) == len({t for t, _, _ in presets.type_candidates()})


def test_no_python_or_cartesian_in_checks_and_profiles(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for df in (jobs.check_suite(spark, folder), jobs.column_profile_exact(spark, folder),
               jobs.test_suite(spark, folder), jobs.value_frequencies(spark, folder)):
        plan = physical(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_projection_and_filter_reach_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = physical(jobs.order_timeline_violations(spark, folder))
    assert re.search(r"PushedFilters: \[IsNotNull\(order_id\)\]", plan)
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "order_status" not in read and "customer_id" not in read


def test_reference_checks_join_distinct_keys(spark, data_dir):
    raw = read_tables(spark, os.path.join(data_dir, "sf0.001"), presets.RAW_TABLES)
    rule = presets.reference_rules()[1]
    plan = rule.matched_keys(raw)._jdf.queryExecution().optimizedPlan().toString()
    # Both sides are aggregated before the join: a hot key arrives as one row.
    assert plan.count("Aggregate") >= 2


def test_invalid_values_take_one_scan_per_table(spark, data_dir):
    df = jobs.invalid_value_counts(spark, os.path.join(data_dir, "sf0.001"))
    assert scans(physical(df)) == len({t for t, _, _ in presets.type_candidates()})


def test_exact_profile_sorts_nothing(spark, data_dir):
    plan = physical(jobs.column_profile_exact(spark, os.path.join(data_dir, "sf0.001")))
    assert not re.search(r"^\(\d+\) Sort(?!Aggregate)", plan, re.M)
