"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os
from importlib import resources

import pytest

from lakeaudit import jobs
from tests.compare import assert_same, duckdb_over

SQL_DIR = resources.files("lakeaudit") / "sql"
NAMES = sorted(p.name[:-4] for p in SQL_DIR.iterdir() if p.name.endswith(".sql"))
# Columns whose text form is open: double bounds are compared as numbers below.
OPEN = {"type_compatibility": ("minimum_value", "maximum_value")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    con = duckdb_over(path)
    df = getattr(jobs, name)(spark, path)
    try:
        df.collect()
    except Exception as spark_error:
        # Strict staging over values that do not convert: both engines must fail.
        assert "cannot cast" in str(spark_error)
        with pytest.raises(Exception, match="cannot cast"):
            con.sql(sql).fetchall()
        return
    assert_same(df, con, sql, ignore=OPEN.get(name, ()))


def test_type_bounds_match_as_numbers_or_text(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    con = duckdb_over(path)
    want = {
        (r[0], r[1], r[2]): (r[6], r[7])
        for r in con.sql((SQL_DIR / "type_compatibility.sql").read_text()).fetchall()
    }
    for r in jobs.type_compatibility(spark, path).collect():
        lo, hi = want[(r.table_name, r.column_name, r.target_type)]
        if r.target_type == "DOUBLE":
            assert float(r.minimum_value) == float(lo) and float(r.maximum_value) == float(hi)
        else:
            assert (r.minimum_value, r.maximum_value) == (lo, hi)


def test_approximate_profile_is_within_bounds(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    exact = {(r.table_name, r.column_name): r for r in jobs.column_profile_exact(spark, path).collect()}
    for r in jobs.column_profile(spark, path).collect():
        e = exact[(r.table_name, r.column_name)]
        assert r.asDict() | {"approximate_distinct_count": 0} == e.asDict() | {"approximate_distinct_count": 0}
        true, est = e.approximate_distinct_count, r.approximate_distinct_count
        assert abs(est - true) <= (2 if true < 40 else 0.05 * true)


def test_sketch_gated_frequencies_agree_away_from_the_threshold(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    exact = {tuple(r) for r in jobs.value_frequencies(spark, path).collect()}
    gated = {tuple(r) for r in jobs.value_frequencies_sketch_gated(spark, path).collect()}
    distinct = {
        (r.table_name, r.column_name): r.approximate_distinct_count
        for r in jobs.column_profile_exact(spark, path).collect()
    }
    near = {k for k, n in distinct.items() if 45 < n <= 55}
    assert {r for r in exact if r[:2] not in near} == {r for r in gated if r[:2] not in near}
