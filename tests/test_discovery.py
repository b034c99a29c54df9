"""Undeclared keys and references, and drift between runs, against brute force."""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest

from lakeaudit import jobs, presets
from lakeaudit.functions.expressions import SPACE_CHARACTERS
from lakeaudit.operators import discovery
from lakeaudit.operators.profiling import value_points
from lakeaudit.plans import reports
from lakeaudit.plans.history import AuditStore
from lakeaudit.plans.profile_run import profile_run
from lakeaudit.sources.tables import read_tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keys_equal_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    declared = {(r.table, ",".join(r.columns)) for r in presets.key_unique_rules()}
    want = set()
    for t, df in read_tables(spark, path, presets.RAW_TABLES).items():
        rows = df.toPandas().fillna("\0missing").drop_duplicates()
        keys: list[set] = []
        for size in (1, 2, 3):
            for columns in combinations(rows.columns, size):
                surplus = len(rows) - len(rows[list(columns)].drop_duplicates())
                if len(rows) > 1 and 200 * surplus <= len(rows) and not any(k < set(columns) for k in keys):
                    keys.append(set(columns))
                    want.add((t, ",".join(columns), surplus, (t, ",".join(columns)) in declared))
    assert {tuple(r) for r in jobs.undeclared_keys(spark, path).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_references_equal_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    declared = {(r.child_table, r.child_column, r.parent_table) for r in presets.reference_rules()}
    tables = {t: df.toPandas() for t, df in read_tables(spark, path, presets.RAW_TABLES).items()}
    cells = {(t, c): [v for v in df[c] if v is not None and v.strip(SPACE_CHARACTERS)] for t, df in tables.items() for c in df.columns}
    values = {k: set(v) for k, v in cells.items()}
    distinct = {t: len(df.drop_duplicates()) for t, df in tables.items()}
    want = set()
    for (ct, cc), child in values.items():
        for (pt, pc), parent in values.items():
            if ct != pt and child and 19 * distinct[pt] <= 20 * len(parent) and 2 * len(child & parent) >= len(child):
                orphans = sum(v not in parent for v in cells[ct, cc])
                want.add((ct, cc, pt, pc, len(child), len(child & parent), orphans, (ct, cc, pt) in declared and cc == pc))
    assert {tuple(r) for r in jobs.undeclared_references(spark, path).collect()} == want


def test_sketches_keep_small_children_of_large_parents(spark):
    """Twenty values among 60,000, more than a sketch keeps; half of another column's values."""
    parent = spark.range(60_000).selectExpr("cast(id as string) as id", "cast(id % 7 as string) as kind")
    child = spark.range(20).selectExpr("cast(id * 2900 as string) as ref", "cast(if(id < 10, id, id + 900000) as string) as half", "cast(id + 59990 as string) as few")
    big = spark.range(50_000).selectExpr("cast(id + 29000 as string) as ref", "cast(id + 45000 as string) as few")
    got = discovery.undeclared_references({"p": parent, "c": child, "b": big}, []).where("parent_table = 'p'").collect()
    assert {(r.child_table, r.child_column, r.found_values, r.orphan_rows) for r in got} == {("c", "ref", 20, 0), ("c", "half", 10, 10), ("c", "few", 10, 10), ("b", "ref", 31_000, 19_000)}


def test_points_are_evenly_apart(spark):
    rows = [(str(v), "x" if v % 2 else None) for v in range(1000)] + [("5", " ")] * 1000 + [("none", "y")]
    df = spark.createDataFrame(rows, "n string, s string").repartition(5)
    got = value_points({"t": df}, [("t", "n", "INTEGER")], steps=10).orderBy("column_name", "number", "label").collect()
    numbers = [(r.number, round(r.share, 4)) for r in got if r.column_name == "n"]
    assert numbers == [(5.0, 0.503), *[(199.0 + 200 * k, 0.6 + 0.1 * k) for k in range(5)]]
    assert [(r.label, round(r.share, 4)) for r in got if r.column_name == "s"] == [("x", 0.998), ("y", 1.0)]


def test_drift_is_the_greatest_difference_of_shares(spark, scratch):
    rng = np.random.default_rng(2)
    old, new = rng.normal(100, 10, 3000).round(2), rng.normal(104, 10, 2000).round(2)
    store = AuditStore(spark, f"{scratch}/audit")

    def profile(run, day, rows):
        table = spark.createDataFrame(rows, "price string, code string, same string, gone string, late string")
        times = iter([dt.datetime(2020, 1, day, h) for h in (1, 2)])
        profile_run({"t": table}, store, run, times.__next__, rules=[], candidates=[("t", "price", "DOUBLE")], keep_values=True)

    profile("r1", 1, [(str(v), f"a{i % 9}", f"id-{i % 100:05d}", "x", None) for i, v in enumerate(old)])
    profile("r2", 2, [(str(v), f"b{i % 9}", f"id-{i % 100:05d}", None, "x" if i < 500 else " ") for i, v in enumerate(new)])
    got = {r.column_name: (r.drift, r.missing_change) for r in reports.value_drift(store, "r2").collect()}
    values = np.concatenate([old, new])
    true = max(abs((old <= v).mean() - (new <= v).mean()) for v in values)
    assert got == {
        "price": (pytest.approx(true, abs=1 / 128), 0.0), "code": (1.0, 0.0), "same": (pytest.approx(0, abs=1 / 128), 0.0),
        "gone": (None, 1.0), "late": (None, -0.25),
    }
