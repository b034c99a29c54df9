"""The history of successive full loads, on states worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeaudit.plans.versions import LoadOutOfOrder, VersionHistory

DAYS = [dt.datetime(2020, 1, d) for d in range(1, 7)]
SCHEMA = "id string, region string, state string, note string"


def load(spark, *rows):
    return spark.createDataFrame([(*r, "not kept") for r in rows], SCHEMA)


def test_periods_never_overlap_and_loads_count_once(spark, scratch):
    history = VersionHistory(spark, f"{scratch}/history", ["id", "region"], ["state"])
    with pytest.raises(FileNotFoundError):
        history.read()
    loads = [
        load(spark, ("a", None, "new"), ("b", "x", None)),
        load(spark, ("a", None, "new"), ("b", "x", "paid"), ("c", "x", "new")),
        load(spark, ("a", None, "old"), ("c", "x", "new")),  # b is gone
        load(spark, ("a", None, "new"), ("b", "x", "paid"), ("c", "x", "new")),  # b is back
        load(spark),
    ]
    for at, rows in zip(DAYS, loads):
        assert history.take_in(at, rows)
        assert not history.take_in(at, load(spark, ("z", "z", "z")))
    with pytest.raises(LoadOutOfOrder):
        history.take_in(dt.datetime(2020, 1, 2, 12), loads[0])
    d = DAYS
    assert {tuple(r) for r in history.read().collect()} == {
        ("a", None, d[0], d[2], "new"), ("a", None, d[2], d[3], "old"), ("a", None, d[3], d[4], "new"),
        ("b", "x", d[0], d[1], None), ("b", "x", d[1], d[2], "paid"), ("b", "x", d[3], d[4], "paid"),
        ("c", "x", d[1], d[4], "new"),
    }


def test_a_failed_load_leaves_the_history_as_it_was(spark, scratch):
    history = VersionHistory(spark, f"{scratch}/history", ["id"], ["state"])
    history.take_in(DAYS[0], load(spark, ("a", "x", "new")))
    bad = load(spark, ("a", "x", "old")).selectExpr("id", "if(state = 'old', raise_error('broken source'), state) as state")
    with pytest.raises(Exception, match="broken source"):
        history.take_in(DAYS[1], bad)
    assert [tuple(r) for r in history.read().collect()] == [("a", DAYS[0], None, "new")]
    history.take_in(DAYS[1], load(spark, ("a", "x", "old")))
    assert {tuple(r) for r in history.read().collect()} == {("a", DAYS[0], DAYS[1], "new"), ("a", DAYS[1], None, "old")}
