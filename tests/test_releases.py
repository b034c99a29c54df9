"""Nightly releases of two made-up models, where one refers to the other."""

from __future__ import annotations

import pytest

from lakeaudit.operators.assertions import NotNull, Relationship, Unique
from lakeaudit.operators.staging import Model, StagedColumn
from lakeaudit.plans.releases import StagingReleases

MODELS = [
    Model("parents", "p", (StagedColumn("id", "id"),)),
    Model("children", "c", (StagedColumn("parent", "parent"), StagedColumn("n", "n", "int"))),
]
TESTS = [Unique("parents", "id"), NotNull("parents", "id"), Relationship("children", "parent", "parents", "id"), NotNull("children", "n")]


def night(spark, parents, children):
    return {"p": spark.createDataFrame([(p,) for p in parents], "id string"), "c": spark.createDataFrame(children, "parent string, n string")}


def test_readers_keep_the_last_version_that_passed(spark, scratch):
    releases = StagingReleases(spark, f"{scratch}/releases")

    def state():
        return {r.model: tuple(r)[1:] for r in releases.current().collect()}

    assert state() == {}
    releases.run_night("n1", night(spark, ["a", "a"], [("a", "1"), ("z", "2")]), MODELS, TESTS)
    assert state() == {"parents": (None, None, 1), "children": (None, None, 1)}
    with pytest.raises(LookupError):
        releases.read("parents")
    releases.run_night("n2", night(spark, ["a", "b"], [("a", "1")]), MODELS, TESTS)
    assert state() == {"parents": ("n2", 2, 0), "children": ("n2", 1, 0)}
    # The parent is fine again, but the child has a value that does not convert.
    releases.run_night("n3", night(spark, ["a", "b", "c"], [("a", "1"), ("b", "one")]), MODELS, TESTS)
    assert state() == {"parents": ("n3", 3, 0), "children": ("n2", 1, 1)}
    with pytest.raises(FileExistsError):
        releases.run_night("n2", night(spark, [], []), MODELS, TESTS)
    with pytest.raises(ValueError):
        releases.run_night("n/4", night(spark, [], []), MODELS, TESTS)
    assert releases.read("parents").count() == 3
    assert [tuple(r) for r in releases.read("children").collect()] == [("a", 1)]
