"""Small hand-worked cases for each NULL, blank and denominator rule."""

from __future__ import annotations

import pytest

from lakeaudit import presets
from lakeaudit.operators import assertions, profiling
from lakeaudit.operators.staging import Model, StagedColumn, stage_lenient


def frame(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_column_profile_blanks_bounds_and_lengths(spark):
    t = {"t": frame(spark, [None, "", " ", "10", "9"])}
    for df in (profiling.column_profile(t), profiling.column_profile_exact(t)):
        (r,) = df.collect()
        assert (r.row_count, r.null_count, r.empty_count) == (5, 1, 2)
        assert (r.minimum_value, r.maximum_value) == ("", "9")
        assert (r.minimum_length, r.maximum_length) == (0, 2)
        assert r.approximate_distinct_count == 4


def test_column_profile_of_an_empty_table_has_a_row_per_column(spark):
    t = {"t": spark.createDataFrame([], "a string, b string")}
    for df in (profiling.column_profile(t), profiling.column_profile_exact(t)):
        rows = sorted(df.collect(), key=lambda r: r.column_name)
        assert [r.column_name for r in rows] == ["a", "b"]
        for r in rows:
            assert (r.row_count, r.null_count, r.empty_count, r.approximate_distinct_count) == (0, 0, 0, 0)
            assert r.minimum_value is None and r.maximum_length is None


def test_unicode_spaces_are_blank_but_tabs_are_not(spark):
    t = {"t": frame(spark, [" 　", "\t", "\n", " x "])}
    (r,) = profiling.column_profile_exact(t).collect()
    assert r.empty_count == 1


def test_value_frequencies_rank_and_rate_over_all_rows(spark):
    t = {"t": frame(spark, ["b", "a", None, None])}
    rows = profiling.value_frequencies(t).collect()
    assert [(r.value, r.value_count, r.value_rate) for r in rows] == [("a", 1, 0.25), ("b", 1, 0.25)]


def test_value_frequencies_keep_ten_and_skip_columns_over_fifty_values(spark):
    few = [str(i % 12) for i in range(120)]
    many = [str(i) for i in range(51)] * 2
    t = {"few": frame(spark, few), "many": frame(spark, many)}
    rows = profiling.value_frequencies(t).collect()
    assert {r.table_name for r in rows} == {"few"}
    assert len(rows) == 10
    # Ties on count break by value in code-point order: '0' < '1' < '10' < '11' < '2'.
    assert [r.value for r in rows][:5] == ["0", "1", "10", "11", "2"]


def test_type_compatibility_trims_and_counts(spark):
    t = {"t": frame(spark, [" 9 ", "10", "", "x"])}
    (r,) = profiling.type_compatibility(t, [("t", "v", "INTEGER")]).collect()
    assert (r.populated_count, r.valid_count, r.invalid_count) == (3, 2, 1)
    assert (r.minimum_value, r.maximum_value) == ("9", "10")
    (bad,) = profiling.invalid_value_counts(t, [("t", "v", "INTEGER")]).collect()
    assert (bad.value, bad.value_count) == ("x", 1)


def test_type_grammar(spark):
    values = ["2017-02-30 08:15:00", "2018-01-01 25:00:00", "2018-01-01", "2018-01-01 10:00:00",
              "30/05/2017 10:22", "0000-00-00 00:00:00", "1e2", "7.5", "-7.5", "True", "FALSE", "yes"]
    t = {"t": frame(spark, values)}
    cands = [("t", "v", ty) for ty in ("TIMESTAMP", "DATE", "INTEGER", "DOUBLE", "BOOLEAN")]
    got = {r.target_type: (r.valid_count, r.minimum_value, r.maximum_value)
           for r in profiling.type_compatibility(t, cands).collect()}
    assert got["TIMESTAMP"] == (2, "2018-01-01 00:00:00", "2018-01-01 10:00:00")
    assert got["DATE"] == (1, "2018-01-01", "2018-01-01")
    assert got["INTEGER"] == (2, "-8", "8")
    assert got["BOOLEAN"] == (2, "false", "true")


def test_accepted_values_and_cast_errors(spark):
    raw = spark.createDataFrame([("5",), ("5.0",), ("0",), (None,)], "score string")
    model = Model("m", "t", (StagedColumn("score", "score", "int"),))
    staged = {"m": stage_lenient(raw, model)}
    test = assertions.AcceptedValues("m", "score", (1, 2, 3, 4, 5))
    assert [(r.value, r.n) for r in test.listing(staged, {"m": model}).collect()] == [("0", 1)]
    broken = spark.createDataFrame([("5",), ("",)], "score string")
    staged = {"m": stage_lenient(broken, model)}
    assert [(r.value, r.n) for r in test.listing(staged, {"m": model}).collect()] == [(None, None)]
    (o,) = assertions.test_outcomes(staged, [model], [test]).collect()
    assert (o.status, o.failures) == ("error", None)


def test_preset_sizes():
    assert len(presets.raw_rules()) == 36
    assert sum(1 for r in presets.raw_rules() if r.enforced) == 30
    assert len(presets.type_candidates()) == 30
    assert len(presets.staging_tests()) == 44
    assert len(presets.staging_models()) == 9


def test_trailing_line_breaks_never_parse(spark):
    values = ["1\n", "2018-01-01 10:00:00\n", "2018-01-01\r\n", "5.5\n"]
    t = {"t": frame(spark, values)}
    cands = [("t", "v", ty) for ty in ("INTEGER", "DOUBLE", "DECIMAL(18,2)", "TIMESTAMP", "DATE")]
    for r in profiling.type_compatibility(t, cands).collect():
        assert r.valid_count == 0, r.target_type


def test_parsing_expressions_on_single_values(spark):
    from lakeaudit.functions import expressions as fn

    df = frame(spark, [" 12 ", "x", "", None, "2018-01-01 10:00:00", "-0.005"])
    got = df.selectExpr(
        "v",
        f"{fn.blank_to_null_sql('v')} AS populated",
        f"{fn.is_blank_sql('v')} AS blank",
        f"{fn.parse_typed_sql('v', 'DECIMAL(18,2)')} AS money",
        f"{fn.parse_lenient_sql('v', 'timestamp_ntz')} AS ts",
        f"{fn.cast_fails_sql('v', 'int')} AS bad_int",
    ).collect()
    by = {r.v: r for r in got}
    assert (by[" 12 "].populated, by[" 12 "].bad_int) == ("12", True)
    assert by[""].blank and by[None].blank and not by["x"].blank
    assert str(by["-0.005"].money) == "-0.01"
    assert by["2018-01-01 10:00:00"].ts is not None and by[" 12 "].ts is None
    with pytest.raises(Exception, match="cannot cast t.v to int"):
        df.where("v = 'x'").selectExpr(fn.parse_strict_sql("v", "int", "t.v")).collect()
