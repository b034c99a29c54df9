"""Spark's parsing agrees with a plain-Python reading of the same grammar on
thousands of generated strings, including near misses."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from lakeaudit.functions.expressions import parse_typed_sql, render_typed_sql

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")


def expected(value: str, target: str):
    """Text of the parsed value, or None when invalid; the brute-force model."""
    if target in ("INTEGER", "DECIMAL(18,2)", "DOUBLE"):
        if not NUMBER.fullmatch(value):
            return None
        d = Decimal(value)
        if target == "INTEGER":
            n = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
            return str(n) if -(2**31) <= n < 2**31 else None
        if target == "DECIMAL(18,2)":
            q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            q = q if q != 0 else Decimal("0.00")  # a decimal has no negative zero
            return f"{q:.2f}" if abs(q) < Decimal(10) ** 16 else None
        return float(d)
    if target == "BOOLEAN":
        return value.lower() if value.lower() in ("true", "false") else None
    pattern = DATE if target == "DATE" else STAMP
    if not pattern.fullmatch(value):
        return None
    try:
        if len(value) == 10:
            parsed = dt.datetime.strptime(value, "%Y-%m-%d")
        else:
            parsed = dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed.strftime("%Y-%m-%d") if target == "DATE" else parsed.strftime("%Y-%m-%d %H:%M:%S")


def generated(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    out = ["", " ", "1\n", "-0.005", "+7.5", "007", "1e2", ".5", "5.", "2147483647", "2147483648",
           "-2147483648.5", "9999999999999999.994", "9999999999999999.995", "True", "tRuE", "yes",
           "2016-02-29", "2017-02-29", "2018-12-31 23:59:59", "2018-12-31 24:00:00", "2018-1-01",
           "2018-01-01T10:00:00", "2018-01-01 10:00", "2018-04-31", "30/05/2017 10:22"]
    for _ in range(n):
        kind = rng.random()
        if kind < 0.35:
            digits = "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 12)))
            frac = "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 5))) if rng.random() < 0.5 else ""
            s = rng.choice(["", "", "-", "+"]) + digits + frac
        elif kind < 0.7:
            y, m, d = rng.randint(1900, 2100), rng.randint(0, 13), rng.randint(0, 32)
            s = f"{y:04d}-{m:02d}-{d:02d}"
            if rng.random() < 0.6:
                s += f" {rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}:{rng.randint(0, 61):02d}"
        elif kind < 0.8:
            s = rng.choice(["true", "false", "TRUE", "False", "t", "1", "no"])
        else:
            s = "".join(rng.choice("0123456789+-.: eE\t/x") for _ in range(rng.randint(0, 14)))
        if rng.random() < 0.05:
            s = s + rng.choice(["\n", " ", "\t"])
        out.append(s)
    return out


def test_parsing_matches_the_grammar(spark):
    values = generated(3000)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    targets = ("INTEGER", "DECIMAL(18,2)", "DOUBLE", "BOOLEAN", "DATE", "TIMESTAMP")
    exprs = []
    for i, t in enumerate(targets):
        parsed = parse_typed_sql("v", t)
        exprs.append(f"{render_typed_sql(parsed, t) if t != 'DOUBLE' else parsed} AS r{i}")
    rows = df.selectExpr("v", *exprs).collect()
    mismatches = []
    for row in rows:
        for i, t in enumerate(targets):
            want = expected(row.v, t)
            got = row[f"r{i}"]
            if t == "DOUBLE" and got is not None and want is not None:
                same = abs(got - want) <= 1e-9 * max(1.0, abs(want))
            else:
                same = got == want
            if not same:
                mismatches.append((row.v, t, got, want))
    assert not mismatches, mismatches[:10]


def expected_staged(value: str, staged: str):
    if staged == "int":
        return expected(value, "INTEGER")
    if staged == "decimal(18,2)":
        return expected(value, "DECIMAL(18,2)")
    if staged == "double":
        return expected(value, "DOUBLE")
    if len(value) != 19:
        return None  # staging takes only the full YYYY-MM-DD HH:MM:SS form
    stamp = expected(value, "TIMESTAMP")
    if stamp is None:
        return None
    return stamp[:10] if staged == "date" else stamp


def test_staging_parses_match_the_grammar(spark):
    from lakeaudit.functions.expressions import parse_lenient_sql

    values = generated(3000, seed=11)
    df = spark.createDataFrame([(v,) for v in values], "v string")
    staged = ("int", "decimal(18,2)", "double", "timestamp_ntz", "date")
    render = {"timestamp_ntz": "date_format({}, 'yyyy-MM-dd HH:mm:ss')", "date": "date_format({}, 'yyyy-MM-dd')"}
    exprs = []
    for i, t in enumerate(staged):
        parsed = f"CAST({parse_lenient_sql('v', t)} AS {t})"
        text = render.get(t, "CAST({} AS string)" if t != "double" else "{}").format(parsed)
        exprs.append(f"{text} AS r{i}")
    mismatches = []
    for row in df.selectExpr("v", *exprs).collect():
        for i, t in enumerate(staged):
            want, got = expected_staged(row.v, t), row[f"r{i}"]
            if t == "double" and got is not None and want is not None:
                same = abs(got - want) <= 1e-9 * max(1.0, abs(want))
            else:
                same = got == want
            if not same:
                mismatches.append((row.v, t, got, want))
    assert not mismatches, mismatches[:10]
