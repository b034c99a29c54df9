"""Repeated passages, fingerprints, mixing and the whole pipeline."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeaudit.llm import fingerprints, mixing, repeats
from lakeaudit.llm.repeats import LENGTH, remove_repeats


@pytest.mark.parametrize("crowd", [1, 2000])
def test_repeats_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = np.random.default_rng(4)

    def prose(n):
        return "".join(rng.choice(list("abcdefghij é\n"), n))

    passage, period = prose(900), "xyz " * 300
    texts = [
        prose(300) + passage + prose(200), passage[:500] + prose(100), prose(50) + passage[100:499] + prose(60), passage,
        prose(2000), prose(500) + period, passage[200:650] + "!" + passage[200:650], "short", "", None, "é" * 900, prose(399),
    ]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, spans int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(df).collect()}
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + LENGTH] for t in raw for i in range(len(t) - LENGTH + 1))
    for doc, t in enumerate(raw):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        assert got[doc] == (len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()), doc


def test_a_line_in_many_documents_is_not_compared_in_one_task(spark, monkeypatch):
    """Made-up texts around a common line; two of them share more than the line."""
    rng = np.random.default_rng(6)

    def prose(n):
        return "".join(rng.choice(list("abcdefghij "), n))

    sort, line, more = repeats._sort_buckets, prose(380), prose(40)

    def sort_few(table):
        assert table.num_rows <= 100
        return sort(table)

    monkeypatch.setattr(repeats, "_sort_buckets", sort_few)
    monkeypatch.setattr(repeats, "CROWD", 50, raising=False)
    df = spark.createDataFrame([(i, prose(400) + line + (more if i in (7, 9) else "") + "0123456789"[i % 10] + prose(400)) for i in range(400)], "doc_id bigint, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeats(df).where("n_removed > 0").collect()} == {7: 420, 9: 420}


def test_repeated_rows_are_copies_and_rows_without_id_stay(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(700)) + "end"
    df = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id bigint, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in remove_repeats(df).collect())
    assert got == [("1", 703), ("1", 703), ("None", 0)]
    assert remove_repeats(df.limit(0)).count() == 0


def test_fingerprint_likeness_is_the_share_of_equal_paragraphs(spark):
    line = "A line of {} that is long enough to be a paragraph by itself, with words to spare, and more.\n"
    old = [line.format(i) for i in range(60)]
    pairs = [
        ("".join(old), "".join(old)), ("".join(old), "".join(old[:50])), ("".join(old[:8]), "".join(old[2:9])),
        ("".join(old), "other"), ("".join(old[:30]), "".join(old[30:])), (None, ""), ("x", None), ("é" * 5000, "é" * 4000),
    ]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, s string, t string")
    df = df.withColumns({"a": fingerprints.digests(F.col("s")), "b": fingerprints.digests(F.col("t"))})
    df = df.withColumns({"fa": fingerprints.fingerprint("a"), "fb": fingerprints.fingerprint("b")})
    near = fingerprints.likeness("a", "b").alias("near")
    found, stored = fingerprints.difference("a", "b").alias("found"), fingerprints.stored_difference("fa", "fb").alias("stored")
    rows = df.select("i", near, "a", "b", "fa", "fb", found, stored).collect()
    for r in rows:
        changed = {(1, k) for k in set(r.a) - set(r.b)} | {(-1, k) for k in set(r.b) - set(r.a)}
        assert {tuple(d) for d in r.found} == changed and len(r.found) == len(changed)
        # Two stored fingerprints tell what changed as long as it is little.
        assert r.stored is None and len(changed) > 5 or {tuple(d) for d in r.stored} == changed
        x, y = (set(re.findall(fingerprints.PARAGRAPH, t or "")) for t in pairs[r.i])
        assert r.near == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0)
        assert (r.fa == r.fb) == (x == y)


def test_versions_are_compared_whatever_the_columns_are_called(spark):
    lines = "".join(f"Line {i} of a text that has a paragraph in every line of it, one after another.\n" for i in range(300))
    df = spark.createDataFrame([(lines, lines + "more", 1), (None, "", 2)], "x string, s string, t int")
    got = fingerprints.compare_versions(df, "x", "s").orderBy("t").collect()
    assert [r.near for r in got] == [pytest.approx(300 / 301), 1.0] and got[1].fingerprint == got[1].new_fingerprint
    assert df.select(fingerprints.digests(F.col("x")).alias("x"), fingerprints.digests(F.col("s")).alias("s")).select(
        F.size(fingerprints.difference("x", "s"))).first()[0] == 1


def test_targets_stop_at_three_times_a_source():
    assert mixing.source_targets({"a": 100, "b": 100, None: 100}) == {"a": 50.0, "b": 100.0, None: 150.0}
    small = mixing.source_targets({"a": 1000, "b": 10, "c": 10})
    assert (small["b"], small["c"]) == (30.0, 30.0) and small["a"] == 960.0
    assert mixing.source_targets({"a": 0}) == {"a": 0.0}


def test_flow_serves_overlapping_sources_and_spreads_repetition():
    capacity = {("a",): 100, ("a", "b"): 100, ("b",): 100}
    taken = mixing.route(capacity, {"a": 150.0, "b": 150.0})
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 100}  # nothing is used twice
    taken = mixing.route(capacity, {"a": 0.0, "b": 400.0})
    assert taken[("a",)] == 0 and taken[("a", "b")] == taken[("b",)] == 200


def test_mix_meets_its_targets_again_and_again(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 50)), f"s{i % 4}" if i % 9 else None, "x") for i in range(2000)]
    df = spark.createDataFrame([*rows, (5000, None, "s1", "x")], "doc_id bigint, text string, source string, size string")
    mixed = mixing.mix_documents(df, F.array("source")).cache()
    by_source = mixed.join(df.select("doc_id", "source"), "doc_id").groupBy("source")
    for r in by_source.agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 50
    assert mixed.where("taken > 3 * size").count() == 0
    again = mixing.mix_documents(df.repartition(7), F.array("source"))
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, again.collect()))
    taken = mixing.take_documents(df)
    assert taken.columns == df.columns
    words = taken.select(mixing.word_count(F.col("text")).alias("n")).agg(F.sum("n")).first()[0]
    assert words == mixed.agg(F.sum("taken")).first()[0]
    assert mixing.mix_documents(df.limit(0), F.array("source")).count() == 0


def test_membership_keeps_null_apart_from_text(spark):
    df = spark.createDataFrame([(None,), (["null"],), (["b", "a", "a"],)], "s array<string>")
    assert [json.loads(r[0]) for r in df.select(mixing.membership(F.col("s"))).collect()] == [[None], ["null"], ["a", "b"]]


def test_pipeline_over_small_tables(spark, scratch):
    """Made-up prose and junk: junk goes, one near-copy stays, personal data is masked."""
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ("ba", "co", "di", "fu", "le") for b in ("ran", "tel", "mis", "nod", "pik")]

    def prose():
        return " ".join(rng.choice(words, 40)) + "."

    texts = {i: prose() for i in range(300)} | {i: "$$ !! " * 30 for i in range(300, 360)}
    texts |= {400: texts[1] + " " + texts[2], 401: texts[1] + " " + texts[2] + " new", 402: "write to a.b@example.com now " + prose(), 403: None}
    docs = [(i, t, "en", f"s{i % 3}", len(t or ""), "kept") for i, t in texts.items()]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, members string"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(360)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    df = spark.read.parquet(f"{scratch}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        df = stage(spark, df, scratch).cache()
        left[name] = {r.doc_id for r in df.select("doc_id").collect()}
        if name == "personal data":
            assert "<email>" in df.where("doc_id = 402").first().text
        if name != "tokens":
            assert ", ".join(f"{n} {t}" for n, t in df.dtypes) == schema
    assert left["quality"] == {i for i in texts if i < 300 or 400 <= i < 403}
    assert left["near duplicates"] == left["quality"] - {401}
    assert left["tokens"] == left["source mix"] <= left["near duplicates"]
    assert corpus_pipeline.run(spark, scratch).count() == df.count()
