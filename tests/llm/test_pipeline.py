"""The whole pipeline on made-up documents with odd rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeaudit.llm import mixing

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def documents():
    """Sound texts of many words; then repeats, rows without id, empty and null texts."""
    rng = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ("river", "stone", "garden", "window", "paper") for b in ("", "s", "side", "work")]
    texts = [" ".join(rng.choice(words, 60)) + "." for _ in range(120)]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    lost = " ".join(rng.choice(words, 60))
    return rows + rows[:7] + [(None, lost, "en", "a", 1), (None, lost, "en", "a", 1), (500, "", "en", "c", 0), (501, None, None, None, None)]


def test_one_row_of_each_group_stays(spark, documents):
    docs = spark.createDataFrame(documents, SCHEMA)
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    got = Counter((r.doc_id, r.text) for r in left.collect())
    assert set(got.values()) == {1} and set(got) == {(r[0], r[1]) for r in documents}


def test_no_document_is_taken_more_than_three_times(spark, documents):
    """Source c has no words, so its targets are empty."""
    rows = [(i, " ".join(["w"] * (i % 5)), "en", "a" if i < 400 else "b", 0) for i in range(410)]
    taken = mixing.take_documents(spark.createDataFrame(rows, SCHEMA)).groupBy("doc_id").count()
    assert taken.agg(F.max("count")).first()[0] == 3


def test_all_stages_and_no_tables_left_over(spark, documents, tmp_path):
    folder = f"{tmp_path}/tables"
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 10 > 0), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    shared = shared.removeprefix("file:")
    before = set(os.listdir(shared)) if os.path.exists(shared) else set()
    out = corpus_pipeline.run(spark, folder)
    assert out.count() > 0 and out.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert len([f for f in set(os.listdir(shared)) - before if f.startswith("corpus-")]) == 1


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
