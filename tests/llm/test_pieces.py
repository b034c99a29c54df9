"""The encoder against the model's own library."""

from __future__ import annotations

import random

import pytest

from lakeaudit.llm.pieces import PieceEncoder, encode_documents, read_model


@pytest.fixture(scope="module")
def encoder() -> PieceEncoder:
    return PieceEncoder(read_model())


def test_runs_of_one_sign_match_the_library(encoder):
    for n in range(70):
        for text in (" " * n, " " * n + "the", "=" * n, "." * n + "\n", "a" * n, "0" * n, "/*" * n):
            assert encoder.encode(text) == encoder.library.encode(text)


def test_random_texts_match_the_library(encoder):
    rng = random.Random(7)
    signs = " aet-=.#*(){}<s>/\\'\"éßñ0123\n\t漢字🎉▁²”thing"
    for _ in range(3000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(1, 60)))
        assert encoder.encode(text) == encoder.library.encode(text)


def test_a_long_text_without_spaces(encoder):
    text = "abcdefghij" * 5000
    assert encoder.encode(text) == encoder.library.encode(text)


def test_documents_with_nulls_repeats_and_other_columns(spark):
    rows = [(1, "A  text\n", 5), (1, "A  text\n", 5), (2, None, 6), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    got = encode_documents(docs, read_model(), with_ids=True).orderBy("n_tokens", "doc_id").collect()
    assert [(r.doc_id, r.n_tokens) for r in got] == [(None, 0), (2, 0), (1, 4), (1, 4)]
    assert got[0].decoded_sha256.startswith("e3b0c442")  # digest of no bytes
    assert got[2] == got[3]
    assert encode_documents(docs.limit(0), read_model()).count() == 0
