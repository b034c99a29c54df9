"""Packing documents: pieces, capacities and the ids inside every sequence."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from lakeaudit.llm import packing


@pytest.fixture(scope="module")
def encode():
    return packing.byte_encoder(packing.read_ranks())


def test_ids_equal_the_tokenizer_library(encode):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    signs = list("ab 'sT1²é\n\t\x1c\x85  !?-😀中ß") + ["<|endoftext|>", "  ", "'ll", "word"]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(signs, rng.integers(0, 40))) for _ in range(3000)]
    assert [encode(t).tolist() for t in texts] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_long_white_space_is_one_run(encode, monkeypatch):
    texts = ["a" + " " * 30 + "b", " " * 30, "\n" * 31 + "x  y" + "\t" * 40]
    want = [encode(t).tolist() for t in texts]
    monkeypatch.setattr(packing, "LONG", 20)
    monkeypatch.setattr(packing, "LONG_SPACE", packing.re.compile(r"\s{20,}"))
    assert [encode(t).tolist() for t in texts] == want
    monkeypatch.undo()
    assert len(encode(" " * 2_000_000 + "b")) > 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(5).integers(1, 101, 3000)
    into, offset = packing.best_fit(lengths, (100, 5, 6000 + 4000), (1, 1, 1), rule)
    for b in range(into.max() + 1):
        own = np.flatnonzero(into == b)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]]
        assert lengths[own].sum() <= 100 and 1 <= len(own) <= 5 and (lengths[own] ** 2).sum() <= 10_000
    into, _ = packing.best_fit(lengths, (100, 100, 10_000), (1, 0.01, 0.01), rule)
    assert into.max() + 1 <= 1.02 * np.ceil(lengths.sum() / 100)
    with pytest.raises(ValueError):
        packing.best_fit(np.array([7]), (10, 5, 40), (1, 1, 1), rule)


def test_sequences_hold_every_id_once(spark, encode):
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 999, n)) for n in (*rng.integers(0, 900, 60), 2047, 5000)]
    texts += ["", None, texts[0]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(0, texts[0], "y", 2), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece string, ids int")
    pieces = packing.cut_documents(docs, packing.read_ranks())
    packed = packing.pack_pieces(pieces, per_shard=30)
    got = packed.toPandas()
    whole = {i: np.append(encode(t or ""), 0).astype("<u4") for i, t, *_ in rows}
    for i, own in got[got.doc_id != 0].groupby("doc_id", dropna=False):
        own = own.sort_values("piece")
        ids = whole[None if np.isnan(i) else int(i)]
        assert b"".join(own.ids) == ids.tobytes()
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert (own.length[1:] == 2048).all() and own.length.max() <= 2048
        assert len(own) == -(-len(ids) // 2048)
    assert len(got[got.doc_id == 0]) == 2  # repeated rows are packed as often as they occur
    for _, own in got.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048
    made = {r.sequence_id: (r.ids, r.starts) for r in packing.sequences(packed).collect()}
    for _, r in got.iterrows():
        ids, starts = made[r.sequence_id]
        assert ids[4 * r.offset : 4 * (r.offset + r.length)] == r.ids and r.offset in starts
    # The job gives the same lengths with a checksum of the ids.
    sums = packing.pack_documents(docs, packing.read_ranks()).collect()
    assert sorted(r.ids_crc32 for r in sums) == sorted(zlib.crc32(ids) for ids in got.ids)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_documents(docs, packing.read_ranks()).count() == 0
