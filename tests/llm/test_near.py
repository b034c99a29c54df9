"""Near-duplicate groups against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from lakeaudit.llm import near_documents, near_vectors
from lakeaudit.llm.components import Groups, connected_components, hang


def groups_of(ids, linked) -> dict:
    groups = Groups()
    for a, b in linked:
        groups.link(a, b)
    return {i: groups.find(i) for i in ids}


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(5, i) for i in range(200, 300)]
    edges = spark.createDataFrame([*chain, *hub, (7, 7), (200, 200)], "x bigint, y bigint")
    want = groups_of({v for e in [*chain, *hub] for v in e}, [*chain, *hub])
    assert {r.id: r.component for r in connected_components(edges).collect()} == want
    assert {r.id: r.component for r in connected_components(hang(edges)).collect()} == want
    assert connected_components(edges.limit(0)).count() == 0


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 40)  # large buckets are split
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    near = np.repeat(base[:5], 30, axis=0) + rng.normal(scale=0.15, size=(150, 16))
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *near, *near[:20]])]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, []), (904, [1.0, None]), (905, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id bigint, embedding array<double>, links string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(df).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    pairs = [(i, j) for i, j in zip(*np.nonzero(close)) if i < j]
    component = groups_of(range(len(rows)), [(int(i), int(j)) for i, j in pairs])
    assert got == {i: (int(close[i].sum()) - 1, c, c == i) for i, c in component.items()} | {i: (0, i, True) for i, _ in odd}


@pytest.mark.parametrize("block", [600, 12])
def test_documents_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_documents, "BLOCK", block)
    rng = np.random.default_rng(2)
    texts = []
    for _ in range(6):
        words = [f"w{k}" for k in rng.integers(0, 5000, 80)]
        for _ in range(12):
            edited = list(words)
            for at in rng.integers(0, 80, rng.integers(0, 7)):
                edited[at] = f"E{rng.integers(0, 5000)}"
            texts.append(" ".join(edited))
    texts += ["One two", "one TWO", "one two three", "", None, " \t\n", texts[0].upper(), texts[0]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_documents.near_documents(df).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    pairs = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    component = groups_of(range(len(sets)), pairs)
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = near_documents.near_documents(df).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in got) == [
        ("1", 1, True), ("1", 1, True), ("2", 1, False), ("None", None, True)]
    assert near_documents.near_documents(df.limit(0)).count() == 0


def test_register_likelihood_follows_the_overlap():
    rng = np.random.default_rng(3)
    for overlap in (0.5, 0.75, 0.9):
        both = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
        cut = int(4000 * (1 - overlap) / 2)
        a, b = np.sort(both[cut:]), np.sort(both[: 4000 - cut])
        ra, rb = near_documents.registers(a), near_documents.registers(b)
        more, fewer = np.array([(ra > rb).sum()]), np.array([(ra < rb).sum()])
        found = near_documents.likely_jaccard(more, fewer, np.array([0.5]), len(ra))[0]
        assert abs(found - overlap) < 0.08
        # The sketch of a union is the larger of both registers.
        assert (near_documents.registers(np.union1d(a, b)) == np.maximum(ra, rb)).all()


def test_nearly_all_links_at_the_threshold_are_found(spark):
    """3,000 planted pairs whose cosine lies just above 0.9, among 9,000 vectors."""
    rng = np.random.default_rng(11)
    base = rng.normal(size=(3000, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(1)[:, None] * base
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    vectors = np.concatenate([base, 0.9005 * base + np.sqrt(1 - 0.9005**2) * aside, rng.normal(size=(3000, 32))])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = near_vectors.near_vectors(df).where("vec_id >= 3000 and vec_id < 6000 and component_id = vec_id - 3000").count()
    assert found >= 2997
