"""The prefix trie against one built node by node."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from lakeaudit.llm import conversations

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def chats_of(rows) -> dict:
    chats = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            chats[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    return {c: [(role, text) for _, role, text in sorted(turns)] for c, turns in chats.items()}


def brute_force(chats) -> set:
    members = defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[p] for p in below) or 1
        size = len(path[-1][1].encode()) if path else 0
        saved[path] = (len(members[path]) - 1) * size + sum(saved[p] for p in below)
    return {
        (
            min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
            hashlib.sha256(",".join(map(str, sorted(c for c in m if len(chats[c]) == len(p)))).encode()).hexdigest(),
        )
        for p, m in members.items()
    }


def trie(df, per_range, turnless=()):
    paths = conversations.turn_paths(df)
    empty = df.sparkSession.createDataFrame([(c, []) for c in turnless], paths.schema)
    got = [tuple(r[c] for c in COLUMNS) for r in conversations.prefix_trie(paths.union(empty), per_range).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("per_range", [200_000, 40])
def test_trie_matches_brute_force(spark, per_range):
    """Made-up chats with few different turns, many equal ones, and one very long chat."""
    rng = np.random.default_rng(7)
    rows = []
    for c in range(120):
        rows += [(c, t, "user" if t % 2 == 0 else "bot", f"t{rng.integers(0, 2)}é" * (t + 1), "x") for t in range(rng.integers(1, 7))]
    rows += [(c, t, "user", "hello", "x") for c in range(200, 300) for t in range(3)]
    rows += [(400, t, "user", f"line {t}", "x") for t in range(500)]
    rows += [(501, None, None, None, None), (501, None, None, None, None), (502, 1, "user", None, None), (None, 1, "user", "lost", None)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, path string")
    assert trie(df, per_range, turnless=(600, 601)) == brute_force(chats_of(rows) | {600: [], 601: []})


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert trie(df, 200_000) == set()


def test_cuts_stay_short():
    w = conversations.WIDTH
    paths = [(bytes([k]) * w + b"z" * w * 50, k) for k in range(8)] + [(b"q" * w * 3, k) for k in range(8)]
    skeleton = conversations.skeleton_of(paths, 16)
    assert max(len(p) for p, _ in skeleton.cuts) == 3 * w
    assert len(skeleton.parent) == 1 + 7 + 3  # the root, seven first turns, and the repeated path
