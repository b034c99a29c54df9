"""Toxicity scores from subword-bag embeddings.

A word is the mean of the embeddings of its character n-grams, a passage the mean of
its words, and a linear softmax reads the passage.  Embeddings and softmax are trained
together.  A misspelt insult shares most n-grams with the known one and so lands near
it.  A document is as toxic as its most toxic passage, so one insult in a long text is
not averaged away.
"""

from __future__ import annotations

import re
from array import array
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.batches import map_texts
from lakeaudit.llm.labelled import sample_labelled
from lakeaudit.llm.remembered import MOST, Remembered

BUCKETS = 1 << 17
DIMENSIONS = 8
PASSAGE = 5
SAMPLE_ROWS = 6000
HELD_OUT_SHARE = 5
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def subwords(word: str) -> list[int]:
    """Buckets of a word's character n-grams (3 to 6) and of the word itself."""
    marked = f"<{EDGES.sub('', word)}>"
    grams = [marked[i : i + n] for n in (3, 4, 5, 6) for i in range(len(marked) - n + 1)]
    return [crc32(g.encode("utf-8", "surrogatepass")) % BUCKETS for g in [*grams, marked]]


def split_words(text: str) -> list[str]:
    return text.lower().split()


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several slices, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1]) + np.repeat(begins - (ends - sizes), sizes)


def _sums(at: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sums of the values' rows by position."""
    return np.stack([np.bincount(at, v, count) for v in values.T], 1).astype(np.float32)


def train(rows: list[tuple[str, int]], epochs: int = 4, rate: float = 0.5, seed: int = 5) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax jointly by AdaGrad; gives each bucket's logit share and the bias.

    A document counts as toxic if any of its passages is (noisy or), so its label
    teaches the passages that explain it.
    """
    ids: dict[str, int] = {}
    docs = [(np.array([ids.setdefault(w, len(ids)) for w in split_words(t)], np.int32), y) for t, y in rows]
    docs = [d for d in docs if len(d[0])]
    if len({y for _, y in docs}) < 2:
        share = sum(y for _, y in docs) / max(1, len(docs))
        return np.zeros(BUCKETS), float(np.log((share + 0.01) / (1.01 - share)))
    found, lengths_of = array("i"), np.empty(len(ids), np.int64)
    for i, word in enumerate(ids):
        buckets = subwords(word)
        found.extend(buckets)
        lengths_of[i] = len(buckets)
    begins_of, features = np.cumsum(lengths_of) - lengths_of, np.frombuffer(found, np.int32)
    del ids
    rng = np.random.default_rng(seed)
    emb = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    soft = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.array([2.0, -2.0], np.float32)
    seen_emb, seen_soft, seen_bias = np.full(BUCKETS, 1e-10, np.float32), np.full_like(soft, 1e-4), np.full_like(bias, 1e-4)
    for epoch in range(epochs):
        order, step = rng.permutation(len(docs)), rate * (1 - epoch / epochs)
        for start in range(0, len(order), 16):
            group = [docs[i] for i in order[start : start + 16]]
            counts = np.array([len(w) for w, _ in group])
            label = np.array([y for _, y in group])
            words, at = np.unique(np.concatenate([w for w, _ in group]), return_inverse=True)
            sizes = lengths_of[words]
            flat = features[_ranges(begins_of[words], sizes)]
            vectors = np.add.reduceat(emb[flat], np.cumsum(sizes) - sizes) / sizes[:, None]
            # Passages begin every few words and never span two documents.
            passages = -(-counts // PASSAGE)
            doc_of = np.repeat(np.arange(len(group)), passages)
            begin = _ranges(np.zeros(len(group), int), passages) * PASSAGE + np.repeat(np.cumsum(counts) - counts, passages)
            lengths = np.diff(np.append(begin, len(at)))
            means = np.add.reduceat(vectors[at], begin) / lengths[:, None]
            logits = means @ soft + bias
            toxic = 1 / (1 + np.exp(np.clip(logits[:, 0] - logits[:, 1], -30, 30)))
            clean = np.exp(np.bincount(doc_of, np.log1p(-np.minimum(toxic, 1 - 1e-7)), len(group)))
            # Gradient of each document's log loss by its passages' logit difference.
            push = np.where(label[doc_of] == 1, -toxic * (clean / np.maximum(1 - clean, 1e-6))[doc_of], toxic) / len(group)
            two = np.stack([-push, push], 1).astype(np.float32)
            by_word = _sums(at, np.repeat((two @ soft.T) / lengths[:, None], lengths, axis=0), len(words))
            used, back = np.unique(flat, return_inverse=True)
            grad = _sums(back, np.repeat(by_word / sizes[:, None], sizes, axis=0), len(used))
            seen_emb[used] += (grad**2).mean(1)
            emb[used] -= step * grad / np.sqrt(seen_emb[used])[:, None]
            for weights, seen, change in ((soft, seen_soft, means.T @ two), (bias, seen_bias, two.sum(0))):
                seen += change**2
                weights -= 0.1 * step * change / np.sqrt(seen)
    return (emb @ (soft[:, 1] - soft[:, 0])).astype(np.float64), float(bias[1] - bias[0])


class Scorer:
    """Scores whole texts with a trained model; words met often are remembered."""

    def __init__(self, weights: np.ndarray, bias: float):
        self._weights, self._bias, self._words = weights.tolist(), bias, Remembered(self._word, 4 * MOST)

    def _word(self, word: str) -> float:
        buckets = subwords(word)
        return sum([self._weights[b] for b in buckets]) / len(buckets)

    def score(self, text: str) -> float:
        values = np.fromiter(map(self._words.__getitem__, split_words(text)), np.float64)
        if not len(values):
            return float(1 / (1 + np.exp(-self._bias)))
        begin = np.arange(0, len(values), PASSAGE)
        means = np.add.reduceat(values, begin) / np.diff(np.append(begin, len(values)))
        return float(1 / (1 + np.exp(-np.clip(means.max() + self._bias, -50, 50))))


def score_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every whole text between 0 and 1; higher means likelier toxic.

    Learns from at most about ``sample_rows`` labelled documents outside the held-out
    fifth, which the checksum of ``doc_id`` as text picks.  Returns per input row
    ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 on).  Null and
    empty texts get the score of a text without evidence.  Without labels of both
    kinds every text gets the labels' own rate.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_SHARE
    weights, bias = train(sample_labelled(docs, labels, F.col("toxic"), sample_rows, fold != 0))
    packed = weights.astype(np.float32).tobytes()

    def make():
        scorer = Scorer(np.frombuffer(packed, np.float32).astype(np.float64), bias)
        return lambda texts: {"score": [scorer.score(t) for t in texts]}

    scored = map_texts(docs, make, "score double")
    return scored.select(
        "doc_id",
        F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
