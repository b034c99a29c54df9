"""Text quality on an ordinal scale: a cumulative-link model over hashed text.

One set of weights gives a text its place on a line; ordered thresholds cut the line
into grades.  That yields the chance of reaching each grade and the expected grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lakeaudit.llm.batches import map_texts
from lakeaudit.llm.labelled import sample_labelled
from lakeaudit.llm.remembered import Remembered

BUCKETS = 1 << 16
SAMPLE_ROWS = 6000
LOWER, UPPER, DIGITS = re.compile(r"[^\W\d_A-ZÀ-Þ]+"), re.compile(r"[A-ZÀ-Þ]+"), re.compile(r"\d+")


def word_features(word: str) -> tuple[int, ...]:
    """Buckets of a word: its letters, its shape, and its outer signs."""
    shape = DIGITS.sub("9", UPPER.sub("A", LOWER.sub("a", word)))
    names = ("word " + word.lower().strip(".,;:!?"), "shape " + shape[:12], "end " + shape[-2:], "size " + str(min(len(word), 20)))
    return tuple(crc32(n.encode("utf-8", "surrogatepass")) % BUCKETS for n in names)


def text_features(words: list[str]) -> tuple[float, ...]:
    """Shares of words that repeat the one before, and of words that repeat any."""
    if not words:
        return 0.0, 0.0
    again = sum(map(str.__eq__, words, words[1:]))
    return again / len(words), max(0.0, 1 - len(set(words)) / len(words) ** 0.8) if len(words) > 20 else 0.0


class GradeModel:
    """Shared weights and ordered thresholds; grades run from 0 to the number of thresholds."""

    def __init__(self, weights: np.ndarray, whole: np.ndarray, thresholds: np.ndarray):
        self.weights, self.whole, self.thresholds = weights, whole, thresholds
        self._words = None

    def place(self, text: str) -> float:
        """Where a text lies on the line; one without words lies at the start."""
        if self._words is None:
            weights = self.weights.tolist()
            self._words = Remembered(lambda w: sum([weights[b] for b in word_features(w)]))
        words = text.split()
        if not words:
            return float("-inf")
        return sum(map(self._words.__getitem__, words)) / len(words) + float(np.dot(self.whole, text_features(words)))

    def chances(self, place: float) -> np.ndarray:
        """The chance of reaching grade 1, 2, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - place, -50, 50)))


def fit(rows: list[tuple[str, int]], epochs: int = 30, rate: float = 0.5, seed: int = 7) -> GradeModel:
    """Maximise the likelihood of the grades by AdaGrad over small groups of texts.

    Grades are integers from 0.  With fewer than two different grades all texts get it.
    """
    top = max([1, *(y for _, y in rows)])
    if len({y for _, y in rows}) < 2:
        only = rows[0][1] if rows else top
        return GradeModel(np.zeros(BUCKETS), np.zeros(2), np.where(np.arange(1, top + 1) <= only, -1e9, 1e9))
    known = Remembered(word_features)
    data = []
    for text, grade in rows:
        words = text.split()
        if words:
            buckets, counts = np.unique([b for w in words for b in known[w]], return_counts=True)
            data.append((buckets, counts / len(words), text_features(words), grade))
    rng = np.random.default_rng(seed)
    weights, whole = np.zeros(BUCKETS), np.zeros(2)
    rates = np.array([(np.mean([y >= k for *_, y in data])) for k in range(1, top + 1)])
    thresholds = np.sort(-np.log((rates + 1e-3) / (1 - rates + 1e-3)))
    seen_weights, seen_whole, seen_thresholds = np.full(BUCKETS, 1e-6), np.full(2, 1e-6), np.full(top, 1e-2)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(data))
        for start in range(0, len(order), 32):
            group = [data[i] for i in order[start : start + 32]]
            sizes = np.array([len(b) for b, *_ in group])
            owner = np.repeat(np.arange(len(group)), sizes)
            buckets, shares = np.concatenate([b for b, *_ in group]), np.concatenate([s for _, s, *_ in group])
            extra, grade = np.array([e for _, _, e, _ in group]), np.array([y for *_, y in group])
            place = np.bincount(owner, weights[buckets] * shares, len(group)) + extra @ whole
            cuts = np.concatenate([[-np.inf], thresholds, [np.inf]])
            above = 1 / (1 + np.exp(np.clip(place - cuts[grade + 1], -40, 40)))
            below = 1 / (1 + np.exp(np.clip(place - cuts[grade], -40, 40)))
            push = (1 - above - below) / len(group)  # slope of the mean loss by place
            used, back = np.unique(buckets, return_inverse=True)
            change = np.bincount(back, push[owner] * shares, len(used))
            seen_weights[used] += change**2
            weights[used] -= step * change / np.sqrt(seen_weights[used])
            change = push @ extra
            seen_whole += change**2
            whole -= step * change / np.sqrt(seen_whole)
            inside = np.maximum(above - below, 1e-9) * len(group)
            change = np.bincount(grade, -above * (1 - above) / inside, top + 1)[:top]
            change += np.bincount(grade, below * (1 - below) / inside, top + 1)[1:]
            seen_thresholds += change**2
            thresholds = np.maximum.accumulate(thresholds - 0.2 * step * change / np.sqrt(seen_thresholds))
    return GradeModel(weights, whole, thresholds)


def rating() -> Column:
    """The grade that the labels give: 0 poor text, 1 sound but toxic, 2 sound."""
    return F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.coalesce(F.col("toxic"), F.lit(0)))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """A model fitted to at most about ``sample_rows`` labelled documents."""
    return fit(sample_labelled(docs, labels, rating(), sample_rows))


def _loaded(state: tuple) -> GradeModel:
    return GradeModel(*(np.frombuffer(s, t) for s, t in zip(state, ("f4", "f8", "f8"))))


def _packed(model: GradeModel) -> tuple:
    return model.weights.astype("f4").tobytes(), model.whole.tobytes(), model.thresholds.tobytes()


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Grade every whole text.

    Returns per input row ``doc_id``, ``expected_grade``, ``chances`` (of reaching grade 1,
    2, ...) and ``accepted`` (grade 1 is likelier reached than not).  Null texts and texts
    without words have grade 0.
    """
    state = _packed(model)

    def make():
        own = _loaded(state)

        def grade(texts: list[str]) -> dict:
            chances = [own.chances(own.place(t)) for t in texts]
            return {"expected_grade": [float(c.sum()) for c in chances], "chances": chances, "accepted": [bool(c[0] >= 0.5) for c in chances]}

        return grade

    return map_texts(docs, make, "expected_grade double, chances array<double>, accepted boolean")


def sound_documents(docs: DataFrame, model: GradeModel, least_chance: float = 0.5) -> DataFrame:
    """The rows whose text likely reaches grade 1, with all their columns."""
    state = _packed(model)

    @F.pandas_udf(DoubleType())
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = _loaded(state)
        for texts in batches:
            yield texts.map(lambda t: float(own.chances(own.place(t or ""))[0])).astype("float64")

    return docs.where(chance("text") >= least_chance)
