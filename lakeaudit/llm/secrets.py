"""Credentials in text: fixed patterns, and formats learned from the credentials found.

The learned part infers a probabilistic automaton per kind of credential.  Labelled
values form a prefix tree; states whose continuations are statistically alike are
merged.  Every token that could be a credential is then scored: it is reported where a
credential automaton finds it far likelier than the automata of ordinary tokens do, one for
words and one for tokens with digits.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame

from lakeaudit.llm.batches import map_texts
from lakeaudit.llm.labelled import least_per_kind
from lakeaudit.llm.remembered import Remembered
from lakeaudit.llm.spans import Span, digest, joined, without_overlap

KINDS = ("assign", "access", "hex")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 6
# What an assigned value can be; a full stop at its end belongs to the sentence.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}[A-Za-z0-9+/_=-]" % (SHORTEST - 1))
HAS_DIGIT = re.compile(r"[0-9]")
ORDINARY = ("word", "number")
# Signs of one class are alike to the automaton.
CLASSES = str.maketrans(
    {c: "0" for c in "0123456789"}
    | {c: "a" for c in "abcdef"}
    | {c: "g" for c in "ghijklmnopqrstuvwxyz"}
    | {c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    | {c: "-" for c in "+/_=-."}
)
CLASS_SIZES = {"0": 10, "a": 6, "g": 20, "A": 26, "-": 6}
EXAMPLES = 400  # of each kind, chosen from all texts
PER_TEXT = 4  # of each kind from one text
LEAST_EXAMPLES = 20
EVIDENCE = 12.0


def pattern_spans(text: str) -> list[Span]:
    """Credentials by fixed patterns, by start, then kind."""
    out: list[Span] = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        out += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST]
    if "AKIA" in text:
        out += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    out += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


class Automaton:
    """A probabilistic automaton over classes of signs, inferred from example strings."""

    def __init__(self, examples: list[str], doubt: float = 0.05):
        self._bound = math.sqrt(0.5 * math.log(2 / doubt))
        self._next: list[dict[str, int]] = [{}]
        self._passed: list[dict[str, int]] = [{}]
        self._ended = [0]
        for example in examples:
            at = 0
            for c in example.translate(CLASSES):
                self._passed[at][c] = self._passed[at].get(c, 0) + 1
                if c not in self._next[at]:
                    self._next[at][c] = len(self._next)
                    self._next.append({})
                    self._passed.append({})
                    self._ended.append(0)
                at = self._next[at][c]
            self._ended[at] += 1
        self._infer()

    def _count(self, state: int) -> int:
        return self._ended[state] + sum(self._passed[state].values())

    def _infer(self) -> None:
        """Merge each state next to the kept ones into the first alike, or keep it."""
        kept, i = [0], 0
        while i < len(kept):
            for c in sorted(self._next[kept[i]]):
                state = self._next[kept[i]][c]
                if state in kept:
                    continue
                alike = next((k for k in kept if self._alike(k, state)), None)
                if alike is None:
                    kept.append(state)
                else:
                    self._next[kept[i]][c] = alike
                    self._fold(alike, state)
            i += 1

    def _alike(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self._count(a), self._count(b)
            if not n or not m:
                continue
            room = self._bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self._ended[a] / n - self._ended[b] / m) > room:
                return False
            for c in {*self._passed[a], *self._passed[b]}:
                if abs(self._passed[a].get(c, 0) / n - self._passed[b].get(c, 0) / m) > room:
                    return False
                if c in self._next[a] and c in self._next[b]:
                    todo.append((self._next[a][c], self._next[b][c]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add a subtree's counts to the automaton at a state."""
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self._ended[a] += self._ended[b]
            for c, n in self._passed[b].items():
                self._passed[a][c] = self._passed[a].get(c, 0) + n
            for c, child in self._next[b].items():
                if c in self._next[a]:
                    todo.append((self._next[a][c], child))
                else:
                    self._next[a][c] = child

    def log_likelihood(self, classes: str) -> float:
        """Of a token's classes of signs and its end; unseen steps are unlikely but possible."""
        at, out = 0, 0.0
        for c in classes:
            if at < 0:
                out += math.log(0.01 / CLASS_SIZES[c])
                continue
            n = self._count(at)
            out += math.log((self._passed[at].get(c, 0) + 0.05) / (n + 0.3) / CLASS_SIZES[c])
            at = self._next[at].get(c, -1)
        return out + (math.log((self._ended[at] + 0.05) / (self._count(at) + 0.3)) if at >= 0 else math.log(0.01))


def examples(text: str) -> list[tuple[str, int, str]]:
    """Credentials that patterns label, and ordinary tokens, as (kind, slot, value).

    Of each kind a text gives the few values with the least slots, which are hashes.
    """
    values: dict[str, set[str]] = {kind: set() for kind in (*KINDS, *ORDINARY)}
    found = pattern_spans(text)
    for kind, start, end in found:
        values[kind].add(ASSIGN.fullmatch(text, start, end)[1] if kind == "assign" else text[start:end])
    tokens = set(CANDIDATE.findall(text)) - {text[a:b] for _, a, b in found} - values["assign"]
    values["number"] = {t for t in tokens if HAS_DIGIT.search(t)}
    values["word"] = tokens - values["number"]
    least = [(k, *first) for k, v in values.items() for first in heapq.nsmallest(PER_TEXT, [(crc32(x.encode()), x) for x in v])]
    # A token may hold a whole assignment.
    return [e for e in least if e[0] in KINDS or not ASSIGN.search(e[2])]


def fit(found: Iterable[tuple[str, int, str]], most: int = EXAMPLES) -> dict[str, Automaton]:
    """Automata by kind from the ``most`` examples of each with the least slots."""
    values: dict[str, list[str]] = {kind: [] for kind in (*KINDS, *ORDINARY)}
    for kind, _, value in sorted(set(found)):
        values[kind].append(value)
    return {k: Automaton(v[:most]) for k, v in values.items() if len(v) >= LEAST_EXAMPLES or k in ORDINARY}


def learn(texts: list[str]) -> dict[str, Automaton]:
    """Automata by kind from the examples in a list of texts."""
    return fit([e for text in texts for e in examples(text)])


def learn_from(docs: DataFrame, most: int = EXAMPLES) -> dict[str, Automaton]:
    """Automata by kind from the examples in all texts; a task passes on ``most`` of each kind."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, set[tuple[int, str]]] = {kind: set() for kind in (*KINDS, *ORDINARY)}
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for kind, slot, value in examples(text):
                    kept[kind].add((slot, value))
            kept = {k: set(heapq.nsmallest(most, v)) for k, v in kept.items()}
        columns = zip(*[(k, s, x) for k, v in kept.items() for s, x in v]) if any(kept.values()) else ([], [], [])
        types = (pa.string(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["kind", "slot", "value"])

    found = docs.select("text").where("text is not null").mapInArrow(gather, "kind string, slot bigint, value string")
    return fit([tuple(r) for r in least_per_kind(found.distinct(), most)], most)


class Judge:
    """Tells which kind of credential a token looks like, if any; tokens and their classes of
    signs are remembered."""

    def __init__(self, automata: dict[str, Automaton]):
        self._credentials = [(k, automata[k]) for k in KINDS if k in automata]
        self._ordinary = [automata[k] for k in ORDINARY]
        by_classes = Remembered(self._judge)
        self.kind = Remembered(lambda token: by_classes[token.translate(CLASSES)])

    def _judge(self, classes: str) -> str:
        if not self._credentials:
            return ""
        ordinary = max(a.log_likelihood(classes) for a in self._ordinary)
        best, kind = max(((a.log_likelihood(classes), k) for k, a in self._credentials), key=lambda s: s[0])
        return kind if best - ordinary > EVIDENCE else ""


def find(text: str, judge: Judge) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and all spans including those that only their format shows."""
    base, added = pattern_spans(text), []
    if any(map(judge.kind.__getitem__, set(CANDIDATE.findall(text)))):
        added = [(kind, *m.span()) for m in CANDIDATE.finditer(text) if (kind := judge.kind[m[0]])]
    return base, sorted(base + without_overlap(added, base), key=lambda s: (s[1], KINDS.index(s[0])))


def scan_documents(docs: DataFrame, most: int = EXAMPLES) -> DataFrame:
    """Find credentials in every whole text.

    Returns per input row ``doc_id``, the pattern matches by kind (``n_assign``,
    ``n_access``, ``n_hex``), ``base_sha256`` over them, and ``spans``: all findings as
    ``kind:start:end``, comma-joined.  Null texts count as empty.  The automata learn
    from up to ``most`` credentials of each kind, chosen by their hashes from all texts,
    at most four from one text; with fewer than 20 examples of a kind only its pattern
    reports it.  Equal credentials are one example.  Tokens from 6 characters on are scored,
    with digits or without.
    """
    automata = learn_from(docs, most)

    def make():
        judge = Judge(automata)
        return lambda texts: scan(texts, judge)

    def scan(texts: list[str], judge: Judge) -> dict:
        found = [find(t, judge) for t in texts]
        counts = {f"n_{k}": [sum(s[0] == k for s in base) for base, _ in found] for k in KINDS}
        return counts | {"base_sha256": [digest(b) for b, _ in found], "spans": [joined(a) for _, a in found]}

    return map_texts(docs, make, "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")
