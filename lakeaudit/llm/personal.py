"""Personal data in text: fixed patterns, and a semi-Markov conditional random field.

The random field reads words that hold digits or an at sign, in runs.  It scores whole
candidate spans of one to six words by features of the span (shape, digit groups,
check digit, the word before) and finds the best split of each run into spans of a kind
and words of none.  It learns from what the patterns label.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeaudit.llm.batches import map_texts
from lakeaudit.llm.labelled import sample_by_kind
from lakeaudit.llm.spans import Span, digest, joined, without_overlap

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){12,}+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGNAL = re.compile(r"[0-9@]")
BLANK = re.compile(r"\s")
NUMBER = re.compile(r"[0-9]+")
LONGEST_SPAN = 6  # words
LONGEST_WORD = 120  # characters
# Longer words, as in data without blanks, are split at quotes, separators and brackets.
PART = re.compile(r"[^\"'`,;:=&|{}\[\]<>]+")
SAMPLE_ROWS = 6000  # texts to learn from, in equal parts for each kind and for none


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > free and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                out.append(("email", start, domain.end()))
                free = domain.end()
        at = text.find("@", max(at + 1, free))
    return out


def pattern_spans(text: str) -> list[Span]:
    """Personal data by fixed patterns, by kind, then start."""
    out = _emails(text) if "@" in text else []
    if not NUMBER.search(text):
        return out
    if "." in text:
        out += [("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = "".join(NUMBER.findall(m[0])) if m.end() - m.start() < 40 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(len, NUMBER.findall(m[0]))) <= 15]
    return out


Word = tuple[int, int]


def runs(text: str) -> list[tuple[str, list[Word]]]:
    """Runs of neighbouring words with digits or an at sign, each with the word before.

    Of words above 120 characters the parts between signs count; parts that are as long
    themselves, such as encoded data, are left to the patterns."""
    out: list[tuple[str, list[Word]]] = []
    end, signal = 0, SIGNAL.search(text)
    while signal:
        at = signal.start()
        start = max(text.rfind(c, end, at) for c in " \n\t") + 1 or end
        blank = BLANK.search(text, at)
        stop = blank.start() if blank else len(text)
        if stop - start <= LONGEST_WORD:
            if out and out[-1][1][-1][1] == start - 1:
                out[-1][1].append((start, stop))
            else:
                before = text[max(0, start - 24) : start].split()
                out.append((before[-1].lower().strip(".,:;") if before else "", [(start, stop)]))
        else:
            before = ""
            for part in PART.finditer(text, start, stop):
                if part.end() - part.start() <= LONGEST_WORD:
                    if SIGNAL.search(part[0]):
                        out.append((before, [part.span()]))
                    before = part[0].lower()
        end = stop
        signal = SIGNAL.search(text, end)
    return out


def trim(text: str, start: int, end: int) -> Word:
    """Drop signs around a span, but not what opens a phone number."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return start, end


def features(text: str, before: str, start: int, end: int, words: int) -> list[str]:
    """What a candidate span looks like as a whole."""
    span = text[start:end]
    groups = NUMBER.findall(span)
    digits = "".join(groups)
    shape = re.sub(r"[^\W\d_]+", "a", NUMBER.sub("9", span))
    return [
        "any",
        f"words {words}",
        f"digits {min(len(digits), 20)}",
        f"groups {min(len(groups), 8)}",
        f"shape {shape[:24]}",
        f"signs {''.join(sorted(set(shape) - {'a', '9'}))[:8]}",
        f"begins {shape[:1]}",
        f"at signs {min(span.count('@'), 2)}, dot after {'.' in span.partition('@')[2]}",
        f"bytes {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)}, dots {min(span.count('.'), 4)}",
        f"check digit {12 < len(digits) < 20 and passes_luhn(digits)}",
        f"after {before}" if len(before) < 12 else "after a long word",
    ]


class SpanField:
    """Scores ways to split a run of words into spans of a kind and single other words."""

    def __init__(self):
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def _candidates(self, text: str, before: str, words: list[Word]):
        """For each end, (words in the span, start, end, features)."""
        table = []
        for j in range(1, len(words) + 1):
            row = []
            for n in range(1, min(LONGEST_SPAN, j) + 1):
                start, end = trim(text, words[j - n][0], words[j - 1][1])
                row.append((n, start, end, features(text, before if n == j else "a number", start, end, n)))
            table.append(row)
        return table

    def _score(self, kind: str, found: list[str]) -> float:
        return sum([self.weights[kind, f] for f in found])

    def best(self, text: str, before: str, words: list[Word]) -> list[Span]:
        """The likeliest split, by dynamic programming over ends; its spans of a kind."""
        best, came = [0.0], [None]
        for j, row in enumerate(self._candidates(text, before, words), 1):
            options = [(best[j - 1], 1, None)]
            options += [(best[j - n] + self._score(k, f), n, (k, a, b)) for n, a, b, f in row if b > a for k in KINDS]
            top = max(options, key=lambda o: o[0])
            best.append(top[0])
            came.append(top[1:])
        out, j = [], len(words)
        while j:
            n, span = came[j]
            out += [span] if span else []
            j -= n
        return out[::-1]

    def learn(self, texts: list[str], epochs: int = 4, rate: float = 0.3) -> None:
        """Maximise the likelihood of the splits that the patterns label."""
        examples = []
        for text in texts:
            labelled = {(a, b): k for k, a, b in pattern_spans(text)}
            for before, words in runs(text):
                if len(words) <= 40:
                    examples.append((self._candidates(text, before, words), labelled))
        for epoch in range(epochs):
            step = rate / (1 + epoch)
            for table, labelled in examples:
                self._push(table, labelled, step)

    def _push(self, table, labelled: dict[Word, str], step: float) -> None:
        """One gradient step: features of the labelled spans less their expectation."""
        size = len(table)
        scores = [[(n, k, self._score(k, f), f, labelled.get((a, b)) == k) for n, a, b, f in row if b > a for k in KINDS] for row in table]
        ahead = [0.0] + [0.0] * size
        for j in range(1, size + 1):
            ahead[j] = _log_sum([ahead[j - 1]] + [ahead[j - n] + s for n, _, s, _, _ in scores[j - 1]])
        behind = [0.0] * (size + 1)
        for i in range(size - 1, -1, -1):
            later = [behind[i + 1]]
            later += [behind[j] + s for j in range(i + 1, min(size, i + LONGEST_SPAN) + 1) for n, _, s, _, _ in scores[j - 1] if j - n == i]
            behind[i] = _log_sum(later)
        for j in range(1, size + 1):
            for n, kind, s, found, right in scores[j - 1]:
                change = right - math.exp(min(0.0, ahead[j - n] + s + behind[j] - ahead[size]))
                if abs(change) > 1e-3:
                    for f in found:
                        self.weights[kind, f] += step * change / len(found) ** 0.5


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum([math.exp(v - top) for v in values]))


def find(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and all spans including those that only the field reports."""
    base = pattern_spans(text)
    added = [s for before, words in runs(text) for s in field.best(text, before, words)]
    return base, sorted(base + without_overlap(added, base), key=lambda s: (KINDS.index(s[0]), s[1]))


def learn(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SpanField:
    """A field that learnt from ``sample_rows`` texts at most, chosen from all by what they hold."""

    def kinds(text: str) -> list[str]:
        return [s[0] for s in pattern_spans(text)] or [""]

    field = SpanField()
    field.learn(sample_by_kind(docs, kinds, sample_rows // (len(KINDS) + 1)))
    return field


def scan_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Find personal data in every whole text.

    Returns per input row ``doc_id``, the pattern matches by kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256`` over them, and ``spans``: all findings as
    ``kind:start:end``, comma-joined.  Null texts count as empty.  Without labelled
    examples of a kind only its pattern reports it.
    """
    field = learn(docs, sample_rows)

    def scan(texts: list[str]) -> dict:
        found = [find(t, field) for t in texts]
        counts = {f"n_{k}": [sum(s[0] == k for s in base) for base, _ in found] for k in KINDS}
        return counts | {"base_sha256": [digest(b) for b, _ in found], "spans": [joined(a) for _, a in found]}

    columns = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return map_texts(docs, lambda: scan, columns)


def mask(text: str, field: SpanField) -> str:
    """The text with every finding replaced by its kind in angle brackets."""
    out, end = [], 0
    for kind, start, stop in sorted(find(text, field)[1], key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join(out) + text[end:]


def mask_documents(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The same rows and columns with personal data masked in ``text``.

    ``n_chars``, where there is one, counts the new text.  Null texts stay null.
    """
    field = learn(docs, sample_rows)

    @F.pandas_udf(StringType())
    def masked(texts):
        return texts.map(lambda t: t if t is None else mask(t, field))

    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
