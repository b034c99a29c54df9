"""Near-duplicate documents by word shingles: SetSketch registers, then exact sets.

A sketch keeps, for each of many hash functions, the smallest hash of a document's
shingles on an exponential scale.  Registers of a union are the larger of both, and two
registers are equal about as often as two sets overlap.  Bands of registers group the
documents that may be alike; inside a group the registers' joint likelihood ranks the
pairs, and the full sets decide.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakeaudit.llm.batches import map_texts
from lakeaudit.llm.components import Groups, connected_components, hang
from lakeaudit.llm.remembered import Remembered
from lakeaudit.llm.storage import store

WORDS = 5
LEAST_PERCENT = 75
BANDS, PER_BAND = 64, 7
REGISTERS = BANDS * PER_BAND
COMPARED = 128  # registers kept for the likelihood
BASE, RATE, TOP = 1.001, 20.0, 65535
DOUBT = 4.5  # standard errors below the threshold that still need the full sets
BLOCK = 600
SIEVE_BITS = 1 << 24

_random = np.random.default_rng(11)
_TIMES = _random.integers(0, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BAND_TIMES = _random.integers(0, 1 << 63, (BANDS, PER_BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """Sets of 5-word shingles as sorted 64-bit hashes."""

    def __init__(self):
        self._words = Remembered(xxh3_64_intdigest)

    def shingles(self, text: str) -> np.ndarray:
        """Words end at ASCII white space and ignore the case of A-Z; a text of fewer than
        five words is one shingle, one without words has none."""
        words = text.encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(self._words.__getitem__, words), np.uint64, len(words))
        width = min(WORDS, len(words))
        count = len(words) - width + 1
        out = np.full(count, width, np.uint64)
        for k in range(width):
            out += hashes[k : k + count] * _TIMES[k]
        out ^= out >> np.uint64(32)
        out *= _MIX
        out ^= out >> np.uint64(29)
        return np.unique(out)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set that is not empty; the sketch of a union is the maximum."""
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 256):
        part = short[start : start + 256, None] * _FACTORS
        part += _SHIFTS
        np.minimum(low, part.min(0), out=low)
    waits = -np.log1p(-(low.astype(np.float64) + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(RATE * waits) / np.log(BASE)) + TOP // 2, 0, TOP).astype(np.uint16)


def likely_jaccard(more: np.ndarray, fewer: np.ndarray, share: np.ndarray, count: int = COMPARED) -> np.ndarray:
    """Maximum-likelihood overlap of pairs of sets from their registers.

    ``more`` and ``fewer`` count the registers in which the first set's is larger or
    smaller; ``share`` is the first set's size over the sum of both sizes.
    """
    best, at = np.full(len(more), -np.inf), np.zeros(len(more))
    step = np.log(BASE)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / step, 1e-9, 1)

    for j in np.linspace(0, 1, 51):
        up, down = chance(np.maximum(share - (1 - share) * j, 0)), chance(np.maximum(1 - share - share * j, 0))
        score = more * np.log(up) + fewer * np.log(down) + (count - more - fewer) * np.log(np.maximum(1 - up - down, 1e-9))
        better = score > best
        best[better], at[better] = score[better], j
    return at


def _sketch(texts: list[str], shingler: Shingler) -> dict:
    sets = [shingler.shingles(t) for t in texts]
    sketches = np.zeros((len(sets), REGISTERS), np.uint16)
    for i, s in enumerate(sets):
        if len(s):
            sketches[i] = registers(s)
    bands = (sketches.reshape(-1, BANDS, PER_BAND).astype(np.uint64) * _BAND_TIMES).sum(2)
    bands ^= bands >> np.uint64(31)
    keys = (bands * _MIX + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
    return {
        "n_shingles": [len(s) for s in sets],
        "content": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
        "keys": [k if len(s) else None for k, s in zip(keys, sets)],
        "sketch": [k[:COMPARED].tobytes() for k in sketches],
    }


def linked(sets: list[np.ndarray], sketches: np.ndarray, least_percent: int = LEAST_PERCENT) -> list[int]:
    """For each set, the first one of its group; groups follow from verified links.

    Pairs are tried from the likeliest down.  A pair whose sets are already in one group
    needs no check, so a group of copies costs about one check a copy.
    """
    groups = Groups()
    sizes = np.array([len(s) for s in sets])
    least = least_percent / 100 - DOUBT * (least_percent / 100 * (1 - least_percent / 100) / COMPARED) ** 0.5
    left, right, likely = [], [], []
    for i in range(len(sets) - 1):
        others = np.arange(i + 1, len(sets))
        small, large = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
        others = others[100 * small >= least_percent * large]
        equal = (sketches[others] == sketches[i]).sum(1)
        others = others[equal >= (least - 0.1) * COMPARED]
        if len(others):
            left.append(np.full(len(others), i))
            right.append(others)
            more = (sketches[others] < sketches[i]).sum(1)
            fewer = (sketches[others] > sketches[i]).sum(1)
            likely.append(likely_jaccard(more, fewer, sizes[i] / (sizes[i] + sizes[others])))
    if left:
        left, right, likely = np.concatenate(left), np.concatenate(right), np.concatenate(likely)
        order = np.argsort(-likely, kind="stable")
        order = order[likely[order] >= least]
        for i, j in zip(left[order].tolist(), right[order].tolist()):
            if groups.find(i) != groups.find(j):
                a, b = (sets[i], sets[j]) if len(sets[i]) < len(sets[j]) else (sets[j], sets[i])
                at = np.searchsorted(b, a)
                both = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                if 100 * both >= least_percent * (len(a) + len(b) - both):
                    groups.link(i, j)
    return [groups.find(i) for i in range(len(sets))]


def _verify(table: pa.Table) -> pa.Table:
    """Links between the documents of each group in one unit of work."""
    shingler = Shingler()
    group, ids = table["group"].to_numpy(), table["id"].to_numpy()
    order = np.lexsort([ids, group])
    starts = np.flatnonzero(np.diff(group[order], prepend=group[order[0]] - 1))
    out_a, out_b = [], []
    for rows in np.split(order, starts[1:]):
        sets = [shingler.shingles(t.as_py() or "") for t in table["text"].take(rows)]
        sketches = np.array([np.frombuffer(s.as_py(), np.uint16) for s in table["sketch"].take(rows)])
        for k, first in enumerate(linked(sets, sketches)):
            if first != k:
                out_a.append(ids[rows[k]])
                out_b.append(ids[rows[first]])
    return pa.table({"a": pa.array(out_a, pa.int64()), "b": pa.array(out_b, pa.int64())})


def sift(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop most rows whose ``id`` is not wanted, before they are shuffled for a join.

    The wanted ids set bits in a table of 2^18 words, so what is broadcast has a fixed
    bound; with very many ids it only lets more rows pass.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SIEVE_BITS))
    word, bit = F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, int(pmod(xxhash64(id), {SIEVE_BITS}) & 63))").alias("bit")
    bits = wanted.select(word, bit).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    passed = rows.select("*", word, bit).join(F.broadcast(bits), "word").where("bits & bit <> 0")
    return passed.select(rows.columns)


def near_documents(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of 5-word shingles overlap by 75 % or more.

    Returns per ``doc_id``: ``n_shingles``, ``component_id`` (smallest id reachable over
    such links) and ``kept`` (whether it is that one).  Null texts and texts without words
    have no shingles and link with nothing.  Rows that repeat a ``doc_id`` are answered
    each, by the group that any of them is in.  Rows without ``doc_id`` link with nothing.

    Documents with equal sets are compared once.  The others meet in groups that share a
    band of registers; a group above 600 documents is checked in pairs of blocks, so no
    task holds more than two blocks and no pairs are written out, only the links found.
    """
    columns = "n_shingles bigint, content binary, keys array<bigint>, sketch binary"
    sketched = store(
        map_texts(docs, lambda: (lambda texts, s=Shingler(): _sketch(texts, s)), columns)
    )
    sound = sketched.where("doc_id is not null and n_shingles > 0")
    alike = sound.groupBy("content").agg(F.min("doc_id").alias("id"))

    # Documents of a band's bucket hang on its smallest id: one edge each, not all pairs.
    banded = sound.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    edges = banded.join(shared.select("key", "low"), "key").where("id <> low").select("id", "low")
    candidates = connected_components(hang(edges))

    members = store(alike.join(candidates, "id").select("id", "component"))
    sizes = members.groupBy("component").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    placed = members.join(sizes, "component").withColumn("blocks", blocks)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block"))
    )
    placed = placed.withColumn("other", F.explode(other))
    pair = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    placed = store(placed.select("id", F.xxhash64("component", pair).alias("group"), "blocks"))
    units = max(1, members.count() // BLOCK)
    unit = F.when(F.col("blocks") == 1, F.pmod("group", F.lit(units))).otherwise(F.col("group")).alias("unit")
    texts = sift(docs.select(F.col("doc_id").alias("id"), "text"), placed)
    sketches = sift(sound.select(F.col("doc_id").alias("id"), "sketch"), placed)
    grouped = placed.select("id", "group", unit).join(texts, "id").join(sketches, "id")
    links = grouped.groupBy("unit").applyInArrow(_verify, "a bigint, b bigint")
    named = connected_components(links)

    ids = sound.select("doc_id", "content").join(alike, "content").join(named, "id", "left")
    ids = ids.groupBy("doc_id").agg(F.min(F.coalesce("component", "id")).alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketched.select("doc_id", "n_shingles").join(ids, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The first row of every group of near-duplicates, with all its columns.

    Rows are compared, not ids: of repeated rows one stays, and so does one of equal texts
    without ``doc_id``.  Rows without words are in no group and all stay.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    numbered = store(docs.select(F.monotonically_increasing_id().alias("doc_id"), row))
    surplus = near_documents(numbered.select("doc_id", "row.text")).where("not kept").select("doc_id")
    return numbered.join(surplus, "doc_id", "left_anti").select("row.*")
