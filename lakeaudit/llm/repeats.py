"""Remove passages that occur more than once anywhere in a corpus, byte for byte.

A byte goes if a string of 400 bytes that covers it also starts somewhere else.  That is
a question about suffixes: which of them share their first 400 bytes with another one.
Sorting all suffixes would take many times the corpus, so they are sorted in buckets:

* A cover sample of positions is chosen by content, so that any two equal strings of 400
  bytes hold a sampled position at the same place.  It is about one position in 185.
* Suffixes that begin up to 368 bytes before equal sampled strings form the buckets.
  Only sampled positions whose surroundings differ are looked at in detail; those with
  equal surroundings are settled by one comparison.
* A bucket is sorted one starting place at a time.  Long ties are resolved by ranks that
  were computed beforehand for a few places in the surroundings, so a comparison needs at
  most 64 further bytes, and a task holds one row of surroundings per sampled position.
* Grams that occur very often, as in a licence line, are not sorted in one task.  For
  these, equal stretches are found by counting hashes over all tasks: first for 32
  neighbouring suffixes at a time, then one by one where that does not decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.storage import store

LENGTH = 400
GRAM = 32
REACH = LENGTH - GRAM  # a string may begin this far before a sampled position in it
STEP = 32  # distance of the places with ranks
RANKED = LENGTH - 2 * STEP
PER_TASK = 8000
COMMON = LENGTH - STEP + 1  # bytes that 32 neighbouring strings have in common
CROWD = PER_TASK  # grams that occur more often are compared by counting

_random = np.random.default_rng(17)
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = int(_random.integers(1 << 40, 1 << 62)) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Powers:
    """Powers of the hash base and of its inverse, as far as texts have needed them."""

    def __init__(self):
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        while len(self.up) < size:
            n = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, n, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_BASE, -n, 1 << 64))])


class Hashes:
    """Hashes of any stretches of a text, from running sums."""

    _powers = _Powers()

    def __init__(self, data: np.ndarray):
        self._powers.reach(data.shape[-1] + 1)
        terms = _BYTES[data] * self._powers.up[: data.shape[-1]]
        self._sums = np.zeros((*data.shape[:-1], data.shape[-1] + 1), np.uint64)
        np.cumsum(terms, axis=-1, out=self._sums[..., 1:])

    def of(self, start, end) -> np.ndarray:
        found = (self._sums[..., end] - self._sums[..., start]) * self._powers.down[start]
        found ^= found >> np.uint64(32)
        return found * _MIX


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    count = len(values) - width + 1
    rows = np.resize(values, -(-len(values) // width) * width)
    rows[len(values) :] = values[-1]
    rows = rows.reshape(-1, width)
    ahead = pick.accumulate(rows, axis=1).ravel()
    behind = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:count], ahead[width - 1 : width - 1 + count])


def sample_positions(hashes: Hashes, size: int) -> np.ndarray:
    """Positions of the least hashed gram of any string of 400 bytes."""
    starts = np.arange(size - GRAM + 1)
    grams = hashes.of(starts, starts + GRAM)
    least = _sliding(grams, REACH + 1, np.minimum)
    edge = np.zeros(REACH, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == grams)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sampled position: hashes of its gram and surroundings, and where it is."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            out = []
            for doc, text in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                if len(data) >= LENGTH:
                    hashes = Hashes(data)
                    at = sample_positions(hashes, len(data))
                    low, high = np.maximum(at - REACH, 0), np.minimum(at + LENGTH, len(data))
                    around = hashes.of(low, high) + (at - low).astype(np.uint64) * _BYTES[7] + (high - at).astype(np.uint64) * _BYTES[8]
                    out.append((hashes.of(at, at + GRAM), around, np.full(len(at), doc), at, at - low, high - at))
            if out:
                gram, around, *rest = (np.concatenate(c) for c in zip(*out))
                columns = [gram.view(np.int64), around.view(np.int64), *(r.astype(np.int64) for r in rest)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "around", "doc_id", "at", "before", "after"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the bytes around the wanted positions out of each text."""
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            rows = []
            for row in batch.slice(start, 64).to_pylist():
                data = zstandard.decompress(row["packed"])
                for p in row["places"]:
                    rows.append((p["gram"], row["doc_id"], p["at"], p["before"], p["alone"], data[p["at"] - p["before"] : p["at"] + LENGTH]))
            names = ["gram", "doc_id", "at", "before", "alone", "bytes"]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)], names=names)


def _aligned(before: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Surroundings as rows of bytes with their grams below each other, and where each ends."""
    width = REACH + LENGTH
    lines = [b"\0" * (REACH - b) + t for b, t in zip(before.tolist(), texts)]
    data = np.frombuffer(b"".join([x.ljust(width, b"\0") for x in lines]), np.uint8).reshape(len(texts), width)
    return data, np.array([len(x) for x in lines])


def shared_suffixes(gram: np.ndarray, before: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each row and starting place, whether another row of its gram has the same 400 bytes.

    Column k stands for the suffix that begins REACH - k bytes before the gram.
    """
    width = REACH + LENGTH
    data, ends = _aligned(before, texts)
    hashes = Hashes(data)
    shared = np.zeros((len(texts), REACH + 1), bool)
    for place in range(0, REACH + STEP, STEP):
        _, rank, count = np.unique(hashes.of(place, min(place + RANKED, width)) ^ gram.view(np.uint64), return_inverse=True, return_counts=True)
        tied = np.flatnonzero(count[rank] > 1)
        if not len(tied):
            continue
        rank = rank[tied].astype(np.uint64) * _MIX
        for k in range(max(0, place - STEP + 1), min(place, REACH) + 1):
            inside = (REACH - before[tied] <= k) & (k + LENGTH <= ends[tied])
            rest = hashes.of(k, place)[tied] * _BYTES[3] + hashes.of(min(place + RANKED, width), k + LENGTH)[tied] * _BYTES[4]
            rows, key = tied[inside], (rank + rest)[inside]
            _, same, count = np.unique(key, return_inverse=True, return_counts=True)
            shared[rows, k] = count[same] > 1
    return shared


def _sort_buckets(table: pa.Table) -> pa.Table:
    """The stretches that the detailed positions of one unit of work show as repeated."""
    gram, doc, at, before = (table[c].to_numpy() for c in ("gram", "doc_id", "at", "before"))
    shared = shared_suffixes(gram, before, table["bytes"].to_pylist())
    shared &= table["alone"].to_numpy()[:, None]
    edges = np.diff(np.pad(shared, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    _, last = np.nonzero(edges == -1)
    start = at[row] - REACH + first
    return pa.table({"doc_id": pa.array(doc[row]), "start": pa.array(start), "end": pa.array(start + (last - 1 - first) + LENGTH)})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per surroundings, the strings of 400 bytes in them, by up to 32 neighbours.

    ``tie`` is a hash of what all neighbours of a window cover, ``whole`` of what any of
    them covers, and ``beside`` holds the bytes by which the two differ.  The strings
    begin from ``last`` to ``first`` bytes before ``at``.
    """
    names = ["tie", "whole", "doc_id", "at", "first", "last", "alone", "beside"]
    for batch in _surroundings(batches):
        for begin in range(0, batch.num_rows, 1024):
            part = batch.slice(begin, 1024)
            gram, doc, at, before = (part[c].to_numpy() for c in ("gram", "doc_id", "at", "before"))
            alone = part["alone"].to_numpy(zero_copy_only=False)
            data, ends = _aligned(before, part["bytes"].to_pylist())
            wide = np.pad(data, ((0, 0), (STEP, STEP)))
            hashes = Hashes(wide)
            for place in range(0, REACH + STEP, STEP):
                first = place - np.minimum(min(place, REACH), ends - LENGTH)
                last = place - np.maximum(max(0, place - STEP + 1), REACH - before)
                rows = np.flatnonzero(first <= last)
                first, last, mid = first[rows], last[rows], place + STEP
                tie = (hashes.of(mid, mid + COMMON)[rows] ^ gram.view(np.uint64)[rows]) * _MIX + _BYTES[place // STEP]
                left, right = wide[rows, mid - STEP : mid], wide[rows, mid + COMMON : mid + LENGTH + 1]
                beside = np.hstack([left, right])
                back = np.arange(STEP)
                inside = np.hstack([STEP - back <= last[:, None], back < STEP - 1 - first[:, None]])
                sides = Hashes(np.where(inside, beside, 0)).of(0, 2 * STEP)
                whole = sides * _BYTES[3] + _BYTES[first] * _BYTES[4] + _BYTES[last]
                columns = [tie.view(np.int64), whole.view(np.int64), doc[rows], at[rows] - REACH + place, first, last, alone[rows]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([b.tobytes() for b in beside], pa.binary())], names=names)


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of 400 bytes in the given windows, as two hashes and where it begins."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 4096):
            part = batch.slice(begin, 4096)
            tie, doc, at, first, last = (part[c].to_numpy() for c in ("tie", "doc_id", "at", "first", "last"))
            alone = part["alone"].to_numpy(zero_copy_only=False)
            beside = np.frombuffer(b"".join(part["beside"].to_pylist()), np.uint8).reshape(part.num_rows, 2 * STEP)
            hashes, out = Hashes(beside), []
            for back in range(STEP):
                rows = np.flatnonzero((first <= back) & (back <= last))
                rest = hashes.of(STEP - back, 2 * STEP - 1 - back) * _BYTES[3] + _BYTES[back]
                out.append((tie[rows], rest.view(np.int64)[rows], doc[rows], at[rows] - back, alone[rows]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["tie", "rest", "doc_id", "start", "alone"])


def _count_windows(places: DataFrame) -> DataFrame:
    """The stretches that the detailed positions of very frequent grams show as repeated.

    Nothing is gathered by gram, so a gram may have any number of surroundings.  Windows
    that are equal as a whole are repeated as a whole.  One of each kind is then compared
    string by string with other kinds that have the same middle.
    """
    columns = "tie bigint, whole bigint, doc_id bigint, at bigint, first bigint, last bigint, alone boolean, beside binary"
    windows = store(places.mapInArrow(_windows, columns))
    one = F.min(F.struct("doc_id", "at", "first", "last", "alone", "beside")).alias("one")
    kinds = store(windows.groupBy("tie", "whole").agg(F.count("*").alias("copies"), one))
    equal = windows.where("alone").join(kinds.where("copies > 1").select("tie", "whole"), ["tie", "whole"])
    equal = equal.selectExpr("doc_id", "at - last as start", f"at - first + {LENGTH} as end")

    ties = store(kinds.groupBy("tie").count().where("count > 1").select("tie"))
    tied = kinds.join(ties, "tie").selectExpr(
        "tie", "one.doc_id", "one.at", "one.first", "one.last", "one.alone and copies = 1 as alone", "one.beside"
    )
    starts = store(tied.mapInArrow(_starts, "tie bigint, rest bigint, doc_id bigint, start bigint, alone boolean"))
    shared = store(starts.groupBy("tie", "rest").count().where("count > 1").select("tie", "rest"))
    single = starts.where("alone").join(shared, ["tie", "rest"])
    return equal.union(single.selectExpr("doc_id", "start", f"start + {LENGTH} as end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the repeated stretches from each text."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 256):
            part = batch.slice(begin, 256)
            out = []
            for row in part.to_pylist():
                data = zstandard.decompress(row["packed"])
                kept, end, removed, spans = [], 0, 0, 0
                last = -1
                for s in sorted(row["spans"] or [], key=lambda s: s["start"]):
                    if s["start"] > last:
                        spans += 1
                        kept.append(data[end : s["start"]])
                        end = s["start"]
                    last = max(last, s["end"])
                    removed += max(0, last - end)
                    end = max(end, last)
                kept = b"".join([*kept, data[end:]])
                out.append((len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            arrays = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=names)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        packed = [press.compress((t or "").encode("utf-8", "surrogatepass")) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["doc_id", "packed"])


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Cut out every passage of 400 bytes or more that also occurs elsewhere.

    Returns per input row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches
    removed), ``kept_sha256`` of what remains, and, if asked for, that text as ``kept``
    (without characters that were cut in two).  All occurrences go, in one document or
    several; matches never cross documents.  Null texts count as empty.  Rows that repeat
    a ``doc_id`` are copies of each other.  Rows without ``doc_id`` stay whole and are
    not compared.  Texts travel compressed, once to cut surroundings out and once to cut
    the repeats.
    """
    given = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    packed = given.mapInArrow(_pack, "doc_id bigint, packed binary")
    sample = "gram bigint, around bigint, doc_id bigint, at bigint, before bigint, after bigint"
    sampled = store(given.where("doc_id is not null and text is not null").mapInArrow(_sampled, sample))

    least = F.min(F.struct("doc_id", "at", "before")).alias("one")
    differ = (F.min("around") != F.max("around")).alias("differ")
    grams = store(sampled.groupBy("gram").agg(F.count("*").alias("all"), differ).where("all > 1"))
    around = sampled.groupBy("gram", "around").agg(F.count("*").alias("copies"), least)
    around = store(around.join(grams, "gram"))
    settled = sampled.join(around.where("copies > 1").select("gram", "around"), ["gram", "around"]).where(f"before + after >= {LENGTH}")
    settled = settled.select("doc_id", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end"))

    def places(open_: DataFrame) -> DataFrame:
        """The texts that hold the given positions, with these positions."""
        place = F.struct("gram", "one.at", "one.before", (F.col("copies") == 1).alias("alone"))
        return packed.join(open_.groupBy("one.doc_id").agg(F.collect_list(place).alias("places")), "doc_id")

    open_, crowded = around.where(f"differ and all <= {CROWD}"), around.where(f"differ and all > {CROWD}")
    cut_out = places(open_).mapInArrow(
        _surroundings, "gram bigint, doc_id bigint, at bigint, before bigint, alone boolean, bytes binary"
    )
    units = max(1, open_.count() // PER_TASK)
    unit = F.pmod(F.xxhash64("gram"), F.lit(units)).alias("unit")
    found = cut_out.select("*", unit).groupBy("unit").applyInArrow(_sort_buckets, "doc_id bigint, start bigint, end bigint")
    if not crowded.isEmpty():
        found = found.union(_count_windows(places(crowded)))

    spans = settled.union(found).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    columns = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept string"
    cut = packed.join(spans, "doc_id", "left").mapInArrow(_cut, columns)
    return cut if with_text else cut.drop("kept")
