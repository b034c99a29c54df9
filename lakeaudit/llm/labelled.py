"""Bounded samples of documents, for fitting models on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.storage import Stored

SLOTS = 1 << 30
SEED = "text sample"


def sample_labelled(docs: DataFrame, labels: DataFrame, label: Column, rows: int, keep: Column | None = None) -> list:
    """About ``rows`` labelled whole texts at most, as (text, label), in a fixed order.

    ``label`` is an expression over the labels table; rows where it or the text is
    null are left out, as are those where ``keep`` (over ``doc_id``) is not true.  Each
    label may fill an equal part of the rows, so rare ones are well represented.  The
    choice depends on ``doc_id`` alone, so reruns fit the same model.  Only the chosen
    ids are broadcast, and their number is bounded by ``rows``.
    """
    known = labels.select("doc_id", label.alias("label")).where("doc_id is not null and label is not null")
    if keep is not None:
        known = known.where(keep)
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    slot = F.pmod(F.xxhash64("doc_id", F.lit("labelled sample")), F.lit(SLOTS))
    rest, chosen = rows, F.lit(False)
    for i, (label_value, count) in enumerate(sorted(counts.items(), key=lambda c: c[1])):
        share = min(1.0, rest / (len(counts) - i) / count)
        rest -= share * count
        chosen = chosen | ((F.col("label") == label_value) & (slot < int(share * SLOTS)))
    chosen = known.where(chosen)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return [(r.text, r.label) for r in sorted(texts.collect(), key=lambda r: (r.doc_id, r.text))]


def least_per_kind(found: DataFrame, rows: int) -> list:
    """For each ``kind``, the ``rows`` rows with the least ``slot`` (0 or more), in order.

    A count by powers of two of the slots first shows below which one enough rows lie, so
    the driver gets about twice the wanted rows at most, however many there are.
    """
    stored = Stored(found)
    power = F.length(F.bin("slot"))
    counts = stored.df.groupBy("kind", power.alias("power")).count().orderBy("kind", "power").collect()
    seen, enough = {}, {}
    for r in counts:
        if seen.get(r.kind, 0) < rows:
            enough[r.kind] = r.power
        seen[r.kind] = seen.get(r.kind, 0) + r["count"]
    wanted = F.lit(False)
    for kind, most in enough.items():
        wanted = wanted | ((F.col("kind") == kind) & (power <= most))
    out, taken = [], {}
    for r in sorted(stored.df.where(wanted).collect(), key=lambda r: (r.kind, r.slot, *map(str, r))):
        taken[r.kind] = taken.get(r.kind, 0) + 1
        if taken[r.kind] <= rows:
            out.append(r)
    stored.delete()
    return out


def sample_by_kind(docs: DataFrame, kinds: Callable[[str], Iterable[str]], rows: int) -> list[str]:
    """Up to ``rows`` whole texts for each kind that ``kinds`` finds in a text, in a fixed order.

    All texts are searched, so a rare kind is as well represented as a common one.  Equal
    texts count once.  The choice depends on the texts alone.
    """
    slot = F.shiftrightunsigned(F.xxhash64("text", F.lit(SEED)), 1)
    given = docs.select("text").where("text is not null").select(slot.alias("slot"), "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, s) for s, t in zip(*(c.to_pylist() for c in batch.columns)) for k in sorted(set(kinds(t)))]
            columns = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64()))], names=["kind", "slot"])

    chosen = {r.slot for r in least_per_kind(given.mapInArrow(search, "kind string, slot bigint").distinct(), rows)}
    if not chosen:
        return []
    chosen = docs.sparkSession.createDataFrame([(c,) for c in sorted(chosen)], "slot bigint")
    texts = given.join(F.broadcast(chosen), "slot").dropDuplicates(["slot"])
    return [r.text for r in sorted(texts.collect(), key=lambda r: r.slot)]
