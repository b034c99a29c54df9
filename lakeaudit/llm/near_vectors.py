"""Near-duplicate embeddings: random-hyperplane hashing and exact cosine verification."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructField, StructType

from lakeaudit.llm.components import connected_components, hang
from lakeaudit.llm.storage import store

COSINE = 0.9
MISSED = 1e-4
# Large buckets need few tables, and so few copies of each vector; comparing inside is cheap.
PER_BUCKET = 2048
BLOCK = 4096
PER_TASK = 20_000


def hashing_plan(rows: int, cosine: float = COSINE, missed: float = MISSED) -> tuple[int, int]:
    """Bits per table and number of tables.

    Bits grow with the logarithm of the rows, so buckets keep their size; tables are as
    many as a pair at the threshold needs to meet in one, but for a share ``missed``.
    """
    bits = min(30, max(4, math.ceil(math.log2(max(rows, 1) / PER_BUCKET + 1))))
    meet = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - meet))


class Hyperplanes(NamedTuple):
    """Random hyperplanes that deal vectors into buckets, ``bits`` of them for each table."""

    bits: int
    tables: int
    seed: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Each row's bucket in every table.  All is rounded to whole numbers first, so that
        the order in which products are added up never changes a sign."""
        planes = np.random.default_rng([self.seed, vectors.shape[1]]).normal(size=(vectors.shape[1], self.tables * self.bits))
        whole = np.rint(vectors / np.abs(vectors).max(1)[:, None] * (1 << 30))
        signs = (whole @ np.rint(planes * 256) > 0).reshape(len(vectors), self.tables, self.bits)
        return (signs @ (1 << np.arange(self.bits))).astype(np.int32)


def _signed(vectors: DataFrame, planes: Hyperplanes) -> DataFrame:
    """Add each vector's bucket in every table."""

    def run(batches):
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy().astype(np.float64)
            ends = np.cumsum(sizes)
            buckets = np.zeros((len(sizes), planes.tables), np.int32)
            for d in np.unique(sizes):
                rows = np.flatnonzero(sizes == d)
                buckets[rows] = planes.buckets(flat[(ends[rows] - d)[:, None] + np.arange(d)])
            made = pa.array(list(buckets), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, "buckets"])

    return vectors.mapInArrow(run, StructType([*vectors.schema.fields, StructField("buckets", ArrayType(IntegerType()))]))


def _links(table: pa.Table, cosine: float, planes: Hyperplanes) -> pa.Table:
    """Verified links inside the buckets of one unit of work.

    For each linked vector: the rows it links to that no earlier table already showed, and
    the id that stands for its group here.
    """
    order = np.lexsort([table["side"].to_numpy(), *(table[c].to_numpy() for c in ("pair", "bucket", "at", "size"))])
    table = table.take(order)
    size, at, bucket, pair, side, ids, copies = (table[c].to_numpy() for c in ("size", "at", "bucket", "pair", "side", "id", "copies"))
    new = np.flatnonzero((np.diff(size) != 0) | (np.diff(at) != 0) | (np.diff(bucket) != 0) | (np.diff(pair) != 0)) + 1
    vectors = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    begins = np.concatenate([[0], np.cumsum(size)])
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start, end in zip([0, *new], [*new, len(ids)]):
        if end - start < 2:
            continue
        own = vectors[begins[start] : begins[end]].reshape(end - start, -1)
        buckets = planes.buckets(own)
        own = own / np.linalg.norm(own, axis=1)[:, None]
        # Side 0 and 1 are two blocks of a large bucket; side 2 is a bucket or block by itself.
        half = end - start if side[start] == 2 else int(np.searchsorted(side[start:end], 1))
        right = 0 if side[start] == 2 else half
        for i in range(0, half, 512):
            close = own[i : min(i + 512, half)] @ own[right:].T >= cosine
            for k in np.flatnonzero(close.any(1)):
                x = start + i + k
                near = start + right + np.flatnonzero(close[k])
                near = near[(near > x)]
                if len(near):
                    first = (buckets[near - start] == buckets[x - start]).argmax(1) == at[x]
                    links[x] += copies[near[first]].sum()
                    np.add.at(links, near[first], copies[x])
                    met = np.unique(group[near])
                    if len(met) > 1 or met[0] != group[x]:
                        own_part = group[start:end]
                        own_part[np.isin(own_part, [*met, group[x]])] = min(met[0], group[x])
    found = np.flatnonzero((links > 0) | (group != np.arange(len(ids))))
    return pa.table({k: pa.array(v[found].astype(np.int64)) for k, v in (("id", ids), ("links", links), ("low", ids[group]))})


def near_vectors(embeddings: DataFrame, cosine: float = COSINE, seed: int = 3) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and name their components.

    ``embeddings`` has ``vec_id`` and ``embedding``.  Returns per input row ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest id reachable) and
    ``kept``.  Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, nor do vectors of different lengths.  Equal vectors are compared once
    and counted as often as they occur.  A bucket above 4,096 vectors is compared in pairs
    of blocks, each in a task of its own.
    """
    single = isinstance(embeddings.schema["embedding"].dataType.elementType, FloatType)
    given = embeddings.select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("vector"))
    sound = F.expr(
        "vec_id is not null and size(vector) > 0"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
        " and exists(vector, x -> x <> 0)"
    )
    valid = given.where(sound)
    alike = valid.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    bits, tables = hashing_plan(embeddings.count(), cosine)
    planes = Hyperplanes(bits, tables, seed)
    signed = store(_signed(alike.select("id", "vector", "copies"), planes))

    keys = [F.size("vector").alias("size"), F.posexplode("buckets").alias("at", "bucket")]
    crowded = signed.select(*keys).groupBy("size", "at", "bucket").count().where(F.col("count") > BLOCK)
    placed = signed.select("*", *keys).join(crowded, ["size", "at", "bucket"], "left")
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    placed = placed.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    side = F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1)
    placed = placed.withColumn("pair", pair.cast("int")).withColumn("side", side.cast("int"))
    units = max(1, signed.count() * tables // PER_TASK)
    unit = F.pmod(F.xxhash64("size", "at", "bucket", "pair"), F.lit(units)).alias("unit")
    columns = ["size", "at", "bucket", "pair", "side", "id", "copies", "vector"]
    found = store(
        placed.select(unit, *columns).groupBy("unit").applyInArrow(lambda t: _links(t, cosine, planes), "id bigint, links bigint, low bigint")
    )
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = connected_components(hang(found.select("id", "low")))
    alike = valid.join(signed.select("id", "vector", "copies"), "vector").select("vec_id", "id", "copies")
    rows = alike.join(counted, "id", "left").join(named, "id", "left").groupBy("vec_id").agg(
        F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.min(F.coalesce("component", "id")).alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return given.select("vec_id").join(rows, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
