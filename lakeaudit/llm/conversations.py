"""The prefix trie of conversations: which ones begin with the same turns.

Conversations are sorted by their turns and cut into ranges.  A node's members lie side by
side, so only nodes on the path to a cut can have members in several ranges.  These form a
small skeleton, which every task knows.  Each range finishes all its other nodes by itself;
for the skeleton it gives partial sums, which are then added up.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.storage import store

WIDTH = 16  # bytes that stand for a turn: a digest of its role and text
PER_RANGE = 200_000
SAMPLED = 16
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def turn_paths(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its ``turns`` in order (digest and bytes).

    Equal turn numbers follow by role, then by digest.  A null role or text is empty.  Rows
    without a conv_id belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn"), role.alias("role"), F.md5(F.concat(F.length(role), F.lit(" "), role, text)).alias("digest"), F.octet_length(text).alias("bytes")
    )
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda _turn: F.struct(_turn["digest"], _turn["bytes"]))
    return conversations.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


class Skeleton(NamedTuple):
    """The cuts between ranges, and the trie of their paths; node 0 is the root."""

    cuts: list[tuple[bytes, int]]
    below: dict[tuple[int, bytes], int]
    parent: list[int]
    depth: list[int]


def skeleton_of(sampled: list[tuple[bytes, int]], ranges: int) -> Skeleton:
    """Cut the sorted sample into ranges.  A cut keeps no more turns than tell it apart from
    the path before it, and an id only where both paths are equal."""
    sampled = sorted(sampled)
    cuts = set()
    for i in range(1, ranges):
        at = i * len(sampled) // ranges
        if at:
            (before, _), (path, conv_id) = sampled[at - 1], sampled[at]
            same = _common(before, path)
            cuts.add((path, conv_id) if path == before else (path[: (same + 1) * WIDTH], -(1 << 63)))
    below, parent, depth = {}, [-1], [0]
    for path, _ in sorted(cuts):
        node = 0
        for i in range(0, len(path), WIDTH):
            step = (node, path[i : i + WIDTH])
            if step not in below:
                below[step] = len(parent)
                parent.append(node)
                depth.append(depth[node] + 1)
            node = below[step]
    return Skeleton(sorted(cuts), below, parent, depth)


def _common(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    most = min(len(a), len(b)) // WIDTH
    if a[: most * WIDTH] == b[: most * WIDTH]:
        return most
    return next(i for i in range(most) if a[i * WIDTH : (i + 1) * WIDTH] != b[i * WIDTH : (i + 1) * WIDTH])


class _Open:
    """A node whose members are still being read."""

    __slots__ = ("spine", "bytes", "first", "convs", "children", "leaves", "saved", "ends", "rows")

    def __init__(self, spine: int, size: int):
        self.spine, self.bytes, self.first = spine, size, None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[int] = []  # members that end here
        self.rows: list[int] = []  # children's places in the output


def range_nodes(rows: list[tuple[bytes, int, list[int]]], skeleton: Skeleton) -> dict[str, list]:
    """All nodes over one range of sorted conversations, as columns.

    ``spine`` is null for finished nodes.  Of skeleton nodes it is their number, and the
    row has this range's part; ``under`` is the skeleton parent of a finished node.
    """
    out: dict[str, list] = {c: [] for c in COLUMNS}
    stack = [_Open(0, 0)]

    def close() -> None:
        node, depth = stack.pop(), len(stack)
        above = stack[-1] if stack else None
        whole = node.spine < 0
        if whole:
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.bytes
        for row in node.rows:
            out["parent_conv_id"][row] = node.first if whole else None
            out["under"][row] = None if whole else node.spine
        if above:
            above.first = node.first if above.first is None else min(above.first, node.first)
            above.convs += node.convs
            if whole:
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
                above.rows.append(len(out["depth"]))
        ends = ",".join(map(str, node.ends))
        made = (node.first, depth, None, node.convs, node.children, node.leaves, node.saved)
        made += (hashlib.sha256(ends.encode()).hexdigest(), None, None, None) if whole else (None, node.spine, None, ends)
        for column, value in zip(COLUMNS, (*made, node.bytes)):
            out[column].append(value)

    before = b""
    for path, conv_id, sizes in rows:
        same = _common(before, path)
        while len(stack) > same + 1:
            close()
        for i in range(same, len(sizes)):
            spine = stack[-1].spine
            spine = skeleton.below.get((spine, path[i * WIDTH : (i + 1) * WIDTH]), -1) if spine >= 0 else -1
            stack.append(_Open(spine, sizes[i]))
        last = stack[-1]
        last.convs += 1
        last.first = conv_id if last.first is None else min(last.first, conv_id)
        last.ends.append(conv_id)
        before = path
    while stack:
        close()
    return out


PARTS = f"{NODE}, ends_sha256 string, spine bigint, under bigint, ends string, bytes bigint"
COLUMNS = [field.split()[0] for field in PARTS.split(", ")]


def _joined_digests(parts: DataFrame) -> DataFrame:
    """spine, ends_sha256: one digest over all ranges' ids, read in order and never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            for spine, ends in zip(batch["spine"].to_pylist(), batch["ends"].to_pylist()):
                if spine != at:
                    if digest:
                        yield pa.RecordBatch.from_pydict({"spine": [at], "ends_sha256": [digest.hexdigest()]})
                    at, digest, begun = spine, hashlib.sha256(), False
                if ends:
                    digest.update(("," if begun else "").encode() + ends.encode())
                    begun = True
        if digest:
            yield pa.RecordBatch.from_pydict({"spine": [at], "ends_sha256": [digest.hexdigest()]})

    in_order = parts.select("spine", "range", "ends").repartition("spine").sortWithinPartitions("spine", "range")
    return in_order.mapInArrow(run, "spine bigint, ends_sha256 string")


def prefix_trie(paths: DataFrame, per_range: int = PER_RANGE) -> DataFrame:
    """Every distinct sequence of first turns that a conversation has, from the empty one.

    ``paths`` has ``conv_id`` and ``turns`` (see ``turn_paths``).  Returns per node:
    ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes of its subtree), ``saved_tokens`` (bytes
    of text that its subtree shares instead of repeating) and ``ends_sha256`` (digest of the
    ids of the conversations that end there).  No conversations give no nodes.

    A conversation is one row of 16 bytes per turn.  The skeleton holds less than a path per
    range of about ``per_range`` turns; that is all that the driver sees.
    """
    spark = paths.sparkSession
    path = F.unhex(F.array_join("turns.digest", "")).alias("path")
    flat = store(paths.select("conv_id", path, F.col("turns.bytes").alias("sizes")))
    convs, turns = flat.agg(F.count("*"), F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()
    ranges = 1 + (convs + turns) // per_range
    share = min(1.0, SAMPLED * ranges / max(convs, 1))
    sampled = [(bytes(r.path), r.conv_id) for r in flat.select("path", "conv_id").sample(share, 1).collect()] if ranges > 1 else []
    skeleton = skeleton_of(sampled, ranges)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())
            yield batch.append_column("range", pa.array([bisect.bisect_right(skeleton.cuts, key) for key in keys], pa.int64()))

    def nodes(rows: pa.Table) -> pa.Table:
        sorted_rows = sorted(zip(rows["path"].to_pylist(), rows["conv_id"].to_pylist(), rows["sizes"].to_pylist()))
        found = range_nodes(sorted_rows, skeleton)
        types = {c: pa.string() if c.startswith("ends") else pa.int64() for c in COLUMNS}
        table = pa.table({c: pa.array(v, types[c]) for c, v in found.items()})
        return table.append_column("range", pa.array([rows["range"][0].as_py()] * len(table), pa.int64()))

    placed = flat.mapInArrow(place, "conv_id bigint, path binary, sizes array<int>, range bigint")
    found = store(placed.groupBy("range").applyInArrow(nodes, PARTS + ", range bigint"))

    parts = found.where("spine is not null")
    sums = parts.groupBy("spine").agg(
        F.min("conv_id").alias("conv_id"), F.max("bytes").alias("bytes"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    )
    spine = {r.spine: r.asDict() for r in sums.join(_joined_digests(parts), "spine").collect()}
    for i in sorted(spine, reverse=True):  # children come after their parents
        node = spine[i]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["bytes"]
        node["depth"], node["parent_conv_id"] = skeleton.depth[i], None
        if i:
            above = spine[skeleton.parent[i]]
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    columns = [*COLUMNS[:8]]
    top = spark.createDataFrame([(i, *(n[c] for c in columns)) for i, n in spine.items()], f"spine bigint, {NODE}, ends_sha256 string")
    above = top.select(F.col("spine").alias("under"), F.col("conv_id").alias("above"))
    rest = found.where("spine is null").join(F.broadcast(above), "under", "left")
    return rest.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(columns).union(top.select(columns))
