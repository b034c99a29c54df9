"""Mix sources to target weights, repeating small sources up to a limit.

Documents are added up by the set of sources they belong to.  A min-cost flow routes
the words of each set to the sources' targets; using a set again costs more each time,
so repetition is spread evenly.  Seeded hashes then choose documents until each set's
share of words is reached.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.llm.storage import store

WORD = r"[^\x20\x09-\x0D]+"
REPEATS = 3
WEIGHTS = (1.0, 2.0, 3.0)
BINS = 4096
PASSES = 4


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def membership(sources: Column) -> Column:
    """A set of sources as JSON text; null is a source of its own."""
    return F.to_json(F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string"))))))


def source_targets(sizes: dict, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS) -> dict:
    """Split the sum of all sizes by weight; what exceeds ``repeats`` times a source's
    size is shared again among the others.  Weights are dealt in source order, null last."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    rest, open_, targets = float(sum(sizes.values())), set(order), {}
    while open_:
        total = sum(weight[s] for s in sorted(open_, key=order.index))
        full = [s for s in order if s in open_ and rest * weight[s] / total > repeats * sizes[s]]
        if not full:
            return targets | {s: rest * weight[s] / total for s in open_}
        for s in full:
            targets[s] = float(repeats * sizes[s])
            rest -= targets[s]
            open_.discard(s)
    return targets


def route(capacity: dict[tuple, int], targets: dict, repeats: int = REPEATS) -> dict[tuple, int]:
    """Words to take from each set of sources: a min-cost flow from sets to sources.

    The k-th use of a set's words costs 2k - 1 a word, which makes the cost convex.
    """
    sets, sources = sorted(capacity, key=repr), sorted(targets, key=repr)
    end = 1 + len(sets) + len(sources)
    arcs: list[list] = []  # to, capacity left, cost; each is followed by its reverse
    leaving: list[list[int]] = [[] for _ in range(end + 1)]

    def connect(a: int, b: int, room: int, cost: int) -> None:
        leaving[a].append(len(arcs))
        arcs.append([b, room, cost])
        leaving[b].append(len(arcs))
        arcs.append([a, 0, -cost])

    place = {s: 1 + len(sets) + i for i, s in enumerate(sources)}
    for i, members in enumerate(sets):
        for k in range(repeats):
            connect(0, 1 + i, capacity[members], 2 * k + 1)
        for s in members:
            connect(1 + i, place[s], repeats * capacity[members], 0)
    for s in sources:
        connect(place[s], end, round(targets[s]), 0)
    height = [0] * (end + 1)
    while True:
        far = [float("inf")] * (end + 1)
        far[0], came, queue = 0, [-1] * (end + 1), [(0, 0)]
        while queue:
            d, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            for e in leaving[a]:
                b, room, cost = arcs[e]
                if room > 0 and d + cost + height[a] - height[b] < far[b]:
                    far[b], came[b] = d + cost + height[a] - height[b], e
                    heapq.heappush(queue, (far[b], b))
        if came[end] < 0:
            break
        height = [h + (d if d < float("inf") else 0) for h, d in zip(height, far)]
        path, at = [], end
        while at:
            path.append(came[at])
            at = arcs[came[at] ^ 1][0]
        push = min(arcs[e][1] for e in path)
        for e in path:
            arcs[e][1] -= push
            arcs[e ^ 1][1] += push
    taken = {}
    for i, members in enumerate(sets):
        uses = [e for e in leaving[1 + i] if e & 1 and arcs[e][0] == 0]
        taken[members] = sum(arcs[e][1] for e in uses)
    return taken


def _bin(seed: int, k: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(k)), F.lit(BINS))


def _chosen(seed: int, passes: int) -> Column:
    """Whether a row takes one more use than its whole set: by the passes so far.  Rows
    without words never do, as they fill no room."""
    out = F.lit(False)
    for k in range(passes):
        out = out | ((F.col("size") <= F.element_at("rooms", k + 1)) & (_bin(seed, k) < F.element_at("cuts", k + 1)))
    return out & (F.col("size") > 0)


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS, seed: int = 1) -> DataFrame:
    """Decide, per set of sources, how its documents are used.

    ``sized`` has doc_id, members (see ``membership``) and size.  Returns one row per
    set: members, source_size and target (of its sources together), whole (uses of every
    document), and the cuts and rooms that pick those used once more.  Only sums by set
    of sources reach the driver: one row each, however many documents there are.
    """
    spark = sized.sparkSession
    sums = {r.members: r.size for r in sized.groupBy("members").agg(F.sum("size").alias("size")).collect()}
    capacity = {tuple(json.loads(m)): size for m, size in sums.items()}
    names = {tuple(json.loads(m)): m for m in sums}
    sizes: dict = {}
    for members, size in capacity.items():
        for s in members:
            sizes[s] = sizes.get(s, 0) + size
    targets = source_targets(sizes, weights, repeats)
    # Documents of several sources count once towards the whole.
    scale = sum(capacity.values()) / max(1, sum(sizes.values()))
    taken = route(capacity, {s: t * scale for s, t in targets.items()}, repeats)
    rows = {
        names[m]: [
            sum(sizes[s] for s in m),
            float(sum(targets[s] * scale for s in m)),
            taken[m] // capacity[m] if capacity[m] else 0,
            taken[m] % capacity[m] if capacity[m] else 0,
            [],
            [],
        ]
        for m in capacity
    }
    schema = "members string, source_size bigint, target double, whole bigint, cuts array<bigint>, rooms array<bigint>"

    def table() -> DataFrame:
        return spark.createDataFrame([(m, a, b, c, cuts, rooms) for m, (a, b, c, _, cuts, rooms) in rows.items()], schema)

    for k in range(PASSES):
        for r in rows.values():
            r[5].append(r[3])
        rest = sized.join(F.broadcast(table()), "members").where(~_chosen(seed, k) & (F.col("size") <= F.element_at("rooms", k + 1)))
        by_bin = rest.groupBy("members", _bin(seed, k).alias("bin")).agg(F.sum("size").alias("size"), F.first("rooms").alias("rooms"))
        so_far = F.sum("size").over(Window.partitionBy("members").orderBy("bin"))
        fits = by_bin.withColumn("used", so_far).where(F.col("used") <= F.element_at("rooms", k + 1))
        cut = {r.members: r for r in fits.groupBy("members").agg(F.max("bin").alias("bin"), F.max("used").alias("used")).collect()}
        for m, r in rows.items():
            r[4].append(cut[m].bin + 1 if m in cut else 0)
            r[3] -= cut[m].used if m in cut else 0
    return table()


def uses(seed: int = 1) -> Column:
    """Times a row is taken, over a table joined with its plan."""
    return F.col("whole") + _chosen(seed, PASSES).cast("bigint")


def mix_documents(docs: DataFrame, sources: Column, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS, seed: int = 1) -> DataFrame:
    """How many words the mix takes from every document.

    Returns per input row ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``
    (its words times its uses, at most ``repeats`` times its size).  ``sources`` gives the
    array of sources of a row; null is a source of its own.  Null texts have size 0.
    Repeated rows are taken alike.  The same seed takes the same documents again.
    """
    sized = store(docs.select("doc_id", membership(sources).alias("members"), word_count(F.col("text")).alias("size")))
    plan = plan_mix(sized, weights, repeats, seed)
    mixed = sized.join(F.broadcast(plan), "members")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * uses(seed)).alias("taken"))


def take_documents(docs: DataFrame, source: str = "source", weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS, seed: int = 1) -> DataFrame:
    """The documents as the mix takes them: repeated rows for repeated use, none for no use.

    ``source`` names the column with the one source of each row.  The columns stay as they
    are.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = docs.select(row, "doc_id", membership(F.array(F.col(source).cast("string"))).alias("members"), word_count(F.col("text")).alias("size"))
    plan = plan_mix(store(sized.drop("row")), weights, repeats, seed)
    taken = sized.join(F.broadcast(plan), "members").withColumn("uses", uses(seed).cast("int"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("uses")))).select("row.*")
