"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.llm.storage import Stored


class Groups:
    """Union-find over integers; each group is known by its smallest member."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        root = x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    def link(self, x: int, y: int) -> None:
        x, y = self.find(x), self.find(y)
        if x != y:
            self.parent[max(x, y)] = min(x, y)


def hang(edges: DataFrame) -> DataFrame:
    """Fewer edges that connect the same ids, where each id has a bounded number of them.

    Each id of the first column keeps the edge to its smallest neighbour; its other
    neighbours hang on that one too.  Ids of one group have much the same neighbours, so
    most of those edges are equal and fall together.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    near = edges.groupBy(a.alias("a")).agg(F.collect_set(b).alias("near"))
    pairs = F.transform(F.array_union("near", F.array("a")), lambda n: F.struct(n.alias("a"), F.array_min("near").alias("b")))
    return near.select(F.inline(pairs)).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every id that has an edge: columns ``id`` and ``component``.

    ``edges`` has two bigint columns; a component is named by its smallest id.  Each
    id in turn links its larger, and its smaller, neighbours to its smallest one, until
    every component is a star.  That takes a logarithmic number of rounds, and no task
    ever holds a whole component.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b")
    now = Stored(edges.distinct())
    mark = None
    while True:
        ways = now.df.union(now.df.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        after = Stored(small.union(least.select("a", "low")).distinct())
        now.delete()
        now = after
        found = now.df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
    return now.df.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        now.df.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
