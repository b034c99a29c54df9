"""Exact ranks, medians and spread of values per group, whatever the size of the largest group.

Values are counted, then sorted over the whole cluster, so a large group spreads over many
tasks.  Counts per task tell how many values of the group come before each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sorted_parts(df: DataFrame, keys: list[str], value: Column) -> tuple[DataFrame, DataFrame]:
    """Distinct values with their count ``n``, by group and part; and for every part of a
    group its ``size``, the group's ``total`` and how many values come ``before``."""
    counts = df.select(F.struct(*[F.col(k) for k in keys]).alias("key"), value.alias("value")).where("value is not null")
    counts = counts.groupBy("key", "value").agg(F.count(F.lit(1)).alias("n"))
    # Checkpointed, as a second run would sort into other parts.
    ordered = counts.repartitionByRange("key", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = ordered.groupBy("key", "part").agg(F.sum("n").alias("size"))
    group = Window.partitionBy("key")
    before = F.sum("size").over(group.orderBy("part")) - F.col("size")
    return ordered, parts.select("key", "part", "size", F.sum("size").over(group).alias("total"), before.alias("before"))


def _ranked(ordered: DataFrame, parts: DataFrame) -> DataFrame:
    """Add ``rank``: how many values of the group are not above this one."""
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("key", "part").orderBy("value"))
    return ordered.join(parts.drop("size"), ["key", "part"]).withColumn("rank", rank)


def grouped_medians(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """The keys and ``median`` of every group that has a value; NULL is a key like others.

    The median of an even count is the mean of the middle two.  Only the parts that hold
    the middle of their group are ranked.
    """
    number = value.cast("double")
    ordered, parts = _sorted_parts(df, keys, F.when(~F.isnan(number), number))
    lower, upper = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    ranked = _ranked(ordered, parts.where((F.col("before") < upper) & (F.col("before") + F.col("size") >= lower)))

    def holds(place: Column) -> Column:
        return ((F.col("rank") >= place) & (F.col("rank") - F.col("n") < place)).cast("int")

    weighed = ranked.withColumn("times", holds(lower) + holds(upper)).where("times > 0")
    return weighed.groupBy("key").agg((F.sum(F.col("value") * F.col("times")) / 2).alias("median")).select("key.*", "median")


def spread_points(df: DataFrame, keys: list[str], value: Column, steps: int) -> DataFrame:
    """The keys, ``value`` and ``share`` of values at or before it, for at most ``steps``
    values per group: those where the share passes another 1/``steps``.

    Between two neighbouring points the share grows by less than that.
    """
    ordered, parts = _sorted_parts(df, keys, value)
    passed = F.floor(F.col("rank") * steps / F.col("total")) > F.floor((F.col("rank") - F.col("n")) * steps / F.col("total"))
    return _ranked(ordered, parts).where(passed).select("key.*", "value", (F.col("rank") / F.col("total")).alias("share"))
