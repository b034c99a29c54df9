"""Keep what full reloads overwrite: the successive states of every key, with their periods.

Layout below one root folder:

* ``loads/``: one appended record per load taken in: its time and its folder.
* ``open/<folder>/``: every key's state at that load, with the load that it began with.
* ``closed/<folder>/``: the states that the load ended, with both ends of their period.

A load is taken in once its record is there, which is written last.  An attempt that failed
leaves folders that no record names, so a retry needs no cleanup, and closed periods are
never written again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.sources.files import exists

LOADS = "loaded_at timestamp_ntz, folder string"


class LoadOutOfOrder(ValueError):
    """A load that is older than one already taken in."""


class VersionHistory:
    """Periods of unchanged ``values`` per ``keys`` over full loads, taken in by time.

    NULL equals NULL in keys and values.  A key that a load lacks ends there; when it comes
    back, a new period begins.  Each load must hold a key once.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], values: list[str]):
        self.spark, self.root = spark, root.rstrip("/")
        self.keys, self.values = keys, values

    def loads(self) -> list[tuple[dt.datetime, str]]:
        """Times and folders of the loads taken in, oldest first."""
        path = f"{self.root}/loads"
        rows = self.spark.read.schema(LOADS).parquet(path).collect() if exists(self.spark, path) else []
        return sorted(tuple(r) for r in rows)

    def take_in(self, loaded_at: dt.datetime, load: DataFrame) -> bool:
        """Compare a full load with the state before it.  A load taken in before changes
        nothing and gives False; one older than the latest is refused."""
        loads = self.loads()
        if any(loaded_at == t for t, _ in loads):
            return False
        if loads and loaded_at < loads[-1][0]:
            raise LoadOutOfOrder(f"{loaded_at} is before {loads[-1][0]}, the latest load taken in")
        at = F.lit(loaded_at).cast("timestamp_ntz")
        state = F.struct(*self.values)
        new = load.select(F.struct(*self.keys).alias("key"), state.alias("new"))
        old = self._states(loads[-1][1]) if loads else new.limit(0).select("key", F.col("new").alias("old"), at.alias("valid_from"))
        both = old.join(new, "key", "full")
        same = F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") == F.col("new"))

        folder = f"{loaded_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        ended = both.where(F.col("old").isNotNull() & ~same)
        ended.select("key.*", "valid_from", at.alias("valid_to"), "old.*").write.parquet(f"{self.root}/closed/{folder}")
        began = F.when(same, F.col("valid_from")).otherwise(at)
        both.where("new is not null").select("key.*", began.alias("valid_from"), "new.*").write.parquet(f"{self.root}/open/{folder}")
        self.spark.createDataFrame([(loaded_at, folder)], LOADS).coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
        return True

    def _states(self, folder: str) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.root}/open/{folder}")
        return rows.select(F.struct(*self.keys).alias("key"), F.struct(*self.values).alias("old"), "valid_from")

    def read(self) -> DataFrame:
        """The keys, valid_from, valid_to (NULL while the state holds) and the values."""
        folders = [folder for _, folder in self.loads()]
        if not folders:
            raise FileNotFoundError(f"no load was taken in below {self.root}")
        columns = [*self.keys, "valid_from", "valid_to", *self.values]
        now = self.spark.read.parquet(f"{self.root}/open/{folders[-1]}").withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
        return self.spark.read.parquet(*[f"{self.root}/closed/{f}" for f in folders]).select(columns).union(now.select(columns))
