"""Always-current column profile and quality counters over a stream of files.

The batch profiles and checks run on the stream as they are: Spark keeps their aggregates in
the query's checkpoint, so every row counts once, across restarts too.  After each
micro-batch the whole current result, a few rows, is written; readers take the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeaudit.operators import checks, profiling
from lakeaudit.operators.common import col
from lakeaudit.sources.files import delete_own, exists, list_folders

COUNTS = "check_name string, affected_rows bigint, total_rows bigint"


def keep_current(result: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the current result of an aggregated stream after every micro-batch."""
    root, written = output.rstrip("/"), []

    def write_batch(now: DataFrame, batch_id: int) -> None:
        now.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        written.append(batch_id)
        if len(written) > 2:  # readers may still be at the one before
            delete_own(now.sparkSession, f"{root}/batch_id={written.pop(0)}")

    writer = result.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The newest complete result; no rows before the first."""
    root = output.rstrip("/")
    batches = sorted((int(f.removeprefix("batch_id=")) for f in list_folders(spark, root)), reverse=True)
    newest = next((b for b in batches if exists(spark, f"{root}/batch_id={b}/_SUCCESS")), None)
    return spark.createDataFrame([], schema) if newest is None else spark.read.schema(schema).parquet(f"{root}/batch_id={newest}")


def run_column_profile(stream: DataFrame, table: str, output: str, checkpoint: str) -> StreamingQuery:
    """Keep the column profile of a streamed table current."""
    return keep_current(profiling.column_profile({table: stream}), output, checkpoint)


def current_profile(spark: SparkSession, output: str) -> DataFrame:
    return read_current(spark, output, profiling.COLUMN_PROFILE_SCHEMA)


def run_quality_counters(
    stream: DataFrame, row_rules: list[checks.Rule], unique: checks.KeyUnique, output: str, checkpoint: str
) -> list[StreamingQuery]:
    """Keep the counts of row-level rules and of one uniqueness rule of a table current.

    A second query counts the rows and the keys not seen before, which is all that
    uniqueness needs.  Both queries keep their own progress.
    """
    rows = checks.rule_counts({unique.table: stream}, row_rules)
    keys = stream.select(*[col(c).alias(f"k{i}") for i, c in enumerate(unique.columns)]).dropDuplicates()
    keys = keys.agg(F.count(F.lit(1)).alias("total_rows")).select(F.lit(unique.name).alias("check_name"), F.lit(0).cast("bigint").alias("affected_rows"), "total_rows")
    return [keep_current(df, f"{output}/{part}", f"{checkpoint}/{part}") for part, df in (("rows", rows), ("keys", keys))]


def current_quality(spark: SparkSession, output: str) -> DataFrame:
    """check_name, affected_rows, total_rows over every row streamed so far."""
    rows, keys = (read_current(spark, f"{output}/{part}", COUNTS) for part in ("rows", "keys"))
    seen = rows.agg(F.coalesce(F.max("total_rows"), F.lit(0))).scalar()
    surplus = F.greatest(seen - F.col("total_rows"), F.lit(0))
    return rows.union(keys.select("check_name", surplus.alias("affected_rows"), seen.alias("total_rows")))
