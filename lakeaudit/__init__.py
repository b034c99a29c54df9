"""Raw-data loading, profiling, quality checks, typed staging and audit history on Spark.

Every operator is a function from DataFrames to a DataFrame built from the Spark
DataFrame API, so that the optimizer can prune columns, push filters into the
Parquet scan and plan partial aggregation.  Rules, staging models and data tests
are plain data (see :mod:`lakeaudit.presets`), so the same operators work on any
set of text tables.
"""

__version__ = "0.1.0"
