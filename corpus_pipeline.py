"""Prepare a corpus for training: five stages from raw documents to tokens.

Each stage takes the Spark session, the documents so far and the folder of tables, and
returns a DataFrame.  ``run`` writes every result as Parquet to the cluster's shared
folder and reads it again for the next stage, so a lost executor never costs more than
the stage at hand.  Tables that only lead to a result are deleted once it is written.

Every stage takes rows as they come: a null text counts as empty, a null ``doc_id`` or
``source`` is a value like others, repeated rows are judged each, and no documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeaudit.llm import mixing, near_documents, personal, pieces, quality
from lakeaudit.llm.storage import Stored, passing_tables


def sound_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts; repeated rows are accepted alike."""
    model = quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.sound_documents(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and of repeated rows one."""
    return near_documents.one_of_each_group(docs)


def masked_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal.mask_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for, three times at most."""
    return mixing.take_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left; empty texts have no tokens."""
    return pieces.encode_documents(docs, pieces.read_model(), with_ids=True)


STAGES = [
    ("quality", sound_text),
    ("near duplicates", one_of_each_group),
    ("personal data", masked_text),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES:
        with passing_tables():
            after = Stored(stage(spark, docs, sf_dir), lasting=True)
        if before:
            before.delete()
        docs, before = after.df, after
    return docs
