"""Ready-made corpus jobs over a folder of Parquet tables.

Each takes the Spark session and the folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.llm import mixing, packing, personal, pieces, quality, repeats, secrets, toxicity
from lakeaudit.llm import near_documents as documents
from lakeaudit.llm import near_vectors as vectors


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document under the 32k piece model."""
    return pieces.encode_documents(read(spark, folder, "documents"), pieces.read_model())


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    return toxicity.score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.scan_documents(read(spark, folder, "documents"))


def scan_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal.scan_documents(read(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return vectors.near_vectors(read(spark, folder, "embeddings"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return documents.near_documents(read(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document by a mix that weighs the sources 1, 2, 3 in turn."""
    return mixing.mix_documents(read(spark, folder, "documents"), F.array("source"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that occur elsewhere too."""
    return repeats.remove_repeats(read(spark, folder, "documents"))


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The expected quality grade of every document, learnt from the labelled ones."""
    docs = read(spark, folder, "documents")
    return quality.grade_documents(docs, quality.learn(docs, read(spark, folder, "labels")))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048."""
    return packing.pack_documents(read(spark, folder, "documents"), packing.read_ranks())
