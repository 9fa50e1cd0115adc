"""Readers for the corpus tables in a data directory, and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: ``vec_id`` and ``embedding``."""
    return read_table(spark, data_dir, "embeddings")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return read_table(spark, data_dir, "benchmark")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` of each document that is labelled as good and is not held out."""
    labels_df = read_table(spark, data_dir, "labels")
    return labels_df.filter((F.col("quality") == 1) & ~is_held_out()).select("doc_id")


def is_held_out() -> Column:
    """Flag the deterministic 25% of ids whose labels no model may train on. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
