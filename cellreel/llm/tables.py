"""Readers for the corpus tables in a data directory, and predicates for the held-out folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (item_id, text) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``), excluding held-out documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.where(~is_label_held_out()).select(
        "doc_id", col(label_col).alias("label")
    )


def is_label_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out from training."""
    return _fold_id(4) == 2


def is_language_held_out() -> Column:
    """Return a predicate for the 20% of documents whose language tag is held out from training."""
    return _fold_id(5) == 0


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
