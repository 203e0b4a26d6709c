"""Queries that run each operator on the full corpus in a data directory with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from cellreel.llm.decontamination import find_contamination
from cellreel.llm.language_id import fit_profiles, identify_languages
from cellreel.llm.line_dedup import remove_similar_lines
from cellreel.llm.lm_scoring import cross_entropy_difference
from cellreel.llm.near_duplicates import group_near_duplicates
from cellreel.llm.packing import pack_sequences
from cellreel.llm.quality_classifier import fit_quality, score_quality
from cellreel.llm.quality_rules import evaluate_quality
from cellreel.llm.substring_dedup import remove_repeated_passages
from cellreel.llm.tables import (
    is_label_held_out,
    is_language_held_out,
    read_benchmark,
    read_documents,
    read_training_labels,
)
from cellreel.llm.tokenization import tokenize
from cellreel.llm.toxicity import fit_toxicity, score_toxicity
from cellreel.operators.joins import lookup_join

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and flag outliers within each language and source."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    deduped = remove_similar_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped.withColumn("n_removed", size("removed_lines").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by its minimum doc_id."""
    return group_near_duplicates(read_documents(spark, data_dir))


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high quality. Lower means more similar."""
    positives = (
        read_training_labels(spark, data_dir, "quality").where("label = 1").distinct()
    )
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    labelled = lookup_join(texts, positives, ["doc_id"], "left")
    return cross_entropy_difference(labelled, in_target=col("label").isNotNull())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure benchmark contamination per document, with a hash of the matched item ids."""
    overlap = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) as n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read_documents(spark, data_dir)
    detected = identify_languages(
        docs, fit_profiles(docs.where(~is_language_held_out()))
    )
    return detected.select(
        "doc_id", is_language_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_documents(spark, data_dir)
    model = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return _predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_manifest(read_documents(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact substring deduplication counts and a hash of each document's remaining text."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) as n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents and return one row per piece, with a checksum in place of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = pack_sequences(tokenize(docs, tokenizer_path, END_OF_DOCUMENT))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_label_held_out().alias("held_out"), "score", predicted
    )


QUERIES = (
    quality_outliers,
    deduplicated_lines,
    near_duplicate_groups,
    domain_scores,
    benchmark_overlap,
    toxicity_scores,
    document_languages,
    quality_scores,
    packed_pieces,
    deduplicated_passages,
)
