"""Filter and deduplicate a raw corpus, then pack it into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last returns documents with the same columns as its input.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cellreel.llm.cli import run_command
from cellreel.llm.decontamination import find_contamination
from cellreel.llm.line_dedup import remove_similar_lines
from cellreel.llm.near_duplicates import drop_near_duplicates
from cellreel.llm.queries import TOXICITY_THRESHOLD, packing_manifest
from cellreel.llm.tables import read_benchmark, read_documents, read_training_labels
from cellreel.llm.text_statistics import WORD_PATTERN
from cellreel.llm.toxicity import fit_toxicity, score_toxicity
from cellreel.operators.joins import lookup_join
from cellreel.workspace import RollingScratchTable, materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in ``sf_dir``.

    Rows with a null ID are also dropped, as later stages cannot identify them. Empty texts are kept.
    """
    model = fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    toxic = score_toxicity(docs, model).where(col("score") >= TOXICITY_THRESHOLD)
    return _drop_rejected_docs(docs, toxic)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left with no words as a result.

    ``n_chars`` is recomputed for edited texts. Texts that were null or had no words are unchanged.
    """
    removed_lines_col = f"removed_lines_{uuid4().hex}"
    deduplicated = remove_similar_lines(docs, listed_in=removed_lines_col)
    is_unchanged = size(removed_lines_col) == 0
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        deduplicated = deduplicated.withColumn("n_chars", n_chars)
    return _select_input_columns(
        docs, deduplicated.where(is_unchanged | col("text").rlike(WORD_PATTERN))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row for the first document in each near-duplicate group."""
    return _select_input_columns(docs, drop_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the benchmark in ``sf_dir`` and rows with a null ID."""
    contamination = find_contamination(docs, read_benchmark(spark, sf_dir))
    return _drop_rejected_docs(docs, contamination.where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences. A null text yields a single end token."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output.

    After each write, the stage's scratch tables and the previous output are deleted, so the shared
    directory only needs space for one stage at a time. Source tables are never modified.
    """
    df = read_documents(spark, sf_dir)
    stage_output = RollingScratchTable(spark, "corpus")
    for _, stage in STAGES:
        with scratch_scope(spark):
            df = stage_output.replace(stage(spark, df, sf_dir))
    return df


def _drop_rejected_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = materialize(rejected.select("doc_id"), "rejected")
    return _select_input_columns(
        docs,
        lookup_join(
            docs.where("doc_id is not null"), rejected_ids, ["doc_id"], "left_anti"
        ),
    )


def _select_input_columns(docs: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*("`" + name.replace("`", "``") + "`" for name in docs.columns))


if __name__ == "__main__":
    run_command([run])
