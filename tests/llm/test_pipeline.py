"""Test the pipeline and queries on a synthetic corpus with a test case for each stage."""

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

import corpus_pipeline
from cellreel.llm import queries, sql
from cellreel.llm.cli import run_command
from cellreel.workspace import CHECKPOINT_DIR_KEY, materialize
from tests.llm.corpora import make_corpus_df, generate_text
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, settings

TOXIC_DOC_IDS = range(0, 120, 4)
COPY, REFLOWED, WITH_FOOTER, QUOTING, NULL, BLANK, LONG = range(200, 207)


def write_input_tables(spark, data_dir, texts, labels, benchmark_items):
    rows = [(doc_id, text, "north", None) for doc_id, text in texts]
    docs = make_corpus_df(spark, rows, ", lang string, source string")
    tables = {
        "documents": docs.withColumn("n_chars", length("text").cast("long")),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(19)
    texts = {doc_id: generate_text(rng, 100) for doc_id in range(120)}
    for doc_id in TOXIC_DOC_IDS:
        texts[doc_id] = texts[doc_id].replace(".", " zorp.")
    return texts | {
        COPY: texts[1],
        REFLOWED: texts[2].replace("\n", " "),
        WITH_FOOTER: "A line of its own\n" + texts[3].split("\n")[0],
        QUOTING: generate_text(rng, 40),
        NULL: None,
        BLANK: " ",
        LONG: generate_text(rng, 20_000),
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    rows = [*texts.items(), (5, texts[5]), (None, "no id")]
    labels = [
        (doc_id, doc_id % 2, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(100)
    ]
    benchmark_items = [(10, texts[QUOTING]), (9, texts[QUOTING].split("\n")[0])]
    return write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, benchmark_items
    )


def test_each_stage_removes_only_expected_documents(spark, folder, texts):
    docs, removed_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder), name)
        assert output_df.dtypes == docs.dtypes
        removed_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        removed_ids[name], docs = [
            doc_id for (doc_id,) in collect_sorted_rows(removed_df)
        ], output_df
    assert removed_ids == {
        "toxicity": [None, *TOXIC_DOC_IDS],
        "line_dedup": [COPY],
        "near_duplicates": [5, REFLOWED],
        "decontamination": [QUOTING],
    }
    modified_rows = {
        (i, text, n)
        for i, text, n in collect_sorted_rows(docs, "doc_id", "text", "n_chars")
    }
    modified_rows -= {
        (doc_id, text, text and len(text)) for doc_id, text in texts.items()
    }
    assert modified_rows == {(WITH_FOOTER, "A line of its own", 17)}

    chunks_by_doc = corpus_pipeline.pack(spark, docs, folder).groupBy(
        "doc_id", "doc_tokens"
    )
    fully_packed_df = chunks_by_doc.agg(F.sum("length").alias("packed")).where(
        "packed = doc_tokens"
    )
    assert collect_sorted_rows(fully_packed_df, "doc_id") == collect_sorted_rows(
        docs, "doc_id"
    )


def test_run_packs_clean_documents_and_deletes_intermediate_checkpoints(
    spark, folder, texts, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {CHECKPOINT_DIR_KEY: tmp_path}):
            chunks_df = corpus_pipeline.run(spark, folder)
    packed_ids = {doc_id for (doc_id,) in collect_sorted_rows(chunks_df, "doc_id")}
    assert packed_ids == set(texts) - {*TOXIC_DOC_IDS, COPY, REFLOWED, QUOTING}
    remaining_files = {path.name for path in tmp_path.rglob("*.parquet")}
    assert remaining_files == {Path(path).name for path in chunks_df.inputFiles()}


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )


def test_digests_match_item_ids_and_retained_bytes(spark, folder):
    [contaminated_row] = (
        queries.benchmark_overlap(spark, folder).where("contaminated").collect()
    )
    assert contaminated_row == (
        QUOTING,
        40,
        40,
        2,
        hashlib.sha256(b"10,9").hexdigest(),
        True,
    )
    passages_df = queries.deduplicated_passages(spark, folder)
    [footer_row] = passages_df.where(col("doc_id") == WITH_FOOTER).collect()
    assert (footer_row.n_bytes - footer_row.n_removed, footer_row.n_spans) == (18, 1)
    assert footer_row.kept_sha256 == hashlib.sha256(b"A line of its own\n").hexdigest()


@pytest.mark.parametrize(
    ("query", "table", "is_right", "accuracy"),
    [
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, sample_dir, query, table, is_right, accuracy
):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/{table}.parquet")
    held_out_df = (
        query(spark, sample_dir).where("held_out").join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] >= accuracy


@pytest.mark.parametrize("name", ["near_duplicate_groups", "benchmark_overlap"])
def test_cli_output_matches_reference_sql_on_sample_data(
    spark, sample_dir, tmp_path, name
):
    run_command(
        queries.QUERIES, [name, "--data", sample_dir, "--output", f"{tmp_path}/out"]
    )
    expected = run_sql(sample_dir, getattr(sql, name.upper()))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
