"""Test that multi-shuffle operators return the same results when shuffle outputs are lost."""

import random

import pytest
from pyspark.sql.functions import col

from cellreel.llm.lm_scoring import cross_entropy_difference
from cellreel.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import make_corpus_df, apply_random_edits, numbered, words
from tests.support import assert_same_rows
from tests.test_executor_loss import repeated_losses


def score_against_even_ids(docs):
    return cross_entropy_difference(docs, col("doc_id") % 2 == 0)


@pytest.mark.parametrize("operator", [remove_repeated_passages, score_against_even_ids])
def test_result_is_unchanged_after_executor_loss(spark, tight_limits, operator):
    rng = random.Random(20)
    original = words(rng, 30)
    docs = make_corpus_df(
        spark,
        numbered([" ".join(apply_random_edits(rng, original, 3)) for _ in range(12)]),
    )
    with repeated_losses(spark):
        actual = operator(docs).toArrow()
    assert_same_rows(actual, operator(docs))
