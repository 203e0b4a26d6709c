"""Test text statistics against a Python reference, and estimator robustness to many outliers."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cellreel.llm.quality_rules import evaluate_quality
from cellreel.llm.robust_covariance import chi_square_cdf, chi_square_quantile, fit_mcd
from cellreel.llm.text_statistics import text_statistics
from cellreel.llm.words import select_texts
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, numbered, generate_text
from tests.support import make_df, collect_sorted_rows

GROUP_COLUMNS = ", lang string, source string"


def expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(9)
    passage = generate_text(rng, 11)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "<b>#1</b>\n\nx\n\nx\nx \nX",
        generate_text(rng, 50_000) * 2,
    ]
    texts += [
        f"{passage} {generate_text(rng, 5)} {passage}",
        " ".join(rng.choices("ab", k=90)),
    ]
    rows = numbered(texts)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    actual = collect_sorted_rows(
        text_statistics(select_texts(make_corpus_df(spark, rows))),
        "doc_id",
        *count_cols,
    )
    assert actual == sorted(
        (doc_id, *expected_counts(text or "")) for doc_id, text in rows
    )


def test_mcd_estimate_matches_minimum_determinant_subset(spark):
    inliers = np.random.default_rng(10).normal(size=(13, 2)) @ [[1, 0.8], [0, 0.3]]
    points = np.vstack([inliers, [[3, -3], [4, -3], [9, 9]]])
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)

    def covariance(subset):
        return consistency_factor * np.cov(
            np.transpose(subset), bias=True
        ) + 0.01**2 * np.eye(2)

    best_subset = min(
        combinations(points, 12), key=lambda subset: np.linalg.det(covariance(subset))
    )
    points_df = make_df(
        spark,
        [("a", *point) for point in points],
        "cohort string, x0 double, x1 double",
    )
    [estimate] = fit_mcd(points_df, [0.01, 0.01]).collect()
    cholesky_factor = np.array([[estimate.l0_0, 0], [estimate.l1_0, estimate.l1_1]])
    assert [estimate.m0, estimate.m1] == pytest.approx(np.mean(best_subset, axis=0))
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(covariance(best_subset))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def test_detects_outliers_per_group(spark, any_limits):
    rng = random.Random(11)
    # A fifth of one source is uppercase; a non-robust mean and covariance would mask these outliers.
    cases = [(generate_text(rng, 200), "north", "news", True) for _ in range(40)]
    cases += [
        (generate_text(rng, 200).upper(), "north", "news", False) for _ in range(10)
    ]
    cases += [
        (generate_text(rng, 200).replace(" ", "### "), "north", "news", False)
    ] * 100
    cases += [(generate_text(rng, 200).upper(), "north", None, True) for _ in range(20)]
    cases += [
        (generate_text(rng, 200), "north", None, False),
        (generate_text(rng, 30_000), "north", "news", True),
    ]
    cases += [
        (generate_text(rng, 20), None, None, True),
        (generate_text(rng, 19), None, None, False),
    ]
    cases += [
        (text, "north", "news", False)
        for text in [*EDGE_CASE_TEXTS, generate_text(rng, 40) * 2]
    ]
    rows = [(doc_id or None, *case[:3]) for doc_id, case in enumerate(cases)]
    result_df = evaluate_quality(make_corpus_df(spark, rows + rows[-1:], GROUP_COLUMNS))
    expected = [(row[0], case[3]) for row, case in zip(rows, cases)]
    assert collect_sorted_rows(result_df, "doc_id", "kept") == expected + expected[-1:]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_corpus_df(spark, [], GROUP_COLUMNS)).collect() == []
