"""Test distributed language model scoring against an in-memory reference implementation."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from cellreel.llm.lm_scoring import cross_entropy_difference
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, numbered, generate_text
from tests.support import collect_sorted_rows


def expected_scores(rows, order, smoothing):
    texts = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (row[1] or "").encode().lower())
        for row in rows
    ]
    word_counts = Counter(
        word for text, row in zip(texts, rows) if row[2] for word in text
    )
    vocabulary = {word for word, n in word_counts.items() if n >= 2}
    padded = [
        ["<"] * order + [w if w in vocabulary else "?" for w in t] + [">"]
        for t in texts
    ]
    doc_counts = []
    for tokens in padded:
        ends, lengths = range(order, len(tokens) + 1), range(1, order + 1)
        doc_counts.append(
            Counter(tuple(tokens[end - n : end]) for end in ends for n in lengths)
        )
        doc_counts[-1][()] = len(tokens) - order
    target_counts = sum(
        (counts for counts, row in zip(doc_counts, rows) if row[2]), Counter()
    )
    corpus_counts = sum(doc_counts, Counter())

    def cross_entropy(tokens, counts, scale):
        token_losses = []
        for end in range(order + 1, len(tokens) + 1):
            probability = 1 / (len(vocabulary) + 2)
            for ngram in (tuple(tokens[end - n : end]) for n in range(1, order + 1)):
                ngram_count = scale * counts[ngram]
                context_count = scale * counts[ngram[:-1]]
                probability = (ngram_count + smoothing * probability) / (
                    context_count + smoothing
                )
            token_losses.append(-math.log2(probability))
        return sum(token_losses) / len(token_losses)

    for (doc_id, _, in_target), tokens, counts in zip(rows, padded, doc_counts):
        target_loss = cross_entropy(
            tokens, target_counts - counts if in_target else target_counts, 1
        )
        corpus_loss = cross_entropy(
            tokens, corpus_counts - counts, target_counts[()] / corpus_counts[()]
        )
        yield doc_id, len(
            tokens
        ) - order, target_loss, corpus_loss, target_loss - corpus_loss


def score(spark, rows, **options):
    docs = make_corpus_df(spark, rows, ", good boolean")
    return cross_entropy_difference(docs, col("good"), **options)


@pytest.mark.parametrize("order", [1, 3])
def test_losses_match_brute_force(spark, any_limits, order):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 60, language) for language in ["north", "south"] * 15),
    ]
    rows = [(*row, [True, False, None][row[0] // 3 % 3]) for row in numbered(texts)]
    actual = collect_sorted_rows(score(spark, rows, order=order, smoothing=5.0))
    expected = sorted(expected_scores(rows, order, 5.0))
    assert actual == [pytest.approx(row, rel=1e-12, abs=1e-9) for row in expected]


def test_word_seen_twice_in_large_target_stays_in_vocabulary(spark):
    # Synthetic corpus: 21 million filler words, plus one word that occurs twice, far apart.
    n_docs, n_words = 2_100, 10_000
    text_expr = f"repeat('aa ', {n_words - 1}) || if(id in (0, {n_docs - 1}), 'rare', 'aa') as text"
    target_df = spark.range(n_docs).selectExpr("id as doc_id", text_expr)
    probe_df = spark.sql("values (-1L, 'rare'), (-2L, 'junk')")
    result_df = cross_entropy_difference(
        target_df.union(probe_df), col("doc_id") >= 0, order=1
    )
    losses = dict(
        collect_sorted_rows(result_df.where("doc_id < 0"), "doc_id", "target_loss")
    )

    def token_loss(count):
        return -math.log2((count + 1000 / 4) / (n_docs * (n_words + 1) + 1000))

    expected = {
        doc_id: (token_loss(count) + token_loss(n_docs)) / 2
        for doc_id, count in [(-1, 2), (-2, 0)]
    }
    assert losses == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("text", ["", "a b a c"])
def test_counts_every_occurrence_of_duplicate_rows(spark, any_limits, text):
    rows = [(1, text, True)] * 40 + [(2, None, False)] * 40 + [(3, text * 2, False)]
    expected = sorted(expected_scores(rows, 2, 5.0))
    actual = collect_sorted_rows(score(spark, rows, smoothing=5.0))
    assert actual == [pytest.approx(row, rel=1e-12, abs=1e-9) for row in expected]


def test_in_domain_texts_score_lower(spark):
    rng = random.Random(7)
    rows = [
        (n, generate_text(rng, 200, ["north", "south"][n % 2]), n % 4 == 0)
        for n in range(80)
    ]
    rows.append((82, generate_text(rng, 100_000), False))
    scores = dict(
        collect_sorted_rows(
            score(spark, rows).where("doc_id % 4 != 0"), "doc_id", "score"
        )
    )
    in_domain, out_of_domain = (
        [s for n, s in scores.items() if n % 2 == parity] for parity in (0, 1)
    )
    assert max(in_domain) < min(out_of_domain)


def test_empty_target_returns_zero_scores(spark):
    result_df = score(spark, [(None, "a b", False), (1, "a a", False)])
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens", "score") == [
        (None, 3, 0.0),
        (1, 3, 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert score(spark, []).collect() == []
