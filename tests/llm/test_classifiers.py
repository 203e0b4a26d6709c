"""Test classifier accuracy on held-out documents. All toxic words are made up."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pytest

from cellreel.llm.arrays import RaggedArray
from cellreel.llm.gated_attention import GatedAttentionNetwork
from cellreel.llm.kneser_ney import ClassModels
from cellreel.llm.language_id import fit_profiles, identify_languages
from cellreel.llm.quality_classifier import fit_quality, score_quality
from cellreel.llm.toxicity import fit_toxicity, score_toxicity
from cellreel.llm.training import sample_per_class
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_corpus_df,
    numbered,
    generate_text,
    words,
)
from tests.support import collect_sorted_rows

TOXIC_WORDS = ["zorp", "Quux", "grebz", "twazzle"]
EDGE_CASE_ROWS = [
    (None, "no id"),
    *((1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
] * 2


def make_labels_df(spark, rows):
    invalid_rows = [(None, 1), (1000, None), (-1, 1)]
    return spark.createDataFrame(rows + invalid_rows, "doc_id long, label int")


def test_sample_is_bounded_and_weights_restore_class_proportions(spark, any_limits):
    rows = [(n, f"{n:072}") for n in range(50)] + [(50, f"{0:072}"), (51, "x" * 5000)]
    labels = make_labels_df(spark, [(n, int(5 <= n < 50)) for n in range(52)] * 2)
    sample = sample_per_class(make_corpus_df(spark, rows * 2), labels, max_bytes=2000)
    assert collect_sorted_rows(sample.groupBy("label", "weight").count()) == [
        (0, 1.0, 5),
        (1, 4.5, 10),
    ]


def test_detects_toxicity_in_held_out_documents(spark):
    rng = random.Random(12)

    def make_text(n_words, is_toxic):
        tokens = words(rng, n_words) + rng.choices(
            TOXIC_WORDS, k=is_toxic * (2 + n_words // 50)
        )
        return " ".join(rng.sample(tokens, len(tokens)))

    rows = [
        (n, make_text(rng.randint(30, 300) if n < 398 else 50_000, n % 7 == 0))
        for n in range(400)
    ]
    docs = make_corpus_df(spark, rows + EDGE_CASE_ROWS)
    model = fit_toxicity(
        docs, make_labels_df(spark, [(n, int(n % 7 == 0)) for n in range(300)])
    )
    predictions = collect_sorted_rows(score_toxicity(docs, model), "doc_id", "score")
    scores = dict(predictions)
    assert len(predictions) == len(rows + EDGE_CASE_ROWS) and len(
        set(predictions)
    ) == len(scores)
    assert [n for n in range(300, 400) if scores[n] >= 0.3] == list(range(301, 400, 7))
    assert [scores[n] for n in (1000, 1001, 1002)] == [0, 0, 0]
    assert all(0 <= scores[doc_id] < 0.3 for doc_id, _ in EDGE_CASE_ROWS)


def test_kneser_ney_probabilities_sum_to_one():
    rng = np.random.default_rng(13)
    labels = np.arange(200) % 2
    tokens = rng.integers(0, 20 + 2 * labels[:, None], (200, 30)).astype(np.uint64)
    models = ClassModels.fit(
        RaggedArray.of_sizes(tokens.ravel(), np.full(200, 30)), labels
    )
    token_ids = [*range(22), 99]
    for context in token_ids:
        bigrams = np.array([(context, word) for word in token_ids], np.uint64)
        probs = models.probabilities(
            RaggedArray.of_sizes(bigrams.ravel(), np.full(23, 2))
        )[1::2]
        assert probs.sum(axis=0) == pytest.approx([1, 1], abs=1e-5)
        assert (probs[20:22, 1] > 10 * probs[20:22, 0]).all() and probs.min() > 0


def test_attention_identifies_low_quality_passage(spark):
    rng = random.Random(14)

    def make_text(doc_id, n_passages):
        passages = [generate_text(rng, 64) for _ in range(n_passages)]
        if doc_id % 3 == 0:
            passages[doc_id % 4] = " ".join(
                f"${rng.randrange(999)}!!" for _ in range(64)
            )
        return "\n".join(passages)

    rows = [
        (n, make_text(n, rng.randint(4, 12) if n < 299 else 1000)) for n in range(300)
    ]
    docs = make_corpus_df(spark, rows + EDGE_CASE_ROWS)
    model = fit_quality(
        docs, make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(200)])
    )
    predictions = score_quality(docs, model).collect()
    assert len(predictions) == len(rows + EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1)
        for row in predictions
    )
    held_out = [row for row in predictions if row.doc_id in range(200, 300)]
    assert all((row.score >= 0.7) == (row.doc_id % 3 > 0) for row in held_out)
    assert all(
        np.argmax(row.attention) == row.doc_id % 4
        for row in held_out
        if row.score < 0.7
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(15)
    labels = np.array([1, 0, 1])
    network = GatedAttentionNetwork(
        *(
            rng.normal(size=param.shape)
            for param in GatedAttentionNetwork.untrained(4, 3, rng)
        )
    )
    bags = RaggedArray.of_sizes(rng.normal(size=(8, 4)), np.array([1, 4, 3]))

    def loss(model):
        scores = model.forward(bags).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, grad in network.gradient(bags, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=grad.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert loss(plus) - loss(minus) == pytest.approx(
            2 * (grad * step).sum(), rel=1e-4
        )


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_fit_and_score_handle_empty_input(spark, fit, score):
    model = fit(make_corpus_df(spark, []), make_labels_df(spark, []))
    assert score(make_corpus_df(spark, []), model).collect() == []
    assert collect_sorted_rows(
        score(make_corpus_df(spark, [(1, "some words")]), model), "score"
    ) == [(0.5,)]


def build_ngram_profile(texts, profile_size):
    counts = Counter()
    for text in texts:
        normalized = "".join(
            c.lower() if unicodedata.category(c)[0] in "LM" else " " for c in text
        )
        for word in (f" {word} " for word in normalized.split()):
            counts.update(
                word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:profile_size]


def test_language_id_matches_brute_force_and_true_labels(spark):
    rng = random.Random(16)
    languages = list(SYLLABLES) * 10
    profile_size = 60
    train_rows = [
        (n, generate_text(rng, 50, language), language)
        for n, language in enumerate(languages)
    ]
    invalid_rows = [(40, "qqq " * 99, None), (41, None, "north"), (42, "123", "digits")]
    profiles = fit_profiles(
        make_corpus_df(spark, train_rows * 2 + invalid_rows, ", lang string"),
        profile_size,
    )
    assert profiles == {
        language: build_ngram_profile(
            [text for _, text, label in train_rows if label == language], profile_size
        )
        for language in SYLLABLES
    }

    def predict_language(text):
        doc_profile = build_ngram_profile([text or ""], profile_size)
        distances = (
            (
                sum(
                    abs(ngrams.index(g) - rank) if g in ngrams else profile_size
                    for rank, g in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ngrams in profiles.items()
        )
        distance, lang = min(distances)
        return (
            (lang, pytest.approx(distance / profile_size / len(doc_profile)))
            if doc_profile
            else ("und", 1)
        )

    held_out = [
        generate_text(rng, 12 if n else 100_000, language)
        for n, language in enumerate(languages)
    ]
    assert [predict_language(text)[0] for text in held_out] == languages
    rows = numbered(
        [*held_out, "".join(map(chr, range(0x4E00, 0x6000))), *EDGE_CASE_TEXTS]
    )
    actual = identify_languages(
        make_corpus_df(spark, [(None, None), *rows]), profiles, profile_size
    )
    expected = [
        (doc_id, *predict_language(text))
        for doc_id, text in [(None, None), *sorted(rows)]
    ]
    assert collect_sorted_rows(actual, "doc_id", "lang_pred", "distance") == expected
    assert actual.where("not score between 0 and 1").isEmpty()


def test_language_is_undetermined_without_profiles(spark):
    profiles = fit_profiles(make_corpus_df(spark, [], ", lang string"))
    assert identify_languages(make_corpus_df(spark, []), profiles).collect() == []
    actual = identify_languages(
        make_corpus_df(spark, [(1, "word"), (2, None)]), profiles
    )
    assert collect_sorted_rows(actual) == [(1, "und", 0, 1), (2, "und", 0, 1)]
