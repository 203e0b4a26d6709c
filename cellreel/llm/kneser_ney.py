"""Two interpolated Kneser-Ney bigram models, one per class, with pooled counts for rare n-grams.

Independently fitted models differ by chance on every rare n-gram, and that noise outweighs the few
discriminative ones. Here, class-specific counts are weighted by the evidence that the classes use
an n-gram differently. Without such evidence both models use the pooled count, and both ultimately
back off to the shared continuation counts.
"""

from typing import NamedTuple, Self

import numpy as np

from cellreel.llm.arrays import RaggedArray, distinct, find_sorted, runs
from cellreel.llm.words import previous_words
from cellreel.operators.blocks import sum_by_group

DISCOUNT = 0.75
# Neutral words differ between classes by up to this factor, due to topic and language mix.
BASELINE_ODDS_RATIO = 3.0
# As the log-likelihood ratio for exceeding the baseline rises across this range, an n-gram's count
# goes from fully pooled to fully class-specific.
EVIDENCE_THRESHOLDS = (3.0, 5.0)


class ClassModels(NamedTuple):
    """Both models. Each table has one column per class and a trailing row for unseen entries."""

    # Sorted word hashes, and sorted bigram keys built from pairs of word ids.
    words: np.ndarray
    pairs: np.ndarray
    # Discounted probability of each bigram's second word.
    discounted: np.ndarray
    # Backoff weight: the probability mass each context reserves for the continuation distribution.
    left_over: np.ndarray
    continuation: np.ndarray

    @classmethod
    def fit(cls, texts: RaggedArray, labels: np.ndarray) -> Self:
        """Fit both models on the word hashes of texts labelled 0 or 1."""
        words = distinct(texts.values)
        n_words = len(words) + 2
        bigrams, bigram_counts = _count_bigrams(texts, labels, words)
        context_ids, word_ids = (
            ids.astype(np.int32) for ids in np.divmod(bigrams, n_words)
        )
        word_counts = sum_by_group(word_ids, n_words, (bigram_counts > 0).T).astype(
            float
        )

        word_weights = _confidence_weights(word_counts)
        bigram_weights = np.maximum(
            _confidence_weights(bigram_counts),
            word_weights.astype(np.float32)[word_ids],
        )
        discounted, backoff = _discount(
            _shrink_to_pooled(bigram_counts, bigram_weights), context_ids, n_words
        )
        word_probs, word_backoff = _discount(
            _shrink_to_pooled(word_counts, word_weights), np.zeros(n_words, int), 1
        )
        pooled = (1 + (1 - word_weights) * word_counts.sum(axis=1))[:, None]
        # The start token is never predicted.
        pooled[-1] = 0
        continuation = word_probs + word_backoff * pooled / pooled.sum()
        tables = (np.pad(discounted, ((0, 1), (0, 0))), backoff, continuation)
        return cls(words, bigrams, *(table.astype(np.float32) for table in tables))

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return each word's probability given the previous word, under each model."""
        word_ids, context_ids = _encode_bigrams(texts, self.words)
        bigram_ids = find_sorted(
            self.pairs, context_ids * (len(self.words) + 2) + word_ids
        )
        backoff_probs = self.left_over.take(
            context_ids, axis=0
        ) * self.continuation.take(word_ids, axis=0)
        return self.discounted.take(bigram_ids, axis=0) + backoff_probs

    def mean_log_likelihoods(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's per-word log-likelihood under each model, or 0 if it has no words."""
        totals = texts.sum(np.log(self.probabilities(texts)).astype(float))
        return totals / np.maximum(texts.sizes, 1)[:, None]


def _encode_bigrams(
    texts: RaggedArray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of each word and its predecessor. Two extra ids denote unknown and start."""
    word_ids = find_sorted(words, texts.values)
    return word_ids, previous_words(RaggedArray(word_ids, texts.bounds), len(words) + 1)


def _count_bigrams(
    texts: RaggedArray, labels: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted bigram keys and their per-class counts.

    A bigram counts once per distinct preceding word, so duplicated passages do not inflate counts.
    """
    n_words = len(words) + 2
    # Codes for preceding words collide only when the vocabulary has millions of words.
    n_codes = min(n_words, 2**62 // n_words**2)

    def encode_trigrams(rows: np.ndarray) -> np.ndarray:
        chunk = texts.take(rows)
        word_ids, context_ids = _encode_bigrams(chunk, words)
        preceding = (
            previous_words(RaggedArray(context_ids, chunk.bounds), n_words - 1)
            % n_codes
        )
        return (
            2 * (context_ids * n_words + word_ids) + chunk.spread(labels[rows])
        ) * n_codes + preceding

    row_chunks = np.array_split(np.arange(len(texts)), 16)
    keys = distinct(np.concatenate([encode_trigrams(rows) for rows in row_chunks]))
    keys //= n_codes
    bigrams = runs(keys >> 1)
    in_class_1 = (keys & 1).astype(np.float32)
    counts = np.column_stack([bigrams.sum(1 - in_class_1), bigrams.sum(in_class_1)])
    return bigrams.values[bigrams.bounds[:-1]], counts


def _class_proportions(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=0, dtype=float) + 1
    return (totals / totals.sum()).astype(counts.dtype)


def _confidence_weights(counts: np.ndarray) -> np.ndarray:
    """Return the confidence (0 to 1) that each n-gram's class difference exceeds the baseline."""
    counts_0, counts_1 = counts.T
    prior_0, prior_1 = _class_proportions(counts)
    lower_bound = prior_1 / (prior_1 + prior_0 * BASELINE_ODDS_RATIO)
    upper_bound = prior_1 / (prior_1 + prior_0 / BASELINE_ODDS_RATIO)
    observed = np.clip(counts_1 / np.maximum(counts_0 + counts_1, 1), 1e-6, 1 - 1e-6)
    expected = np.clip(observed, lower_bound, upper_bound)
    evidence = counts_1 * np.log(observed / expected) + counts_0 * np.log(
        (1 - observed) / (1 - expected)
    )
    return (
        (evidence - EVIDENCE_THRESHOLDS[0])
        / (EVIDENCE_THRESHOLDS[1] - EVIDENCE_THRESHOLDS[0])
    ).clip(0, 1)


def _shrink_to_pooled(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scale each class's counts to the pooled total and interpolate with the pooled counts."""
    pooled = counts.sum(axis=1, keepdims=True)
    return pooled + weights[:, None] * (counts / _class_proportions(counts) - pooled)


def _discount(
    counts: np.ndarray, context_ids: np.ndarray, n_contexts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discounted conditional probabilities and each context's backoff weight."""
    discounted = np.maximum(counts - DISCOUNT, 0)
    totals = np.maximum(sum_by_group(context_ids, n_contexts, counts.T), DISCOUNT)
    backoff = 1 - sum_by_group(context_ids, n_contexts, discounted.T) / totals
    return discounted / totals.astype(discounted.dtype)[context_ids], backoff
