"""Document quality classifier that pools passage features and trains on document-level labels."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellreel.llm.arrays import RaggedArray, mix64, is_run_start
from cellreel.llm.gated_attention import GatedAttentionNetwork, train
from cellreel.llm.training import collect_binary_sample, featurize_in_chunks
from cellreel.llm.words import (
    hash_words,
    map_texts,
    previous_words,
    split_words,
    select_texts,
)

MAX_WORD_LENGTH = 24
WORD_BUCKETS = 128

# Split on whitespace and preserve case, since all-caps text is a sign of low quality.
_CASE_SENSITIVE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


@dataclass(frozen=True)
class QualityModel:
    """A trained network with its passage length and feature scaling parameters."""

    network: GatedAttentionNetwork
    passage_words: int
    center: np.ndarray
    spread: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    width: int = 24,
    steps: int = 800,
    seed: int = 0,
    max_bytes_per_class: int = 8 << 20,
) -> QualityModel:
    """Fit the classifier on ``labels`` (doc_id, label), where 1 is high quality and 0 is low.

    Samples up to ``max_bytes_per_class`` of distinct, untruncated texts per class. Null labels and
    labels with no matching document are ignored. With no labels, every text scores 0.5.
    """
    sample = collect_binary_sample(docs, labels, max_bytes_per_class)
    bags = featurize_in_chunks(
        sample, lambda texts: passage_features(texts, passage_words)
    )
    features = bags.values
    n_passages = max(len(bags.values), 1)
    mean = features.sum(axis=0) / n_passages
    features -= mean
    # The added constant stops characters that are rare in the sample from dominating once scaled.
    scale = np.sqrt(np.einsum("ij,ij->j", features, features) / n_passages) + 0.05
    features /= scale
    targets = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    network = train(bags, targets, weights, width, steps, seed)
    return QualityModel(network, passage_words, mean, scale)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1 and per-passage ``attention`` weights.

    All passages are used, with no truncation. A null or empty text is treated as one empty passage.
    Scores depend only on the text, so duplicate rows score the same and null ids are allowed.
    Empty input gives empty output, and other columns are ignored. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> dict:
        bags = passage_features(texts, model.passage_words)
        scaled = (bags.values - model.center) / model.spread
        result = model.network.forward(RaggedArray(scaled.astype(float), bags.bounds))
        attention = RaggedArray(result.attention, bags.bounds).to_lists()
        return {"score": result.scores, "attention": attention}

    return map_texts(
        select_texts(docs), score_batch, "score double, attention array<double>"
    )


def passage_features(texts: pa.Array, passage_words: int) -> RaggedArray:
    """Split each text evenly into passages of at most ``passage_words`` words and featurize them.

    Features are the square roots of the relative frequencies of bytes, word lengths, word hash
    buckets and repetition flags. The last feature decreases with passage length.
    """
    word_bytes, bounds = split_words(texts, _CASE_SENSITIVE_TABLE)
    words = RaggedArray(hash_words(word_bytes), bounds)
    passage_counts = np.maximum(-(-words.sizes // passage_words), 1)
    bags = RaggedArray.of_sizes(np.arange(passage_counts.sum()), passage_counts)
    n_passages = len(bags.values)
    local_passage_ids = (
        words.positions * words.spread(passage_counts) // words.spread(words.sizes)
    )
    passage_ids = words.spread(bags.bounds[:-1]) + local_passage_ids

    def bin_freqs(row_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(row_ids * n_bins + bin_ids, minlength=n_passages * n_bins)
        counts = counts.reshape(n_passages, n_bins).astype(np.float32)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    prev_words = previous_words(words, 0)
    bigrams = RaggedArray(mix64(prev_words) + words.values, bounds)
    trigrams = mix64(previous_words(bigrams, 0)) + words.values
    repeat_masks = (
        prev_words == words.values,
        _is_duplicated(words.values + mix64(passage_ids)),
        _is_duplicated(trigrams + mix64(words.owners)),
    )
    features = [
        bin_freqs(word_bytes.spread(passage_ids), word_bytes.values, 256),
        bin_freqs(
            passage_ids,
            np.minimum(word_bytes.sizes, MAX_WORD_LENGTH) - 1,
            MAX_WORD_LENGTH,
        ),
        bin_freqs(
            passage_ids, (words.values % WORD_BUCKETS).astype(np.int64), WORD_BUCKETS
        ),
        *(bin_freqs(passage_ids, mask, 2) for mask in repeat_masks),
        1 / (1 + np.bincount(passage_ids, minlength=n_passages)[:, None]),
    ]
    return RaggedArray(np.sqrt(np.hstack(features, dtype=np.float32)), bags.bounds)


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    run_starts = is_run_start(keys[order])
    duplicated = np.empty(len(keys), dtype=bool)
    duplicated[order] = ~(run_starts & np.roll(run_starts, -1))
    return duplicated
