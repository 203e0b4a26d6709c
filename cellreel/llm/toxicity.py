"""Toxicity scoring based on the log-likelihood ratio of toxic and non-toxic language models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellreel.llm.arrays import RaggedArray, concat_ranges, sigmoid
from cellreel.llm.kneser_ney import ClassModels
from cellreel.llm.training import collect_binary_sample, featurize_in_chunks
from cellreel.llm.words import (
    PUNCTUATION_TABLE,
    replace_invalid_utf8,
    hash_words,
    map_texts,
    split_words,
    select_texts,
)

CALIBRATION_FOLDS = 4
# Longer words are split into subwords, so that inflections and compounds share their stem's counts.
PIECE_BYTES = 6


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the linear calibration from log-likelihood ratio to log-odds."""

    models: ClassModels
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_bytes_per_class: int = 8 << 20
) -> ToxicityModel:
    """Fit a toxicity model on ``labels`` (doc_id, label), where 1 is toxic and 0 is non-toxic.

    Uses at most ``max_bytes_per_class`` of distinct, untruncated texts per class, which also bounds
    the model size. Scores are calibrated on out-of-fold predictions. Null labels and labels with no
    matching document are ignored. If there are no labels, every text with words scores 0.5.
    """
    sample = collect_binary_sample(docs, labels, max_bytes_per_class)
    features = featurize_in_chunks(sample, _subword_hashes)
    targets = sample["label"].to_numpy()
    folds = sample["draw"].to_numpy() % CALIBRATION_FOLDS
    margins = np.zeros(len(features))
    for fold in range(CALIBRATION_FOLDS):
        is_held_out = folds == fold
        models = ClassModels.fit(features.take(~is_held_out), targets[~is_held_out])
        margins[is_held_out] = models.mean_log_likelihoods(
            features.take(is_held_out)
        ) @ [-1, 1]
    weights = sample["weight"].to_numpy() * (features.sizes > 0)
    return ToxicityModel(
        ClassModels.fit(features, targets), *_calibrate(margins, targets, weights)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and per-word log-likelihood for each class.

    The score depends only on the full text, so duplicate rows get the same score and null ids are
    allowed. Texts that are null, empty or contain no words score 0. Empty input produces empty
    output, and other columns are ignored. No shuffle is required.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(tuple(model.models))
    slope, intercept = model.slope, model.intercept

    def score_chunk(texts: pa.Array) -> dict:
        subwords = _subword_hashes(texts)
        non_toxic_ll, toxic_ll = (
            ClassModels(*broadcast_models.value).mean_log_likelihoods(subwords).T
        )
        scores = sigmoid(slope * (toxic_ll - non_toxic_ll) + intercept) * (
            subwords.sizes > 0
        )
        return {
            "score": scores,
            "toxic_log_prob": toxic_ll,
            "ordinary_log_prob": non_toxic_ll,
        }

    schema = "score double, toxic_log_prob double, ordinary_log_prob double"
    return map_texts(replace_invalid_utf8(select_texts(docs)), score_chunk, schema)


def _subword_hashes(texts: pa.Array) -> RaggedArray:
    """Hash the lowercased words of each text, splitting long words into subwords."""
    words, bounds = split_words(pc.utf8_lower(texts), PUNCTUATION_TABLE)
    n_subwords = -(-words.sizes // PIECE_BYTES)
    offsets = RaggedArray.of_sizes(
        PIECE_BYTES * concat_ranges(0, n_subwords), n_subwords
    )
    subword_bounds = np.append(
        offsets.spread(words.bounds[:-1]) + offsets.values, len(words.values)
    )
    return RaggedArray(
        hash_words(RaggedArray(words.values, subword_bounds)), offsets.bounds[bounds]
    )


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit (slope, intercept) of a weakly L2-regularized logistic regression by damped Newton steps."""
    if not weights.any():
        return 0.0, 0.0
    scale = max(np.median(np.abs(margins)), 1e-3)
    features = np.column_stack([margins / scale, np.ones(len(margins))])
    weights, l2_penalty = weights / weights.mean(), 0.1

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalty * coefs @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + l2_penalty * coefs
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 4**damping for damping in range(5)), key=loss)
    return float(coefs[0] / scale), float(coefs[1])
