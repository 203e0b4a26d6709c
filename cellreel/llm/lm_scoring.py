"""Cross-entropy difference scoring of documents against a target domain (Moore and Lewis, 2010).

Two n-gram models with the same order, vocabulary and smoothing are trained: one on the target
documents and one on all documents. N-grams are not pruned, so the models grow with the corpus, and
neither they nor their vocabulary are collected to the driver. Documents are partitioned into
shards. Each shard's partial counts are shuffled by n-gram hash and summed, and the totals are sent
back to score its documents. Even a very frequent n-gram adds only one record per shard to its
bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from cellreel.llm.arrays import RaggedArray, concat_ranges
from cellreel.llm.exchange import (
    PlanarBlockCodec,
    Records,
    choose_bucket_count,
    hash_bucket,
)
from cellreel.llm.vocabulary import Vocabulary, encode_words
from cellreel.llm.words import select_texts

_COUNTS_CODEC = PlanarBlockCodec(
    gram=np.uint64, shard=np.int64, in_target=np.int64, in_all=np.int64
)
_TOTALS_CODEC = PlanarBlockCodec(owner=np.uint32, in_target=np.int64, in_all=np.int64)
# Approximate bytes of text per word.
_BYTES_PER_WORD = 6


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    order: int = 2,
    smoothing: float = 1000.0,
    min_count: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in bits per token, counting the words and an end token. The score is target loss
    minus background loss, so lower means closer to the rows where ``in_target`` is true. Scoring is
    leave-one-out: a document's own n-grams are excluded from the counts.

    The vocabulary contains every word that occurs at least ``min_count`` times in the target,
    regardless of corpus size. All other words map to one unknown token. Each order is smoothed
    toward the next lower one with ``smoothing`` pseudo-counts, after the background counts are
    scaled down to the size of the target.

    A null or empty text has only the end token. Long texts are not truncated, and duplicate rows
    are all counted. A null ``in_target`` is treated as false, and all scores are 0 without target
    rows. Null ids are allowed, empty input gives empty output, and other columns are ignored.
    """
    texts = select_texts(docs, coalesce(in_target, lit(False)).alias("in_target"))
    [(n_bytes,)] = (
        select_texts(docs)
        .selectExpr("coalesce(sum(octet_length(text) + 16), 0)")
        .collect()
    )
    n_buckets = choose_bucket_count(docs.sparkSession, n_bytes / _BYTES_PER_WORD)
    encoded, vocabulary = encode_words(texts, min_count, n_buckets, n_bytes / n_buckets)

    def count_ngrams(rows: pa.Table) -> pa.Table:
        counts = _ShardNgrams(rows, vocabulary, order).counts()
        counts.shard = np.full(len(counts), rows["bucket"][0].as_py())
        return _COUNTS_CODEC.pack(counts, hash_bucket(counts.gram, n_buckets))

    def aggregate_counts(blocks: pa.Table) -> pa.Table:
        counts = _COUNTS_CODEC.unpack(blocks)
        _, inverse = np.unique(counts.gram, return_inverse=True)
        totals = Records(
            owner=np.full(len(counts), blocks["bucket"][0].as_py()),
            in_target=np.bincount(inverse, counts.in_target)[inverse],
            in_all=np.bincount(inverse, counts.in_all)[inverse],
        )
        return _TOTALS_CODEC.pack(totals, counts.shard)

    def score_shard(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        shard = _ShardNgrams(rows, vocabulary, order)
        totals = _TOTALS_CODEC.unpack(blocks)
        # Each bucket returns totals in request order, so the n-gram keys need not be shuffled back.
        total_indices = np.empty(len(shard.grams), np.int64)
        request_order = np.argsort(hash_bucket(shard.grams, n_buckets), stable=True)
        total_indices[request_order] = np.argsort(totals.owner, stable=True)
        return shard.losses(totals[total_indices], smoothing).append_column(
            "doc_id", rows["doc_id"]
        )

    shards = encoded.groupBy("bucket")
    counts = shards.applyInArrow(count_ngrams, _COUNTS_CODEC.schema)
    totals = counts.groupBy("bucket").applyInArrow(
        aggregate_counts, _TOTALS_CODEC.schema
    )
    losses = shards.cogroup(totals.groupBy("bucket")).applyInArrow(
        score_shard,
        "n_tokens long, target_loss double, background_loss double, doc_id long",
    )
    return losses.selectExpr(
        "doc_id",
        "n_tokens",
        "target_loss",
        "background_loss",
        "target_loss - background_loss as score",
    )


class _ShardNgrams:
    """The n-grams of every order that end at each token of a shard's documents.

    The empty n-gram occurs at every token except start tokens, so its count is the token count.
    """

    def __init__(self, rows: pa.Table, vocabulary: Vocabulary, order: int):
        words = RaggedArray.from_arrow(rows["words"], vocabulary.dtype)
        # Token ids start at 1, the unknown token. The end and start ids come after the word ids.
        end_id = vocabulary.highest + 2
        start_id = vocabulary.highest + 3
        sizes = words.sizes + 2
        self._texts = RaggedArray.of_sizes(
            np.full(sizes.sum(), end_id, np.uint64), sizes
        )
        tokens = self._texts.values
        offsets = self._texts.bounds[:-1]
        tokens[offsets] = start_id
        tokens[concat_ranges(offsets + 1, words.sizes)] = words.values + 1

        # Encode n-grams as integers with token ids as digits. Overflow past 64 bits acts as a hash.
        # Each text is left-padded with as many start tokens as an n-gram needs.
        previous = np.arange(len(tokens)) - (tokens != start_id)
        ngrams = [np.where(tokens == start_id, ~np.uint64(0), np.uint64(0)), tokens]
        while len(ngrams) <= order:
            ngrams.append(ngrams[-1][previous] * np.uint64((start_id + 1) | 1) + tokens)
        self.grams, inverse = np.unique(ngrams, return_inverse=True)
        self._which = inverse.reshape(order + 1, -1)
        self._n_outcomes = vocabulary.n_words + 2
        self._in_target = self._texts.spread(rows["in_target"].to_numpy())

    def counts(self) -> Records:
        """Count each n-gram in ``grams`` over the target documents and over all documents."""
        in_target, in_all = (
            np.bincount(ngram_ids.ravel(), minlength=len(self.grams))
            for ngram_ids in (self._which[:, self._in_target], self._which)
        )
        return Records(gram=self.grams, in_target=in_target, in_all=in_all)

    def losses(self, totals: Records, smoothing: float) -> pa.Table:
        """Return each document's mean losses, given the corpus-wide totals for ``grams``."""
        doc_counts = np.array(
            [self._in_own_text(ngram_ids) for ngram_ids in self._which]
        )
        # The empty n-gram sorts first, so index 0 holds the token counts.
        scale = float(totals.in_target[0]) / float(totals.in_all[0])
        target = totals.in_target[self._which] - doc_counts * self._in_target
        background = scale * (totals.in_all[self._which] - doc_counts)
        return pa.table(
            {
                "n_tokens": self._texts.sizes - 1,
                "target_loss": self._mean_loss(target, smoothing),
                "background_loss": self._mean_loss(background, smoothing),
            }
        )

    def _in_own_text(self, ngram_ids: np.ndarray) -> np.ndarray:
        keys = self._texts.owners << 32 | ngram_ids
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse]

    def _mean_loss(self, counts: np.ndarray, smoothing: float) -> np.ndarray:
        probability = 1 / self._n_outcomes
        for length in range(1, len(counts)):
            context = np.roll(counts[length - 1], 1) if length > 1 else counts[0]
            probability = (counts[length] + smoothing * probability) / (
                context + smoothing
            )
        probability[self._texts.bounds[:-1]] = 1
        return self._texts.sum(-np.log2(probability)) / (self._texts.sizes - 1)
