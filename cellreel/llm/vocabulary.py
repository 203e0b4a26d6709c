"""Encode the words of a corpus as integer ids using a fully distributed vocabulary.

Texts are split into shards by the task that reads them. Each shard requests ids for its distinct
words from the hash buckets that own them. A bucket receives one record per word per shard, so
frequent words do not cause skew.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellreel.llm.arrays import RaggedArray
from cellreel.llm.exchange import PlanarBlockCodec, Records, hash_bucket
from cellreel.llm.words import PUNCTUATION_TABLE, CHUNK_BYTES, text_chunks, word_hashes
from cellreel.workspace import RollingScratchTable, materialize, scratch_scope

_REQUEST_CODEC = PlanarBlockCodec(word=np.uint64, shard=np.int64, n_in_target=np.int64)
_RESPONSE_CODEC = PlanarBlockCodec(number=np.uint64)
_TEXT_SCHEMA = "doc_id long, in_target boolean, words binary"


class Vocabulary(NamedTuple):
    """A vocabulary of ``n_words`` words with ids in [1, ``highest``]. Unknown words map to 0."""

    n_words: int
    highest: int

    @property
    def dtype(self) -> type:
        return np.uint32 if self.highest < np.iinfo(np.uint32).max else np.uint64


def encode_words(
    texts: DataFrame, min_count: int, n_buckets: int, shard_bytes: float
) -> tuple[DataFrame, Vocabulary]:
    """Replace ``text`` with its word ids in ``words``, and add the shard id as ``bucket``.

    A word is in the vocabulary if it occurs at least ``min_count`` times in the ``in_target`` rows.
    A shard holds about ``shard_bytes``, or a single text that exceeds that size.
    """
    schema = StructType.fromDDL(f"{_REQUEST_CODEC.schema}, {_TEXT_SCHEMA}")
    empty_table = to_arrow_schema(schema).empty_table()

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, chunks in enumerate(
            _iter_shards(batches, shard_bytes), first_shard_id
        ):
            for part in _build_texts_and_requests(chunks, shard_id, n_buckets):
                yield from pa.concat_tables(
                    [empty_table, part], promote_options="default"
                ).to_batches()

    def assign_word_ids(blocks: pa.Table) -> pa.Table:
        requests = _REQUEST_CODEC.unpack(blocks)
        bucket_id = blocks["bucket"][0].as_py()
        _, inverse = np.unique(requests.word, return_inverse=True)
        in_vocab = np.bincount(inverse, requests.n_in_target) >= min_count
        # Interleave ids across buckets, so no bucket needs to know the size of another.
        word_ids = np.where(
            in_vocab, (np.cumsum(in_vocab) - 1) * n_buckets + bucket_id + 1, 0
        )
        responses = _RESPONSE_CODEC.pack(
            Records(number=word_ids[inverse]), requests.shard
        )
        responses = responses.append_column(
            "owner", pa.repeat(bucket_id, len(responses))
        )
        return responses.append_column(
            "n_known", pa.repeat(int(in_vocab.sum()), len(responses))
        )

    def encode_shard(rows: pa.Table, responses: pa.Table) -> pa.Table:
        if not len(responses):
            return rows
        word_ids = _RESPONSE_CODEC.unpack(responses.sort_by("owner")).number.astype(
            vocabulary.dtype
        )
        request_indices = RaggedArray.from_arrow(rows["words"], np.uint32)
        words = RaggedArray(
            word_ids[request_indices.values], request_indices.bounds
        ).to_binary()
        return rows.drop_columns("words").append_column("words", words)

    output_table = RollingScratchTable(texts.sparkSession, "shards")
    with scratch_scope(texts.sparkSession):
        # Materialize texts and requests together so they match even if a retry shards differently.
        shards_df = materialize(texts.mapInArrow(build_shards, schema), "questions")
        requests_df = shards_df.where("word is not null").drop(
            "doc_id", "in_target", "words"
        )
        responses_df = requests_df.groupBy("bucket").applyInArrow(
            assign_word_ids, f"{_RESPONSE_CODEC.schema}, owner long, n_known long"
        )
        responses_df = materialize(responses_df, "answers")
        bucket_sizes = responses_df.select("owner", "n_known").distinct()
        [(n_words, max_size)] = bucket_sizes.selectExpr(
            "sum(n_known)", "max(n_known)"
        ).collect()
        vocabulary = Vocabulary(n_words or 0, (max_size or 0) * n_buckets)

        docs = shards_df.where("words is not null").select(
            "bucket", "doc_id", "in_target", "words"
        )
        cogrouped = docs.groupBy("bucket").cogroup(responses_df.groupBy("bucket"))
        return (
            output_table.replace(cogrouped.applyInArrow(encode_shard, docs.schema)),
            vocabulary,
        )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], max_bytes: float
) -> Iterator[list[pa.RecordBatch]]:
    """Group a task's text chunks into shards of about ``max_bytes``."""
    chunks, n_bytes = [], 0
    for chunk in text_chunks(batches, min(CHUNK_BYTES, math.ceil(max_bytes / 8))):
        if chunks and n_bytes + chunk.nbytes > max_bytes:
            yield chunks
            chunks, n_bytes = [], 0
        chunks.append(chunk)
        n_bytes += chunk.nbytes
    if chunks:
        yield chunks


def _build_texts_and_requests(
    chunks: list[pa.RecordBatch], shard_id: int, n_buckets: int
) -> tuple[pa.Table, pa.Table]:
    """Return a shard's texts and id requests, with each word encoded as its request's index."""
    rows = pa.Table.from_batches(chunks).select(["doc_id", "in_target"])
    hashes = [word_hashes(chunk["text"], PUNCTUATION_TABLE) for chunk in chunks]
    encoded = pa.array(
        np.concatenate([part.values for part in hashes])
    ).dictionary_encode()
    words = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    bucket_ids = hash_bucket(words, n_buckets)
    positions = np.empty(len(words), np.uint32)
    positions[np.argsort(bucket_ids, stable=True)] = np.arange(len(words))
    texts = RaggedArray.of_sizes(
        positions[codes], np.concatenate([part.sizes for part in hashes])
    )

    n_in_target = np.bincount(
        codes, texts.spread(rows["in_target"].to_numpy()), len(words)
    )
    requests = Records(
        word=words, shard=np.full(len(words), shard_id), n_in_target=n_in_target
    )
    rows = rows.append_column("bucket", pa.repeat(shard_id, len(rows)))
    return rows.append_column("words", texts.to_binary()), _REQUEST_CODEC.pack(
        requests, bucket_ids
    )
