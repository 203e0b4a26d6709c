"""Encode documents as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from cellreel.llm.arrays import RaggedArray
from cellreel.llm.words import replace_invalid_utf8, select_texts_with_id, text_chunks

ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 4 << 20
# Each task caches token ids for up to this many bytes of distinct words, without eviction.
CACHE_BYTES = 4 << 20

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 64
# The byte-level BPE pre-tokenization regex, and the bytes its vocabulary maps to themselves.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Matches short text in the oldest Unicode blocks, which all regex engines split identically.
_TIKTOKEN_SAFE_TEXT = re.compile(r"[\x00-\u052f\u2010-\u2027]{0,4096}")


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids``: the token ids followed by ``end_id``, as little-endian uint32.

    No other special tokens are added, and nothing is truncated. The tokenizer file is read once and
    broadcast. Null texts are treated as empty, and rows with a null id are dropped.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for chunk in text_chunks(batches, CHUNK_BYTES, max_rows=CHUNK_BYTES):
            encoder = encoder or CachingEncoder(tokenizer_json.value)
            ids = encoder.encode(chunk["text"])
            with_eos = RaggedArray.of_sizes(
                np.insert(ids.values, ids.bounds[1:], end_id), ids.sizes + 1
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": with_eos.to_binary()}
            )

    return replace_invalid_utf8(select_texts_with_id(docs)).mapInArrow(
        encode, "doc_id long, ids binary"
    )


class CachingEncoder:
    """Tokenizer wrapper that caches repeated words for byte-level BPE and produces identical ids.

    Byte-level BPE never merges across the boundary before a space that is followed by a visible
    character. Text can be split there, so each distinct segment only needs to be encoded once.
    Most segments are encoded by ``tiktoken``, which applies the same vocabulary several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._can_cut = (
            isinstance(self._tokenizer.model, models.BPE)
            and self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                t.lstrip or t.rstrip or " " in t.content for t in added_tokens.values()
            )
        )
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[list(_MULTIBYTE_SPACE_LEAD_BYTES)] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in added_tokens.items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._opens_word[token.content.encode()[0]] = False
        self._added = [token.content for token in added_tokens.values()]
        self._fast = (
            _to_tiktoken_encoding(json.loads(tokenizer_json)["model"])
            if self._can_cut
            else None
        )
        self._known = pa.array([], pa.binary()), pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if not self._can_cut:
            return self._encode_plainly(texts)
        raw = RaggedArray.from_arrow(texts)
        is_boundary = np.zeros(len(raw.values) + 1, dtype=bool)
        is_boundary[self._word_starts(raw)] = is_boundary[raw.bounds] = True
        segments = RaggedArray(raw.values, np.flatnonzero(is_boundary))
        dict_encoded = segments.to_binary().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        bounds = ids.offsets.to_numpy()[np.searchsorted(segments.bounds, raw.bounds)]
        return RaggedArray(ids.values.to_numpy(), bounds.astype(np.int64))

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each distinct segment, encoding only cache misses."""
        cached_segments, ids = self._known
        dict_encoded = pa.concat_arrays([cached_segments, segments]).dictionary_encode()
        new_ids = self._encode_pieces(
            dict_encoded.dictionary[len(cached_segments) :]
        ).to_lists()
        ids = pa.concat_arrays([ids, new_ids])
        if dict_encoded.dictionary.nbytes <= CACHE_BYTES:
            self._known = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[len(cached_segments) :])

    def _word_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return the byte offsets of the spaces that are safe to split before."""
        is_space = texts.values == ord(" ")
        is_space[texts.bounds[1:][texts.sizes > 0] - 1] = False
        space_offsets = np.flatnonzero(is_space)
        return space_offsets[self._opens_word[texts.values[1:][space_offsets]]]

    def _encode_pieces(self, segments: pa.Array) -> RaggedArray:
        """Encode segments, concatenating them for speed wherever the result can be split back."""
        raw = RaggedArray.from_arrow(segments)
        can_concat = np.zeros(len(raw.values) + 1, dtype=bool)
        can_concat[self._word_starts(raw)] = True
        can_concat[raw.bounds[::_WORDS_PER_CALL]] = False
        strings = RaggedArray(
            raw.values, raw.bounds[~can_concat[raw.bounds]]
        ).to_binary()
        ids = self._encode_plainly(strings.cast(pa.string())).values
        return RaggedArray(
            ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), raw.bounds, "right")
        )

    def _encode_plainly(self, texts: pa.Array) -> RaggedArray:
        ids = [np.array(self._encode_one(text), ID_TYPE) for text in texts.to_pylist()]
        sizes = np.array([len(row) for row in ids], np.int64)
        return RaggedArray.of_sizes(np.concatenate([np.empty(0, ID_TYPE), *ids]), sizes)

    def _encode_one(self, text: str) -> list[int]:
        if (
            self._fast
            and _TIKTOKEN_SAFE_TEXT.fullmatch(text)
            and not any(t in text for t in self._added)
        ):
            return self._fast.encode_ordinary(text)
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _to_tiktoken_encoding(model: dict) -> tiktoken.Encoding | None:
    """Convert a BPE model to tiktoken if it has all bytes, ids in merge order and no dropout."""
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
        enumerate(unprintable, start=256)
    )
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged]
    ids = [model["vocab"].get(token, -1) for token in tokens]
    if min(ids) < 0 or (np.diff(ids[256:]) <= 0).any() or model.get("dropout"):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in zip(tokens, ids)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
