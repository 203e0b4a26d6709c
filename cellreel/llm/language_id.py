"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a text or language by descending frequency, with ties
in code point order. N-grams have one to three characters and come from lower-cased words padded
with a space on both sides. Any character other than a letter or combining mark separates words.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cellreel.llm.arrays import RaggedArray, distinct, find_sorted, runs
from cellreel.llm.training import sample_per_class
from cellreel.llm.words import (
    replace_invalid_utf8,
    map_texts,
    text_chunks,
    select_texts,
)
from cellreel.operators.joins import fits_broadcast
from cellreel.operators.ranking import top_k_per_group
from cellreel.workspace import materialize

UNDETERMINED = "und"

# In a chunk's alphabet, index 0 pads shorter n-grams and index 1 is the space.
_SPACE = 1

Profiles = Mapping[str, Sequence[str]]


class _Ngrams(NamedTuple):
    """Each text's sorted, distinct n-grams, encoded as three digits that index ``alphabet``."""

    alphabet: np.ndarray
    codes: RaggedArray
    counts: np.ndarray
    has_letter: np.ndarray


def fit_profiles(
    docs: DataFrame, size: int = 400, max_bytes_per_language: int = 16 << 20
) -> Profiles:
    """Build a profile of the top ``size`` n-grams for each ``lang``.

    Counts come from a sample of whole, distinct texts capped at ``max_bytes_per_language``. Rows
    with a null id or language are ignored, and a language without letters gets no profile.
    """

    def count_by_language(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            for language in pc.unique(chunk["label"]):
                ngrams = _count_ngrams(
                    chunk["text"].filter(pc.equal(chunk["label"], language))
                )
                codes, inverse = np.unique(ngrams.codes.values, return_inverse=True)
                counts = np.bincount(inverse, ngrams.counts).astype(np.int64)
                columns = [
                    pa.repeat(language, len(codes)),
                    _decode_ngrams(codes, ngrams.alphabet),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "n"])

    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_per_class(docs, labels, max_bytes_per_language)
    counts = sample.mapInArrow(count_by_language, "lang string, gram string, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = materialize(
        top_k_per_group(totals, ["lang"], [desc("n"), "gram"], size), "profiles"
    )
    if not fits_broadcast(top):
        raise ValueError("lang has too many values for their profiles to be broadcast")
    profiles: dict[str, list[str]] = {}
    for row in sorted(top.collect(), key=lambda row: (row.lang, row.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify_languages(
    docs: DataFrame, profiles: Profiles, size: int = 400
) -> DataFrame:
    """Return ``doc_id``, the nearest language ``lang_pred``, ``score`` and ``distance`` per row.

    The out-of-place penalty of each n-gram in the full text's profile is its rank difference, or
    ``size`` if it is missing from the language's profile. The distance is the mean penalty divided
    by ``size``. The score is the relative margin over the second-nearest language, so 0 is a tie.
    Ties are broken by language name.

    Texts that are null or have no letters get ``und`` with score 0 and distance 1, as do all texts
    if there are no profiles. Results depend only on the text, so duplicate rows and null ids are
    allowed. Empty input gives empty output, and other columns are ignored. No shuffle is needed.
    """
    languages = sorted(profiles) or [UNDETERMINED]
    vocabulary = np.array(
        sorted({ngram for ngrams in profiles.values() for ngram in ngrams[:size]}), "U3"
    )
    # The sentinel rank for missing n-grams is at least ``size`` from any rank in a text's profile.
    ranks = np.full((len(languages), len(vocabulary) + 1), 2 * size, np.int32)
    for row, language in zip(ranks, languages):
        ngrams = np.array(profiles.get(language, [])[:size], "U3")
        row[np.searchsorted(vocabulary, ngrams)] = np.arange(len(ngrams))
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, ranks))

    def predict(texts: pa.Array) -> dict:
        ngrams = _count_ngrams(texts)
        distances = np.where(
            ngrams.has_letter, _out_of_place_distances(ngrams, *model.value, size), 1.0
        )
        nearest, second_nearest = np.sort(
            np.vstack([distances, np.ones(len(texts))]), axis=0
        )[:2]
        predictions = np.where(
            ngrams.has_letter, distances.argmin(axis=0), len(languages)
        )
        return {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(predictions),
            "score": (second_nearest - nearest) / np.maximum(second_nearest, 1e-12),
            "distance": nearest,
        }

    schema = "lang_pred string, score double, distance double"
    return map_texts(replace_invalid_utf8(select_texts(docs)), predict, schema)


def _out_of_place_distances(
    ngrams: _Ngrams, vocabulary: np.ndarray, ranks: np.ndarray, size: int
) -> np.ndarray:
    """Return the distance (0 to 1) between each language (row) and each text (column)."""
    profile = _top_ngrams(ngrams, size)
    # Vocabulary n-grams that are representable in this chunk's alphabet stay sorted when encoded.
    base = len(ngrams.alphabet)
    digits = find_sorted(ngrams.alphabet, vocabulary.view(np.uint32)).reshape(-1, 3)
    encodable = np.flatnonzero((digits < base).all(axis=1))
    indices = find_sorted(
        digits[encodable] @ [base**2, base, 1], profile.values.astype(np.int64)
    )
    columns = np.append(encodable, len(vocabulary))[indices]
    text_ranks = profile.positions
    totals = [
        profile.sum(np.minimum(np.abs(row[columns] - text_ranks), size))
        for row in ranks
    ]
    return np.array(totals) / (size * np.maximum(profile.sizes, 1))


def _top_ngrams(ngrams: _Ngrams, size: int) -> RaggedArray:
    n_ngrams = len(ngrams.counts)
    max_count = int(ngrams.counts.max(initial=0))
    sort_keys = (
        ngrams.codes.owners * max_count + max_count - ngrams.counts
    ) * n_ngrams + np.arange(n_ngrams)
    top = RaggedArray(np.sort(sort_keys), ngrams.codes.bounds).where(
        ngrams.codes.positions < size
    )
    return RaggedArray(ngrams.codes.values[top.values % max(n_ngrams, 1)], top.bounds)


def _count_ngrams(texts: pa.Array) -> _Ngrams:
    alphabet, letters, has_letter = _encode_letters(texts)
    base = len(alphabet)
    dtype = np.uint32 if len(texts) * base**3 < 2**32 else np.uint64
    first = letters.values.astype(dtype)
    second = np.roll(first, -1)
    third = np.roll(first, -2)
    text_offsets = np.arange(len(texts) + 1, dtype=dtype) * dtype(base**3)
    unigrams = letters.spread(text_offsets[:-1]) + first * base**2
    bigrams = unigrams + second * base
    in_word = first != _SPACE
    next_in_word = second != _SPACE
    keys = [
        unigrams[in_word],
        bigrams[in_word | next_in_word],
        (bigrams + third)[next_in_word],
    ]
    groups = runs(np.sort(np.concatenate(keys)))
    keys = groups.values[groups.bounds[:-1]]
    codes = RaggedArray(keys % base**3, np.searchsorted(keys, text_offsets))
    return _Ngrams(alphabet, codes, groups.sizes, has_letter)


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, RaggedArray, np.ndarray]:
    """Return the chunk's alphabet, the encoded space-padded texts, and a has-letter mask."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    present = np.flatnonzero(np.bincount(code_points))
    characters = list(map(chr, present))
    folded = [
        ord(c.lower()[0] if unicodedata.category(c)[0] in "LM" else " ")
        for c in characters
    ]
    alphabet = distinct(np.array([0, ord(" "), *folded], np.uint32))
    digits = np.zeros(present[-1] + 1, np.uint32)
    is_letter = np.zeros(present[-1] + 1, bool)
    digits[present] = np.searchsorted(alphabet, folded)
    is_letter[present] = [c.isalpha() for c in characters]
    letters = RaggedArray.of_sizes(
        digits[code_points], np.array([len(text) for text in padded])
    )
    return (
        alphabet,
        letters,
        np.logical_or.reduceat(is_letter[code_points], letters.bounds[:-1]),
    )


def _decode_ngrams(codes: np.ndarray, alphabet: np.ndarray) -> pa.Array:
    digits = np.column_stack(
        np.unravel_index(codes.astype(np.int64), [len(alphabet)] * 3)
    )
    return pa.array(alphabet[digits].ravel().view("U3"), pa.string())
