"""Split texts into size-bounded chunks and tokenize them into words."""

import string
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellreel.llm.arrays import RaggedArray, sliding_uint64, mix64, concat_ranges

# Sized so a chunk's working arrays fit in the CPU cache. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 2048
# With Spark's default, both the JVM and the Python worker would buffer several huge text batches.
ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(3 << 20))

_SPACE = ord(" ")


def _make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


# Split words on ASCII whitespace, or on every non-alphanumeric ASCII character, respectively.
WHITESPACE_TABLE = _make_translation_table(string.whitespace)
PUNCTUATION_TABLE = _make_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions.

    Null text becomes an empty string. Sets ``ARROW_BATCH_BYTES`` on the session unless an Arrow
    batch size is already configured.
    """
    if docs.sparkSession.conf.get(ARROW_BATCH_BYTES[0], None) is None:
        docs.sparkSession.conf.set(*ARROW_BATCH_BYTES)
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def select_texts_with_id(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null id, for results keyed by document id."""
    return select_texts(docs, *extra_cols).where("doc_id is not null")


def replace_invalid_utf8(texts: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 sequences in ``text``, for tasks that decode it into characters."""
    return texts.withColumn("text", make_valid_utf8("text"))


def text_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows, bounded by ``text`` size and row count."""
    for batch in batches:
        bounds = RaggedArray.from_arrow(batch["text"]).bounds
        start = 0
        while start < len(batch):
            n_within_limit = (
                np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1 - start
            )
            n_rows = min(max(n_within_limit, 1), max_rows)
            yield batch.slice(start, n_rows)
            start += n_rows


def map_texts(
    df: DataFrame, map_fn: Callable[[pa.Array], Mapping[str, object]], columns_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``columns_ddl``, computed per chunk by ``map_fn``."""
    passthrough_schema = df.drop("text").schema
    schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(columns_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)
    passthrough_cols = passthrough_schema.names

    def map_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            values = {name: chunk[name] for name in passthrough_cols} | dict(
                map_fn(chunk["text"])
            )
            yield pa.record_batch(values, schema=arrow_schema)

    return df.mapInArrow(map_chunks, schema)


def split_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[RaggedArray, np.ndarray]:
    """Return the bytes of all words, one row per word, and the row offsets of each text."""
    data, _, sizes, bounds = _locate_words(texts, translation_table)
    return RaggedArray.of_sizes(data[data != _SPACE], sizes), bounds


def word_hashes(texts: pa.Array, translation_table: bytes) -> RaggedArray:
    """Return a 64-bit hash of every word, with one row per text."""
    data, starts, sizes, bounds = _locate_words(texts, translation_table)
    return RaggedArray(_hash_spans(data, starts, sizes), bounds)


def hash_words(words: RaggedArray) -> np.ndarray:
    """Return a 64-bit hash of each row of bytes. Rows must be non-empty."""
    return _hash_spans(words.values, words.bounds[:-1], words.sizes)


def previous_words(words: RaggedArray, start_token: int) -> np.ndarray:
    """Return each word's predecessor, using ``start_token`` for the first word of a text."""
    previous = np.roll(words.values, 1)
    previous[words.bounds[:-1][words.sizes > 0]] = start_token
    return previous


def _locate_words(texts: pa.Array, translation_table: bytes) -> tuple[np.ndarray, ...]:
    """Return the translated bytes, each word's start and size, and each text's word offsets."""
    raw = RaggedArray.from_arrow(texts)
    padded = np.insert(raw.values, raw.bounds, _SPACE)
    data = np.frombuffer(padded.tobytes().translate(translation_table), np.uint8)
    in_word = data != _SPACE
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = transitions[::2] + 1
    sizes = transitions[1::2] - transitions[::2]
    return (
        data,
        starts,
        sizes,
        np.searchsorted(starts, raw.bounds + np.arange(len(raw.bounds))),
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte blocks. Most words fit in one block."""
    windows = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content = windows[positions]
        remaining_bytes = remaining_bytes.view(np.uint64)
        content <<= 64 - 8 * np.minimum(remaining_bytes, 8)
        return mix64(content ^ mix64(remaining_bytes))

    hashes = hash_blocks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_blocks(starts[span_ids] + offsets, sizes[span_ids] - offsets),
    )
    return hashes
