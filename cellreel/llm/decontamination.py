"""Detect evaluation benchmark contamination in a corpus by n-gram overlap."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cellreel.llm.arrays import RaggedArray, distinct, concat_ranges, runs
from cellreel.llm.words import PUNCTUATION_TABLE, map_texts, split_words, select_texts
from cellreel.llm.wu_manber import PatternTable
from cellreel.workspace import materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Search each document for all word n-grams of the benchmark items.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than ``ngram_size`` is matched as a
    single n-gram. Matching ignores ASCII case, ASCII punctuation and whitespace. For each input
    row, returns ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions of matched words),
    ``item_ids`` (sorted strings) and ``contaminated`` (true if there is a match and at least
    ``min_percent`` percent of the words are matched).

    The corpus is not shuffled. The benchmark's size is computed first, and it is then broadcast in
    blocks of about ``block_bytes``, with one corpus scan per block.

    Null or empty texts have no words and are not flagged; long texts are not truncated. Duplicate
    rows and rows with a null ID each produce a result. Items with a null ID or no words are
    ignored, and item IDs are deduplicated. An empty benchmark flags no documents, and an empty
    corpus returns no rows. Other columns are ignored.
    """
    items = benchmark.selectExpr(
        "string(item_id) as item_id", "string(text) as text"
    ).dropna()
    items = items.distinct()
    [(total_bytes,)] = items.selectExpr(
        "sum(octet_length(item_id) + octet_length(text))"
    ).collect()
    n_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    blocks = (items.where(block_id == block).toArrow() for block in range(n_blocks))
    if n_blocks == 1:
        results = _search_texts(select_texts(docs), next(blocks), ngram_size)
    else:
        results = _search_blocks(select_texts(docs), blocks, ngram_size)
    is_contaminated = expr(
        f"size(hit_words) > 0 and 100L * size(hit_words) >= {min_percent} * n_words"
    )
    return results.withColumns(
        {"item_ids": sort_array("item_ids"), "contaminated": is_contaminated}
    )


def _search_texts(texts: DataFrame, items: pa.Table, ngram_size: int) -> DataFrame:
    index = texts.sparkSession.sparkContext.broadcast(_build_index(items, ngram_size))

    def search_chunk(chunk: pa.Array) -> dict:
        vocabulary, item_ids, tables = index.value
        words, bounds = split_words(chunk, PUNCTUATION_TABLE)
        word_ids = pc.index_in(words.to_binary(), vocabulary).fill_null(-1)
        encoded_docs = RaggedArray(word_ids.to_numpy(), bounds)
        hit_mask = np.zeros(len(encoded_docs.values), dtype=bool)
        doc_item_pairs = [np.empty(0, np.int64)]
        for table, postings in tables:
            table = PatternTable(*table)
            starts, pattern_ids = table.search(encoded_docs)
            for offset in range(table.patterns.shape[1]):
                hit_mask[starts + offset] = True
            doc_pattern_pairs = distinct(
                (np.searchsorted(bounds, starts, "right") - 1) << 32 | pattern_ids
            )
            matched_items = RaggedArray(*postings).take(doc_pattern_pairs & 0xFFFFFFFF)
            doc_item_pairs.append(
                matched_items.spread(doc_pattern_pairs >> 32) << 32
                | matched_items.values
            )
        doc_indices, matched_items = np.divmod(
            distinct(np.concatenate(doc_item_pairs)), 1 << 32
        )
        item_bounds = np.searchsorted(doc_indices, np.arange(len(bounds))).astype(
            np.int32
        )
        return {
            "n_words": encoded_docs.sizes,
            "hit_words": RaggedArray(encoded_docs.positions.astype(np.int32), bounds)
            .where(hit_mask)
            .to_lists(),
            "item_ids": pa.ListArray.from_arrays(
                item_bounds, item_ids.take(matched_items)
            ),
        }

    return map_texts(
        texts,
        search_chunk,
        "n_words long, hit_words array<int>, item_ids array<string>",
    )


def _build_index(
    items: pa.Table, ngram_size: int
) -> tuple[pa.Array, pa.Array, list[tuple]]:
    """Return the vocabulary, item IDs, and a pattern table with item postings per n-gram length."""
    words, bounds = split_words(items["text"], PUNCTUATION_TABLE)
    encoded_words = words.to_binary().dictionary_encode()
    encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    sizes = np.diff(bounds)
    lengths = np.minimum(sizes, ngram_size)
    tables = []
    for length in distinct(lengths[lengths > 0]):
        ngram_counts = np.where(lengths == length, sizes - length + 1, 0)
        ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)
        ngrams = ngrams[concat_ranges(bounds[:-1], ngram_counts)]
        order = np.lexsort(ngrams.T)
        ngram_groups = runs(*ngrams[order].T)
        item_indices = np.repeat(encoded_ids.indices.to_numpy(), ngram_counts)[order]
        table = PatternTable.build(ngrams[order[ngram_groups.bounds[:-1]]])
        tables.append((tuple(table), (item_indices, ngram_groups.bounds)))
    return encoded_words.dictionary, encoded_ids.dictionary, tables


def _search_blocks(
    texts: DataFrame, blocks: Iterator[pa.Table], ngram_size: int
) -> DataFrame:
    """Search for each block of benchmark items in turn and merge the hits per row."""
    keyed_texts = texts.withColumn(
        "row", struct("doc_id", xxhash64("text").alias("hash"))
    )
    first_results = _search_texts(keyed_texts, next(blocks), ngram_size)
    array_cols = ("hit_words", "item_ids")
    hits = (
        _search_texts(keyed_texts, items, ngram_size).where("size(item_ids) > 0")
        for items in blocks
    )
    remaining_hits = reduce(DataFrame.union, (materialize(df, "hits") for df in hits))
    agg_exprs = (
        flatten(collect_set(name)).alias(f"more_{name}") for name in array_cols
    )
    joined = first_results.join(
        remaining_hits.groupBy("row").agg(*agg_exprs), "row", "left"
    )
    merge_exprs = (
        f"sort_array(array_union({n}, coalesce(more_{n}, array()))) as {n}"
        for n in array_cols
    )
    return joined.selectExpr("doc_id", "n_words", *merge_exprs)
