"""Near-duplicate line removal using an exact set-similarity join.

The join follows PPJoin (Xiao et al., 2008). Each line's distinct words are sorted rarest first, and
similar lines must share a word in their prefixes. Candidate pairs are pruned by length and
positional filters, then verified against the Jaccard threshold.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    split,
    when,
    zip_with,
)

from cellreel.llm.arrays import RaggedArray, concat_ranges
from cellreel.llm.exchange import Records
from cellreel.llm.inverted_lists import (
    InvertedIndex,
    max_partner_size,
    min_overlap,
    parities,
    prefix_lengths,
    required_matches,
)
from cellreel.llm.token_sets import (
    count_tokens,
    fingerprints,
    estimate_frequencies,
    rarest_token_prefixes,
    token_sets,
    with_token_sets,
)
from cellreel.llm.words import select_texts_with_id, text_chunks
from cellreel.operators.joins import lookup_join
from cellreel.workspace import materialize


def remove_similar_lines(
    docs: DataFrame,
    percent: int = 80,
    slot_bits: int = 22,
    listed_in: str = "removed_lines",
) -> DataFrame:
    """Remove the lines found by ``find_similar_lines`` and record their numbers in ``listed_in``.

    The remaining lines keep their order and content. A null text stays null, and a text with all
    lines removed becomes empty. Duplicate rows count as one document and get the same edits. Rows
    with a null id are unchanged and never match. Empty input gives empty output. All other columns
    pass through, except that an existing ``listed_in`` column is overwritten.
    """
    line_numbers = sort_array(collect_set("line_no")).alias(listed_in)
    removed = (
        find_similar_lines(docs, percent, slot_bits).groupBy("doc_id").agg(line_numbers)
    )
    joined = lookup_join(
        docs.drop(listed_in), materialize(removed, "cuts"), ["doc_id"], "left"
    )
    line_numbers = col(listed_in)
    deduped = when(line_numbers.isNull(), col("text")).otherwise(
        _remove_lines(line_numbers)
    )
    return joined.withColumns(
        {"text": deduped, listed_in: coalesce(line_numbers, array())}
    )


def find_similar_lines(
    docs: DataFrame, percent: int = 80, slot_bits: int = 22
) -> DataFrame:
    """Return (doc_id, zero-based line_no) for each line similar to an earlier line in the corpus.

    Lines are split on line feeds and ordered by (doc_id, line_no). Two are similar if their word
    sets, with A-Z lower-cased, have a Jaccard similarity of at least ``percent``. The earlier line
    counts even if it is also removed. Lines without words never match, and there is no length
    limit. ``slot_bits`` sizes the word count table and affects only performance.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = select_texts_with_id(docs)
    counts = count_tokens(texts, 1, slot_bits)
    lines = materialize(_line_signatures(texts, counts, percent), "lines")

    # Deduplicate identical word sets so that only the first occurrence enters the join.
    fingerprint_keys = ["print_a", "print_b"]
    aggregates = ("min(struct(doc_id, line_no, id)) as first", "count(*) as n")
    duplicate_groups = (
        lines.groupBy(*fingerprint_keys)
        .agg(*map(expr, aggregates))
        .where("n > 1")
        .drop("n")
    )
    duplicates = lookup_join(
        lines, materialize(duplicate_groups, "repeated"), fingerprint_keys
    ).where("id != first.id")
    is_later = (
        "struct(doc_id, line_no) > struct(first.doc_id, first.line_no) as is_later"
    )
    duplicates = materialize(
        duplicates.selectExpr("id", "doc_id", "line_no", is_later), "copied-lines"
    )
    unique_lines = lookup_join(lines, duplicates.select("id"), ["id"], "left_anti")

    [(n_postings,)] = lines.selectExpr(
        "coalesce(sum(length(prefix)) div 4, 0)"
    ).collect()
    positions = lines.select("id", "doc_id", "line_no")
    index = InvertedIndex(
        unique_lines.selectExpr(
            "id", "doc_id as rank", "size", "prefix", "parity_a", "parity_b"
        ),
        lambda batch: _build_postings(batch, counts.value, percent),
        n_postings,
        lambda ids: _word_sets(texts, lookup_join(positions, ids, ["id"])),
        percent,
        backward=True,
    )
    matched = _later_line_positions(index.first_links(), positions)
    # Skip pairs whose lines are both already removed. Ids are non-negative, so -1 is a safe label.
    pairs = index.remaining_links(matched.selectExpr("id", "-1L as label"))
    if not pairs.isEmpty():
        matched = matched.union(_later_line_positions(pairs, positions)).distinct()
    return (
        duplicates.where("is_later")
        .select("doc_id", "line_no")
        .union(matched.drop("id"))
    )


def _remove_lines(line_numbers: Column) -> Column:
    """Remove the lines at the sorted ``line_numbers`` from ``text`` in linear time."""

    def build_mask_segment(line_no: Column, previous: Column) -> Column:
        segment = array_append(array_repeat(lit(False), line_no - previous - 1), True)
        return coalesce(segment, array())

    def null_if_removed(line: Column, is_removed: Column) -> Column:
        return when(is_removed, None).otherwise(line)

    mask = flatten(
        zip_with(line_numbers, array_prepend(line_numbers, -1), build_mask_segment)
    )
    return array_join(zip_with(split("text", "\n"), mask, null_if_removed), "\n")


def _line_signatures(texts: DataFrame, counts: Broadcast, percent: int) -> DataFrame:
    """Return an id, word set size, fingerprint, parities and prefix for each line with words."""

    def compute_signatures(lines: pa.Array) -> dict:
        sets = token_sets(lines, 1)
        lengths = prefix_lengths(
            sets.sizes, percent, required_matches(sets.sizes, percent, 1)
        )
        prefix = rarest_token_prefixes(sets, counts.value, lengths)
        parity_a, parity_b = parities(sets, 2).T
        return fingerprints(sets) | {
            "size": sets.sizes,
            # Collisions between truncated hashes are harmless: the words just share a posting list.
            "prefix": RaggedArray(
                prefix.values.astype(np.uint32), prefix.bounds
            ).to_binary(),
            "parity_a": parity_a,
            "parity_b": parity_b,
        }

    def generate_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lines in text_chunks(map(_split_lines, batches)):
            positions = {name: lines[name] for name in ("doc_id", "line_no")}
            yield pa.record_batch(positions | compute_signatures(lines["text"]))

    schema = """doc_id long, line_no int, print_a long, print_b long, size long, prefix binary,
                 parity_a long, parity_b long"""
    signatures = texts.mapInArrow(generate_signatures, schema).where("size > 0")
    return signatures.withColumn("id", monotonically_increasing_id())


def _split_lines(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Explode texts into one row per line. Unlike Spark's ``split``, this avoids decoding them."""
    lines = pc.split_pattern(texts["text"], "\n")
    n_lines = lines.value_lengths().to_numpy()
    doc_ids = np.repeat(texts["doc_id"].to_numpy(), n_lines)
    line_numbers = concat_ranges(0, n_lines)
    columns = {
        "doc_id": doc_ids,
        "line_no": line_numbers.astype(np.int32),
        "text": lines.flatten(),
    }
    return pa.record_batch(columns)


def _build_postings(lines: pa.RecordBatch, counts: np.ndarray, percent: int) -> Records:
    prefix = RaggedArray.from_arrow(lines["prefix"], np.uint32)
    names = ("id", "rank", "size", "parity_a", "parity_b")
    postings = Records(
        **{name: prefix.spread(lines[name].to_numpy()) for name in names}
    )
    size = postings.size
    min_matches = required_matches(postings.size, percent, 1)
    return Records(
        **vars(postings),
        key=prefix.values.astype(np.int64),
        frequency=estimate_frequencies(prefix.values, counts),
        need=min_matches,
        low=min_overlap(size, percent),
        high=max_partner_size(size, min_matches - 1 + size - prefix.positions, percent),
    )


def _later_line_positions(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the position of the later line in each pair, deduplicated."""
    endpoints = pairs.selectExpr("a", "b", "explode(array(a, b)) as id")
    by_pair = lookup_join(positions, endpoints, ["id"]).groupBy("a", "b")
    later = by_pair.agg(expr("max(struct(doc_id, line_no, id)) as later")).select(
        "later.*"
    )
    return materialize(later.distinct(), "later-lines")


def _word_sets(texts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return (id, tokens) for the lines at the given positions."""
    by_doc = positions.groupBy("doc_id").agg(
        expr("collect_list(struct(id, line_no)) as wanted")
    )
    lines = (
        lookup_join(texts, materialize(by_doc, "wanted-lines"), ["doc_id"])
        .select("wanted", split("text", "\n").alias("lines"))
        .select("lines", inline("wanted"))
        .selectExpr("id", "get(lines, line_no) as text")
    )
    return with_token_sets(lines, 1)
