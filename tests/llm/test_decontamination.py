"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellreel.llm.arrays import RaggedArray
from cellreel.llm.decontamination import find_contamination
from cellreel.llm.wu_manber import PatternTable
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    numbered,
    generate_text,
    words,
)
from tests.support import collect_sorted_rows


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = tokenize_words(text) if item_id is not None else []
        for start in range(max(len(tokens) - 12, bool(tokens))):
            item_ids_by_ngram.setdefault(tuple(tokens[start : start + 13]), set()).add(
                str(item_id)
            )
    for doc_id, text in rows:
        tokens = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(tokens[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(tokens), sorted(matched_positions), sorted(
            matched_ids
        ), 20 * len(matched_positions) >= max(len(tokens), 1)


def search(spark, rows, items, **options):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return collect_sorted_rows(
        find_contamination(make_corpus_df(spark, rows), benchmark, **options)
    )


@pytest.mark.parametrize("block_bytes", [400, 1 << 20])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(8)
    question = words(rng, 40)
    cyrillic_item = words(rng, 13, "east")
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[20:])),
        (2, "; ".join(cyrillic_item)),
    ]
    items += [
        (2, "Zero"),
        (3, "one, ONE"),
        (3, "one, ONE"),
        (4, None),
        (5, "?!"),
        (None, "12 34"),
    ]
    excerpts = [
        question,
        question[5:17],
        question[5:18],
        question[22:],
        cyrillic_item,
        cyrillic_item[:6],
        cyrillic_item[6:],
    ]
    texts = [" - ".join(excerpt).title() for excerpt in excerpts]
    texts += [
        f"{generate_text(rng, n)} {' '.join(cyrillic_item)}"
        for n in (247, 248, 255, 256, 60_000)
    ]
    rows = numbered([*EDGE_CASE_TEXTS, *texts])
    actual = search(spark, [(None, "zero"), *rows], items, block_bytes=block_bytes)
    assert actual == [
        (None, 1, [0], ["2"], True),
        *sorted(expected_contamination(rows, items)),
    ]


def test_empty_tables(spark):
    assert search(spark, [(1, "a b")], []) == [(1, 2, [], [], False)]
    assert search(spark, [], [(1, "a b")]) == []


@given(st.data(), st.integers(1, 7))
def test_wu_manber_finds_all_occurrences(data, length):
    word = st.integers(0, 2)
    patterns = data.draw(
        st.lists(st.tuples(*[word] * length), min_size=1, max_size=8, unique=True)
    )
    fragments = st.lists(st.sampled_from(patterns) | st.tuples(word), max_size=20)
    texts = [
        sum(text, ()) for text in data.draw(st.lists(fragments, min_size=1, max_size=3))
    ]
    tokens = RaggedArray.of_sizes(
        np.array(sum(texts, ()), int), np.array(list(map(len, texts)))
    )
    matches = PatternTable.build(np.array(patterns)).search(tokens)
    assert sorted(zip(*matches)) == [
        (offset + start, patterns.index(text[start : start + length]))
        for offset, text in zip(tokens.bounds, texts)
        for start in range(len(text))
        if text[start : start + length] in patterns
    ]
