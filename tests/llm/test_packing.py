"""Test that sequence packing preserves token IDs exactly and leaves little unused capacity."""

import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellreel.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_sequences,
    plan_sequences,
)
from cellreel.llm.tokenization import CachingEncoder, tokenize
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, numbered, generate_text

FRAGMENTS = [*" \n\t\r'sa1.é東🙂<\x00\x1c\x85\xa0 　—", "  ", " the", "<|endoftext|>"]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_caching_encoder_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_caching_encoder_matches_tokenizer_on_vocabulary_and_low_code_points(encoders):
    encoder, tokenizer = encoders
    texts = tokenizer.decode_batch(
        [[token, 7 * token % 49_000] for token in range(49_000)]
    )
    texts += [f"a{c}{c} {c}1{c}.{c}'s {c} \n{c}" for c in map(chr, range(0x2100))]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_round_trip(spark, any_limits):
    rng, capacity = random.Random(17), 128
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(200)] + [
        "the same text"
    ] * 90
    rows = numbered([generate_text(rng, 20_000), *EDGE_CASE_TEXTS, *texts])
    tokens_df = tokenize(
        make_corpus_df(spark, [*rows, (None, "no id")]), get_tokenizer_path(), end_id=1
    )
    chunks_df = pack_sequences(tokens_df, capacity)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(chunks_df).collect()
    }

    actual, seq_lengths = [], Counter()
    for chunk in chunks_df.orderBy("offset").collect():
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual.append((chunk.doc_id, chunk.start, chunk.doc_tokens, ids.tolist()))
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        starts = range(0, len(ids), capacity)
        expected += [
            (doc_id, start, len(ids), ids[start : start + capacity]) for start in starts
        ]
    assert sorted(actual) == sorted(expected)
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) == capacity
    )
    assert seq_lengths.total() > 0.99 * capacity * len(seq_lengths)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_sequences(
            tokenize(make_corpus_df(spark, []), get_tokenizer_path(), end_id=1)
        ).collect()
        == []
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(available, capacity):
    selected = solve_subset_sum(available, capacity)
    candidates = product(
        *(range(0, length * n + 1, length) for length, n in available.items())
    )
    assert sum(selected.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )
    assert selected <= Counter(available)


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(18)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    plan = list(plan_sequences(histogram, 2048))
    packed_counts = Counter()
    for lengths, repeats in plan:
        assert sum(lengths.elements()) <= 2048
        packed_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert packed_counts == histogram and len(plan) < 3 * 2048
