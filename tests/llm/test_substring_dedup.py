"""Test substring deduplication against a brute-force sliding-window lookup."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellreel.llm import substring_dedup, suffix_sort
from cellreel.llm.exchange import BlockCodec
from cellreel.llm.substring_dedup import remove_repeated_passages
from cellreel.session import MAX_BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    apply_random_edits,
    numbered,
    generate_text,
    words,
)
from tests.support import settings


def expected_dedup_results(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = (doc_id, len(data), spans, retained_bytes)
    return sorted(results[doc_id] for doc_id, _ in rows)


def run_substring_dedup(spark, rows, length=50):
    output_rows = remove_repeated_passages(
        make_corpus_df(spark, rows), length
    ).collect()
    results = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in output_rows
    ]
    return sorted(results, key=lambda row: (row[0] is None, row[0]))


def generate_overlapping_texts():
    rng = random.Random(4)
    original = words(rng, 40, "east")
    shared = generate_text(rng, 12)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randint(0, 5)))
        for _ in range(12)
    ]
    texts += [
        f"{generate_text(rng, 3)}{shared}{generate_text(rng, 3)}" for _ in range(40)
    ]
    texts += [shared[:size] for size in (48, 49, 50, 51)] + [shared[30:], shared[:30]]
    texts += [
        "ab" * 40,
        "ba" * 45,
        "\0" * 49,
        "\0" * 55,
        "\0" * 60,
        generate_text(rng, 15) * 3,
    ]
    return texts + ["".join(rng.choices("ab", [12, 1], k=150)) for _ in range(15)]


@pytest.mark.parametrize("length", [8, 21, 50])
def test_dedup_matches_brute_force(spark, length):
    long_text = generate_text(random.Random(5), 40_000)
    rows = numbered(
        [
            *EDGE_CASE_TEXTS * 2,
            long_text,
            long_text[60_000:140_000],
            *generate_overlapping_texts(),
        ]
    )
    assert run_substring_dedup(spark, rows, length) == expected_dedup_results(
        rows, length
    )


def test_detects_duplicate_suffixes_across_buckets_and_passes(spark, monkeypatch):
    monkeypatch.setattr(suffix_sort, "MAX_BUCKETS", 100)
    rows = numbered(generate_overlapping_texts())
    with settings(spark, {ROWS_PER_TASK_KEY: 70, MAX_BROADCAST_BYTES_KEY: -1}):
        assert run_substring_dedup(spark, rows) == expected_dedup_results(rows, 50)


def test_windows_matched_within_a_bucket_are_not_reshuffled(spark, monkeypatch):
    shuffle_sizes = []

    def sort_suffixes_spy(df, extract_suffixes, n_suffixes, *args):
        shuffle_sizes.append(n_suffixes)
        return suffix_sort.sort_suffixes(df, extract_suffixes, n_suffixes, *args)

    monkeypatch.setattr(substring_dedup, "sort_suffixes", sort_suffixes_spy)
    rng = random.Random(6)
    passages = [generate_text(rng, 15) for _ in range(60)]
    rows = numbered(
        [
            None,
            "",
            *(
                generate_text(rng, 6) + passage + generate_text(rng, 6)
                for passage in passages * 3
            ),
        ]
    )
    assert run_substring_dedup(spark, rows) == expected_dedup_results(rows, 50)
    n_snippets, n_windows = shuffle_sizes
    assert n_windows < n_snippets / 10


def extract_snippets(text, length):
    batch = pa.record_batch({"doc_id": [1], "offset": [0], "text": [text]})
    [chunk] = substring_dedup._iter_window_chunks([batch], length)
    return substring_dedup._extract_snippets(*chunk, length)


def test_anchor_density_is_below_one_in_twelve():
    text = generate_text(random.Random(7), 5_000).encode()
    assert len(extract_snippets(text, 50)) < len(text) / 12


@given(st.integers(8, 130), st.text("ab", min_size=130, max_size=300))
def test_every_window_has_a_content_defined_anchor(length, text):
    snippets = extract_snippets(2 * text.encode(), length)
    anchors = {}
    starts = []
    for start, size, anchor_offset, anchor_hash in zip(
        snippets.start, snippets.size, snippets.before, snippets.hash
    ):
        for offset in range(size - length + 1):
            window = (2 * text)[start + offset :][:length]
            anchor = (anchor_offset - offset, anchor_hash)
            assert 0 <= anchor[0] <= length - substring_dedup._anchor_bytes(length)
            assert anchors.setdefault(window, anchor) == anchor
            starts.append(start + offset)
    assert starts == list(range(2 * len(text) - length + 1))


def test_serialized_anchors_average_under_twenty_bytes():
    snippets = extract_snippets(generate_text(random.Random(7), 5_000).encode(), 50)
    snippets.shared = np.zeros(len(snippets), dtype=bool)
    assert substring_dedup._ANCHORS.pack(
        snippets, np.zeros(len(snippets), int)
    ).nbytes < 20 * len(snippets)


def test_anchor_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    colliding_codec = BlockCodec(
        **substring_dedup._ANCHORS._fields | {"hash": np.uint8}
    )
    monkeypatch.setattr(substring_dedup, "_ANCHORS", colliding_codec)
    rows = numbered([*EDGE_CASE_TEXTS, *generate_overlapping_texts()])
    assert run_substring_dedup(spark, rows) == expected_dedup_results(rows, 50)


def test_preserves_row_with_null_doc_id(spark):
    text = b"y" * 60
    actual = run_substring_dedup(spark, [(None, text.decode()), (7, text.decode())])
    assert actual == [(7, 60, [], text), (None, 60, [], text)]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**63, 2**64 - 1])] * 3), max_size=60
    )
)
def test_multikey_quicksort_matches_builtin_sort(rows):
    order = suffix_sort.multikey_quicksort(np.array(rows, ">u8").reshape(-1, 3))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[index] for index in order] == sorted(rows)
