"""Test the document and line Jaccard similarity joins against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from cellreel.llm import inverted_lists
from cellreel.llm.exchange import Records
from cellreel.llm.line_dedup import remove_similar_lines
from cellreel.llm.near_duplicates import (
    choose_size_threshold,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    apply_random_edits,
    numbered,
    words,
)
from tests.support import collect_sorted_rows


def tokenize_lowercase(text):
    return (text or "").encode().lower().split()


def meets_jaccard_threshold(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def expected_groups(rows):
    shingles = {}
    for doc_id, text in rows:
        tokens = tokenize_lowercase(text)
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if components[a] != components[b] and meets_jaccard_threshold(
            shingles[a], shingles[b], 75
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id, _ in rows
    )


def expected_lines(rows, percent):
    seen_token_sets, results = [], {}
    for doc_id, text in sorted(dict(rows).items()):
        retained_lines, removed_indices = [], []
        for index, line in enumerate((text or "").split("\n")):
            tokens = set(tokenize_lowercase(line))
            if any(
                meets_jaccard_threshold(tokens, other, percent)
                for other in seen_token_sets
            ):
                removed_indices.append(index)
            else:
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        results[doc_id] = (doc_id, text and "\n".join(retained_lines), removed_indices)
    return sorted((results[doc_id] for doc_id, _ in rows), key=lambda row: row[0])


def generate_near_duplicates(rng, words_per_edit):
    """Generate pairs, a chain and clusters of exact and near duplicates around the threshold."""
    texts = []
    for size, n_variants in [
        *((n, 3) for n in range(1, 30)),
        (60, 90),
        (300, 20),
        (20_000, 2),
    ]:
        original = words(rng, size)
        edit_counts = (
            rng.randint(0, 1 + size // words_per_edit) for _ in range(n_variants)
        )
        texts += [
            original,
            original[:-1],
            *(apply_random_edits(rng, original, n) for n in edit_counts),
        ]
    chain = words(rng, 200)
    texts += [chain[start : start + 50] for start in range(0, 150, 4)] + [
        chain[:20]
    ] * 70
    return [" ".join(text) for text in texts]


@pytest.fixture(scope="module")
def documents():
    return numbered(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "one one one",
            *generate_near_duplicates(random.Random(1), 25),
        ]
    )


def test_groups_match_brute_force(spark, any_limits, documents):
    result_df = group_near_duplicates(
        make_corpus_df(spark, [*documents, (None, "one")]), slot_bits=16
    )
    assert collect_sorted_rows(result_df) == expected_groups(documents)


@pytest.mark.parametrize("boundary", [0, 17, 56])
def test_groups_are_independent_of_size_threshold(spark, documents, boundary):
    result_df = group_near_duplicates(
        make_corpus_df(spark, documents), boundary=boundary, slot_bits=4
    )
    assert collect_sorted_rows(result_df) == expected_groups(documents)


def test_jaccard_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    result_df = group_near_duplicates(make_corpus_df(spark, rows), slot_bits=8)
    assert collect_sorted_rows(result_df) == [
        (1, 3, 1),
        (2, 4, 1),
        (3, 2, 3),
        (4, 3, 4),
    ]


def test_size_threshold_increases_with_shingle_scan_cost():
    size = np.array([8, 40, 257])
    n_prefix = np.array([4, 12, 66])

    def get_threshold(shingle_scan):
        scan_costs = {
            "shingle_scan": np.array(shingle_scan),
            "subset_scan": np.zeros(3),
        }
        n_subsets = n_prefix * (n_prefix - 1) / 2
        costs = Records(size=size, n_prefix=n_prefix, n_subsets=n_subsets, **scan_costs)
        return choose_size_threshold(costs, 75)

    # Once the threshold reaches 4/3 of a set's size, the set is also excluded from the
    # inverted lists that large sets scan.
    assert [
        get_threshold(scan) for scan in ([0, 0, 0], [500, 0, 0], [500, 5000, 0])
    ] == [0, 10, 53]


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = inverted_lists.verify

    def verify_spy(pairs, sets, percent):
        pair_counts.append(pairs.count())
        return original_verify(pairs, sets, percent)

    monkeypatch.setattr(inverted_lists, "verify", verify_spy)
    template = " ".join(words(random.Random(2), 100))
    result_df = group_near_duplicates(
        make_corpus_df(spark, [(n, f"{template} {n}") for n in range(3000)])
    )
    assert collect_sorted_rows(result_df.select("component_id").distinct()) == [(0,)]
    assert sum(pair_counts) < 3 * 3000


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b c"),
        (1, "A B C"),
        (1, "A B C"),
        (3, None),
        (4, None),
        (None, "a b c"),
    ]
    docs = make_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(None,), (1,), (3,), (4,)]


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(3)
    lines = generate_near_duplicates(rng, 5) + ["", " ", "\r"] * 5
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    return numbered([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts])


def test_line_dedup_matches_brute_force(spark, any_limits, pages):
    docs = make_corpus_df(spark, [*pages, (None, "one\none")])
    result_df = remove_similar_lines(docs, slot_bits=16)
    assert sorted(result_df.columns) == sorted(docs.columns)
    expected = [(None, "one\none", []), *expected_lines(pages, 80)]
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_lines") == expected


def test_line_dedup_with_custom_threshold(spark, pages):
    result_df = remove_similar_lines(
        make_corpus_df(spark, pages), percent=55, slot_bits=3
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "removed_lines"
    ) == expected_lines(pages, 55)


def test_line_dedup_compares_against_previously_removed_lines(spark):
    rows = [(1, "a b c d\nkeep\nD c b a e"), (2, "b c d e\n\nkeep this")]
    result_df = remove_similar_lines(make_corpus_df(spark, rows), slot_bits=8)
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (1, "a b c d\nkeep"),
        (2, "\nkeep this"),
    ]


@pytest.mark.parametrize("operator", [group_near_duplicates, remove_similar_lines])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_corpus_df(spark, []), slot_bits=8).collect() == []
