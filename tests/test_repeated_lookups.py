"""Tests that all iterations of a fit share a single broadcast size limit."""

import pytest

from cellreel.operators.factorization import fit_biases
from cellreel.session import MAX_BROADCAST_BYTES_KEY
from tests.support import assert_same_rows, settings


@pytest.mark.parametrize(("iterations", "is_shuffled"), [(1, False), (3, True)])
def test_biases_are_broadcast_only_if_all_iterations_fit_limit(
    spark, capsys, iterations, is_shuffled
):
    entries = spark.range(900).selectExpr(
        "id % 100 as a", "id % 97 as b", "double(id % 7) as x"
    )
    expected = fit_biases(entries, "a", "b", "x", 5.0, iterations).second.toArrow()

    # Each bias table is about 3,200 bytes.
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: 5_000}):
        actual = fit_biases(entries, "a", "b", "x", 5.0, iterations).second
    actual.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_shuffled
    assert_same_rows(actual, expected)
