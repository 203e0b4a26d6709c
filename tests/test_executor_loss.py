"""Test that results stay exact when shuffle outputs and cached blocks are lost during a job."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from cellreel.plans.reports import REPORTS
from tests.support import assert_same_rows, run_sql
from tests.test_results import EXPECTED_SQL


@contextmanager
def repeated_losses(spark):
    """Simulate repeated loss of the only executor by removing shuffle outputs and cached blocks.

    The interval grows exponentially, since no job could finish if it stayed below the recovery time.
    """
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    stop_event = threading.Event()

    def simulate_executor_loss() -> None:
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            interval_seconds *= 1.15
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(java_context.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_executor_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "name",
    ["cluster_measurements_trimmed", "movie_popularity_ranking", "join_genres_ratings"],
)
def test_result_is_correct_after_executor_loss(spark, tight_limits, awkward_dir, name):
    with repeated_losses(spark):
        actual = REPORTS[name](spark, awkward_dir).toArrow()
    assert_same_rows(actual, run_sql(awkward_dir, EXPECTED_SQL[name]))
