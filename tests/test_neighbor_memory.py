"""Test that neighbor search memory is bounded regardless of point distribution or edge count."""

import tracemalloc

import numpy as np
import pyarrow as pa

from cellreel.operators import neighbors
from cellreel.operators.communities import MAX_NEIGHBORS


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_search_memory_is_bounded_when_queries_visit_every_leaf():
    rng = np.random.default_rng(8)
    sphere_points, queries = rng.normal(size=(3, 50_000)), rng.normal(0, 0.01, (3, 256))
    sphere_points /= np.linalg.norm(sphere_points, axis=0)

    [(_, _, distances)], peak_mb = measure_peak_memory_mb(
        lambda: [*neighbors._KDTree(sphere_points, 5).search(queries)]
    )
    expected = [
        np.sort(np.square(sphere_points.T - point).sum(axis=1))[:5]
        for point in queries.T
    ]
    np.testing.assert_allclose(distances.reshape(-1, 5), expected, rtol=1e-12)
    assert peak_mb < 40


def test_community_graph_edges_are_streamed_in_batches():
    n = 60_000
    points = np.random.default_rng(9).normal(size=(3, n))
    region = neighbors._Region(points, np.arange(n), n, lent=np.empty(0))

    def collect_batch_sizes():
        return [len(sources) for sources, *_ in region.links(MAX_NEIGHBORS)]

    sizes, peak_mb = measure_peak_memory_mb(collect_batch_sizes)
    assert sum(sizes) == n * MAX_NEIGHBORS and max(sizes) < 50_000
    assert peak_mb < 60


def test_halo_requests_to_all_partitions_use_bounded_memory():
    n, n_partitions = 20_000, 300
    x, y = np.random.default_rng(12).random((2, n))
    partition = pa.table({"x": x, "y": y, "_run": np.zeros(n, np.int32)})
    boxes = neighbors._Boxes(
        np.arange(n_partitions), np.zeros((2, n_partitions)), np.ones((2, n_partitions))
    )

    requests = neighbors._halo_requests(partition, boxes, ["x", "y"], MAX_NEIGHBORS)
    n_requests, peak_mb = measure_peak_memory_mb(lambda: sum(map(len, requests)))
    assert n_requests == n * (n_partitions - 1)
    assert peak_mb < 10


def test_serving_halo_points_to_all_partitions_uses_bounded_memory():
    n, n_requesters = 2_000, 150
    x, y = np.arange(n, dtype=float), np.zeros(n)

    def make_batch(source_partition, **columns):
        return pa.record_batch(
            {"y": y, "_home": np.full(n, source_partition), "_run": [0] * n, **columns}
        )

    def generate_input_batches():
        yield make_batch(-1, x=x, _point=np.arange(n))
        for requester in range(1, n_requesters + 1):
            assert len(halo_by_partition) >= requester - 2
            yield make_batch(
                requester, x=requester + 0.25 + x / (2 * n), _reach=np.ones(n)
            )

    def collect_halo_points():
        for batch in neighbors._halo_points(
            generate_input_batches(), ["x", "y"], MAX_NEIGHBORS
        ):
            halo_by_partition[batch["_run"][0].as_py()] = batch["_point"].to_pylist()

    halo_by_partition = {}
    _, peak_mb = measure_peak_memory_mb(collect_halo_points)
    assert halo_by_partition.pop(0) == list(range(1, n_requesters + 2))
    assert halo_by_partition == {
        partition: [partition, partition + 1]
        for partition in range(1, n_requesters + 1)
    }
    assert peak_mb < 10
