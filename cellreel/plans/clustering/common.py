"""Shared defaults and readers for the clustering jobs."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from cellreel.operators.centroids import Centroids, assign_clusters
from cellreel.operators.kmeans import Points
from cellreel.plans.cytometry.common import FEATURES, read_points
from cellreel.sources.tables import read_table

N_CLUSTERS = 5
N_ITERATIONS = 10
DEFAULT_KEEP_FRACTION = Fraction(9, 10)
SEED = 42
# Cells at the same distance from their centroid are ordered by these columns.
TIE_BREAKERS = (*FEATURES, "sample_id")


def read_centroids(spark: SparkSession, data_dir: str, table_name: str) -> Centroids:
    """Read a centroid table from the data directory."""
    return Centroids.from_frame(read_table(spark, data_dir, table_name), FEATURES)


def load_stored_points(spark: SparkSession, data_dir: str) -> Points:
    """Load the stored cells for fitting on the three clustering markers."""
    return Points(read_points(spark, data_dir), FEATURES)


def read_labeled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cell with its nearest known centroid and its squared distance to it."""
    cells = read_points(spark, data_dir).select("sample_id", *FEATURES)
    return assign_clusters(cells, read_centroids(spark, data_dir, "known_centroids"))
