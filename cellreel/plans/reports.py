"""Registry of the jobs and reports that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cellreel.plans.clustering import (
    alignment,
    comparisons,
    fits,
    outliers,
    populations,
    structure,
)
from cellreel.plans.clustering import jobs as clustering_jobs
from cellreel.plans.cytometry import quality, researchers
from cellreel.plans.cytometry import steps as cytometry_steps
from cellreel.plans.ingest import audits, loaders, merges, refreshes
from cellreel.plans.movies import genres, models, rankings, users
from cellreel.plans.movies import jobs as movie_jobs
from cellreel.plans.movies import steps as movie_steps

_MODULES = (
    *(audits, loaders, merges, refreshes),
    *(movie_jobs, movie_steps, genres, rankings, users, models),
    *(researchers, cytometry_steps, quality),
    *(clustering_jobs, fits, populations, outliers, structure, alignment, comparisons),
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
