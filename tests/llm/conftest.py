"""Config overrides that make small corpora exercise the code paths for very large ones."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cellreel.session import ROWS_PER_TASK_KEY
from tests.conftest import LOW_LIMIT_CONF
from tests.support import settings


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    overrides = LOW_LIMIT_CONF | {ROWS_PER_TASK_KEY: 60}
    with settings(spark, overrides if request.param == "tight limits" else {}):
        yield
