from __future__ import annotations

import pytest

from tillhouse.session import SHUFFLE_PARTITIONS_KEY, scoped_settings


@pytest.fixture(scope="module")
def spark(spark):
    """Use two shuffle partitions: these jobs have many short stages, and eight would add no test coverage."""
    with scoped_settings(spark, {SHUFFLE_PARTITIONS_KEY: "2"}):
        yield spark
