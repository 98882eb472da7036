from __future__ import annotations

import pytest

from tests.odd_snapshot import generate_edge_case_tables
from tests.support import create_local_session, shared_data_dir, write_snapshot


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sf0.1", "awkward"])
def large_or_awkward(request, awkward):
    return awkward if request.param == "awkward" else shared_data_dir(request.param)
