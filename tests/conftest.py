import os
import sys
from pathlib import Path

import pytest

from logsluice.cli import available_queries
from logsluice.operators.running import ROWS_PER_BLOCK_SETTING
from tests.support.checks import (
    Dataset,
    session_setting,
    start_session,
    with_schema_check,
)
from tests.support.odd_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="made-up,sf0.01",
        help="inputs of the query tests: 'made-up' or folders in TEST_DATA_DIR, comma-separated",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--datasets").split(",")
        metafunc.parametrize("dataset", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session", autouse=True)
def checked_result_schemas():
    """Wrap the built-in queries so that any test that runs one also validates its result schema."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        for name, query in available_queries().items():
            monkeypatch.setattr(
                sys.modules[query.__module__], name, with_schema_check(query)
            )
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("made-up")
    write_edge_case_tables(data_dir)
    return Dataset(data_dir)


@pytest.fixture
def dataset(request, spark):
    """Provide a folder of input tables. Synthetic data uses small blocks so that groups span several."""
    if request.param == "made-up":
        with session_setting(spark, ROWS_PER_BLOCK_SETTING, 7):
            yield request.getfixturevalue("made_up")
    else:
        yield Dataset(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def small_blocks(spark):
    with session_setting(spark, ROWS_PER_BLOCK_SETTING, 3):
        yield
