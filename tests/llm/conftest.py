import os
from pathlib import Path

import pytest

from tests.support.checks import session_setting


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that small tables are joined like large ones."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
