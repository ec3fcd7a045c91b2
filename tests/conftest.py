from __future__ import annotations

import os

import pytest

from reelmill import Warehouse
from reelmill.session import build_session
from tests import odd_data


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def delivered():
    """Directory of realistic datasets."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Directory of small edge-case datasets with ties, duplicates, nulls and malformed values."""
    return odd_data.write(
        tmp_path_factory.mktemp("odd"), odd_data.generate_datasets(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Directory of empty datasets."""
    return odd_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["delivered", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)
