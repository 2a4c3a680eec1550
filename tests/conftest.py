"""Shared fixtures: a Spark session, and the sample and edge-case catalogues for query tests."""

import os
from pathlib import Path

import pytest

from heritor.session import get_session, single_machine_settings
from tests.support.catalogue import Catalogue
from tests.support.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    test_settings = {
        "spark.sql.ui.retainedExecutions": "10",
        "spark.stage.maxConsecutiveAttempts": "50",
    }
    session = get_session(single_machine_settings(cores=8, memory="6g") | test_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> Catalogue:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Catalogue(str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Catalogue:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return Catalogue(str(data_dir))


@pytest.fixture(scope="session", params=["sample", "odd"])
def catalogue(request) -> Catalogue:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
