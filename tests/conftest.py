"""Shared test fixtures."""

import contextlib
import os

import pytest

from quotemill.plans.refresh import refresh_features, refresh_sources
from quotemill.plans.warehouse import Warehouse
from quotemill.session import create_local_session
from quotemill.sources.landed import LandingZone
from tests.samples import write_edge_case_market_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession started outside the repository so Python workers cannot import the package, as on a cluster."""
    with contextlib.chdir(tmp_path_factory.mktemp("spark")):
        session = create_local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Path to the smallest provided test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a small synthetic market dataset with gaps, duplicates and invalid values."""
    data_dir = tmp_path_factory.mktemp("odd_market")
    write_edge_case_market_data(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_warehouse(spark, odd_dir, tmp_path_factory):
    """A warehouse with the source tables and feature table built from the edge-case market data."""
    edge_case_warehouse = Warehouse.at(
        spark, str(tmp_path_factory.mktemp("odd_warehouse"))
    )
    refresh_sources(LandingZone(spark, odd_dir), edge_case_warehouse)
    refresh_features(edge_case_warehouse)
    return edge_case_warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse.at(spark, str(tmp_path / "warehouse"))
