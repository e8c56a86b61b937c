import os
import tempfile

import pytest

from coinstream.session import build_session

TABLES = ["price_rows", "topic_messages", "lake_documents", "market_pages", "market_charts", "asset_quotes",
          "health_samples", "service_logs"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "coinstream-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="coinstream-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="coinstream-test-")
