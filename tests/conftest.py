import os
from pathlib import Path

import pytest

from feedpulse.session import WAREHOUSE_CONF, local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(cores=4, shuffle_partitions=4, app="feedpulse-tests")
    s.conf.set(WAREHOUSE_CONF, str(tmp_path_factory.mktemp("warehouse")))
    yield s


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
