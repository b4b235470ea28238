import pytest
from datasets import data_dir, duck_for

from ordermart.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = get_session("local[4]", app_name="ordermart-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def duck_sf001():
    return duck_for(data_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_for(data_dir("odd"))
