import pytest

from ordermart.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = get_session("local[4]", app_name="corpus-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
