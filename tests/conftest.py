import pytest

from tests.messy_inputs import write_inputs, write_messy_inputs
from tests.support import create_local_session
from windlake.sources.lake import Lake


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


@pytest.fixture(scope="session")
def messy_folder(spark, tmp_path_factory):
    return write_messy_inputs(tmp_path_factory.mktemp("messy"), seed=0)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})
