import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import connect_duckdb, create_local_session, get_sample_dir


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    """Parametrize tests over the sample and edge-case datasets."""
    return get_sample_dir("sf0.01") if request.param == "sample" else awkward_dir


@pytest.fixture
def database(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def many_partitions(spark):
    """Disable shuffle partition coalescing and automatic broadcast joins to mimic execution on large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
