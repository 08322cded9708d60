import pytest

from jobloom import build_session
from jobloom.session import MIN_TASK_ROWS
from tests.awkward_tables import write_edge_case_tables
from tests.support import get_sample_data_dir, settings_applied

# Treat keys with only a few rows as hot keys and disable automatic broadcast joins. The session time zone observes
# DST, so unintended time zone conversions show up as shifted timestamps.
_LARGE_SCALE_CONF = {
    MIN_TASK_ROWS: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("jobloom tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force small tables through the code paths used for large tables."""
    with settings_applied(spark, _LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample tables with the default config, or the edge-case tables with the large-scale config."""
    if request.param == "sample":
        return get_sample_data_dir("sf0.001")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_tables")
