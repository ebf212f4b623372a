import os
import uuid
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_tables
from tests.builders import FORCE_DISTRIBUTED_CONF, settings
from waymark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "waymark tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use neither UTC nor the data's local time zone, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def database(spark, tmp_path) -> str:
    """Create a database in the session catalog, stored in the test's temporary directory."""
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/database'")
    return name


@pytest.fixture
def splitting(spark):
    """Force large-input plans on small inputs: disable broadcast joins, and salt and split hot keys."""
    with settings(spark, FORCE_DISTRIBUTED_CONF):
        yield


@pytest.fixture(params=["small", "split"])
def either_strategy(request, spark):
    """Run a test once with small-input plans and once with large-input plans."""
    with settings(spark, FORCE_DISTRIBUTED_CONF if request.param == "split" else {}):
        yield
