import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from foldwise.session import build_session, session_settings
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, so lookups use the large-table code path."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run a function concurrently for each ``name`` parameter of the module's selected tests.

    The helper returns futures keyed by name. Jobs on small tables mostly wait on Spark overhead, so
    running them concurrently is much faster.
    """
    items = (item for item in request.session.items if item.module is request.module)
    names = sorted(
        {item.callspec.params["name"] for item in items if "name" in item.fixturenames}
    )

    def run_all(func):
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(func, name) for name in names}

    return run_all


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def single_row_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("single"), **made_up.single_row_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
