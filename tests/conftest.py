import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from itertools import takewhile
from pathlib import Path

import pytest

from termspace.cli import main
from termspace.runtime.limits import BROADCAST_SETTING
from termspace.runtime.session import start_session
from termspace.runtime.workspace import materialize
from tests import awkward_tables
from tests.support import settings

# Tests run thousands of tiny jobs, for which the optimizing JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
MAX_CONCURRENT_QUERIES = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory that contains the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def folders(data_dir, awkward_folder, empty_folder, tmp_path_factory):
    outliers = awkward_tables.write_tables_with_outliers(
        tmp_path_factory.mktemp("lopsided")
    )
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": awkward_folder,
        "empty": empty_folder,
        "lopsided": outliers,
    }


@pytest.fixture(params=["sample", "awkward"])
def folder(request, folders):
    """Return an input directory: the sample data, then small tables with edge cases and skewed keys."""
    return folders[request.param]


@pytest.fixture(scope="session")
def start_query(spark, folders):
    """Yield a function that submits a test's ``query`` on its ``folder`` once and caches the future."""

    def run_query(params):
        return materialize(params["query"](spark, folders[params["folder"]]))

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield cache(lambda item: pool.submit(run_query, item.callspec.params))


@pytest.fixture
def outcome(request, start_query, query, folder):
    """Return the result of running ``query`` on ``folder``.

    A single small query leaves most cores idle, so the queries of the next few tests are submitted in advance.
    """
    items = request.session.items
    lookahead = items[items.index(request.node) :][: 3 * MAX_CONCURRENT_QUERIES]
    future, *_ = [
        start_query(item)
        for item in takewhile(lambda item: "outcome" in item.fixturenames, lookahead)
    ]
    return future.result()


@pytest.fixture
def command(spark, tmp_path):
    """Return a function that runs a CLI command, resolving ``/name`` arguments under ``tmp_path``."""
    return lambda cmdline: main(
        [f"{tmp_path}{arg}" if arg.startswith("/") else arg for arg in cmdline.split()]
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def cramped(spark):
    """Lower the broadcast threshold and Arrow batch size so that small inputs exercise the large-data code paths."""
    with settings(
        spark,
        {
            BROADCAST_SETTING: "2000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        },
    ):
        yield


@pytest.fixture(params=["roomy", "cramped"])
def any_room(request):
    if request.param == "cramped":
        request.getfixturevalue("cramped")
