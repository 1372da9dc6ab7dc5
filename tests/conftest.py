"""Shared Spark session and dataset fixtures."""

import sys
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from placevault.runtime.settings import session_setting
from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import ReferenceTables, get_data_dir

SYNTHETIC_DATASET = "made-up"
# Automatic broadcast joins are disabled for this dataset and enabled for all others.
LARGE_MODE_DATASET = "odd"
# The tests compile a lot of generated code, and Hadoop spawns a process for every local file written.
FAST_JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"
)

# Every Hypothesis example runs Spark jobs, so use few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default=f"{SYNTHETIC_DATASET},{LARGE_MODE_DATASET}",
        help=f"comma-separated folders under TEST_DATA_DIR to run the queries on, or {SYNTHETIC_DATASET}",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "table_folder" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables").split(",")
        metafunc.parametrize(
            "table_folder", dataset_names, indirect=True, scope="session"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            FAST_JVM_OPTIONS if sys.platform == "linux" else "",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "Europe/Brussels")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", tmp_path_factory.mktemp("shared").as_uri())
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a session setting until the end of the test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_setting(spark, name, value)
        )


@pytest.fixture
def nothing_is_small(set_conf: Callable[[str, object], None]) -> None:
    """Force operators to use the code path for tables too large to broadcast."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> ReferenceTables:
    data_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(data_dir)
    return ReferenceTables(data_dir)


@pytest.fixture(scope="session")
def table_folder(
    request: pytest.FixtureRequest, odd_tables: ReferenceTables
) -> tuple[str, ReferenceTables]:
    dataset_name = request.param
    if dataset_name == SYNTHETIC_DATASET:
        return dataset_name, odd_tables
    is_missing = (
        dataset_name == LARGE_MODE_DATASET and not get_data_dir(dataset_name).exists()
    )
    return dataset_name, ReferenceTables(
        get_data_dir("sf0.001" if is_missing else dataset_name)
    )


@pytest.fixture
def tables(
    table_folder: tuple[str, ReferenceTables], set_conf: Callable[[str, object], None]
) -> ReferenceTables:
    dataset_name, reference_tables = table_folder
    if dataset_name == LARGE_MODE_DATASET:
        set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    return reference_tables
