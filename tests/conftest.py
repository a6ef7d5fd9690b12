import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from coldhaul.session import build_session, create_local_df
from coldhaul.sources.versioned import VersionedTable
from tests.tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # Use a zone with daylight saving on purpose: no result may depend on the session time zone.
    session = build_session(
        "coldhaul-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to source table directories: three supplied and three generated."""
    generated = {
        "awkward": generate_edge_case_tables(seed=1),
        "passing": generate_edge_case_tables(seed=2, pass_gate=True),
        "empty": {},
    }
    return {
        "small": f"{os.environ['TEST_DATA_DIR']}/sf0.001",
        "medium": f"{os.environ['TEST_DATA_DIR']}/sf0.01",
        "large": f"{os.environ['TEST_DATA_DIR']}/sf0.1",
        **{
            name: write_tables(tmp_path_factory.mktemp(name), tables)
            for name, tables in generated.items()
        },
    }


@pytest.fixture(scope="module")
def side_by_side(request) -> Iterator[Callable[[str, Callable], dict[object, Future]]]:
    """Run a module's selected test cases concurrently, since tiny inputs leave cores idle.

    The yielded function takes a test parameter's name and a function of its value, and returns
    a future for each value. Each test then waits on its own future.
    """

    def submit_cases(param_name: str, func: Callable) -> dict[object, Future]:
        tests = [
            item for item in request.session.items if item.module is request.module
        ]
        cases = [
            t.callspec.params[param_name] for t in tests if param_name in t.fixturenames
        ]
        return {case: pool.submit(func, case) for case in dict.fromkeys(cases)}

    pool = ThreadPoolExecutor(max_workers=6)
    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda ddl, rows: create_local_df(spark, rows, ddl)


@pytest.fixture
def table(spark, tmp_path) -> Callable[[str], VersionedTable]:
    """Return a factory that opens this test's versioned tables by name, with no cached state."""
    return lambda name: VersionedTable(spark, str(tmp_path / name))


@pytest.fixture
def bytes_read(spark) -> Callable[[], int]:
    """Return a function that reports the bytes read from files since the test began."""

    def get_total_bytes_read() -> int:
        counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(counter.getBytesRead() for counter in counters)

    baseline = get_total_bytes_read()
    return lambda: get_total_bytes_read() - baseline


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Disable partition coalescing and automatic broadcast joins so small inputs span many tasks."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
