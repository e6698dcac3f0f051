"""Shared Spark session and source data fixtures."""

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from marquee.operators.skew import MIN_HOT_ROWS_SETTING
from marquee.session import build_session
from tests.tables import SMALL_SOURCE_ROWS, generate_edge_case_tables, write_source

pytest.register_assert_rewrite("tests.comparing")

MAX_CONCURRENT_TESTS = 6
SHARED_FIXTURES = {
    "spark",
    "splitting_spark",
    "data",
    "make_source",
    "small",
    "awkward",
    "empty",
}
SHARED_FIXTURES |= {"sizing_spark"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session with task retries and a non-UTC time zone, which must not affect results."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # Planning and codegen dominate the runtime of thousands of tiny queries.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark) -> SparkSession:
    """Return a session that simulates large tables: no auto-broadcast, low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_HOT_ROWS_SETTING, "2")
    return session


@pytest.fixture(scope="session")
def data() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as ``"sf0.01"`` to its dataset directory."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def make_source(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the small dataset with table overrides and returns its path."""
    return lambda **overrides: write_source(
        tmp_path_factory.mktemp("source"), SMALL_SOURCE_ROWS | overrides
    )


@pytest.fixture(scope="session")
def small(make_source) -> str:
    return make_source()


@pytest.fixture(scope="session")
def awkward(make_source) -> str:
    return make_source(**generate_edge_case_tables(seed=7))


@pytest.fixture(scope="session")
def empty(make_source) -> str:
    return make_source(**dict.fromkeys(SMALL_SOURCE_ROWS, []))


@pytest.fixture
def folder(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def any_source(request) -> str:
    """Parametrize a test over the largest, edge-case and empty datasets."""
    return _resolve_source_fixture(request, request.param)


@pytest.fixture(scope="module")
def together(request, tmp_path_factory) -> dict[str, Future]:
    """Run a module's tests concurrently, since tiny Spark jobs spend most of their time waiting.

    Applies to tests that need only parameters, shared fixtures and ``folder``. The others, such as
    those that use monkeypatching, run sequentially afterwards. Each test reports its own outcome.
    """

    def resolve_argument(name: str, parameters: dict):
        if name == "folder":
            return str(tmp_path_factory.mktemp("test") / "output")
        if name == "any_source":
            return _resolve_source_fixture(request, parameters[name])
        return parameters[name] if name in parameters else request.getfixturevalue(name)

    futures = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_TESTS) as pool:
        for test in request.session.items:
            parameters = test.callspec.params if hasattr(test, "callspec") else {}
            arg_names = inspect.signature(test.function).parameters
            fixtures = arg_names.keys() - parameters.keys() - {"folder"}
            if (
                test.module is request.module
                and fixtures
                and fixtures <= SHARED_FIXTURES
            ):
                arguments = [resolve_argument(name, parameters) for name in arg_names]
                futures[test.nodeid] = pool.submit(test.function, *arguments)
    return futures


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Report the outcome of a test that :func:`together` has already run."""
    if future := pyfuncitem.funcargs.get("together", {}).get(pyfuncitem.nodeid):
        future.result()
        return True
    return None


def _resolve_source_fixture(request, name: str) -> str:
    is_scale_factor = name.startswith("sf")
    return (
        request.getfixturevalue("data")(name)
        if is_scale_factor
        else request.getfixturevalue(name)
    )
