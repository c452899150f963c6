import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockfeed.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.directory import write_directory
from tests.support.golden import GOLDEN_TABLES
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Test queries are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:+IgnoreUnrecognizedVMOptions "
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:+ExitOnOutOfMemoryError"
            ),
            "spark.sql.ui.explainMode": "simple",
            # AQE would coalesce tiny inputs into one partition and hide partition boundary bugs.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # The DST gap at 02:00 on 2019-03-10 exposes time zone conversions of wall-clock times.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(sample_root: str) -> str:
    return f"{sample_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(sample_root: str) -> str:
    return f"{sample_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("golden"), **GOLDEN_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stock_dir(tmp_path) -> Path:
    """Write the golden tables in the stock system's dBASE directory layout."""
    folder = write_directory(tmp_path / "stock system", GOLDEN_TABLES)
    (folder / "T2_BRA.ndx").write_text("another file")
    return folder


@pytest.fixture
def exports_dir(tmp_path) -> Path:
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "products.txt").write_text(
        GOLDEN_TABLES["shop_exports"][0]["body"]
    )
    return tmp_path / "exports"
