import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martwright.runtime import RECOMMENDED_SETTINGS, get_shared_folder
from martwright.sources.parquet_tables import Folder
from tests import awkward_data


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in a non-UTC time zone with daylight saving, to catch time zone dependencies.

    Failed tasks are retried, as on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic sample dataset and the small edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def like_large_data(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def like_a_cluster(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    """Simulate a cluster by initializing the session's shared folder and patching in a fake master URL."""
    get_shared_folder(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://nowhere:7077")


@pytest.fixture
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Split even tiny files into multiple input partitions."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
