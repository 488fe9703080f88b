from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_rows import write_with_awkward_rows, write_without_rows
from tripflow.session import build_session
from tripflow.sinks.catalog import create_namespace


def get_test_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "3g",
        # Disable the optimizing JIT compiler: its overhead outweighs the gains for short queries on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tripflow-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "awkward").split(",")
)
def data_dir(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a dataset path: ``awkward`` (smallest sample plus edge cases), ``empty`` tables, or a named sample."""
    samples_dir = get_test_data_dir()
    write_dataset = {
        "awkward": write_with_awkward_rows,
        "empty": write_without_rows,
    }.get(request.param)
    if write_dataset is None:
        return str(samples_dir / request.param)
    output_dir = tmp_path_factory.mktemp(request.param)
    write_dataset(samples_dir / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def namespace(spark: SparkSession, tmp_path: Path) -> str:
    name = f"test_{uuid.uuid4().hex[:12]}"
    create_namespace(spark, name, str(tmp_path / name))
    return name
