from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import replace
from pathlib import Path
from types import ModuleType

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests import hospital
from tests.support import large_table_routes, write_tables
from wardledger.session import build_session
from wardledger.sources.batch_store import BatchTable

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=6,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": "20",
    }
    session = build_session("wardledger-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return hospital.make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def compacting_early(monkeypatch) -> Callable[..., None]:
    """Return a helper that patches the given modules' batch tables to compact after two batches."""

    def patch_modules(*modules: ModuleType) -> None:
        for module in modules:
            for name, table in vars(module).items():
                if isinstance(table, BatchTable) and table.compact_every > 2:
                    monkeypatch.setattr(module, name, replace(table, compact_every=2))

    return patch_modules


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_table_routes(spark):
        yield
