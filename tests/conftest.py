from __future__ import annotations

import os
from pathlib import Path

import pytest

from spokelake.session import build_session, get_local_spark_conf
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    test_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Executors must not depend on this package, so keep it off their import path.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Results must not depend on the session time zone, so use one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", get_local_spark_conf(8) | test_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(output_dir)
    return str(output_dir)
