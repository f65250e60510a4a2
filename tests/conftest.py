from __future__ import annotations

import os

import pytest

from trafficsift import build_session

pytest.register_assert_rewrite("tests.compare")


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a half-hour UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return get_data_dir("sf0.01")
