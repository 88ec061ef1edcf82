import os
from pathlib import Path

import pytest

from sirengrid.session import build_session
from tests import odd_exports
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "sirengrid-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return odd_exports.build_exports()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows) -> str:
    return write_exports(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))
