import os
from pathlib import Path

import pytest

from jobsieve.session import build_session
from jobsieve.sources.files import Folder
from jobsieve.sources.lake import Lake
from tests.awkward import write_tables
from tests.support import Stopped


@pytest.fixture(scope="session")
def spark():
    # Use a UTC offset that is not a whole hour to expose results that depend on the session time zone.
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the directory of sample tables, which contains about 1,300 Silver postings."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, tables) -> str:
    """Return a directory of small edge-case tables with the same schemas as the sample tables."""
    folder = tmp_path_factory.mktemp("awkward")
    write_tables(folder, like=Path(tables))
    return str(folder)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes one write to a table fail after staging its files but before committing them."""

    def inject_failure(table, after_writes: int = 0) -> None:
        original_write_text = Folder.write_text
        countdown = iter(range(after_writes, -1, -1))

        def failing_write_text(folder: Folder, name: str, text: str) -> None:
            target_path = Path(
                folder.absolute_path, name.partition("/")[0].removeprefix("_")
            )
            if target_path == Path(table.path) and next(countdown, None) == 0:
                raise Stopped(table.path)
            original_write_text(folder, name, text)

        monkeypatch.setattr(Folder, "write_text", failing_write_text)

    return inject_failure
