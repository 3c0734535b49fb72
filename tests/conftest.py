from __future__ import annotations

import os
from contextlib import ExitStack, contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from martwright.folders import Folder
from martwright.session import build_session, create_small_dataframe
from martwright.tables import Warehouse
from tests.conditions import plans_for_large_tables, setting
from tests.made_up import generate_edge_case_tables, write_source, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(setting(spark, name, value))


@pytest.fixture
def as_if_large(spark):
    with plans_for_large_tables(spark):
        yield


@pytest.fixture
def fixed_plans(as_if_large, configure):
    """Use large-table query plans with adaptive query execution disabled."""
    configure("spark.sql.adaptive.enabled", "false")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stopping():
    """Return a context manager that injects a failure between writing a table's files and committing them.

    The first `after` commits to that table succeed.
    """

    @contextmanager
    def fail_before_commit(table_name, after=0):
        original_add_note = Folder.add_note
        commit_counter = count()

        def add_note_or_fail(folder, name, content):
            if (
                folder.path.endswith(f"/{table_name}/versions")
                and next(commit_counter) >= after
            ):
                raise OSError("stopped for the test")
            original_add_note(folder, name, content)

        with patch.object(Folder, "add_note", add_note_or_fail), pytest.raises(
            Exception, match="stopped for the test"
        ):
            yield

    return fail_before_commit


@pytest.fixture(scope="session")
def shop_sources():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_sources(tmp_path_factory):
    """Write each edge-case table as several files, so that duplicates and groups span multiple tasks."""
    source_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        for part in range(3):
            write_source(source_dir, name, rows[part::3], part=f"part-{part}")
    return str(source_dir)


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))
