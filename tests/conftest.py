import os
import re
from contextlib import contextmanager
from pathlib import Path

import pytest

from portledger import workspace
from portledger.session import build_session, override_sql_conf
from portledger.sources import stored_table
from tests.rough_data import write_empty_copy, write_dirty_copy
from tests.support import collect_rows, write_table


@pytest.fixture(scope="session")
def spark():
    """Create a session that is deliberately not in UTC, since no result may depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins, as if every table were too large to broadcast."""
    with override_sql_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    target_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(data_dir), target_dir)
    return str(target_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    target_dir = tmp_path_factory.mktemp("empty")
    write_empty_copy(Path(small_dir), target_dir)
    return str(target_dir)


@pytest.fixture
def stop_at_marker(monkeypatch):
    """Inside `with stop_at_marker(pattern)`, fail a batch between writing its rows and a matching commit marker."""

    @contextmanager
    def inject_failure(pattern: str):
        def create_marker_or_fail(spark, file_path):
            if re.search(pattern, file_path):
                raise InterruptedError(file_path)
            workspace.create_marker(spark, file_path)

        with monkeypatch.context() as patch:
            patch.setattr(stored_table, "create_marker", create_marker_or_fail)
            yield

    return inject_failure


@pytest.fixture
def deliver(spark, tmp_path):
    """`deliver(job, table_name, rows)` appends any rows as one new file, runs the job and returns its sorted output."""
    write_table(
        tmp_path,
        "oui_registry_lines",
        [(1, "00000C (base 16) Maker"), (2, "0A0000 (base 16) ")],
    )
    part_numbers = iter(range(99))

    def append_and_run(job, table_name, rows, **options):
        if rows:
            write_table(tmp_path, table_name, rows, f"part-{next(part_numbers)}")
        return sorted(
            collect_rows(job(spark, str(tmp_path), output=f"{tmp_path}/out", **options))
        )

    return append_and_run
