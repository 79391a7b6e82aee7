import os
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from fitsync.session import build_session
from fitsync.sync.options import RunOptions
from fitsync.sync.run import materialize_extract, run_sync
from fitsync.sync.store import SyncStore
from tests.awkward import generate_edge_case_tables
from tests.support import records, write_tables
from tests.syncing import accept_all

# Pickle by value because receivers defined in the tests run on the executors.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry each failed task once, since tasks are also retried on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "10000",
            "spark.driver.memory": "6g",
            # Use neither UTC nor Europe/Rome, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return SyncStore(spark, str(tmp_path / "store"))


@pytest.fixture
def extract(spark):
    return lambda *rows: materialize_extract(records(spark, *rows))


@pytest.fixture
def sync(store):
    def run(extract, receiver=accept_all, **options):
        return run_sync(
            extract, store, receiver, RunOptions(**{"audit": False, **options})
        )

    return run
