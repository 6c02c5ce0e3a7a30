import os
from itertools import count

import pytest

from keyloom import KeyedTable, build_session
from keyloom.operators.skew import HOT_ROWS_SETTING
from tests.support import make_entries_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"}
    # Retry failed tasks, as a cluster would.
    session = build_session("keyloom tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-data code paths on small inputs: no broadcasts, many partitions, hot keys.

    It also uses non-default values for settings that must not affect results.
    """
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.maxConcurrentOutputFileWriters": "0",
        HOT_ROWS_SETTING: "2",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for keyed tables, either unwritten or populated from a dict with the given key and value types."""
    table_ids = count()

    def make_table(entries=None, types=("bigint", "string"), segments=2):
        table = KeyedTable(spark, str(tmp_path / f"table{next(table_ids)}"), segments)
        if entries is not None:
            table.upsert(make_entries_df(spark, entries, types), distinct=True)
        return table

    return make_table
