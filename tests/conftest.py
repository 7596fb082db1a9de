"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
(and ``odd``, a small copy with NULLs, repeats and repeated keys) comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("stagemerge-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stagemerge-tests-"))
    yield session
    session.stop()


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_same_bag(frame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The DataFrame and the SQL return the same rows, counting repeats."""
    got = frame.toArrow()
    want = con.execute(sql).to_arrow_table()
    assert [c.lower() for c in got.column_names] == [c.lower() for c in want.column_names]
    con.register("got_rows", got)
    con.register("want_rows", want)
    missing = con.execute("SELECT count(*) FROM (SELECT * FROM want_rows EXCEPT ALL "
                          "SELECT * FROM got_rows)").fetchall()[0][0]
    extra = con.execute("SELECT count(*) FROM (SELECT * FROM got_rows EXCEPT ALL "
                        "SELECT * FROM want_rows)").fetchall()[0][0]
    assert (missing, extra) == (0, 0), f"{missing} rows missing, {extra} unexpected"
    assert got.num_rows == want.num_rows
    return got.num_rows
