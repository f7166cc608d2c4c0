"""Shared fixtures: one local Spark session and the folder of stored tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session

TABLES = ("postings", "posting_lines", "articles", "article_dump", "corpus_lines",
          "people_lines", "vocabulary")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    session = build_session("local[*]", "quarry-tests", shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="quarry-test-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables of ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        if os.path.exists(f"{root}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con
