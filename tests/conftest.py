"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views over it."""

from __future__ import annotations

import os
import tempfile

import pytest

from jobsight.session import build_session

TABLES = ["raw_postings", "job_pages", "listing_pages", "link_files", "vocab_terms", "term_groups",
          "currency_rates"]


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so a private folder serves as the shared checkpoint folder.
    folder = tempfile.mkdtemp(prefix="jobsight-test-")
    session = build_session("local[8]", conf={"spark.sql.shuffle.partitions": "8",
                                              "spark.driver.memory": "8g",
                                              "spark.checkpoint.dir": folder})
    yield session


def duck_views(folder: str):
    """A DuckDB connection with every project table of folder registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    con = duck_views(sf001)
    yield con
    con.close()
