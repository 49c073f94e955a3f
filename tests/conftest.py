from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
INPUT_TABLES = ["song_data", "log_data", "log_lines", "stored_users", "stored_songs"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starmart-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        # A zone far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="starmart-test-")


def root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(root_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)
