"""Merging late event lines into stored tables: the partitioned lake, the listeners' history, the
users of a stream, and hourly runs that are tried again.  All names and events are made up."""

from __future__ import annotations

import glob
import itertools
import time

import pytest

from rows import events, songs
from starmart.plans import history, star
from starmart.schema import LOG_LINE

MARCH, APRIL, MAY = 1_741_000_000_000, 1_744_000_000_000, 1_747_000_000_000


def _root(spark, folder, *played):
    songs(spark, {"title": "Tune"}).write.parquet(f"{folder}/in/song_data.parquet")
    events(spark, *played).write.parquet(f"{folder}/in/log_data.parquet")
    return f"{folder}/in"


def _lines(spark, *raw, path="late.json"):
    return spark.createDataFrame([(path, n, text) for n, text in enumerate(raw, 1)], LOG_LINE)


def _files(lake_dir, month):
    return sorted(glob.glob(f"{lake_dir}/songplays/year=2025/month={month}/*.parquet"))


def _months(spark, lake_dir):
    return sorted((r.month, r.user_id) for r in star.read_lake_fact(spark, lake_dir).collect())


@pytest.fixture
def small_lake(spark, scratch_dir):
    root = _root(spark, scratch_dir, {"song": "Tune", "ts": MARCH}, {"song": "Tune", "ts": APRIL})
    star.build_lake_star(spark, root, f"{scratch_dir}/lake")
    return f"{scratch_dir}/lake"


def _versions(spark, df):
    return sorted((r.user_id, r.level, r.valid_from.day, r.valid_to and r.valid_to.day, r.plays) for r in df.collect())


def test_a_retried_hourly_run_adds_every_row_once(spark, scratch_dir):
    root = _root(spark, scratch_dir, *[{"song": "Tune", "ts": MARCH + k, "sessionId": k} for k in range(20)])
    database = "starmart_retry_test"
    args = (spark, root, f"{scratch_dir}/hourly", database)
    assert star.run_hourly_load(*args, run_id="one").count() == 20
    # As if the first try of the next run had stopped after committing five rows.
    spark.sql(f"INSERT INTO {database}.songplays PARTITION (run_id = 'two') SELECT * EXCEPT (run_id) FROM {database}.songplays LIMIT 5")
    assert star.run_hourly_load(*args, run_id="two").count() == 40
    assert star.run_hourly_load(*args, run_id="two").count() == 40
