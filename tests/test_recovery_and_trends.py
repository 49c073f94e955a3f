"""Loads that were stopped half way, raw lines that aren't one JSON object, and the listener
and artist trends, each with results written by hand.  All rows are made up."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest
from rows import EVENT_DEFAULTS, events

from starmart.functions.events import user_id_int
from starmart.operators import learning, reports
from starmart.schema import LOG_FIELDS

DAY = 24 * 3600 * 1000
START = 1740960000000  # Monday 2025-03-03, 00:00 UTC


def _stored(spark, target):
    return sorted(r.id for r in spark.read.parquet(target).collect())


def _line(**changes):
    event = {name: EVENT_DEFAULTS[name] for name, _ in LOG_FIELDS}
    return json.dumps(event | changes)


def test_user_id_is_digits_only(spark):
    df = spark.createDataFrame([("77",), ("77\n",), ("",), ("7a",), (None,)], "userId string")
    assert [r[0] for r in df.select(user_id_int()).collect()] == [77, None, None, None, None]


def test_retention_counts_only_weeks_that_are_over(spark):
    registered = float(START - DAY)  # a Sunday: the week of Monday 2025-02-24
    play = lambda user, day, **more: {"userId": user, "ts": START + day * DAY, "registration": registered, **more}
    rows = events(
        spark, play("1", 0), play("1", 8), play("1", 8), play("2", 1), play("2", 16, registration=None),
        play("3", 15), play("", 22), play("4", 0, page="Home"),
    )
    found = sorted(tuple(r) for r in reports.listener_retention(rows).collect())
    week = date(2025, 2, 24)
    # Listener 1 has three full weeks until the last play, 2 has three, 3 has one.
    assert found == [(week, 0, 3, 3, 1.0), (week, 1, 2, 1, 0.5), (week, 2, 2, 1, 0.5)]


def test_artist_trend_averages_over_calendar_days(spark):
    rows = [("A", 0)] * 2 + [("A", 1)] + [("B", 8)] + [(None, 9)]
    identified = spark.createDataFrame([(a, START + d * DAY) for a, d in rows], "artist_id string, ts long")
    artists = spark.createDataFrame([("A", "Ann"), ("B", "Bob")], "artist_id string, artist_name string")
    found = {(r.artist_id, r.day.day): (r.plays, round(r.avg_7d, 6)) for r in reports.artist_daily_trend(identified, artists).collect()}
    assert found == {
        ("A", 3): (2, 2.0), ("A", 4): (1, 1.5), ("A", 5): (0, 1.0), ("A", 6): (0, 0.75), ("A", 7): (0, 0.6),
        ("A", 8): (0, 0.5), ("A", 9): (0, round(3 / 7, 6)), ("A", 10): (0, round(1 / 7, 6)), ("B", 11): (1, round(1 / 7, 6)),
    }


def test_ranks_that_do_not_converge_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("c", "b", 1.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError, match="converge"):
        learning.pagerank(edges, max_iter=2)
