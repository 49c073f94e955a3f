"""Listeners over time, misspelt titles and differences between stored facts, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import bag, root
from rows import events
from starmart.operators import copies, listening
from starmart.operators.reports import distinct_events
from starmart.operators.titles import closest_titles, folded
from starmart.plans.listening import match_misspelt_titles

DAY = listening.DAY_MS


def test_upgrades_count_open_cases(spark):
    rows = events(
        spark,
        {"userId": "1", "ts": 0}, {"userId": "1", "ts": DAY, "level": "paid"}, {"userId": "1", "ts": 2 * DAY},
        {"userId": "2", "ts": 0}, {"userId": "2", "ts": 3 * DAY - 1, "level": "paid"},
        {"userId": "3", "ts": 0, "level": "free"}, {"userId": "3", "ts": 0, "level": "paid"},  # paid from the start
        {"userId": "4", "ts": 3 * DAY},  # watched for no time
        {"userId": "5", "ts": 0},  # still free when the last event is logged
        {"userId": "", "ts": 90 * DAY, "level": "paid"},
    )
    got = [tuple(r) for r in listening.time_to_upgrade(rows.union(rows)).orderBy("day").collect()]
    assert got == [(1, 3, 1, pytest.approx(2 / 3)), (2, 2, 1, pytest.approx(1 / 3))]
    assert listening.time_to_upgrade(rows.limit(0)).collect() == []


def test_reactions_belong_to_the_play_before(spark):
    at = lambda ts, item, page="NextSong", song=None, session=1: {"ts": ts, "itemInSession": item, "page": page, "song": song, "sessionId": session}
    rows = events(
        spark,
        at(0, 0, "Thumbs Up"),  # nothing was played yet
        at(1, 1, song="A"), at(2, 2, "Home"), at(3, 3, "Thumbs Up"),
        at(10**9, 4, "Add to Playlist"),  # much later, still the same session
        at(10**9 + 1, 5, song="C"), at(10**9 + 1, 5, song="B"), at(10**9 + 1, 5, song=None), at(10**9 + 1, 5, "Thumbs Down"),
        at(10**9 + 1, 6, "Thumbs Down"),
        at(10**9 + 2, 7, song=None), at(10**9 + 3, 8, "Thumbs Up"),  # a play without a song
        at(5, 5, "Thumbs Up", session=2),
    )
    identified = rows.filter("page = 'NextSong'").withColumn("song_id", F.col("song"))
    got = {tuple(r) for r in listening.song_reactions(rows, identified).collect()}
    assert got == {("A", 1, 1, 1, 1), ("B", 1, 0, 1, 0), ("C", 1, 0, 0, 0)}


@pytest.mark.parametrize("min_sessions", [1, 2, 4])
def test_songs_heard_together_equals_counting_all_pairs(spark, min_sessions):
    rng = random.Random(5)
    sessions = {n: rng.sample("abcdefghijkl", rng.choice([1, 2, 3, 4, 12])) for n in range(25)}
    heard = spark.createDataFrame([(n, s) for n, songs in sessions.items() for s in songs], "session_id long, song_id string")
    single = Counter(s for songs in sessions.values() for s in songs)
    pairs = Counter(p for songs in sessions.values() for p in combinations(sorted(songs), 2))
    want = [(a, b, n, single[a], single[b], n * 25 / (single[a] * single[b])) for (a, b), n in pairs.items() if n >= min_sessions]
    got = listening.songs_heard_together(heard, min_sessions).collect()
    assert want and bag(got) == bag(want)


def test_returning_listeners_come_from_daily_summaries(spark):
    days = {date(2024, 11, 5): range(0, 3000), date(2024, 12, 30): range(1000, 4000), date(2024, 12, 31): range(1000, 41000), date(2025, 2, 1): range(9)}
    rows = events(spark, {})
    for day, users in days.items():
        ts = int((datetime(day.year, day.month, day.day) - datetime(1970, 1, 1)).total_seconds() * 1000)
        some = spark.range(users.start, users.stop).select(F.col("id").cast("string").alias("userId"), F.lit(ts).alias("ts"))
        rows = rows.unionByName(some, allowMissingColumns=True)
    daily = listening.daily_artist_listeners(rows.filter("page IS NULL").withColumn("artist_id", F.lit("AR1")))
    got = {r["month"]: r for r in listening.returning_listeners(daily).collect()}
    assert [got[m]["plays"] for m in sorted(got)] == [3000, 43000, 9]
    assert got[date(2024, 11, 1)]["listeners"] == 3000 and got[date(2024, 11, 1)]["returning"] == 0
    assert abs(got[date(2024, 12, 1)]["listeners"] - 40000) < 2000
    assert abs(got[date(2024, 12, 1)]["returning"] - 2000) < 0.05 * 41000
    assert got[date(2025, 2, 1)]["listeners"] == 9 and got[date(2025, 2, 1)]["returning"] == 0  # January is missing
    twice = {r["month"]: r for r in listening.returning_listeners(daily.union(daily)).collect()}
    assert all((twice[m]["listeners"], twice[m]["returning"]) == (got[m]["listeners"], got[m]["returning"]) for m in got)


def all_pairs(songs, titles, max_edits):
    pairs = songs.crossJoin(titles).withColumn("edits", F.levenshtein(folded("song"), folded("title"))).filter(F.col("edits") <= max_edits)
    best = pairs.groupBy("song").agg(F.min("edits").alias("edits"))
    return pairs.join(best, ["song", "edits"]).select("song", "title", "edits", "plays").collect()


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_closest_titles_equal_comparing_all_pairs(spark, max_edits):
    rng = random.Random(max_edits)
    titles = ["", "a", "Ab", "夜の歌", "夜", "la la la la la la", "aaaaaaaaaaaaaaaaaaaa", " Outer ", "outer", "ÉTÉ indien"]
    titles += ["".join(rng.choices("abcd é", k=rng.randint(1, 14))) + rng.choice(["", " (Live)"]) for _ in range(120)]
    played = set()
    for title in titles * 3:
        text = list(title)
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "歌", "a"])
        played.add("".join(text))
    known = spark.createDataFrame([(t,) for t in set(titles)], "title string")
    songs = spark.createDataFrame([(s, n) for n, s in enumerate(sorted(played))], "song string, plays long")
    want = bag(all_pairs(songs, known, max_edits))
    assert want and bag(closest_titles(songs, known, max_edits).collect()) == want


def test_misspelt_titles_of_the_stored_tables(spark):
    titles = spark.read.parquet(root("odd") + "/song_data.parquet").filter(
        "song_id IS NOT NULL AND title IS NOT NULL AND NOT source_path RLIKE '(^|/)[._]'"
    ).select("title").distinct()
    log = spark.read.parquet(root("odd") + "/log_data.parquet").filter("page = 'NextSong' AND song IS NOT NULL")
    songs = log.groupBy("song").agg(F.count(F.lit(1)).alias("plays")).join(titles, F.col("song") == F.col("title"), "left_anti")
    assert bag(match_misspelt_titles(spark, root("odd")).collect()) == bag(all_pairs(songs, titles, 2))


def test_differences_between_stored_copies(spark, scratch_dir):
    schema = "start_time timestamp_ntz, user_id int, level string, song_id string, artist_id string, session_id long, location string, user_agent string"
    row = lambda day, song="S", artist="A", user=1: (datetime(2024, 1, day) if day else None, user, "free", song, artist, 7, None, "agent")
    common = [row(1), row(1), row(2), row(None), row(3, None, "X")]
    facts = {
        "a": common + [row(4, None, "S"), row(5), row(5), row(None, user=None)],
        "same": common[::-1] + [row(None, user=None), row(5), row(4, None, "S"), row(5)],
        "b": common + [row(4, "S", None), row(5), row(6)],
        "empty": [],
    }
    for name, rows in facts.items():
        copies.store_copy(spark.createDataFrame(rows, schema).repartition(3), f"{scratch_dir}/{name}")
    compare = lambda a, b: bag(copies.compare_copies(spark, f"{scratch_dir}/{a}", f"{scratch_dir}/{b}").collect())
    differ = lambda a, b: bag(
        [(*r, facts[a].count(r), facts[b].count(r)) for r in set(facts[a] + facts[b]) if facts[a].count(r) != facts[b].count(r)]
    )
    assert compare("a", "same") == Counter()
    for a, b in (("a", "b"), ("b", "a"), ("a", "empty"), ("empty", "a"), ("empty", "empty")):
        assert compare(a, b) == differ(a, b)
    days = {r["day"] for r in copies.differing_parts(spark, f"{scratch_dir}/a", f"{scratch_dir}/b").collect()}
    assert days == {"2024-01-04", "2024-01-05", "2024-01-06", "none"}  # equal days are never read


def test_storing_a_copy_leaves_no_second_one_in_the_checkpoints(spark, scratch_dir):
    kept = lambda: spark.sparkContext._jsc.sc().getCheckpointDir().get()
    rows = spark.createDataFrame([(datetime(2024, 1, 1), 1, "free", None, None, 1, None, None)], copies.FACT_SCHEMA)
    files = lambda: {str(p) for p in Path(kept().removeprefix("file:")).glob("rdd-*")}
    before = files()
    copies.store_copy(rows, f"{scratch_dir}/copy")
    assert files() == before


def test_copies_of_events_are_merged_by_columns_that_are_not_kept(spark):
    rows = events(
        spark,
        {"ts": 1, "source_path": "log_data/a.json"}, {"ts": 1, "source_path": "log_data/b.json"},  # one event in two files
        {"ts": 1, "firstName": None, "lastName": "Ann"}, {"ts": 1, "firstName": "Ann", "lastName": None}, {"ts": 2},
    )
    merged = distinct_events(rows, ["ts", "page"])
    assert merged.columns == ["ts", "page"]
    assert Counter(r.ts for r in merged.collect()) == {1: 3, 2: 1}
