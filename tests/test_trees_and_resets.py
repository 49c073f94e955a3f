"""Loading from raw JSON trees, staging by a table spec, resets and bucketed writes."""

from __future__ import annotations

import datetime
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import root
from rows import EVENT_DEFAULTS, SONG_DEFAULTS, events, songs
from starmart.operators.match import near_misses
from starmart.plans import star
from starmart.plans.common import JsonTrees
from starmart.schema import STAGED_EVENTS, Column, TableSpec
from starmart.sources.logs import stage_by_spec
from starmart.sources.sinks import write_bucketed


def put(folder: str, path: str, *records: dict) -> None:
    target = os.path.join(folder, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8") as out:
        out.writelines(json.dumps({k: v for k, v in r.items() if k != "source_path"}) + "\n" for r in records)


def test_json_trees_load_wherever_they_are(spark, scratch_dir):
    facts = []
    for name in ("plain", "_hidden parent+1/song_data"):
        folder = f"{scratch_dir}/{name}"
        song = {**SONG_DEFAULTS, "title": "Sång", "duration": 218.93179}
        put(folder, "song_data/A/B/C/one.json", song)
        put(folder, "song_data/A/.ipynb_checkpoints/one.json", {**song, "song_id": "SO0"})
        put(folder, "song_data/_old=1/one.json", {**song, "song_id": "SO00"})
        play = {**EVENT_DEFAULTS, "song": "Sång", "artist": "Band", "length": 218.93179}
        put(folder, "log_data/2018/11/a.json", play, play, {**play, "page": "Home"})
        put(folder, "log_data/2019/b.json", {**play, "song": None, "ts": 1})
        facts.append(sorted((r.song_id or "", r.start_time) for r in star.star_from_json_trees(spark, folder).collect()))
    start = datetime.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert facts[0] == facts[1] == [("", datetime.datetime(1970, 1, 1, 0, 0, 0, 1000)), ("SO1", start), ("SO1", start)]


def test_staging_follows_the_table_spec(spark, scratch_dir):
    rows = events(spark, {"length": 269.9, "registration": -0.9, "userId": "77\n"}, {"length": float("nan"), "registration": 1e30, "userId": "8"})
    staged = stage_by_spec(rows, STAGED_EVENTS, f"{scratch_dir}/a")
    assert staged.schema == STAGED_EVENTS.schema
    assert {(r.length, r.registration, r.userid) for r in staged.collect()} == {(Decimal(269), Decimal(0), None), (None, None, 8)}
    spec = TableSpec("t", (Column("LENGTH", T.FloatType()), Column("ts", T.DateType())))
    found = stage_by_spec(events(spark, {"length": 0.1, "ts": -1}, {"length": 1e300, "ts": None}), spec, f"{scratch_dir}/b")
    assert {(r.LENGTH and round(r.LENGTH, 6), r.ts) for r in found.collect()} == {(0.1, datetime.date(1969, 12, 31)), (None, None)}


def test_reset_reloads_the_same_rows(spark):
    rows = {r.table_name: tuple(r)[1:] for r in star.reset_star_tables(spark, root("sf0.001")).collect()}
    counts = {r.table_name: r.rows for r in star.table_row_counts(spark, root("sf0.001")).collect()}
    assert rows == {name: (n, 0, n) for name, n in counts.items()}


def test_near_misses_take_the_nearest_length(spark):
    known = songs(spark, {"song_id": "S2", "duration": 200.5}, {"song_id": "S1", "duration": 199.0}, {"song_id": "S0", "duration": 202.0})
    artists = known.select("artist_id", "artist_name").distinct()
    play = {"song": " TUNE", "artist": "band ", "length": 200.0}
    looked_up = events(spark, play, play, {**play, "length": 204.0}, {**play, "song": "Tu ne"}).withColumn("song_id", F.lit(None).cast("string"))
    assert [tuple(r) for r in near_misses(looked_up, known, artists, 1.0).collect()] == [(" TUNE", "band ", 200.0, "S2", "AR1", -0.5, 2)]


def test_bucketed_rows_without_a_key_spread_and_joins_stay_local(spark, scratch_dir):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, F.col("id").cast("string")).alias("k"))
    for name in ("left", "right"):
        write_bucketed(rows, f"spread_{name}", "k", 4, f"{scratch_dir}/{name}")
    stored = spark.table("spread_left")
    files = stored.where("k IS NULL").select(F.input_file_name()).distinct().count()
    assert files == 8 and stored.where("k = '8'").count() == 1
    joined = stored.hint("merge").join(spark.table("spread_right"), "k")
    assert joined.count() == 2000
    assert "Exchange hashpartitioning(k" not in joined._jdf.queryExecution().executedPlan().toString()


def test_every_style_loads_json_trees_and_reports_its_tables(spark, scratch_dir):
    put(scratch_dir, "song_data/A/one.json", {**SONG_DEFAULTS, "title": "Tune"}, {**SONG_DEFAULTS, "title": "Tune", "song_id": "SO2"})
    play = {**EVENT_DEFAULTS, "song": "Tune", "artist": "Band", "length": 200.0}
    put(scratch_dir, "log_data/a.json", play, {**play, "level": "paid"}, {**play, "song": "Other", "ts": 1})
    report = {(r.load_name, r.table_name): (r.row_count, r.repeated_keys) for r in star.star_loads_from_trees(spark, scratch_dir).collect()}
    assert len(report) == 15 and report["lake", "songplays"] == (4, None) and report["warehouse", "songplays"] == (4, 0)
    # Both songs have the artist and length of both plays; the third play has no song.
    assert report["hourly", "songplays"] == (5, 3) and report["hourly", "time"] == (5, 3)
    assert report["lake", "users"] == (2, 1) and report["lake", "time"] == (2, 0) and report["warehouse", "time"] == (1, 0)


def test_json_trees_are_read_once(spark, scratch_dir):
    put(scratch_dir, "song_data/A/one.json", SONG_DEFAULTS)
    put(scratch_dir, "log_data/a.json", EVENT_DEFAULTS)
    trees = JsonTrees(spark, scratch_dir)
    assert trees.file_counts() == {"song_data": 1, "log_data": 1}
    put(scratch_dir, "song_data/A/two.json", SONG_DEFAULTS)
    assert trees.songs.count() == trees.records.count() == 1
