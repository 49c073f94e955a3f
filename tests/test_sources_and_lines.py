from __future__ import annotations

import json
import os

import pytest
from pyspark.sql.utils import AnalysisException
from starmart.schema import LOG_LINE
from starmart.sources import (
    read_log_json,
    read_song_json_tree,
    write_bucketed,
    write_partitioned,
)
from starmart.sources.sinks import sql_over_views, write_in_place, write_small_folders

# Made-up song record and event for the file-reading tests.
SONG = {
    "num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
    "artist_location": "", "artist_name": "Band", "song_id": "SO1", "title": "Tune",
    "duration": 200.5, "year": 0,
}


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_song_tree_skips_checkpoints_and_other_files(spark, scratch_dir):
    _write(f"{scratch_dir}/A/B/C/TR1.json", json.dumps(SONG))
    _write(f"{scratch_dir}/A/B/.ipynb_checkpoints/TR1-checkpoint.json", json.dumps(SONG))
    _write(f"{scratch_dir}/A/notes.txt", "not a song")
    rows = read_song_json_tree(spark, scratch_dir).collect()
    assert len(rows) == 1 and rows[0].source_path.endswith("A/B/C/TR1.json")
    assert rows[0].year == 0 and rows[0].artist_location == "" and rows[0].artist_latitude is None


def test_strict_json_staging_fails_on_broken_line(spark, scratch_dir):
    # A made-up event file whose second line is cut off.
    _write(f"{scratch_dir}/2018/11/2018-11-01-events.json", '{"ts": 1, "userId": "7"}\n{"ts": 2, "user')
    assert read_log_json(spark, scratch_dir).count() == 2
    with pytest.raises(Exception):
        read_log_json(spark, scratch_dir, strict=True).collect()


# Made-up raw lines covering every rejection reason.
GOOD = {
    "artist": None, "auth": "Logged In", "firstName": "Pé", "gender": "M", "itemInSession": 0,
    "lastName": "Q", "length": None, "level": "free", "location": "T, ST", "method": "GET",
    "page": "Home", "registration": 1.0, "sessionId": 5, "song": None, "status": 200,
    "ts": 1541106106796, "userAgent": "a/b", "userId": "7",
}


def _line(**changes) -> str:
    obj = {**GOOD, **changes}
    return json.dumps({k: v for k, v in obj.items() if v != "__drop__"})


LINES = [
    (1, _line(), None),
    (2, "   ", "blank"),
    (3, _line()[:40], "malformed"),
    (4, "[1, 2]", "malformed"),
    (5, _line(userId="__drop__"), "missing_key"),
    (6, _line(userId="__drop__")[:-1] + ', "UserId": "7"}', "missing_key"),
    (7, _line(extra=1), "unknown_key"),
    (8, _line(userId=7), "wrong_type"),
    (9, _line(ts="1541106106796"), "wrong_type"),
    (10, _line(length="long"), "wrong_type"),
    (11, _line(song=None, artist=None), None),
]


def _lines_df(spark):
    return spark.createDataFrame([("f.json", n, text) for n, text, _ in LINES], LOG_LINE)


def test_partitioned_round_trip_keeps_types(spark, scratch_dir):
    df = spark.createDataFrame([("S1", "T", "007", 1999, 1.5), ("S2", "U", "AR2", 0, 2.5)],
                               "song_id string, title string, artist_id string, year int, duration double")
    out = f"{scratch_dir}/songs"
    write_partitioned(df, out, ["year", "artist_id"])
    assert os.path.isdir(f"{out}/year=1999/artist_id=007")
    back = spark.read.schema(df.schema).parquet(out)
    assert sorted(map(tuple, back.select(*df.columns).collect())) == sorted(map(tuple, df.collect()))
    with pytest.raises(AnalysisException):
        write_partitioned(df, out, ["year", "artist_id"])


def test_bucketed_join_has_no_exchange(spark, scratch_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a = spark.range(100).selectExpr("cast(id % 10 as string) as song_id", "id as n")
        b = spark.range(10).selectExpr("cast(id as string) as song_id", "id as t")
        write_bucketed(a, "t_bucket_a", "song_id", 4, f"{scratch_dir}/a")
        write_bucketed(b, "t_bucket_b", "song_id", 4, f"{scratch_dir}/b")
        joined = spark.table("t_bucket_a").join(spark.table("t_bucket_b"), "song_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert joined.count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sql_over_views_binds_parameters(spark):
    df = spark.createDataFrame([("7", 1), ("77", 2)], "userId string, n int")
    out = sql_over_views(spark, {"t_views": df}, "SELECT n FROM t_views WHERE userId = :u", {"u": "77"})
    assert [r.n for r in out.collect()] == [2]


def test_create_and_reset_tables(spark, scratch_dir):
    from starmart.schema import STAR_TABLES
    from starmart.sources import create_tables, reset_tables

    create_tables(spark, STAR_TABLES.values(), "t_star_db", f"{scratch_dir}/db")
    spark.createDataFrame([("S1", "T", "A", 0, 1.0)], STAR_TABLES["songs"].schema).write.insertInto("t_star_db.songs")
    create_tables(spark, STAR_TABLES.values(), "t_star_db", f"{scratch_dir}/db")
    assert spark.table("t_star_db.songs").count() == 1
    reset_tables(spark, STAR_TABLES.values(), "t_star_db", f"{scratch_dir}/db")
    assert spark.table("t_star_db.songs").count() == 0
    assert spark.table("t_star_db.songplays").schema == STAR_TABLES["songplays"].schema


def test_inferred_song_tree(spark, scratch_dir):
    _write(f"{scratch_dir}/A/TR1.json", json.dumps(SONG))
    row = read_song_json_tree(spark, scratch_dir, infer=True).first()
    assert row.title == "Tune" and row.source_path.endswith("A/TR1.json")


def test_partitioned_write_splits_a_hot_value(spark, scratch_dir):
    rows = [(i, 0 if i < 900 else 1990 + i % 5, "A" if i < 900 else f"B{i % 7}") for i in range(1000)]
    df = spark.createDataFrame(rows, "n int, year int, artist_id string")
    out = f"{scratch_dir}/hot"
    write_partitioned(df, out, ["year", "artist_id"], partitions=4)
    hot_files = [f for f in os.listdir(f"{out}/year=0/artist_id=A") if f.endswith(".parquet")]
    assert len(hot_files) > 1
    back = spark.read.schema(df.schema).parquet(out)
    assert sorted(map(tuple, back.select(*df.columns).collect())) == sorted(rows)


def test_event_json_glob_with_inferred_schema(spark, scratch_dir):
    # Made-up event lines in two daily files.
    _write(f"{scratch_dir}/2018/11/2018-11-01-events.json", '{"ts": 1, "userId": "7", "page": "NextSong"}\n')
    _write(f"{scratch_dir}/2018/11/2018-11-02-events.json", '{"ts": 2, "userId": "", "page": "Home"}\n')
    rows = read_log_json(spark, f"{scratch_dir}/2018/11/*-events.json", infer=True).collect()
    assert sorted((r.ts, r.userId, r.page) for r in rows) == [(1, "7", "NextSong"), (2, "", "Home")]
    assert all(r.source_path.endswith("-events.json") for r in rows)


def _folders(path):
    return sorted(os.path.relpath(folder, path) for folder, _, files in os.walk(path) if any(f.endswith(".parquet") for f in files))


def test_small_folders_equal_those_of_spark(spark, scratch_dir):
    values = ["AR1", "007", "", None, "a/b=c%d", "é [x] {y}", "q?'*#\"\\:^"]
    df = spark.createDataFrame([(n, n % 2, v) for n, v in enumerate(values * 2)], "n int, year int, artist_id string")
    write_partitioned(df, f"{scratch_dir}/a", ["year", "artist_id"])
    write_small_folders(df, f"{scratch_dir}/b", ["year", "artist_id"])
    assert _folders(f"{scratch_dir}/a") == _folders(f"{scratch_dir}/b")
    a, b = (sorted(map(repr, spark.read.schema(df.schema).parquet(f"{scratch_dir}/{name}").collect())) for name in "ab")
    assert a == b and len(a) == 14
    with pytest.raises(AnalysisException):
        write_small_folders(df, f"{scratch_dir}/b", ["year", "artist_id"])


def test_writing_in_place_neither_moves_nor_sorts_rows(spark, scratch_dir):
    df = spark.range(0, 1000, 1, 4).selectExpr("id", "id % 3 AS month")
    write_in_place(df, f"{scratch_dir}/a", ["month"])
    assert [len(os.listdir(f"{scratch_dir}/a/month={m}")) for m in range(3)] == [8, 8, 8]  # with checksums
    month = [r.id for r in spark.read.parquet(f"{scratch_dir}/a/month=0").collect()]
    assert sorted(month) == list(range(0, 1000, 3))
    write_in_place(df.filter("month = 1").limit(5), f"{scratch_dir}/a", ["month"], mode="overwrite")
    assert spark.read.parquet(f"{scratch_dir}/a").count() == 1000 - 333 + 5


def test_repetitive_rows_take_little_space(spark, scratch_dir):
    rows = spark.range(0, 200_000, 1, 1).selectExpr("id", "concat('SO', id % 150) AS song_id", "0 AS month")
    write_in_place(rows, f"{scratch_dir}/a", ["month"])
    files = [f"{scratch_dir}/a/month=0/{f}" for f in os.listdir(f"{scratch_dir}/a/month=0") if f.startswith("part-")]
    assert sum(map(os.path.getsize, files)) < 40_000
    assert spark.read.parquet(f"{scratch_dir}/a").distinct().count() == 200_000
