from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from starmart.functions import (
    calendar_parts,
    epoch_ms_to_timestamp,
    epoch_ms_to_whole_second,
    file_date,
    is_visible_path,
    md5_bucket,
    session_second_key,
    user_id_int,
    weekday,
)


def test_epoch_conversions_and_hash_key(spark):
    df = spark.createDataFrame([(1541106106796, 139)], "ts long, sid long")
    row = df.select(
        epoch_ms_to_timestamp("ts").alias("t"),
        epoch_ms_to_whole_second("ts").alias("s"),
        F.weekofyear(epoch_ms_to_timestamp("ts")).alias("w"),
        session_second_key("sid", "ts").alias("k"),
    ).first()
    assert row.t == datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert row.s == datetime(2018, 11, 1, 21, 1, 46)
    assert row.w == 44
    assert row.k == "e30eb65b5ce5534fed9764a7996916ec"


def test_hash_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(None, 1), (1541106106796, None)], "ts long, sid long")
    assert [r.k for r in df.select(session_second_key("sid", "ts").alias("k")).collect()] == [None, None]


def test_whole_second_floors_negative_times(spark):
    df = spark.createDataFrame([(-1500,)], "ts long")
    assert df.select(epoch_ms_to_whole_second("ts")).first()[0] == datetime(1969, 12, 31, 23, 59, 58)


def test_weekday_conventions_on_a_sunday(spark):
    df = spark.createDataFrame([(datetime(2018, 11, 25, 12, 0),)], "t timestamp_ntz")
    row = df.select(weekday("t", "mon0"), weekday("t", "sun0"), weekday("t", "sun1")).first()
    assert tuple(row) == (6, 0, 1)


def test_iso_week_keeps_calendar_year(spark):
    df = spark.createDataFrame([(datetime(2018, 12, 31, 8, 0),)], "t timestamp_ntz")
    row = df.select(*calendar_parts("t")).first()
    assert (row.week, row.year, row.month, row.day, row.hour) == (1, 2018, 12, 31, 8)


def test_user_id_parsing(spark):
    df = spark.createDataFrame([("",), ("007",), ("2147483648",), ("12a",), (None,), ("٣",)], "u string")
    assert [r[0] for r in df.select(user_id_int("u")).collect()] == [None, 7, None, None, None, None]


def test_visible_paths_and_file_dates(spark):
    df = spark.createDataFrame(
        [
            ("song_data/A/B/C/TR1.json",),
            ("song_data/A/.ipynb_checkpoints/TR1-checkpoint.json",),
            ("song_data/_tmp/TR2.json",),
            ("log_data/2025/03/2025-03-02-events-01.json",),
        ],
        "p string",
    )
    rows = df.select(is_visible_path("p").alias("v"), file_date("p").alias("d")).collect()
    assert [r.v for r in rows] == [True, False, False, True]
    assert rows[3].d == date(2025, 3, 2) and rows[0].d is None


def test_md5_bucket_matches_python(spark):
    import hashlib

    ids = ["77", "1", "", "12345"]
    df = spark.createDataFrame([(i,) for i in ids], "u string")
    got = [r[0] for r in df.select(md5_bucket("u", 16)).collect()]
    want = [int(hashlib.md5(i.encode()).hexdigest()[:8], 16) % 16 for i in ids]
    assert got == want
