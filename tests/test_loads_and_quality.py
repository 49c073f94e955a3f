from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rows import songs
from starmart.operators import dims, quality
from starmart.plans.loads import rematch_plays
from starmart.schema import SONGPLAYS, STORED_USERS

USER_COLS = ["user_id", "first_name", "last_name", "gender", "level"]


def _users(spark, rows):
    return spark.createDataFrame(rows, STORED_USERS)


def _model_upsert(stored: dict, batch: list) -> dict:
    """Row-by-row model: insert new users from their first row, update only the level."""
    out = {k: dict(v) for k, v in stored.items()}
    for r in sorted(batch, key=lambda r: (r["ts"], r["sessionId"], r["itemInSession"], r["source_path"])):
        if r["user_id"] not in out:
            out[r["user_id"]] = {c: r[c] for c in USER_COLS}
        else:
            out[r["user_id"]]["level"] = r["level"]
    return out


def _batch(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append(
            {
                "user_id": rnd.randint(1, 6),
                "first_name": rnd.choice(["Ann", "Bo"]),
                "last_name": rnd.choice(["Lee", "Kim"]),
                "gender": rnd.choice(["F", "M", None]),
                "level": rnd.choice(["free", "paid", None]),
                "ts": i * 10,
                "sessionId": 1,
                "itemInSession": i,
                "source_path": "f.json",
            }
        )
    return rows


def test_checks_fail_on_seeded_faults(spark):
    empty = spark.createDataFrame([], "k string")
    report = quality.check_not_empty({"songplays": empty, "users": spark.range(2)})
    with pytest.raises(quality.QualityCheckError, match="songplays"):
        quality.raise_on_failure(report, ["songplays", "users"])
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    assert quality.check_primary_key(keys, "t", ["k"]).first().observed == 2
    assert quality.check_not_null(keys, "t", ["k"]).first().observed == 1
    child = spark.createDataFrame([("a",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    fk = quality.check_foreign_key(child, "c", "k", parent, "k").first()
    assert (fk.observed, fk.passed) == (1, False)
    wide = spark.createDataFrame([("é" * 128 + "x",), ("x" * 256,)], "s string")
    row = quality.check_max_length(wide, "t", ["s"], 256).first()
    assert (row.observed, row.passed) == (1, False)


def test_checks_pass_on_clean_input(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    report = (
        quality.check_not_empty({"t": df})
        .unionByName(quality.check_primary_key(df, "t", ["k"]))
        .unionByName(quality.check_not_null(df, "t", ["k"]))
        .unionByName(quality.check_foreign_key(df, "t", "k", df, "k"))
    )
    assert quality.raise_on_failure(report).filter(~F.col("passed")).count() == 0


def test_second_rematch_fills_nothing_and_keeps_stored_ids(spark, scratch_dir):
    recs = songs(spark, {"song_id": "S1", "title": "Tune", "artist_name": "Band", "duration": 200.0})
    rows = [(1, "S9", "AR9"), (2, None, None), (3, None, None)]
    fact = spark.createDataFrame(rows, "songplay_id long, song_id string, artist_id string")
    missing = [c for c in SONGPLAYS.schema if c.name not in fact.columns]
    fact.select("*", *[F.lit(None).cast(c.dataType).alias(c.name) for c in missing]).write.parquet(f"{scratch_dir}/songplays")
    played = [(2, "Tune", "Band", 200.0), (3, "Tune", "Band", 201.0)]
    spark.createDataFrame(played, "songplay_id long, song string, artist string, length double").write.parquet(f"{scratch_dir}/unidentified")

    def rematch():
        found = rematch_plays(spark, scratch_dir, dims.songs_first(recs), dims.artists_first(recs))
        return sorted((r.songplay_id, r.song_id, r.rematched) for r in found.collect())

    assert rematch() == [(1, "S9", False), (2, "S1", True), (3, None, False)]
    assert rematch() == [(1, "S9", False), (2, "S1", False), (3, None, False)]
