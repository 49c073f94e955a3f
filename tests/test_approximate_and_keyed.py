"""Approximate reports stay within their stated error bounds of the exact answers, and the
keyed fact equals its definition apart from the open order of its keys."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from conftest import bag, duck, root
from starmart.operators import learning
from starmart.plans import events, matching, star
from starmart.plans.common import SQL_LOOKUP, SQL_PLAYS, SQL_USER_INT


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 2 if exact < 40 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_listeners_per_song(spark, scale):
    data = root(scale)
    got = {r.song_id: (r.plays, r.listeners) for r in matching.approx_distinct_listeners_per_song(spark, data).collect()}
    exact = duck(data).execute(
        f"""SELECT song_id, count(*), count(DISTINCT CASE WHEN userId <> '' THEN userId END)
        FROM {SQL_LOOKUP} WHERE song_id IS NOT NULL GROUP BY song_id"""
    ).fetchall()
    assert set(got) == {r[0] for r in exact}
    for song, plays, listeners in exact:
        assert got[song][0] == plays and _within(got[song][1], listeners)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_unique_users(spark, scale):
    data = root(scale)
    got = {r.day: (r.events, r.users) for r in events.approx_daily_unique_users(spark, data).collect()}
    exact = duck(data).execute(
        """SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(*), count(DISTINCT userId)
        FROM log_data WHERE userId <> '' GROUP BY 1"""
    ).fetchall()
    assert set(got) == {r[0] for r in exact}
    for day, n, users in exact:
        assert got[day][0] == n and _within(got[day][1], users)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_play_length_quantiles(spark, scale):
    data = root(scale)
    con = duck(data)
    got = {r.level: r for r in events.approx_play_length_quantiles(spark, data).collect()}
    groups = con.execute(
        f"SELECT level, list(length ORDER BY length) FROM {SQL_PLAYS} WHERE length IS NOT NULL GROUP BY level"
    ).fetchall()
    assert set(got) == {g[0] for g in groups}
    for level, lengths in groups:
        n = len(lengths)
        row = got[level]
        assert row.plays == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in lengths
            lo = sum(1 for x in lengths if x < value)
            hi = sum(1 for x in lengths if x <= value)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_keyed_fact_rows_and_keys(spark):
    data = root("sf0.01")
    rows = star.star_load_keyed(spark, data).collect()
    want = duck(data).execute(
        f"""SELECT make_timestamp(ts * 1000), {SQL_USER_INT}, level, song_id, artist_id, sessionId,
        location, userAgent FROM {SQL_LOOKUP}"""
    ).fetchall()
    assert sorted(r.songplay_id for r in rows) == list(range(1, len(want) + 1))
    assert bag([tuple(r)[1:] for r in rows]) == bag(want)
    matched = matching.matched_songplays(spark, data).collect()
    assert len(matched) == sum(1 for r in want if r[3] is not None)


def test_best_unplayed_items_equal_scoring_all():
    rng = np.random.default_rng(5)
    users, items = (rng.normal(size=(n, 4)).astype(np.float32) for n in (70, 900))
    known = [rng.choice(900, rng.integers(0, 9), replace=False).astype(np.int32) for _ in users]
    known[3] = np.arange(898, dtype=np.int32)
    ids = rng.permutation(900).astype(np.int32)
    found = learning.best_unplayed(5)(
        pa.table({"u": np.arange(70, dtype=np.int32), "features": pa.array(list(users)), "known": pa.array(list(known), pa.list_(pa.int32()))}),
        pa.table({"i": ids, "features": pa.array(list(items[ids]))}),
    ).to_pylist()
    for u, vector in enumerate(users):
        scores = items @ vector
        scores[known[u]] = -np.inf
        best = [int(i) for i in np.argsort(-scores)[:5] if scores[i] > -np.inf]
        assert [r["i"] for r in found if r["u"] == u] == best


def test_recommendations_score_each_listener_once(spark):
    """Listeners who played nearly everything get what is left, without another pass."""
    rows = [(u, i, float(1 + (u * i) % 3)) for u in range(6) for i in range(12) if (u + i) % 6 or u == 0]
    data = spark.createDataFrame(rows, "u int, i int, plays float")
    model = learning._fit_als(data, rank=2, seed=1)
    # Only the factors are used: a pass of the model's own for each longer list isn't needed.
    factors = SimpleNamespace(userFactors=model.userFactors, itemFactors=model.itemFactors)
    top = learning.top_unplayed(factors, data.select("u", "i"), data.select("u").distinct(), 3, 12)
    found = {(r.u, r.i) for r in top.collect()}
    assert found == {(u, i) for u in range(6) for i in range(12)} - {(u, i) for u, i, _ in rows}
