"""End-to-end loads on the smallest input, and the physical plans of the hot paths."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import bag, duck, root
from starmart.operators import quality
from starmart.plans import events, learning, matching, star
from starmart.plans.common import SQL_LOOKUP
from starmart.session import new_run_dir

SMALL = root("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_load_writes_five_tables_with_dense_keys(spark):
    out = new_run_dir(spark, "test_keyed")
    tables = star.build_keyed_star(spark, SMALL, out)
    fact = tables["songplays"]
    plays = duck(SMALL).execute(f"SELECT count(*), count(song_id) FROM {SQL_LOOKUP}").fetchall()[0]
    ids = [r[0] for r in fact.select("songplay_id").collect()]
    assert sorted(ids) == list(range(1, plays[0] + 1))
    assert fact.filter(F.col("song_id").isNotNull()).count() == plays[1]
    assert set(tables) == {"songplays", "users", "songs", "artists", "time"}


def test_keyed_fact_does_not_depend_on_partitioning(spark):
    a = star.keyed_star_tables(spark, SMALL)["songplays"]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = star.keyed_star_tables(spark, SMALL)["songplays"]
        assert bag(a.collect()) == bag(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_warehouse_keys_from_zero_and_distinct_rows(spark):
    fact = star.star_load_warehouse(spark, SMALL)
    want = duck(SMALL).execute(star.STAR_LOAD_WAREHOUSE_SQL).fetchall()
    rows = fact.collect()
    assert sorted(r.songplay_id for r in rows) == list(range(len(want)))
    assert bag([tuple(r)[1:] for r in rows]) == bag(want)


def test_lake_refuses_a_second_run(spark):
    out = new_run_dir(spark, "test_lake")
    star.build_lake_star(spark, SMALL, out)
    with pytest.raises(Exception):
        star.build_lake_star(spark, SMALL, out)


def test_read_month_prunes_partitions(spark):
    out = new_run_dir(spark, "test_prune")
    star.build_lake_star(spark, SMALL, out)
    month = star.read_lake_fact(spark, out).filter((F.col("year") == 2025) & (F.col("month") == 4))
    plan = _plan(month)
    assert "PartitionFilters" in plan and "month" in plan.split("PartitionFilters")[1][:200]


def test_hourly_load_and_row_counts(spark):
    fact = star.star_load_hourly(spark, SMALL)
    assert fact.count() == len(duck(SMALL).execute(star.STAR_LOAD_HOURLY_SQL).fetchall())
    counts = {r.table_name: r.rows for r in star.table_row_counts(spark, SMALL).collect()}
    assert set(counts) == {"songplays", "users", "songs", "artists", "time"}
    assert all(v > 0 for v in counts.values())


def test_gates_report_on_real_tables(spark):
    keys = {r.table_name: r.observed for r in star.check_primary_keys(spark, SMALL).collect()}
    assert keys["time"] == 0 and keys["songs"] >= 0
    fks = star.check_foreign_keys(spark, SMALL).collect()
    assert all(r.passed for r in fks) and len(fks) == 4
    report = star.check_tables_not_empty(spark, SMALL)
    assert report.filter(~F.col("passed")).count() == 0


def test_play_filter_and_columns_reach_the_scan(spark):
    plan = _plan(events.plays_by_level_month(spark, SMALL))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "source_path" not in scan.split("ReadSchema")[1]


def test_top_songs_plan_is_builtin_top_k_without_python(spark):
    plan = _plan(matching.top_songs(spark, SMALL))
    assert "TakeOrderedAndProject" in plan
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert slow not in plan


def test_hot_listener_history_is_numbered_per_time_chunk(spark):
    """The busiest listener's plays are numbered inside time chunks, never in one window
    over all of them; only the per-chunk counts meet in a global running sum."""
    plan = _plan(events.user_listening_history(spark, SMALL))
    numbering = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert numbering and all(", [_chunk#" in line for line in numbering)


@pytest.mark.parametrize("spread_size", [100_000, 2])
def test_pagerank_matches_power_iteration(spark, spread_size):
    import numpy as np

    from starmart.operators.learning import pagerank

    edges = spark.createDataFrame(
        [("a", "b", 2.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "c", 3.0), ("c", "e", 1.0)],
        "src string, dst string, w double",
    )
    got = {r.song_id: r.rank for r in pagerank(edges, tol=1e-11, spread_size=spread_size).collect()}
    names = ["a", "b", "c", "d", "e"]
    m = np.zeros((5, 5))
    for s, d, w in edges.collect():
        m[names.index(s), names.index(d)] += w
    out = m.sum(1)
    r = np.full(5, 0.2)
    for _ in range(500):
        flow = np.zeros(5)
        for i in range(5):
            if out[i] > 0:
                flow += r[i] * m[i] / out[i]
        r = 0.15 / 5 + 0.85 * (flow + r[out == 0].sum() / 5)
    for i, n in enumerate(names):
        assert got[n] == pytest.approx(r[i], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_recommendations_leave_out_played_songs(spark):
    recs = learning.song_recommendations(spark, SMALL)
    played = matching.lookup_song_ids(spark, SMALL)
    src_users = spark.read.parquet(f"{SMALL}/log_data.parquet").select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "ts"
    ).distinct()
    played_pairs = played.join(src_users, ["session_id", "item_in_session", "ts"]).select("user_id", "song_id").distinct()
    assert recs.join(played_pairs, ["user_id", "song_id"]).count() == 0
    per_user = recs.groupBy("user_id").count().collect()
    assert per_user and all(r["count"] <= 10 for r in per_user)


def test_upgrade_scores_are_probabilities(spark):
    scored = learning.upgrade_propensity_model(spark, SMALL).collect()
    assert all(0.0 <= r.upgrade_probability <= 1.0 for r in scored)
    # Everyone whose last event is on the free level has one row.
    free = duck(SMALL).execute("""SELECT userId FROM log_data WHERE userId <> '' GROUP BY userId
      HAVING arg_max(level, (ts, sessionId, itemInSession, level)) = 'free'""").fetchall()
    assert scored and sorted(r.user_id for r in scored) == sorted(u for u, in free)


def test_quality_report_schema(spark):
    report = star.check_required_columns(spark, SMALL)
    assert report.schema == quality.REPORT_SCHEMA or [f.name for f in report.schema] == quality.REPORT_SCHEMA.fieldNames()


def test_upgrade_model_beats_chance_on_held_out_listeners(spark):
    from starmart.operators import learning as ops
    from starmart.sources.logs import log_events

    feats = ops.upgrade_features(log_events(spark, root("sf0.1"))).cache()
    fitted = ops.fit_upgrade_model(feats)
    assert fitted.held_out_auc is not None and fitted.held_out_auc > 0.6


def test_recommendations_beat_random_on_held_out_plays(spark):
    from starmart.operators import learning as ops
    from starmart.plans.common import inputs

    recall, random_recall = ops.held_out_recall(inputs(spark, root("sf0.01")).looked_up())
    assert recall > 2 * random_recall


def test_hourly_retry_does_not_append_twice(spark):
    out = new_run_dir(spark, "test_hourly_retry")
    database = "t_hourly_retry"
    first = star.run_hourly_load(spark, SMALL, out, database, run_id="r1").count()
    retried = star.run_hourly_load(spark, SMALL, out, database, run_id="r1").count()
    next_hour = star.run_hourly_load(spark, SMALL, out, database, run_id="r2").count()
    assert first == retried > 0 and next_hour == 2 * first
