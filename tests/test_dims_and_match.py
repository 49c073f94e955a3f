from __future__ import annotations

from collections import Counter

from rows import events, songs
from starmart.operators import dims
from starmart.operators.facts import fact_keyed, fact_lake, fact_warehouse
from starmart.operators.match import lookup_song_ids, title_match, track_match_left


def test_user_changes_level_and_name(spark):
    ev = events(
        spark,
        {"ts": 1000, "level": "free", "lastName": "Lee"},
        {"ts": 2000, "level": "paid", "lastName": "Lee-Kim"},
        {"ts": 3000, "level": "paid", "lastName": "Lee-Kim", "page": "Home"},
        {"ts": 1500, "userId": "", "firstName": None, "lastName": None, "auth": "Logged Out"},
    )
    distinct = dims.users_distinct(ev).collect()
    assert len(distinct) == 2
    latest = dims.users_latest(ev).collect()
    assert [(r.user_id, r.last_name, r.level) for r in latest] == [(7, "Lee", "paid")]


def test_last_null_level_wins(spark):
    ev = events(spark, {"ts": 1000, "level": "paid"}, {"ts": 2000, "level": None})
    assert dims.users_latest(ev).first().level is None


def test_song_id_with_two_titles(spark):
    recs = songs(
        spark,
        {"source_path": "song_data/B/x.json", "title": "Second"},
        {"source_path": "song_data/A/x.json", "title": "First"},
    )
    assert dims.songs_distinct(recs).count() == 2
    assert dims.songs_first(recs).first().title == "First"


def test_artist_first_takes_whole_record(spark):
    recs = songs(
        spark,
        {"source_path": "a.json", "artist_latitude": None, "artist_longitude": 5.0, "artist_name": "X"},
        {"source_path": "b.json", "artist_latitude": 1.0, "artist_longitude": 2.0, "artist_name": "x"},
    )
    row = dims.artists_first(recs).first()
    assert (row.artist_name, row.artist_latitude, row.artist_longitude) == ("X", None, 5.0)
    assert dims.artists_distinct(recs).count() == 2


def test_time_daily_uses_first_play_hour(spark):
    ev = events(spark, {"ts": 1541106106796}, {"ts": 1541030400000 + 3600_000 * 5})
    row = dims.time_daily(ev).first()
    assert row.hour == 5 and str(row.start_time) == "2018-11-01"


def _plays(spark):
    return events(
        spark,
        {"song": "Shared", "artist": "A", "length": 200.25, "ts": 1},
        {"song": "Shared", "artist": "B", "length": 100.0, "ts": 2},
        {"song": None, "artist": "A", "length": 200.25, "ts": 3},
    ).drop("source_path")


def test_title_match_multiplies_and_lookup_does_not(spark):
    recs = songs(
        spark,
        {"song_id": "S1", "title": "Shared", "artist_id": "R1", "artist_name": "A", "duration": 200.25},
        {"song_id": "S2", "title": "Shared", "artist_id": "R2", "artist_name": "B", "duration": 100.0},
    )
    plays = _plays(spark)
    assert title_match(plays, recs).count() == 4
    looked = lookup_song_ids(plays, dims.songs_first(recs), dims.artists_first(recs)).collect()
    assert len(looked) == 3
    assert sorted((r.ts, r.song_id) for r in looked) == [(1, "S1"), (2, "S2"), (3, None)]


def test_equal_records_multiply_left_match_but_lookup_takes_smallest_id(spark):
    recs = songs(
        spark,
        {"song_id": "S9", "title": "Shared", "artist_id": "R1", "artist_name": "A", "duration": 200.25},
        {"song_id": "S3", "title": "Shared", "artist_id": "R1", "artist_name": "A", "duration": 200.25},
    )
    plays = _plays(spark).filter("ts = 1")
    assert track_match_left(plays, recs).count() == 2
    looked = lookup_song_ids(plays, dims.songs_first(recs), dims.artists_first(recs)).first()
    assert looked.song_id == "S3"


def test_near_miss_duration_matches_only_on_whole_seconds(spark):
    recs = songs(spark, {"song_id": "S1", "title": "T", "artist_name": "A", "duration": 200.75})
    plays = events(spark, {"song": "T", "artist": "A", "length": 200.25})
    assert lookup_song_ids(plays, dims.songs_first(recs), dims.artists_first(recs)).first().song_id is None
    assert track_match_left(plays, recs).first().song_id is None
    assert track_match_left(plays, recs, whole_seconds=True).first().song_id == "S1"


def test_title_matches_are_distinct_without_comparing_them_all(spark):
    # One song under two titles, both played at the same moment, and a second song with one of them.
    recs = songs(spark, {"title": "Tune"}, {"title": "Tune (Live)"}, {"title": "Tune", "song_id": "SO2"})
    played = events(spark, {"song": "Tune"}, {"song": "Tune"}, {"song": "Tune (Live)"}, {"song": "Tune", "ts": 5}, {"song": "Other"})
    rows = fact_lake(played, recs)
    assert sorted((r.song_id, r.year) for r in rows.collect()) == [("SO1", 1970), ("SO1", 2018), ("SO2", 1970), ("SO2", 2018)]
    numbered = fact_warehouse(played, recs).collect()
    assert sorted(r.songplay_id for r in numbered) == [0, 1, 2, 3] and len({tuple(r)[1:] for r in numbered}) == 4
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_title_matches_can_be_counted_without_building_them(spark):
    recs = songs(spark, {"title": "Tune"}, {"title": "Tune (Live)"}, {"title": "Tune", "song_id": "SO2"}, {"title": "Tune", "song_id": None})
    played = events(spark, {"song": "Tune"}, {"song": "Tune (Live)"}, {"song": "Tune", "ts": 5}, {"song": "Tune", "ts": 5}, {"song": "Other"})
    rows, counted = (fact_lake(played, recs, counted) for counted in (False, True))
    want = Counter(r.start_time for r in rows.collect()), Counter(r.start_time for r in rows.collect() if r.song_id)
    got = counted.collect()
    assert len(got) == 2
    assert ({r.start_time: r.fact_rows for r in got}, {r.start_time: r.identified for r in got}) == want


def test_numbering_plays_moves_only_what_the_fact_keeps(spark):
    recs = songs(spark, {})
    played = events(spark, {"ts": 1}, {"ts": 1}, {"ts": 1, "registration": None}, {"ts": 2, "firstName": None})
    fact = fact_keyed(played, dims.songs_first(recs), dims.artists_first(recs))
    assert sorted(r.songplay_id for r in fact.collect()) == [1, 2, 3, 4]
    ordered = [line for line in fact._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window" in line and "_row" in line]
    assert ordered and not any("registration" in line or "firstName" in line for line in ordered)
