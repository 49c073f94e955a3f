"""Analytical reports over events and the star schema.

Every report is a grouped aggregation: Spark combines partial aggregates inside each task
before the shuffle, so a hot key (one listener producing a third of all rows, one hit
song) costs one partial row per task.  Distinct counts are planned by Spark as a
two-level aggregation keyed on (group, value), which also spreads a hot group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.events import is_play, non_empty_user, plays, user_id_int
from starmart.functions.keys import md5_bucket, row_hash, session_start_key
from starmart.functions.paths import file_date
from starmart.functions.time import (
    epoch_ms_to_timestamp,
    epoch_ms_to_whole_second,
    utc_date,
)
from starmart.operators.match import PLAY_KEYS, song_candidates
from starmart.operators.ordered import carry_forward_max, previous_values
from starmart.schema import EVENT_COLUMNS

# Silence that closes a listening session, in milliseconds.
SESSION_GAP_MS = 30 * 60 * 1000
SESSION_CHUNK_MS = 6 * 60 * 60 * 1000


def _distinct_users(c: str = "userId"):
    col = F.col(c)
    return F.count_distinct(F.when(non_empty_user(col), col))


def identified_play_counts(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Identified plays per (song_id, artist_id), straight from the plays.

    Plays are first counted per match key (title, artist name, length); that count is
    combined inside each task before the shuffle, so however hot a song is, only one
    row per key and task moves, and only the distinct keys meet the lookup candidates.
    The result equals counting the rows of the keyed fact per id.
    """
    per_key = plays.groupBy(*PLAY_KEYS).agg(F.count(F.lit(1)).alias("n"))
    matched = per_key.join(song_candidates(songs, artists), PLAY_KEYS)
    return matched.groupBy("song_id", "artist_id").agg(F.sum("n").alias("n"))


def song_play_counts(per_id: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays per (artist_name, title) from counts per (song_id, artist_id).

    Only the per-song counts meet the dimensions, so the joins see one row per song
    rather than one per play; two ids sharing both names form one group.
    """
    named = per_id.join(songs.select("song_id", "title"), "song_id").join(
        artists.select("artist_id", "artist_name"), "artist_id"
    )
    return named.groupBy("artist_name", "title").agg(
        F.sum("n").cast("bigint").alias("times_listened")
    )


def top_songs(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played (artist_name, title) groups with their 1-based rank; ties
    broken by artist name, then title (code-point order)."""
    order = [F.desc("times_listened"), F.asc("artist_name"), F.asc("title")]
    top = counts.orderBy(*order).limit(k)
    # The window runs over the k rows that are left, not over the table.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "artist_name", "title", "times_listened")


def top_artists(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Per artist: identified plays, distinct listeners and distinct songs.

    Plays are counted per (match key, listener) before the lookup, so only those counts
    meet the candidates; the names come from the one-row-per-artist dimension."""
    per_key = plays.groupBy(*PLAY_KEYS, user_id_int("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    matched = per_key.join(song_candidates(songs, artists), PLAY_KEYS)
    named = matched.join(artists.select("artist_id", "artist_name"), "artist_id")
    return named.groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name"),
        F.sum("n").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
    )


def users_by_level(users: DataFrame) -> DataFrame:
    return users.groupBy("level").agg(F.count(F.lit(1)).alias("users"))


def plays_by_hour_weekday(events: DataFrame) -> DataFrame:
    t = epoch_ms_to_timestamp("ts")
    return (
        plays(events)
        .groupBy(F.weekday(t).alias("weekday"), F.hour(t).alias("hour"), "level")
        .agg(F.count(F.lit(1)).alias("plays"), _distinct_users().alias("users"))
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    paid = F.when(F.col("level") == F.lit("paid"), F.col("userId"))
    return (
        plays(events)
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            _distinct_users().alias("active_users"),
            F.count_distinct(F.when(non_empty_user("userId"), paid)).alias("paid_users"),
            F.count(F.lit(1)).alias("plays"),
        )
    )


def plays_by_level_month(events: DataFrame) -> DataFrame:
    t = epoch_ms_to_timestamp("ts")
    return (
        plays(events)
        .groupBy(F.year(t).alias("year"), F.month(t).alias("month"), "level")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            _distinct_users().alias("listeners"),
            F.count_distinct("sessionId").alias("sessions"),
        )
    )


def distinct_events(events: DataFrame, kept: Sequence[str] | None = None) -> DataFrame:
    """Events with copies merged: rows equal in every column but the file are one event.
    The file name is dropped, so the merge is a plain hash-based DISTINCT.

    With ``kept`` only these columns are returned.  The others still tell events apart, by 128 bits
    of hashes, which are moved in their place."""
    if kept is None:
        return events.select(*EVENT_COLUMNS).distinct()
    others = [c for c in EVENT_COLUMNS if c not in kept]
    marks = [row_hash(others, seed).alias(f"_others_{seed}") for seed in (1, 2)]
    return events.select(*kept, *marks).distinct().select(*kept)


def sessions_by_gap(played: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """(userId, first_ts, last_ts, plays): each listener's rows cut where nothing was played for ``gap_ms``."""
    # Plays at the same instant always share a session, so sessions are cut on the
    # distinct (listener, time) points, which are totally ordered by time.
    points = played.groupBy("userId", "ts").agg(F.count(F.lit(1)).alias("n"))
    # A listener plays a song every few minutes, so that only chunks of hours hold many points.
    chunks = dict(group=["userId"], order=["ts"], width_ms=SESSION_CHUNK_MS)
    ordered = previous_values(points, values=["ts"], **chunks)
    opens = F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") >= F.lit(gap_ms))
    marked = ordered.withColumn("_open", F.when(opens, F.col("ts")))
    assigned = carry_forward_max(marked, value="_open", out="_session", **chunks)
    return assigned.groupBy("userId", "_session").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.sum("n").alias("plays")
    ).drop("_session")


def session_summary(events: DataFrame) -> DataFrame:
    ev = distinct_events(events)
    play = is_play()
    pair = F.when(play & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    return ev.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(F.when(non_empty_user("userId"), F.col("userId"))).alias("user_id"),
        epoch_ms_to_timestamp(F.min("ts")).alias("started"),
        epoch_ms_to_timestamp(F.max("ts")).alias("ended"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(play).alias("plays"),
        F.count_distinct(pair).alias("songs"),
        F.sum(F.when(play, F.col("length"))).alias("listened_seconds"),
    )


def page_event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("page", "auth").agg(
        F.count(F.lit(1)).alias("events"),
        _distinct_users().alias("users"),
        F.count_distinct("sessionId").alias("sessions"),
    )


def user_activity_summary(events: DataFrame) -> DataFrame:
    ev = distinct_events(events).filter(non_empty_user("userId"))
    play = is_play()
    pair = F.when(play & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist"))
    last = F.max(F.struct("ts", "sessionId", "itemInSession", "level"))
    return ev.groupBy(F.col("userId").alias("user_id")).agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("first_seen"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_seen"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_if(play).alias("plays"),
        F.count_distinct(pair).alias("songs"),
        last.getField("level").alias("level"),
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per file: rows, rows whose UTC event date is before the file's date, and the
    largest lateness in days (0 when none is late).

    Rows are first counted per (file, event date), combined inside each task; the file
    date is then parsed from the path once per such pair instead of once per row."""
    per_day = events.groupBy("source_path", utc_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    dated = per_day.withColumn("file_date", file_date("source_path")).withColumn(
        "d", F.datediff("file_date", "event_date")
    )
    late = F.col("d") > 0
    return dated.groupBy("source_path", "file_date").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.col("d"))), F.lit(0)).cast("int").alias("max_days_late"),
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Events logged more than once, with the number of copies and of files holding them."""
    return (
        events.groupBy(*EVENT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_path").alias("files"),
        )
        .filter(F.col("copies") > 1)
        .select(
            F.col("sessionId").alias("session_id"),
            F.col("itemInSession").alias("item_in_session"),
            "ts",
            "page",
            "copies",
            "files",
        )
    )


def conflicting_artist_records(records: DataFrame) -> DataFrame:
    """Artist ids whose records disagree on name, location or coordinates."""
    variant = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    return (
        records.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.count_distinct(variant).alias("variants"),
            F.count_distinct("artist_name").alias("names"),
            F.count(F.lit(1)).alias("records"),
        )
        .filter(F.col("variants") > 1)
    )


def song_id_conflicts(records: DataFrame) -> DataFrame:
    """Song ids recorded with more than one (title, artist_id, year, duration)."""
    variant = F.struct("title", "artist_id", "year", "duration")
    return (
        records.filter(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count_distinct("title").alias("titles"),
            F.count_distinct(variant).alias("variants"),
            F.count(F.lit(1)).alias("records"),
        )
        .filter(F.col("variants") > 1)
    )


def unmatched_titles(looked_up: DataFrame, songs: DataFrame) -> DataFrame:
    """Played (song, artist) pairs that matched no song, with a flag telling whether the
    title alone is known (a near miss on artist or duration)."""
    gaps = (
        looked_up.filter(F.col("song_id").isNull() & F.col("song").isNotNull())
        .groupBy("song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"), _distinct_users().alias("listeners"))
    )
    titles = songs.select(F.col("title").alias("song")).filter(F.col("song").isNotNull()).distinct()
    known = titles.withColumn("title_known", F.lit(True))
    return gaps.join(known, "song", "left").select(
        "song", "artist", "plays", "listeners", F.coalesce("title_known", F.lit(False)).alias("title_known")
    )


def match_rate_by_day(looked_up: DataFrame) -> DataFrame:
    return (
        looked_up.groupBy(utc_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count("song_id").alias("matched"),
        )
        .withColumn("match_rate", F.col("matched") / F.col("plays"))
    )


def songplay_hash_keys(events: DataFrame) -> DataFrame:
    """Plays per (session, whole-second start) with their hashed key; more than one play
    means the key repeats.  The key is hashed once per group, after counting."""
    counts = plays(events).groupBy(
        F.col("sessionId").alias("session_id"),
        epoch_ms_to_whole_second("ts").alias("start_time"),
    ).agg(F.count(F.lit(1)).alias("plays"))
    return counts.select(
        "session_id", "start_time", session_start_key("session_id", "start_time").alias("songplay_id"), "plays"
    )


def compare_facts(plays: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """What several loads made of the same plays: one row per day with a play and load, with
    zeros where a load has no fact row that day.  A fact can give rows that differ only in their
    song as one, with their numbers in ``fact_rows`` and ``identified``."""
    day = F.to_date("start_time").alias("day")

    def numbers(fact: DataFrame) -> list[Column]:
        if "fact_rows" in fact.columns:
            return [F.sum("fact_rows").alias("fact_rows"), F.sum("identified").alias("identified")]
        return [F.count(F.lit(1)).alias("fact_rows"), F.count("song_id").alias("identified")]

    found = [
        fact.groupBy(day).agg(*numbers(fact), F.count_distinct("user_id").alias("listeners")).withColumn("load_name", F.lit(name))
        for name, fact in facts.items()
    ]
    days = plays.filter("ts IS NOT NULL").groupBy(utc_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("plays"))
    counts = ["fact_rows", "identified", "listeners"]
    return (
        days.withColumn("load_name", F.explode(F.array(*map(F.lit, facts))))
        .join(reduce(DataFrame.unionByName, found), ["day", "load_name"], "left")
        .select("day", "load_name", "plays", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    )


def rows_per_bucket(events: DataFrame, n: int = 16) -> DataFrame:
    """Play rows per MD5 bucket of the user id, every bucket listed, with its share.
    Plays are counted per user first, so the hash runs once per user, not per row."""
    spark = events.sparkSession
    per_user = plays(events).groupBy("userId").agg(F.count(F.lit(1)).alias("n"))
    counts = per_user.groupBy(md5_bucket("userId", n).alias("bucket")).agg(F.sum("n").alias("rows"))
    buckets = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    total = Window.partitionBy()
    return (
        buckets.join(counts, "bucket", "left")
        .select("bucket", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
        .withColumn("share", F.col("rows") / F.sum("rows").over(total))
    )


def epoch_conversions(events: DataFrame, whole_seconds: bool = False) -> DataFrame:
    conv = epoch_ms_to_whole_second if whole_seconds else epoch_ms_to_timestamp
    return (
        events.select("ts")
        .filter(F.col("ts").isNotNull())
        .distinct()
        .select("ts", conv("ts").alias("start_time"))
    )


def approx_distinct_listeners_per_song(looked_up: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact plays and HyperLogLog++ listener estimates per identified song."""
    user = F.when(non_empty_user("userId"), F.col("userId"))
    return (
        looked_up.filter(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.approx_count_distinct(user, rsd).alias("listeners"),
        )
    )


def approx_play_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact plays and approximate 50th, 90th and 99th percentile lengths per level.
    ``percentile_approx`` returns values of the column, within 1/accuracy in rank."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (
        plays(events)
        .filter(F.col("length").isNotNull())
        .groupBy("level")
        .agg(F.count(F.lit(1)).alias("plays"), q.alias("q"))
        .select(
            "level",
            "plays",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_daily_unique_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        events.filter(non_empty_user("userId"))
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("userId", rsd).alias("users"),
        )
    )


WEEK_MS = 7 * 24 * 60 * 60 * 1000


def listener_retention(events: DataFrame) -> DataFrame:
    """Per registration week and number of weeks after the first play, how many listeners
    played again in that week, out of those for whom the week is over."""
    played = plays(events)
    own = played.filter(non_empty_user("userId"))
    # One row per listener, combined inside each task first.
    first = own.groupBy("userId").agg(F.min("ts").alias("first"), F.min("registration").alias("registered"))
    registered_day = F.floor(F.col("registered") / F.lit(WEEK_MS // 7)).cast("int")
    # Day 0 of the epoch was a Thursday.
    monday = F.date_add(F.lit("1970-01-01").cast("date"), registered_day - F.pmod(registered_day + 3, F.lit(7)))
    latest = played.agg(F.max("ts").alias("latest"))
    weeks = F.floor((F.col("latest") - F.col("first")) / F.lit(WEEK_MS)).cast("int")
    # `latest` is a single row.
    over = (
        first.join(F.broadcast(latest)).withColumn("weeks", weeks).filter("weeks > 0")
        .select("userId", monday.alias("cohort_week"), F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("weeks_after"))
    )
    active = (
        own.select("userId", "ts").distinct().join(first, "userId")
        .select("userId", F.floor((F.col("ts") - F.col("first")) / F.lit(WEEK_MS)).cast("int").alias("weeks_after"), F.lit(1).alias("active"))
        .distinct()
    )
    counted = over.join(active, ["userId", "weeks_after"], "left").groupBy("cohort_week", "weeks_after").agg(
        F.count(F.lit(1)).alias("listeners"), F.count("active").alias("active")
    )
    return counted.withColumn("retention", F.col("active") / F.col("listeners"))


def artist_daily_trend(identified: DataFrame, artists: DataFrame, days: int = 7) -> DataFrame:
    """Daily plays per artist with the average over that day and the days before it.

    Each day's plays are passed on to the days whose average they enter, so no window runs
    over an artist's history."""
    daily = (
        identified.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id", epoch_ms_to_timestamp("ts").cast("date").alias("played")).agg(F.count(F.lit(1)).alias("n"))
    )
    # A single row.
    span = F.broadcast(daily.agg(F.min("played").alias("earliest"), F.max("played").alias("latest")))
    entered = daily.withColumn("after", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn("day", F.date_add("played", F.col("after")))
    sums = entered.groupBy("artist_id", "day").agg(
        F.sum(F.when(F.col("after") == 0, F.col("n")).otherwise(0)).alias("plays"), F.sum("n").alias("recent")
    )
    passed = F.least(F.lit(days), F.datediff("day", "earliest") + 1)
    return (
        sums.join(span).filter("day <= latest").join(artists.select("artist_id", "artist_name"), "artist_id")
        .select("artist_id", "day", "artist_name", "plays", (F.col("recent") / passed).alias("avg_7d"))
    )
