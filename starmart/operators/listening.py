"""What listeners do over time: upgrades, reactions, songs heard together, coming back.

Scale notes.  A session or a song may hold a large share of all rows.  Counts are combined inside
each task before the shuffle, order within a session is found over short slices of time, and the
longest sessions are never expanded into pairs of songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.events import non_empty_user
from starmart.functions.time import utc_date
from starmart.operators.ordered import carry_forward_max

DAY_MS = 24 * 60 * 60 * 1000
#: Pages on which a listener reacts to the song played before, and the column that counts them.
REACTIONS = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}
#: Sketches are exact up to 2**14 listeners; beyond that the standard error is 0.8%.
SKETCH_SIZE_LOG2 = 14


def time_to_upgrade(events: DataFrame) -> DataFrame:
    """Product-limit estimate of the share still free, per day on which somebody upgraded.

    Listeners who never upgrade count as at risk until the last event of all.  Those who are paid
    from the start are left out, and later changes back to free don't matter."""
    known = events.filter(non_empty_user())
    upgraded_at = F.min(F.when(F.col("level") == "paid", F.col("ts")))
    listeners = (
        known.groupBy("userId").agg(F.min("ts").alias("start"), upgraded_at.alias("upgrade"))
        .filter("upgrade IS NULL OR upgrade > start")
    )
    watched = known.agg(F.max("ts").alias("end"))  # a single row
    day = F.floor((F.coalesce("upgrade", "end") - F.col("start")) / DAY_MS).cast("int")
    per_day = (
        listeners.crossJoin(F.broadcast(watched)).groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("leaving"), F.count("upgrade").alias("upgraded"))
    )
    # One row per day from here on, so windows over all of them stay small.
    later = Window.orderBy(F.desc("day"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_day.withColumn("at_risk", F.sum("leaving").over(later))
        .withColumn("still_free", F.product(1 - F.col("upgraded") / F.col("at_risk")).over(earlier))
        .filter("upgraded > 0").select("day", "at_risk", "upgraded", "still_free")
    )


def song_reactions(events: DataFrame, identified: DataFrame) -> DataFrame:
    """Plays and reactions of each song.  `events` are all events without copies and `identified`
    the plays among them with their `song_id`.

    A reaction belongs to the last play before it in its session.  Of plays at the same place the
    one with the smallest song id counts."""
    place = ["sessionId", "ts", "itemInSession"]
    counted = [F.count_if(F.col("page") == page).alias(name) for page, name in REACTIONS.items()]
    reacted = events.filter(F.col("page").isin(*REACTIONS)).groupBy(*place).agg(*counted)
    # Reactions come before plays at the same place, so they never see them.
    reacted = reacted.withColumns({"played": F.lit(False), "song_id": F.lit(None).cast("string")})
    played = identified.groupBy(*place).agg(F.min("song_id").alias("song_id")).withColumn("played", F.lit(True))
    steps = reacted.unionByName(played, allowMissingColumns=True)
    steps = steps.withColumn("play", F.when(F.col("played"), F.struct("ts", "itemInSession", "song_id")))
    followed = carry_forward_max(steps, ["sessionId"], ["ts", "itemInSession", "played"], "play", "last_play")
    reactions = followed.filter(~F.col("played")).select(F.col("last_play.song_id").alias("song_id"), *REACTIONS.values())
    plays = identified.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("plays", *REACTIONS.values())]
    return (
        plays.unionByName(reactions, allowMissingColumns=True).filter("song_id IS NOT NULL")
        .groupBy("song_id").agg(*totals)
    )


def songs_heard_together(heard: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Pairs of songs with at least `min_sessions` common sessions, from distinct (session_id, song_id).

    A pair that frequent is also heard together outside the `min_sessions` - 1 longest sessions.  So
    only the other sessions are expanded into pairs; each song carries which of the longest hold it,
    and their part of the count is the overlap of two short lists."""
    per_song = heard.groupBy("song_id").agg(F.count(F.lit(1)).alias("sessions")).filter(F.col("sessions") >= min_sessions)
    frequent = heard.join(per_song, "song_id", "left_semi")
    longest = (
        frequent.groupBy("session_id").agg(F.count(F.lit(1)).alias("songs"))
        .orderBy(F.desc("songs"), "session_id").limit(min_sessions - 1).select("session_id")
    )
    in_longest = frequent.join(F.broadcast(longest), "session_id").groupBy("song_id").agg(F.collect_list("session_id").alias("longest"))
    songs = per_song.join(in_longest, "song_id", "left").withColumn("longest", F.coalesce("longest", F.array().cast("array<bigint>")))
    others = frequent.join(F.broadcast(longest), "session_id", "left_anti")
    pairs = (
        others.withColumnRenamed("song_id", "song_a").join(others.withColumnRenamed("song_id", "song_b"), "session_id")
        .filter("song_a < song_b").groupBy("song_a", "song_b").agg(F.count(F.lit(1)).alias("elsewhere"))
    )
    side = lambda s: songs.select(*[F.col(c).alias(f"{c}_{s}") for c in ("sessions", "longest")], F.col("song_id").alias(f"song_{s}"))
    all_sessions = heard.agg(F.count_distinct("session_id").alias("all_sessions"))  # a single row
    together = F.col("elsewhere") + F.size(F.array_intersect("longest_a", "longest_b"))
    lift = F.col("sessions").cast("double") * F.col("all_sessions") / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    return (
        pairs.join(side("a"), "song_a").join(side("b"), "song_b").withColumn("sessions", together)
        .filter(F.col("sessions") >= min_sessions).crossJoin(F.broadcast(all_sessions))
        .select("song_a", "song_b", "sessions", "sessions_a", "sessions_b", lift.alias("lift"))
    )


def daily_artist_listeners(identified: DataFrame) -> DataFrame:
    """One summary per artist and UTC day: plays, and a mergeable sketch of who listened."""
    known = identified.filter(F.col("artist_id").isNotNull() & non_empty_user())
    return known.groupBy("artist_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.theta_sketch_agg("userId", SKETCH_SIZE_LOG2).alias("listeners")
    )


def returning_listeners(daily: DataFrame) -> DataFrame:
    """Per artist and month: plays, about how many listeners, and how many of them also listened
    in the month before, from the stored daily summaries alone."""
    monthly = daily.groupBy("artist_id", F.to_date(F.date_trunc("month", "day")).alias("month")).agg(
        F.sum("plays").alias("plays"), F.theta_union_agg("listeners", SKETCH_SIZE_LOG2).alias("sketch")
    )
    # One row per month of an artist, so this window stays small.
    by_month = Window.partitionBy("artist_id").orderBy("month")
    before = F.when(F.lag("month").over(by_month) == F.add_months("month", -1), F.lag("sketch").over(by_month))
    both = F.theta_sketch_estimate(F.theta_intersection("sketch", "before"))
    return monthly.withColumn("before", before).select(
        "artist_id", "month", "plays", F.theta_sketch_estimate("sketch").alias("listeners"),
        F.when(F.col("before").isNull(), F.lit(0)).otherwise(both).cast("long").alias("returning"),
    )
