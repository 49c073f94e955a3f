"""Dimension builders: songs, artists, users and time, each in the variants in use.

"Distinct" variants keep every distinct attribute row, so a key can repeat.  "First" and
"latest" variants keep one row per key, choosing by an explicit order.  They are written as
a grouped ``min``/``max`` of a struct whose leading fields are the order: the aggregate is
combinable, so each task reduces its rows before the shuffle and a hot key costs one
partial row per task instead of a whole partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.events import EVENT_ORDER, plays, user_id_int
from starmart.functions.time import calendar_parts, epoch_ms_to_timestamp

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_ATTRIBUTES = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
ARTIST_COLUMNS = ["artist_id"] + ARTIST_ATTRIBUTES
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def songs_distinct(records: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) rows; nulls compare equal."""
    return records.select(*SONG_COLUMNS).distinct()


def songs_first(records: DataFrame) -> DataFrame:
    """One row per song id from its first record, in order of source path, then title,
    artist id, year and duration (nulls first)."""
    first = F.min(F.struct("source_path", "title", "artist_id", "year", "duration"))
    return (
        records.filter(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(first.alias("r"))
        .select("song_id", "r.title", "r.artist_id", "r.year", "r.duration")
    )


def artists_distinct(records: DataFrame) -> DataFrame:
    """Distinct artist attribute rows; an id repeats when its records disagree."""
    return records.select(*ARTIST_COLUMNS).distinct()


def artists_first(records: DataFrame) -> DataFrame:
    """One row per artist id, all attributes taken together from its first record in
    order of source path, song id and title; values are never merged across records."""
    first = F.min(F.struct("source_path", "song_id", "title", *ARTIST_ATTRIBUTES))
    return (
        records.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(first.alias("r"))
        .select("artist_id", *[f"r.{c}" for c in ARTIST_ATTRIBUTES])
    )


def _user_plays(events: DataFrame) -> DataFrame:
    return plays(events).withColumn("user_id", user_id_int("userId")).filter(
        F.col("user_id").isNotNull()
    )


def users_distinct(events: DataFrame) -> DataFrame:
    """Distinct user rows among plays; a user who changed level or name repeats."""
    return (
        _user_plays(events)
        .select(
            "user_id",
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def users_latest(events: DataFrame) -> DataFrame:
    """One row per user who played: names and gender from the first play, level from
    the last play (even a null level), in event order."""
    first = F.min(F.struct(*EVENT_ORDER, "firstName", "lastName", "gender"))
    last = F.max(F.struct(*EVENT_ORDER, "level"))
    return (
        _user_plays(events)
        .groupBy("user_id")
        .agg(first.alias("f"), last.alias("l"))
        .select(
            "user_id",
            F.col("f.firstName").alias("first_name"),
            F.col("f.lastName").alias("last_name"),
            F.col("f.gender").alias("gender"),
            F.col("l.level").alias("level"),
        )
    )


def time_rows(start_times: DataFrame, convention: str = "mon0", distinct: bool = True) -> DataFrame:
    """Calendar rows for a ``start_time`` column; duplicates removed unless asked not to."""
    times = start_times.select("start_time")
    if distinct:
        times = times.distinct()
    return times.select("start_time", *calendar_parts("start_time", convention))


def time_from_plays(events: DataFrame, convention: str = "mon0") -> DataFrame:
    """One calendar row per distinct play timestamp, matched or not."""
    starts = plays(events).select(epoch_ms_to_timestamp("ts").alias("start_time"))
    return time_rows(starts.filter(F.col("start_time").isNotNull()), convention)


def time_from_fact(fact: DataFrame, convention: str = "sun0", distinct: bool = True) -> DataFrame:
    """Calendar rows from a fact table's start times, with or without deduplication."""
    return time_rows(fact, convention, distinct)


def title_matched_times(played: DataFrame, records: DataFrame) -> DataFrame:
    """Calendar rows of the distinct times at which a known title was played, Sunday = 0; no play is
    multiplied by the songs that share its title."""
    titles = records.select(F.col("title").alias("song"))
    starts = played.join(titles, "song", "left_semi").select(epoch_ms_to_timestamp("ts").alias("start_time"))
    return time_from_fact(starts, "sun0", distinct=True)


def time_daily(events: DataFrame) -> DataFrame:
    """One row per UTC date with a play, keyed by the date, holding the hour of that
    date's earliest play."""
    starts = plays(events).select(epoch_ms_to_timestamp("ts").alias("t")).filter(
        F.col("t").isNotNull()
    )
    daily = starts.groupBy(F.to_date("t").alias("start_time")).agg(F.min("t").alias("first"))
    parts = calendar_parts("start_time", "mon0")
    return daily.select(
        "start_time", F.hour("first").alias("hour"), *parts[1:]
    )


def calendar_conventions(events: DataFrame) -> DataFrame:
    """Distinct play times with their calendar parts under all three weekday numberings."""
    starts = (
        plays(events)
        .select(epoch_ms_to_timestamp("ts").alias("start_time"))
        .filter(F.col("start_time").isNotNull())
        .distinct()
    )
    parts = calendar_parts("start_time")[:-1]
    return starts.select(
        "start_time",
        *parts,
        F.weekday("start_time").alias("weekday_mon0"),
        (F.dayofweek("start_time") - 1).alias("weekday_sun0"),
        F.dayofweek("start_time").alias("weekday_sun1"),
    )
