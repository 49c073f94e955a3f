"""Fact-table builders: one per loading style.

* keyed:  one row per play, ids by exact lookup, dense sequence key from 1
* warehouse: title-only matches, distinct rows, sequence key from 0
* lake:   title-only matches against the stored songs, distinct rows, year and month
* hourly: left match on whole-second durations, MD5 key, repeats kept
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.events import plays, user_id_int
from starmart.functions.keys import row_hash, session_second_key
from starmart.functions.time import epoch_ms_to_timestamp, epoch_ms_to_whole_second
from starmart.operators.match import lookup_song_ids, title_match, track_match_left
from starmart.operators.ordered import sequence_key
from starmart.schema import EVENT_COLUMNS

FACT_COLUMNS = [
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]

PLAY_COLUMNS = [c for c in FACT_COLUMNS if c not in ("song_id", "artist_id")]

# Hash buckets per minute when numbering facts, whose key order is open.
KEY_BUCKETS = 16

# Total order over play rows: event order, then every other column, so rows that tie
# are identical and numbering never depends on partitioning.
PLAY_ORDER = ["ts", "sessionId", "itemInSession", "source_path"] + [
    c for c in EVENT_COLUMNS if c not in ("ts", "sessionId", "itemInSession")
]


def _play_columns(start: Column) -> list[Column]:
    """The fact columns that come from the play, named by ``PLAY_COLUMNS``."""
    return [
        start.alias("start_time"),
        user_id_int("userId").alias("user_id"),
        F.col("level"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def _fact_columns(start: Column) -> list[Column]:
    time, user, level, *others = _play_columns(start)
    return [time, user, level, F.col("song_id"), F.col("artist_id"), *others]


def matched_plays(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every play with the ids of its exactly matching song, or nulls."""
    return lookup_song_ids(plays(events), songs, artists)


def fact_keyed(
    events: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    start_after: int | Column = 0,
    also: Sequence[str] = (),
) -> DataFrame:
    """Keyed fact: one row per play, repeats kept, dense ``songplay_id`` after
    ``start_after``; ``also`` names event columns to keep beside the fact's own.

    Plays at the same place in a session are ordered by a hash of all their columns, so that columns
    which the fact doesn't keep are neither moved nor sorted."""
    bucket = F.pmod(F.xxhash64(*PLAY_ORDER), F.lit(KEY_BUCKETS)).cast("int")
    hashed = events.withColumns({"_row": row_hash(PLAY_ORDER), "_bucket": bucket})
    keyed = sequence_key(
        matched_plays(hashed, songs, artists), ["ts", "sessionId", "itemInSession", "_row"],
        start_after=start_after, name="songplay_id", buckets=KEY_BUCKETS, bucket="_bucket",
    )
    return keyed.select(
        "songplay_id", *_fact_columns(epoch_ms_to_timestamp("ts")), *also
    )


def fact_unnumbered(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """The keyed fact for reports that need a unique key but no dense one: no row is numbered."""
    looked_up = matched_plays(events, songs, artists)
    return looked_up.select(
        (F.monotonically_increasing_id() + 1).alias("songplay_id"), *_fact_columns(epoch_ms_to_timestamp("ts"))
    )


def distinct_plays(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plays with a title, distinct over the play's fact columns and title, with their first ``ts``:
    those that have one title, and those where plays alike in all else have several."""
    played = plays(events).filter(F.col("song").isNotNull()).select(*_play_columns(epoch_ms_to_timestamp("ts")), "ts", "song")
    alike = played.groupBy(*PLAY_COLUMNS).agg(F.min("ts").alias("ts"), F.collect_set("song").alias("_titles"))
    one = alike.filter(F.size("_titles") == 1).select(*PLAY_COLUMNS, "ts", F.col("_titles")[0].alias("song"))
    several = alike.filter(F.size("_titles") > 1).select(*PLAY_COLUMNS, "ts", F.explode("_titles").alias("song"))
    return one, several


def title_matched_rows(
    events: DataFrame, song_records: DataFrame, parts: Mapping[str, Column] | None = None, counted: bool = False
) -> DataFrame:
    """Title-matched plays, distinct over all fact columns but the key; ``parts`` adds columns that
    depend on the play alone.

    Shared titles multiply plays, so repeats are removed and parts computed before the join.  After
    it only plays under several titles can repeat, where one song has more than one of these titles.

    With ``counted``, rows that differ only in their song come as one row: instead of the ids it has
    ``fact_rows``, their number, and ``identified``, the number of those with a song id."""
    parts = dict(parts or {})
    songs = song_records.select("title", "song_id", "artist_id").distinct()
    one, several = (played.withColumns(parts) for played in distinct_plays(events))
    several = title_match(several, songs).select(*FACT_COLUMNS, *parts).distinct()
    if not counted:
        return title_match(one, songs).select(*FACT_COLUMNS, *parts).unionByName(several)
    numbers = [F.count(F.lit(1)).alias("fact_rows"), F.count("song_id").alias("identified")]
    found = one.join(songs.groupBy(F.col("title").alias("song")).agg(*numbers), "song")
    return found.select(*PLAY_COLUMNS, *parts, "fact_rows", "identified").unionByName(several.groupBy(*PLAY_COLUMNS, *parts).agg(*numbers))


def fact_warehouse(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Title-matched fact made distinct over all columns but the key, keyed from 0.

    Each play reserves as many keys as songs have its title, so that the plays are numbered and
    not the many more rows that they become."""
    songs = song_records.select("title", "song_id", "artist_id").distinct()
    titled = Window.partitionBy("title")
    songs = songs.filter(F.col("title").isNotNull()).select(
        "*", (F.row_number().over(titled.orderBy("song_id", "artist_id")) - 1).alias("_place")
    )
    sizes = songs.groupBy(F.col("title").alias("song")).agg(F.count(F.lit(1)).alias("_songs"))
    one, several = distinct_plays(events)
    # Read for the counts, the keys and the total.
    one = one.join(sizes, "song").checkpoint()
    used = one.agg(F.sum("_songs")).first()[0] or 0
    number = partial(sequence_key, name="songplay_id", buckets=KEY_BUCKETS)
    reserved = number(one, ["ts", *PLAY_COLUMNS, "song"], start_after=-1, reserve="_songs")
    matched = title_match(reserved, songs, also=["_place"]).withColumn("songplay_id", F.col("songplay_id") + F.col("_place"))
    rest = title_match(several, songs).select(*FACT_COLUMNS, "ts").distinct()
    keyed = number(rest, ["ts", *FACT_COLUMNS], start_after=used - 1, materialize=True)
    columns = ["songplay_id", *FACT_COLUMNS]
    return matched.select(*columns).unionByName(keyed.select(*columns))


def fact_lake(events: DataFrame, stored_songs: DataFrame, counted: bool = False) -> DataFrame:
    """Title-matched fact against the stored songs table, distinct rows, no key, with
    the calendar year and month used as partition columns; ``counted`` as in ``title_matched_rows``."""
    return title_matched_rows(events, stored_songs, {"year": F.year("start_time"), "month": F.month("start_time")}, counted)


def fact_hourly(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Left match on title, artist and whole-second duration; MD5 key of session and
    whole-second start; repeats and multiplied matches kept."""
    matched = track_match_left(plays(events), song_records, whole_seconds=True)
    return matched.select(
        session_second_key("sessionId", "ts").alias("songplay_id"),
        *_fact_columns(epoch_ms_to_whole_second("ts")),
    )
