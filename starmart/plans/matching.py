"""Jobs that identify played songs and report on identified plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.events import user_id_int
from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators import dims, reports
from starmart.operators.facts import fact_keyed
from starmart.operators.match import near_misses, title_match, track_match_left
from starmart.plans.common import (
    SQL_ARTISTS_FIRST,
    SQL_LOOKUP,
    SQL_PLAYS,
    SQL_RECORDS,
    SQL_SONGS_FIRST,
    SQL_USER_INT,
    inputs,
)


def _play_id_columns():
    return [
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        F.col("ts"),
        F.col("song"),
        F.col("artist"),
    ]


def lookup_song_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every play with the song and artist it exactly matches (title, artist name and
    duration), or nulls; no play is dropped or multiplied."""
    looked_up = inputs(spark, root).looked_up()
    return looked_up.select(
        "source_path", *_play_id_columns(), "length", "song_id", "artist_id"
    )


def title_match_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays matched to songs on title alone: unmatched plays vanish, shared titles
    multiply a play."""
    src = inputs(spark, root)
    matched = title_match(src.plays, dims.songs_distinct(src.records))
    return matched.select(*_play_id_columns(), "song_id", "artist_id")


def track_match_plays_left(spark: SparkSession, root: str) -> DataFrame:
    """Plays left-matched to raw song records on title, artist name and duration."""
    src = inputs(spark, root)
    matched = track_match_left(src.plays, src.records)
    return matched.select(*_play_id_columns(), "length", "song_id", "artist_id")


def _named_plays(src) -> DataFrame:
    looked_up = src.looked_up().filter(F.col("song_id").isNotNull())
    fact = looked_up.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        user_id_int("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        "level",
        "song_id",
        "artist_id",
    )
    return fact.join(src.songs.select("song_id", "title"), "song_id").join(
        src.artists.select("artist_id", "artist_name"), "artist_id"
    )


def songplays_with_names(spark: SparkSession, root: str) -> DataFrame:
    """Each identified play with the title and artist name of its song."""
    named = _named_plays(inputs(spark, root))
    return named.select(
        "start_time", "user_id", "session_id", "level", "song_id", "title", "artist_id", "artist_name"
    )


def matched_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the keyed fact whose song was identified, keys as the fact gave them."""
    src = inputs(spark, root)
    fact = fact_keyed(src.events, src.songs, src.artists)
    return fact.filter(F.col("song_id").isNotNull())


def _play_counts(src) -> DataFrame:
    per_id = reports.identified_play_counts(src.plays, src.songs, src.artists)
    return reports.song_play_counts(per_id, src.songs, src.artists)


def song_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays of each identified song, grouped by artist name and title."""
    return _play_counts(inputs(spark, root))


def top_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most played identified songs: the flagship report."""
    return reports.top_songs(_play_counts(inputs(spark, root)), k)


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists by identified plays, distinct listeners and distinct songs."""
    src = inputs(spark, root)
    return reports.top_artists(src.plays, src.songs, src.artists)


def artist_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily identified plays per artist with a 7-day moving average."""
    src = inputs(spark, root)
    return reports.artist_daily_trend(src.looked_up(), src.artists)


def users_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Users of the one-row-per-user dimension, counted per subscription level."""
    return reports.users_by_level(dims.users_latest(inputs(spark, root).events))


def unmatched_titles(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue gaps: played (title, artist) pairs that match no song."""
    src = inputs(spark, root)
    return reports.unmatched_titles(src.looked_up(), dims.songs_distinct(src.records))


def resolve_near_miss_plays(spark: SparkSession, root: str, max_seconds: float = 1.0) -> DataFrame:
    """Songs behind unidentified plays that differ from the catalogue only by letter case, outer
    spaces or up to ``max_seconds`` of length."""
    src = inputs(spark, root)
    return near_misses(src.looked_up(), src.songs, src.artists, max_seconds)


def match_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of plays whose song was identified."""
    return reports.match_rate_by_day(inputs(spark, root).looked_up())


def approx_distinct_listeners_per_song(spark: SparkSession, root: str) -> DataFrame:
    """Exact plays and approximate distinct listeners of each identified song."""
    return reports.approx_distinct_listeners_per_song(inputs(spark, root).looked_up())


LOOKUP_SONG_IDS_SQL = f"""SELECT source_path, sessionId AS session_id,
  itemInSession AS item_in_session, ts, song, artist, length, song_id, artist_id
  FROM {SQL_LOOKUP}"""
TITLE_MATCH_PLAYS_SQL = f"""SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session,
  p.ts, p.song, p.artist, s.song_id, s.artist_id FROM {SQL_PLAYS} p
  JOIN (SELECT DISTINCT song_id, title, artist_id, year, duration FROM {SQL_RECORDS}) s
  ON p.song = s.title"""
TRACK_MATCH_PLAYS_LEFT_SQL = f"""SELECT p.sessionId AS session_id,
  p.itemInSession AS item_in_session, p.ts, p.song, p.artist, p.length, r.song_id, r.artist_id
  FROM {SQL_PLAYS} p LEFT JOIN {SQL_RECORDS} r
  ON p.song = r.title AND p.artist = r.artist_name AND p.length = r.duration"""
_NAMED = f"""(SELECT make_timestamp(l.ts * 1000) AS start_time,
  {SQL_USER_INT.replace('userId', 'l.userId')} AS user_id, l.sessionId AS session_id, l.level,
  s.song_id, s.title, a.artist_id, a.artist_name
  FROM {SQL_LOOKUP} l JOIN {SQL_SONGS_FIRST} s ON l.song_id = s.song_id
  JOIN {SQL_ARTISTS_FIRST} a ON l.artist_id = a.artist_id)"""
SONGPLAYS_WITH_NAMES_SQL = f"SELECT * FROM {_NAMED}"
SONG_PLAY_COUNTS_SQL = f"""SELECT artist_name, title, count(*) AS times_listened
  FROM {_NAMED} GROUP BY artist_name, title"""
TOP_SONGS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, artist_name, title)
  AS INTEGER) AS rank, artist_name, title, count(*) AS times_listened
  FROM {_NAMED} GROUP BY artist_name, title
  ORDER BY times_listened DESC, artist_name, title LIMIT 10"""
TOP_ARTISTS_SQL = f"""SELECT artist_id, min(artist_name) AS artist_name, count(*) AS plays,
  count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
  FROM {_NAMED} GROUP BY artist_id"""
USERS_BY_LEVEL_SQL = f"""WITH p AS (SELECT *, {SQL_USER_INT} AS uid FROM {SQL_PLAYS})
SELECT level, count(*) AS users FROM (
  SELECT uid, level, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, sessionId DESC,
    itemInSession DESC, source_path DESC, level DESC NULLS LAST) AS rn
  FROM p WHERE uid IS NOT NULL) WHERE rn = 1 GROUP BY level"""
RESOLVE_NEAR_MISS_PLAYS_SQL = f"""SELECT song, artist, length, song_id, artist_id, seconds_off, plays FROM (
  SELECT p.*, s.song_id, s.artist_id, p.length - s.duration AS seconds_off,
    row_number() OVER (PARTITION BY p.song, p.artist, p.length
      ORDER BY abs(p.length - s.duration), s.song_id) AS nearest
  FROM (SELECT song, artist, length, count(*) AS plays FROM {SQL_LOOKUP} WHERE song_id IS NULL
    AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL GROUP BY ALL) p
  JOIN {SQL_SONGS_FIRST} s ON lower(trim(p.song)) = lower(trim(s.title)) AND abs(p.length - s.duration) <= 1
  JOIN {SQL_ARTISTS_FIRST} a ON a.artist_id = s.artist_id AND lower(trim(p.artist)) = lower(trim(a.artist_name)))
  WHERE nearest = 1"""
UNMATCHED_TITLES_SQL = f"""SELECT song, artist, count(*) AS plays,
  count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners,
  EXISTS (SELECT 1 FROM {SQL_RECORDS} r WHERE r.title = l.song) AS title_known
  FROM {SQL_LOOKUP} l WHERE song_id IS NULL AND song IS NOT NULL GROUP BY song, artist"""
MATCH_RATE_BY_DAY_SQL = f"""SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
  count(*) AS plays, count(song_id) AS matched, count(song_id) / count(*) AS match_rate
  FROM {SQL_LOOKUP} GROUP BY 1"""
MATCHED_SONGPLAYS_COUNT_SQL = f"SELECT count(*) FROM {SQL_LOOKUP} WHERE song_id IS NOT NULL"
