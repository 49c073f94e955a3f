"""Dimension jobs: each reads an input root and returns one dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators import dims
from starmart.plans.common import (
    SQL_ARTISTS_FIRST,
    SQL_PLAYS,
    SQL_RECORDS,
    SQL_SONGS_FIRST,
    SQL_USER_INT,
    inputs,
)


def songs_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Songs as distinct attribute rows; one song id may carry several titles."""
    return dims.songs_distinct(inputs(spark, root).records)


def songs_first(spark: SparkSession, root: str) -> DataFrame:
    """Songs with one row per song id, its first record winning."""
    return inputs(spark, root).songs


def artists_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Artists as distinct attribute rows; an id repeats when its records disagree."""
    return dims.artists_distinct(inputs(spark, root).records)


def artists_first(spark: SparkSession, root: str) -> DataFrame:
    """Artists with one row per artist id, its first record winning."""
    return inputs(spark, root).artists


def users_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Users as distinct rows among plays; level or name changes repeat a user."""
    return dims.users_distinct(inputs(spark, root).events)


def users_latest(spark: SparkSession, root: str) -> DataFrame:
    """Users with one row per listener: first-seen names, last-seen level."""
    return dims.users_latest(inputs(spark, root).events)


def time_from_plays(spark: SparkSession, root: str) -> DataFrame:
    """Time rows for every distinct play timestamp, Monday = 0."""
    return dims.time_from_plays(inputs(spark, root).events)


def time_daily(spark: SparkSession, root: str) -> DataFrame:
    """Day-keyed time rows holding the hour of each day's first play."""
    return dims.time_daily(inputs(spark, root).events)


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of every distinct play time under the three weekday numberings."""
    return dims.calendar_conventions(inputs(spark, root).events)


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` songs in song-id order, numbered from 1: a repeatable preview."""
    songs = inputs(spark, root).songs
    top = songs.orderBy("song_id").limit(n)
    position = F.row_number().over(Window.orderBy("song_id")).cast("int")
    return top.select(position.alias("position"), *dims.SONG_COLUMNS)


SONGS_DISTINCT_SQL = f"SELECT DISTINCT song_id, title, artist_id, year, duration FROM {SQL_RECORDS}"
SONGS_FIRST_SQL = f"SELECT * FROM {SQL_SONGS_FIRST}"
ARTISTS_DISTINCT_SQL = f"""SELECT DISTINCT artist_id, artist_name, artist_location,
  artist_latitude, artist_longitude FROM {SQL_RECORDS}"""
ARTISTS_FIRST_SQL = f"SELECT * FROM {SQL_ARTISTS_FIRST}"
USERS_DISTINCT_SQL = f"""SELECT DISTINCT {SQL_USER_INT} AS user_id, firstName AS first_name,
  lastName AS last_name, gender, level FROM {SQL_PLAYS} WHERE {SQL_USER_INT} IS NOT NULL"""
USERS_LATEST_SQL = f"""WITH p AS (SELECT *, {SQL_USER_INT} AS uid FROM {SQL_PLAYS}),
f AS (SELECT uid, firstName, lastName, gender, row_number() OVER (PARTITION BY uid
  ORDER BY ts, sessionId, itemInSession, source_path, firstName NULLS FIRST,
  lastName NULLS FIRST, gender NULLS FIRST) AS rn FROM p WHERE uid IS NOT NULL),
l AS (SELECT uid, level, row_number() OVER (PARTITION BY uid
  ORDER BY ts DESC, sessionId DESC, itemInSession DESC, source_path DESC,
  level DESC NULLS LAST) AS rn FROM p WHERE uid IS NOT NULL)
SELECT f.uid AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender,
  l.level FROM f JOIN l ON f.uid = l.uid AND f.rn = 1 AND l.rn = 1"""
_TS = "make_timestamp(ts * 1000)"
TIME_FROM_PLAYS_SQL = f"""SELECT DISTINCT {_TS} AS start_time, hour({_TS}) AS hour,
  day({_TS}) AS day, weekofyear({_TS}) AS week, month({_TS}) AS month, year({_TS}) AS year,
  isodow({_TS}) - 1 AS weekday FROM {SQL_PLAYS} WHERE ts IS NOT NULL"""
TIME_DAILY_SQL = f"""SELECT CAST(min({_TS}) AS DATE) AS start_time, hour(min({_TS})) AS hour,
  day(min({_TS})) AS day, weekofyear(min({_TS})) AS week, month(min({_TS})) AS month,
  year(min({_TS})) AS year, isodow(min({_TS})) - 1 AS weekday
  FROM {SQL_PLAYS} WHERE ts IS NOT NULL GROUP BY CAST({_TS} AS DATE)"""
CALENDAR_PARTS_SQL = f"""SELECT DISTINCT {_TS} AS start_time, hour({_TS}) AS hour,
  day({_TS}) AS day, weekofyear({_TS}) AS week, month({_TS}) AS month, year({_TS}) AS year,
  isodow({_TS}) - 1 AS weekday_mon0, dayofweek({_TS}) AS weekday_sun0,
  dayofweek({_TS}) + 1 AS weekday_sun1 FROM {SQL_PLAYS} WHERE ts IS NOT NULL"""
PREVIEW_ROWS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY song_id) AS INTEGER) AS position,
  * FROM {SQL_SONGS_FIRST} ORDER BY song_id LIMIT 5"""
