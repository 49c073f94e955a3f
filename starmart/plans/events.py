"""Jobs over the event logs: staging, conversions, keys and listening reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.events import EVENT_ORDER, non_empty_user
from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators import dims, reports
from starmart.operators.facts import PLAY_ORDER
from starmart.operators.ordered import previous_values, sequence_key
from starmart.plans.common import SQL_PLAYS, SQL_RECORDS, SQL_USER_INT, inputs
from starmart.session import new_run_dir
from starmart.schema import STAGED_EVENTS, TableSpec
from starmart.sources.logs import RAW_EVENT_COLUMNS, log_month, stage_by_spec, stage_log_events as stage_events
from starmart.sources.sinks import sql_over_views


def song_play_events(spark: SparkSession, root: str) -> DataFrame:
    """Only the events that are song plays (page exactly 'NextSong'), repeats kept."""
    return inputs(spark, root).plays


def stage_log_month(spark: SparkSession, root: str, year: int = 2025, month: int = 3) -> DataFrame:
    """Events of the files filed under one year and month."""
    return log_month(inputs(spark, root).events, year, month).select(*RAW_EVENT_COLUMNS)


def stage_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Events staged into a typed table with target names, replacing earlier staging."""
    staging = new_run_dir(spark, "stage_log_events") + "/log_events"
    return stage_events(inputs(spark, root).events, staging)


def stage_events_by_table_spec(spark: SparkSession, root: str, spec: TableSpec = STAGED_EVENTS) -> DataFrame:
    """Events staged under the column types that a target table declares."""
    staging = new_run_dir(spark, "stage_events_by_table_spec") + f"/{spec.name}"
    return stage_by_spec(inputs(spark, root).events, spec, staging)


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event time as a UTC timestamp with milliseconds."""
    return reports.epoch_conversions(inputs(spark, root).events)


def epoch_to_whole_second(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event time as a UTC timestamp truncated to the second."""
    return reports.epoch_conversions(inputs(spark, root).events, whole_seconds=True)


def songplay_hash_key(spark: SparkSession, root: str) -> DataFrame:
    """Hashed play keys per (session, whole second), with the plays sharing each key."""
    return reports.songplay_hash_keys(inputs(spark, root).events)


def songplay_sequence_key(spark: SparkSession, root: str, start_after: int = 0) -> DataFrame:
    """Every play with a dense key ``start_after + 1 .. start_after + n``."""
    keyed = sequence_key(inputs(spark, root).plays, PLAY_ORDER, start_after=start_after, name="songplay_id")
    return keyed.select(
        "songplay_id",
        "source_path",
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "ts",
        F.col("userId").alias("user_id"),
    )


def plays_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per UTC weekday, hour and level."""
    return reports.plays_by_hour_weekday(inputs(spark, root).events)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily listeners, paying listeners and plays."""
    return reports.daily_active_users(inputs(spark, root).events)


def plays_by_level_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly plays, listeners and sessions per level."""
    return reports.plays_by_level_month(inputs(spark, root).events)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged session: who, when, how long, how many plays and songs."""
    return reports.session_summary(inputs(spark, root).events)


def page_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events, users and sessions per page and login state."""
    return reports.page_event_counts(inputs(spark, root).events)


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: first and last activity, sessions, plays, songs, current level."""
    return reports.user_activity_summary(inputs(spark, root).events)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: rows filed after their own day and the largest delay."""
    return reports.late_arrivals(inputs(spark, root).events)


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Events logged more than once, in one file or several."""
    return reports.duplicate_events(inputs(spark, root).events)


def rows_per_bucket(spark: SparkSession, root: str, n: int = 16) -> DataFrame:
    """Play rows per MD5 bucket of the user id: the skew a distribution key would give."""
    return reports.rows_per_bucket(inputs(spark, root).events, n)


def approx_play_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile play length per level."""
    return reports.approx_play_length_quantiles(inputs(spark, root).events)


def approx_daily_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact events and approximate distinct users per day."""
    return reports.approx_daily_unique_users(inputs(spark, root).events)


def conflicting_artist_records(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids whose song records disagree on the artist's attributes."""
    return reports.conflicting_artist_records(inputs(spark, root).records)


def song_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Song ids recorded with more than one attribute set."""
    return reports.song_id_conflicts(inputs(spark, root).records)


def time_from_fact(spark: SparkSession, root: str) -> DataFrame:
    """Time rows of the title-matched fact's distinct start times, Sunday = 0."""
    src = inputs(spark, root)
    return dims.title_matched_times(src.plays, src.records)


def listener_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Share of listeners active again N weeks after their first play, per registration week."""
    return reports.listener_retention(inputs(spark, root).events)


def level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a listener's level, with the time it was first seen."""
    events = inputs(spark, root).events.filter(
        non_empty_user("userId") & F.col("level").isNotNull()
    )
    with_prev = previous_values(
        events.select("userId", "level", *[c for c in EVENT_ORDER]),
        group=["userId"],
        order=[*EVENT_ORDER, "level"],
        values=["level"],
    )
    return with_prev.filter(
        F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level"))
    ).select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def listening_sessions_by_gap(spark: SparkSession, root: str, gap_ms: int = reports.SESSION_GAP_MS) -> DataFrame:
    """Each listener's plays grouped into sessions closed by ``gap_ms`` of silence,
    independently of the logged session id."""
    src = inputs(spark, root)
    played = reports.distinct_events(src.plays).filter(non_empty_user("userId"))
    return reports.sessions_by_gap(played, gap_ms).select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("first_ts").alias("started"),
        epoch_ms_to_timestamp("last_ts").alias("last_play"),
        "plays",
    )


# Named-view SQL of one listener's plays; the listener comes in as a bound parameter.
LISTENER_PLAYS_VIEW_SQL = """SELECT * FROM starmart_log_data
WHERE page = 'NextSong' AND userId = :user_text"""


def user_listening_history(spark: SparkSession, root: str, user_id: int = 77) -> DataFrame:
    """One listener's plays in event order, numbered from 1.

    The listener is chosen by SQL over a named view with the id bound as a parameter;
    numbering uses chunked offsets, so even the busiest listener is not sorted in one
    task.
    """
    src = inputs(spark, root)
    chosen = sql_over_views(
        spark,
        {"starmart_log_data": src.events},
        LISTENER_PLAYS_VIEW_SQL,
        {"user_text": str(int(user_id))},
    )
    numbered = sequence_key(chosen, PLAY_ORDER, name="play_no")
    return numbered.select(
        "play_no",
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "song",
        "artist",
        "level",
        "source_path",
    )


_TS = "make_timestamp(ts * 1000)"
_UID = "CASE WHEN userId <> '' THEN userId END"
_EVENT_COLS = ", ".join(c for c in RAW_EVENT_COLUMNS if c != "source_path")

SONG_PLAY_EVENTS_SQL = f"SELECT * FROM {SQL_PLAYS}"
STAGE_LOG_MONTH_SQL = "SELECT * FROM log_data WHERE starts_with(source_path, 'log_data/2025/03/')"
STAGE_LOG_EVENTS_SQL = f"""SELECT source_path, artist, auth, firstName AS first_name, gender,
  itemInSession AS item_in_session, lastName AS last_name, length, level, location, method,
  page, TRY_CAST(registration AS BIGINT) AS registration, sessionId AS session_id, song, status,
  ts, {_TS} AS start_time, userAgent AS user_agent, {SQL_USER_INT} AS user_id FROM log_data"""
STAGE_EVENTS_BY_TABLE_SPEC_SQL = f"""SELECT artist, auth, firstName, gender, itemInSession, lastName,
  TRY_CAST(trunc(length) AS DECIMAL(18, 0)) AS length, level, location, method, page,
  TRY_CAST(trunc(registration) AS DECIMAL(18, 0)) AS registration, sessionId, song, status, ts, userAgent,
  {SQL_USER_INT} AS userid FROM log_data"""
EPOCH_TO_TIMESTAMP_SQL = f"SELECT DISTINCT ts, {_TS} AS start_time FROM log_data WHERE ts IS NOT NULL"
EPOCH_TO_WHOLE_SECOND_SQL = """SELECT DISTINCT ts, make_timestamp(CAST(floor(ts / 1000) AS BIGINT)
  * 1000000) AS start_time FROM log_data WHERE ts IS NOT NULL"""
SONGPLAY_HASH_KEY_SQL = f"""SELECT sessionId AS session_id, st AS start_time,
  md5(CAST(sessionId AS VARCHAR) || strftime(st, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
  count(*) AS plays FROM (SELECT *, make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000)
  AS st FROM {SQL_PLAYS}) GROUP BY sessionId, st"""
PLAYS_BY_HOUR_WEEKDAY_SQL = f"""SELECT isodow({_TS}) - 1 AS weekday, hour({_TS}) AS hour, level,
  count(*) AS plays, count(DISTINCT {_UID}) AS users FROM {SQL_PLAYS} GROUP BY 1, 2, 3"""
DAILY_ACTIVE_USERS_SQL = f"""SELECT CAST({_TS} AS DATE) AS day,
  count(DISTINCT {_UID}) AS active_users,
  count(DISTINCT CASE WHEN level = 'paid' AND userId <> '' THEN userId END) AS paid_users,
  count(*) AS plays FROM {SQL_PLAYS} GROUP BY 1"""
PLAYS_BY_LEVEL_MONTH_SQL = f"""SELECT year({_TS}) AS year, month({_TS}) AS month, level,
  count(*) AS plays, count(DISTINCT {_UID}) AS listeners, count(DISTINCT sessionId) AS sessions
  FROM {SQL_PLAYS} GROUP BY 1, 2, 3"""
SESSION_SUMMARY_SQL = f"""SELECT sessionId AS session_id, min({_UID}) AS user_id,
  make_timestamp(min(ts) * 1000) AS started, make_timestamp(max(ts) * 1000) AS ended,
  count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
    THEN (song, artist) END) AS songs,
  sum(CASE WHEN page = 'NextSong' THEN length END) AS listened_seconds
  FROM (SELECT DISTINCT {_EVENT_COLS} FROM log_data) GROUP BY sessionId"""
PAGE_EVENT_COUNTS_SQL = f"""SELECT page, auth, count(*) AS events, count(DISTINCT {_UID}) AS users,
  count(DISTINCT sessionId) AS sessions FROM log_data GROUP BY page, auth"""
USER_ACTIVITY_SUMMARY_SQL = f"""WITH e AS (SELECT DISTINCT {_EVENT_COLS} FROM log_data
  WHERE userId <> ''),
l AS (SELECT userId, level FROM (SELECT userId, level, row_number() OVER (PARTITION BY userId
  ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC NULLS LAST) AS rn FROM e)
  WHERE rn = 1)
SELECT e.userId AS user_id, make_timestamp(min(ts) * 1000) AS first_seen,
  make_timestamp(max(ts) * 1000) AS last_seen, count(DISTINCT sessionId) AS sessions,
  count(*) FILTER (WHERE page = 'NextSong') AS plays,
  count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
    THEN (song, artist) END) AS songs,
  any_value(l.level) AS level
  FROM e JOIN l ON e.userId = l.userId GROUP BY e.userId"""
LATE_ARRIVALS_SQL = f"""SELECT source_path, fd AS file_date, count(*) AS rows,
  count(*) FILTER (WHERE CAST({_TS} AS DATE) < fd) AS late_rows,
  CAST(coalesce(max(CASE WHEN CAST({_TS} AS DATE) < fd THEN fd - CAST({_TS} AS DATE) END), 0)
    AS INTEGER) AS max_days_late
  FROM (SELECT *, CAST(regexp_extract(source_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})[^/]*$', 1) AS DATE)
    AS fd FROM log_data) GROUP BY source_path, fd"""
DUPLICATE_EVENTS_SQL = f"""SELECT sessionId AS session_id, itemInSession AS item_in_session, ts,
  page, count(*) AS copies, count(DISTINCT source_path) AS files FROM log_data
  GROUP BY {_EVENT_COLS} HAVING count(*) > 1"""
ROWS_PER_BUCKET_SQL = f"""WITH b AS (SELECT CAST(CAST(('0x' || substr(md5(userId), 1, 8)) AS UBIGINT)
  % 16 AS INTEGER) AS bucket FROM {SQL_PLAYS}),
g AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(16))
SELECT g.bucket, count(b.bucket) AS rows, count(b.bucket) / (SELECT count(*) FROM b) AS share
  FROM g LEFT JOIN b ON g.bucket = b.bucket GROUP BY g.bucket"""
CONFLICTING_ARTIST_RECORDS_SQL = f"""SELECT artist_id,
  count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS variants,
  count(DISTINCT artist_name) AS names, count(*) AS records FROM {SQL_RECORDS}
  WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING variants > 1"""
SONG_ID_CONFLICTS_SQL = f"""SELECT song_id, count(DISTINCT title) AS titles,
  count(DISTINCT (title, artist_id, year, duration)) AS variants, count(*) AS records
  FROM {SQL_RECORDS} WHERE song_id IS NOT NULL GROUP BY song_id HAVING variants > 1"""
TIME_FROM_FACT_SQL = f"""SELECT DISTINCT {_TS} AS start_time, hour({_TS}) AS hour,
  day({_TS}) AS day, weekofyear({_TS}) AS week, month({_TS}) AS month, year({_TS}) AS year,
  dayofweek({_TS}) AS weekday FROM {SQL_PLAYS} p
  WHERE EXISTS (SELECT 1 FROM {SQL_RECORDS} r WHERE r.title = p.song)"""
LEVEL_CHANGES_SQL = f"""SELECT userId AS user_id, {_TS} AS changed_at, prev AS from_level,
  level AS to_level FROM (SELECT *, lag(level) OVER (PARTITION BY userId
    ORDER BY ts, sessionId, itemInSession, source_path, level) AS prev
  FROM log_data WHERE userId <> '' AND level IS NOT NULL)
  WHERE prev IS NOT NULL AND prev <> level"""
LISTENING_SESSIONS_BY_GAP_SQL = f"""WITH p AS (SELECT DISTINCT {_EVENT_COLS} FROM {SQL_PLAYS}
  WHERE userId <> ''),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= 1800000
  THEN 1 ELSE 0 END AS opens FROM p WINDOW w AS (PARTITION BY userId ORDER BY ts)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY userId ORDER BY ts) AS sid FROM g)
SELECT userId AS user_id, make_timestamp(min(ts) * 1000) AS started,
  make_timestamp(max(ts) * 1000) AS last_play, count(*) AS plays FROM s GROUP BY userId, sid"""
USER_LISTENING_HISTORY_SQL = f"""SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession,
  source_path, {", ".join(c + " NULLS FIRST" for c in PLAY_ORDER[4:])}) AS play_no, {_TS} AS start_time, sessionId AS session_id,
  itemInSession AS item_in_session, song, artist, level, source_path FROM {SQL_PLAYS}
  WHERE userId = '77'"""
