"""Jobs that load batches into stored tables under the four conflict rules.

The stored tables given as input are first copied into the job's own warehouse folder,
which then plays the part of the stored target; the inputs themselves are never written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.events import EVENT_ORDER, plays, user_id_int
from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators import dims, loads, quality
from starmart.operators.facts import fact_keyed
from starmart.operators.match import PLAY_KEYS, lookup_song_ids
from starmart.plans.common import SQL_LOOKUP, SQL_PLAYS, SQL_RECORDS, SQL_SONGS_FIRST, SQL_USER_INT, inputs
from starmart.schema import SONGPLAYS, STORED_SONGS, STORED_USERS
from starmart.session import new_run_dir
from starmart.sources.logs import log_month
from starmart.sources.tables import read_input

APPEND_COLUMNS = ["start_time", "user_id", "level", "session_id", "location", "user_agent", "source_path"]
SONG_ORDER = ["source_path", "title", "artist_id", "year", "duration"]


def copy_stored(spark: SparkSession, root: str, name: str, target: str) -> None:
    """Start a target from a stored table of the input root."""
    read_input(spark, root, name).write.mode("errorifexists").parquet(target)


def _append_rows(events: DataFrame) -> DataFrame:
    return plays(events).select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        user_id_int("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "source_path",
    )


def append_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Append March's plays, then April's, to an empty stored fact."""
    src = inputs(spark, root)
    target = new_run_dir(spark, "append_songplays") + "/songplays"
    for month in (3, 4):
        batch = _append_rows(log_month(src.events, 2025, month))
        loads.append(batch, target, APPEND_COLUMNS)
    return spark.read.parquet(target).select(*APPEND_COLUMNS)


def _users_batch(events: DataFrame) -> DataFrame:
    """Plays with an all-digit user id, as a bigint ``user_id``, with the event order."""
    uid = F.when(F.col("userId").rlike(r"^[0-9]+\z"), F.col("userId").try_cast("bigint"))
    return (
        plays(events)
        .withColumn("user_id", uid)
        .filter(F.col("user_id").isNotNull())
        .select(
            "user_id",
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
            *EVENT_ORDER,
        )
    )


def replace_users(spark: SparkSession, root: str) -> DataFrame:
    """Truncate the stored users and reload them with this run's distinct user rows."""
    src = inputs(spark, root)
    target = new_run_dir(spark, "replace_users") + "/users"
    copy_stored(spark, root, "stored_users", target)
    batch = dims.users_distinct(src.events).withColumn("user_id", F.col("user_id").cast("bigint"))
    loads.replace(batch, target, STORED_USERS.fieldNames())
    return spark.read.schema(STORED_USERS).parquet(target)


def _insert_songs(spark: SparkSession, src, target: str) -> None:
    loads.insert_if_absent(
        spark, src.records, target, STORED_SONGS, keys=["song_id"], order=SONG_ORDER
    )


def insert_new_songs(spark: SparkSession, root: str) -> DataFrame:
    """Insert the song records whose id is not stored yet; stored rows always win."""
    src = inputs(spark, root)
    target = new_run_dir(spark, "insert_new_songs") + "/songs"
    copy_stored(spark, root, "stored_songs", target)
    _insert_songs(spark, src, target)
    return spark.read.schema(STORED_SONGS).parquet(target)


def merge_users(spark: SparkSession, events: DataFrame, target: str) -> None:
    """Insert the users of these plays into the stored users; known ones take their latest level."""
    loads.upsert(
        spark,
        _users_batch(events),
        target,
        STORED_USERS,
        keys=["user_id"],
        latest_cols=["level"],
        order=EVENT_ORDER,
    )


def user_changes(events: DataFrame) -> DataFrame:
    """(user_id, first, last): who each listener was at the first of these plays and on which level
    at the last, with the event order, so that changes of several batches can be compared."""
    first = F.min(F.struct(*EVENT_ORDER, "first_name", "last_name", "gender"))
    last = F.max(F.struct(*EVENT_ORDER, "level"))
    return _users_batch(events).groupBy("user_id").agg(first.alias("first"), last.alias("last"))


def merge_user_changes(spark: SparkSession, changes: str, target: str) -> None:
    """Bring the users at ``target`` to the state after all changes stored at ``changes``, as one
    merge of all their plays would, whatever order the batches came in.

    Listeners that these changes brought in are remembered beside them, since only those take
    their names from the earliest play; the others keep what was stored."""
    cols = STORED_USERS.fieldNames()
    ids = STORED_USERS["user_id"]
    with loads.single_writer(spark, target, wait=True):
        stored = loads.read_target(spark, target, STORED_USERS)
        found = spark.read.parquet(changes).groupBy("user_id").agg(F.min("first").alias("first"), F.max("last").alias("last")).checkpoint()
        loads.add_missing(spark, found.join(stored, "user_id", "left_anti"), f"{changes}_added", T.StructType([ids]))
        added = spark.read.schema(T.StructType([ids])).parquet(f"{changes}_added").distinct().withColumn("added", F.lit(True))
        changed = found.join(added, "user_id", "left")
        kept = stored.join(found, "user_id", "left_anti")
        names = [F.when(F.col("added"), F.col(f"first.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols[1:-1]]
        merged = changed.join(stored.alias("s"), "user_id", "left").select("user_id", *names, "last.level")
        loads.rewrite_via_staged_copy(spark, kept.select(*cols).unionByName(merged), target)


def upsert_users(spark: SparkSession, root: str) -> DataFrame:
    """Merge this run's users: new users inserted, known users take their latest level."""
    src = inputs(spark, root)
    target = new_run_dir(spark, "upsert_users") + "/users"
    copy_stored(spark, root, "stored_users", target)
    merge_users(spark, src.events, target)
    return spark.read.schema(STORED_USERS).parquet(target)


def refresh_star(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Load a new batch into an existing star at ``warehouse``: songs before plays, users
    merged, plays appended with keys after the largest stored key; then gate on
    not-empty and key checks.  Returns row counts before and after."""
    src = inputs(spark, root)
    songs_t, users_t, plays_t = (f"{warehouse}/{t}" for t in ("songs", "users", "songplays"))
    before = {
        "songs": loads.read_target(spark, songs_t, STORED_SONGS).count(),
        "users": loads.read_target(spark, users_t, STORED_USERS).count(),
        "songplays": loads.read_target(spark, plays_t, SONGPLAYS.schema).count(),
    }
    _insert_songs(spark, src, songs_t)
    merge_users(spark, src.events, users_t)
    stored_plays = loads.read_target(spark, plays_t, SONGPLAYS.schema)
    largest = stored_plays.agg(F.coalesce(F.max("songplay_id"), F.lit(0)).alias("m")).first()["m"]
    fact = fact_keyed(src.events, src.songs, src.artists, start_after=int(largest))
    loads.append(fact, plays_t, SONGPLAYS.schema.fieldNames())
    tables = {
        "songplays": loads.read_target(spark, plays_t, SONGPLAYS.schema),
        "users": loads.read_target(spark, users_t, STORED_USERS),
        "songs": loads.read_target(spark, songs_t, STORED_SONGS),
    }
    keys = {"songplays": ["songplay_id"], "users": ["user_id"], "songs": ["song_id"]}
    report = quality.check_not_empty(tables)
    for name, df in tables.items():
        report = report.unionByName(quality.check_primary_key(df, name, keys[name]))
    quality.raise_on_failure(report, ["songplays", "users", "songs"])
    after = quality.row_counts(tables).collect()
    rows = [(name, before[name], next(r["rows"] for r in after if r["table_name"] == name)) for name in ("songs", "users", "songplays")]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def rematch_plays(spark: SparkSession, warehouse: str, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Look up again, among ``songs``, the stored plays at ``warehouse`` that have no song.

    A fact row doesn't hold what was played, so the load keeps title, artist and length of every
    play that it couldn't identify in ``unidentified``; only those are looked up.  Ids that are
    stored already never change.  Returns the stored fact with a mark on the rows filled in now."""
    target = f"{warehouse}/songplays"
    found_now = new_run_dir(spark, "rematched")
    with loads.single_writer(spark, target):
        stored = loads.read_target(spark, target, SONGPLAYS.schema)
        unidentified = spark.read.parquet(f"{warehouse}/unidentified")
        found = lookup_song_ids(unidentified, songs, artists).filter("song_id IS NOT NULL")
        still_open = stored.filter("song_id IS NULL").select("songplay_id")
        found.join(still_open, "songplay_id", "left_semi").select(
            "songplay_id", F.col("song_id").alias("new_song"), F.col("artist_id").alias("new_artist")
        ).write.parquet(found_now)
        filled = stored.join(spark.read.parquet(found_now), "songplay_id", "left").withColumns(
            {"song_id": F.coalesce("song_id", "new_song"), "artist_id": F.coalesce("artist_id", "new_artist")}
        )
        loads.rewrite_via_staged_copy(spark, filled.select(*SONGPLAYS.schema.fieldNames()), target)
    mark = spark.read.parquet(found_now).select("songplay_id", F.lit(True).alias("rematched"))
    return (
        loads.read_target(spark, target, SONGPLAYS.schema).join(mark, "songplay_id", "left")
        .withColumn("rematched", F.coalesce("rematched", F.lit(False)))
    )


def rematch_stored_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays loaded against the old song catalogue, looked up again after new songs came in."""
    src = inputs(spark, root)
    warehouse = new_run_dir(spark, "rematch_stored_plays")
    songs = f"{warehouse}/songs"
    copy_stored(spark, root, "stored_songs", songs)
    loaded = fact_keyed(src.events, spark.read.schema(STORED_SONGS).parquet(songs), src.artists, also=PLAY_KEYS)
    loaded.write.parquet(f"{warehouse}/loaded")
    loaded = spark.read.parquet(f"{warehouse}/loaded")
    loads.append(loaded, f"{warehouse}/songplays", SONGPLAYS.schema.fieldNames())
    loads.append(loaded.filter("song_id IS NULL"), f"{warehouse}/unidentified", ["songplay_id", *PLAY_KEYS])
    _insert_songs(spark, src, songs)
    return rematch_plays(spark, warehouse, spark.read.schema(STORED_SONGS).parquet(songs), src.artists)


def star_refresh_into_stored(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a star that starts from the stored songs and users and an empty fact."""
    warehouse = new_run_dir(spark, "star_refresh_into_stored")
    copy_stored(spark, root, "stored_songs", f"{warehouse}/songs")
    copy_stored(spark, root, "stored_users", f"{warehouse}/users")
    return refresh_star(spark, root, warehouse)


_TS = "make_timestamp(ts * 1000)"


def _sql_lookup_in(catalogue: str) -> str:
    return SQL_LOOKUP.replace(SQL_SONGS_FIRST, catalogue)


APPEND_SONGPLAYS_SQL = f"""SELECT {_TS} AS start_time, {SQL_USER_INT} AS user_id, level,
  sessionId AS session_id, location, userAgent AS user_agent, source_path FROM {SQL_PLAYS}
  WHERE starts_with(source_path, 'log_data/2025/03/') OR starts_with(source_path, 'log_data/2025/04/')"""
REPLACE_USERS_SQL = f"""SELECT DISTINCT CAST({SQL_USER_INT} AS BIGINT) AS user_id,
  firstName AS first_name, lastName AS last_name, gender, level FROM {SQL_PLAYS}
  WHERE {SQL_USER_INT} IS NOT NULL"""
INSERT_NEW_SONGS_SQL = f"""SELECT * FROM stored_songs UNION ALL
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_path, title NULLS FIRST,
    artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) AS rn
  FROM {SQL_RECORDS} WHERE song_id IS NOT NULL
    AND song_id NOT IN (SELECT song_id FROM stored_songs)) WHERE rn = 1"""
# Without the songplay_id, whose order is open.
REMATCHED_PLAYS_SQL = f"""WITH old AS (SELECT * FROM {_sql_lookup_in('stored_songs')}),
found AS (SELECT DISTINCT song, artist, length, song_id, artist_id
  FROM {_sql_lookup_in(f'({INSERT_NEW_SONGS_SQL})')} WHERE song_id IS NOT NULL)
SELECT make_timestamp(ts * 1000) AS start_time, {SQL_USER_INT} AS user_id, level,
  coalesce(o.song_id, f.song_id) AS song_id, coalesce(o.artist_id, f.artist_id) AS artist_id,
  sessionId AS session_id, location, userAgent AS user_agent,
  o.song_id IS NULL AND f.song_id IS NOT NULL AS rematched
  FROM old o LEFT JOIN found f ON o.song = f.song AND o.artist = f.artist AND o.length = f.length"""
UPSERT_USERS_SQL = f"""WITH p AS (SELECT *, CASE WHEN regexp_full_match(userId, '[0-9]+')
    THEN TRY_CAST(userId AS BIGINT) END AS uid FROM {SQL_PLAYS}),
b AS (SELECT uid,
  arg_min_null(firstName, (ts, sessionId, itemInSession, source_path)) AS first_name,
  arg_min_null(lastName, (ts, sessionId, itemInSession, source_path)) AS last_name,
  arg_min_null(gender, (ts, sessionId, itemInSession, source_path)) AS gender,
  arg_max_null(level, (ts, sessionId, itemInSession, source_path)) AS level
  FROM p WHERE uid IS NOT NULL GROUP BY uid)
SELECT coalesce(s.user_id, b.uid) AS user_id,
  CASE WHEN s.user_id IS NOT NULL THEN s.first_name ELSE b.first_name END AS first_name,
  CASE WHEN s.user_id IS NOT NULL THEN s.last_name ELSE b.last_name END AS last_name,
  CASE WHEN s.user_id IS NOT NULL THEN s.gender ELSE b.gender END AS gender,
  CASE WHEN b.uid IS NOT NULL THEN b.level ELSE s.level END AS level
  FROM stored_users s FULL OUTER JOIN b ON s.user_id = b.uid"""
STAR_REFRESH_INTO_STORED_SQL = f"""SELECT 'songs' AS table_name,
  (SELECT count(*) FROM stored_songs) AS rows_before,
  (SELECT count(*) FROM ({INSERT_NEW_SONGS_SQL})) AS rows_after
UNION ALL SELECT 'users', (SELECT count(*) FROM stored_users),
  (SELECT count(*) FROM ({UPSERT_USERS_SQL}))
UNION ALL SELECT 'songplays', 0, (SELECT count(*) FROM {SQL_PLAYS})"""
