"""Jobs on listeners' behaviour over time and on titles that no song has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.events import plays
from starmart.operators import dims, listening
from starmart.operators.match import PLAY_KEYS, lookup_song_ids
from starmart.operators.reports import distinct_events
from starmart.operators.titles import closest_titles
from starmart.plans.common import SQL_LOOKUP, inputs
from starmart.session import new_run_dir
from starmart.sources.sinks import write_parquet


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(rows.sparkSession, name)
    write_parquet(rows, path)
    return rows.sparkSession.read.parquet(path)


def time_to_upgrade(spark: SparkSession, root: str) -> DataFrame:
    """How long free listeners take to upgrade, counting those still free as open cases."""
    return listening.time_to_upgrade(inputs(spark, root).events)


def song_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Likes, dislikes and playlist adds of each song, found by the play before them."""
    src = inputs(spark, root)
    events = distinct_events(src.events, ["page", "sessionId", "ts", "itemInSession", *PLAY_KEYS])
    return listening.song_reactions(events, lookup_song_ids(plays(events), src.songs, src.artists))


def songs_heard_together(spark: SparkSession, root: str, min_sessions: int = 5) -> DataFrame:
    """Pairs of songs often heard in one session, and how much more often than chance."""
    identified = inputs(spark, root).looked_up().filter("song_id IS NOT NULL")
    heard = _stored(identified.select(F.col("sessionId").alias("session_id"), "song_id").distinct(), "songs-by-session")
    return listening.songs_heard_together(heard, min_sessions)


def artist_returning_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Each artist's monthly listeners and how many came back from the month before."""
    daily = listening.daily_artist_listeners(inputs(spark, root).looked_up())
    return listening.returning_listeners(_stored(daily, "artist-days"))


def match_misspelt_titles(spark: SparkSession, root: str, max_edits: int = 2) -> DataFrame:
    """The catalogue titles closest to played titles that no song has."""
    src = inputs(spark, root)
    titles = dims.songs_distinct(src.records).select("title").filter("title IS NOT NULL").distinct()
    played = src.plays.filter("song IS NOT NULL").groupBy("song").agg(F.count(F.lit(1)).alias("plays"))
    unknown = played.join(titles, played["song"] == titles["title"], "left_anti")
    return closest_titles(_stored(unknown, "unknown-titles"), _stored(titles, "titles"), max_edits)


TIME_TO_UPGRADE_SQL = """
WITH known AS (SELECT * FROM log_data WHERE userId <> ''),
listeners AS (SELECT userId, min(ts) AS start, min(ts) FILTER (level = 'paid') AS upgrade FROM known GROUP BY userId),
days AS (
  SELECT CAST((coalesce(upgrade, (SELECT max(ts) FROM known)) - start) // 86400000 AS INTEGER) AS day,
         count(*) AS leaving, count(upgrade) AS upgraded
  FROM listeners WHERE upgrade IS NULL OR upgrade > start GROUP BY day),
risks AS (SELECT *, CAST(sum(leaving) OVER (ORDER BY day DESC) AS BIGINT) AS at_risk FROM days)
SELECT day, at_risk, upgraded, still_free FROM (
  SELECT *, product(1 - upgraded / at_risk) OVER (ORDER BY day) AS still_free FROM risks)
WHERE upgraded > 0"""

SONG_REACTIONS_SQL = f"""
WITH played AS (SELECT DISTINCT * EXCLUDE (source_path) FROM {SQL_LOOKUP}),
places AS (SELECT sessionId, ts, itemInSession, min(song_id) AS song_id FROM played GROUP BY ALL),
reacted AS (
  SELECT page, (SELECT p.song_id FROM places p
                WHERE p.sessionId = r.sessionId AND (p.ts < r.ts OR p.ts = r.ts AND p.itemInSession < r.itemInSession)
                ORDER BY p.ts DESC, p.itemInSession DESC LIMIT 1) AS song_id
  FROM (SELECT DISTINCT * EXCLUDE (source_path) FROM log_data
        WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')) r)
SELECT song_id, plays, coalesce(up, 0), coalesce(down, 0), coalesce(adds, 0)
FROM (SELECT song_id, count(*) AS plays FROM played WHERE song_id IS NOT NULL GROUP BY song_id)
LEFT JOIN (SELECT song_id, count_if(page = 'Thumbs Up') AS up, count_if(page = 'Thumbs Down') AS down,
                  count_if(page = 'Add to Playlist') AS adds FROM reacted GROUP BY song_id) USING (song_id)"""

SONGS_HEARD_TOGETHER_SQL = f"""
WITH heard AS (SELECT DISTINCT sessionId, song_id FROM {SQL_LOOKUP} WHERE song_id IS NOT NULL),
songs AS (SELECT song_id, count(*) AS n FROM heard GROUP BY song_id),
pairs AS (
  SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS sessions
  FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND a.song_id < b.song_id GROUP BY ALL HAVING count(*) >= 5)
SELECT song_a, song_b, sessions, a.n, b.n,
       sessions * (SELECT count(DISTINCT sessionId) FROM heard) / (a.n * b.n)
FROM pairs JOIN songs a ON a.song_id = song_a JOIN songs b ON b.song_id = song_b"""

# Exact counts, which the sketches equal for small numbers of listeners.
ARTIST_RETURNING_LISTENERS_SQL = f"""
WITH played AS (
  SELECT artist_id, CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month, userId
  FROM {SQL_LOOKUP} WHERE artist_id IS NOT NULL AND userId <> ''),
listeners AS (SELECT DISTINCT * FROM played)
SELECT artist_id, month, plays, listeners, returning_ FROM
  (SELECT artist_id, month, count(*) AS plays FROM played GROUP BY ALL) JOIN
  (SELECT l.artist_id, l.month, count(*) AS listeners, count(b.userId) AS returning_
   FROM listeners l LEFT JOIN listeners b
     ON b.artist_id = l.artist_id AND b.userId = l.userId AND b.month = l.month - INTERVAL 1 MONTH
   GROUP BY ALL) USING (artist_id, month)"""
