"""Shared inputs of the jobs: each job reads the tables of one input root folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.events import plays
from starmart.functions.paths import is_visible_path, path_below
from starmart.operators import dims
from starmart.operators.facts import matched_plays
from starmart.session import new_run_dir, tune, uri_path
from starmart.sources.logs import log_events, read_log_json
from starmart.sources.songs import read_song_json_tree, song_records


@dataclass
class Inputs:
    """Lazily built inputs and default dimensions of one input root."""

    spark: SparkSession
    root: str

    @property
    def records(self) -> DataFrame:
        return song_records(self.spark, self.root)

    @property
    def events(self) -> DataFrame:
        return log_events(self.spark, self.root)

    @property
    def plays(self) -> DataFrame:
        return plays(self.events)

    @property
    def songs(self) -> DataFrame:
        return dims.songs_first(self.records)

    @property
    def artists(self) -> DataFrame:
        return dims.artists_first(self.records)

    def looked_up(self) -> DataFrame:
        """Every play with the ids of its exactly matching song, or nulls."""
        return matched_plays(self.events, self.songs, self.artists)


class JsonTrees(Inputs):
    """The same inputs from raw files: every ``.json`` file below ``song_data`` and ``log_data``
    of the root, except under names that start with '.' or '_'.  Paths count from the root, so
    the rows don't depend on where the trees are.  Each tree is listed and read once, into a
    Parquet copy, since it can have a file for every record."""

    def _copy(self, rows: DataFrame) -> DataFrame:
        own = path_below("source_path", uri_path(self.spark, self.root))
        rows = rows.withColumn("source_path", own).filter(is_visible_path("source_path"))
        copy = new_run_dir(self.spark, "json-tree")
        rows.write.parquet(copy)
        return self.spark.read.schema(rows.schema).parquet(copy)

    @cached_property
    def records(self) -> DataFrame:
        return self._copy(read_song_json_tree(self.spark, f"{self.root}/song_data"))

    @cached_property
    def events(self) -> DataFrame:
        return self._copy(read_log_json(self.spark, f"{self.root}/log_data"))

    def file_counts(self) -> dict[str, int]:
        """Number of files with records in each tree."""
        count = F.count_distinct("source_path")
        return {"song_data": self.records.agg(count).first()[0], "log_data": self.events.agg(count).first()[0]}


def inputs(spark: SparkSession, root: str) -> Inputs:
    tune(spark)
    return Inputs(spark, root)


# DuckDB building blocks of the SQL that restates each job for the tests: visible song
# records, plays, user ids, the one-per-key dimensions and the song lookup.
SQL_RECORDS = "(SELECT * FROM song_data WHERE NOT regexp_matches(source_path, '(^|/)[._]'))"
SQL_PLAYS = "(SELECT * FROM log_data WHERE page = 'NextSong')"
SQL_USER_INT = (
    "CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER) END"
)
SQL_SONGS_FIRST = f"""(SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_path, title NULLS FIRST,
    artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) AS rn
  FROM {SQL_RECORDS} WHERE song_id IS NOT NULL) WHERE rn = 1)"""
SQL_ARTISTS_FIRST = f"""(SELECT artist_id, artist_name, artist_location, artist_latitude,
  artist_longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_path, song_id NULLS FIRST,
    title NULLS FIRST, artist_name NULLS FIRST, artist_location NULLS FIRST,
    artist_latitude NULLS FIRST, artist_longitude NULLS FIRST) AS rn
  FROM {SQL_RECORDS} WHERE artist_id IS NOT NULL) WHERE rn = 1)"""
SQL_LOOKUP = f"""(SELECT p.*, c.song_id, c.artist_id FROM {SQL_PLAYS} p LEFT JOIN (
  SELECT s.title, a.artist_name, s.duration,
         arg_min(s.song_id, (s.song_id, a.artist_id)) AS song_id,
         arg_min(a.artist_id, (s.song_id, a.artist_id)) AS artist_id
  FROM {SQL_SONGS_FIRST} s JOIN {SQL_ARTISTS_FIRST} a ON s.artist_id = a.artist_id
  GROUP BY s.title, a.artist_name, s.duration) c
  ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration)"""
