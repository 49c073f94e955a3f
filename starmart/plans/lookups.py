"""The play fact stored for lookups by day and by song."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.star import star_load_keyed
from starmart.session import new_run_dir
from starmart.sources.grid import Grid, write_grid


def store_plays_by_time_and_song(
    spark: SparkSession, root: str, day: str = "2025-04-01", song: str | None = None
) -> DataFrame:
    """Store the keyed fact once for both lookups, then look up a day and a song (by default the
    one played most): the plays found, and how many of the stored files that takes."""
    path = new_run_dir(spark, "plays_by_time_and_song")
    write_grid(star_load_keyed(spark, root), path, "start_time", "song_id")
    grid = Grid(spark, path)
    if song is None:
        counts = grid.cells.filter("song_id IS NOT NULL").groupBy("song_id").count()
        most = counts.orderBy(F.desc("count"), "song_id").first()
        song = most and most.song_id
    wanted = date.fromisoformat(day)
    day_files, song_files, files = grid.file_counts(wanted, song)
    found = [
        ("day", day, grid.day(wanted).count(), day_files, files),
        ("song", song, 0 if song is None else grid.key(song).count(), song_files, files),
    ]
    return spark.createDataFrame(found, "lookup string, value string, plays bigint, files_read bigint, files_total bigint")
