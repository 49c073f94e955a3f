"""Matching plays to songs.  Events carry titles and artist names but no ids, so ids are
found by equality on content.  All matches are equi-joins in which null keys never match.

Scale notes.  The play side is the large one and is skewed (a few songs draw most plays).
The lookup candidates are reduced to one row per match key before the join, so a hot key on
the play side meets a single candidate row; adaptive execution then either broadcasts the
candidates (only when their measured size is under the broadcast threshold) or keeps a
sort-merge join and splits the skewed play partitions.  Joins that multiply plays (title
only, raw records) do so by design.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_KEYS = ["song", "artist", "length"]

TITLE_SLICES = 8


def song_candidates(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One candidate per (title, artist_name, duration): songs joined to artists on
    artist_id, keeping the smallest (song_id, artist_id) of each match key."""
    joined = songs.select("song_id", "title", "artist_id", "duration").join(
        artists.select("artist_id", "artist_name"), "artist_id"
    )
    return (
        joined.filter(
            F.col("title").isNotNull()
            & F.col("artist_name").isNotNull()
            & F.col("duration").isNotNull()
        )
        .groupBy(
            F.col("title").alias("song"),
            F.col("artist_name").alias("artist"),
            F.col("duration").alias("length"),
        )
        .agg(F.min(F.struct("song_id", "artist_id")).alias("m"))
        .select(*PLAY_KEYS, F.col("m.song_id").alias("song_id"), F.col("m.artist_id").alias("artist_id"))
    )


def lookup_song_ids(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Add ``song_id`` and ``artist_id`` to every play by exact title, artist name and
    duration.  Candidates are unique per key, so the left join never drops or multiplies
    a play; plays without a match get nulls."""
    return plays.join(song_candidates(songs, artists), PLAY_KEYS, "left")


def title_match(plays: DataFrame, songs: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Inner join on title alone: unmatched plays vanish and a title shared by k songs
    gives k rows.  ``also`` names further song columns to keep.

    The plays of each title are cut into slices that all meet its songs, so that a title with
    many plays and many songs isn't multiplied by one task.  The number of tasks is fixed, as
    adaptive execution would choose it by the size of the inputs, not of the result."""
    s = songs.select(F.col("title").alias("song"), "song_id", "artist_id", *also).filter(
        F.col("song").isNotNull()
    )
    s = s.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(TITLE_SLICES - 1))))
    sliced = plays.withColumn("_slice", F.pmod(F.xxhash64(*plays.columns), F.lit(TITLE_SLICES)).cast("int"))
    spark = plays.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    return sliced.repartition(tasks, "song", "_slice").join(s, ["song", "_slice"]).drop("_slice")


def track_match_left(plays: DataFrame, records: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """Left join on title, artist name and duration against raw song records.

    Unmatched plays stay with null ids; k equal records give k rows.  With
    ``whole_seconds`` both durations are truncated toward zero before comparing, as a
    load into whole-number columns does.
    """
    rec = records.select(
        F.col("title").alias("_t"),
        F.col("artist_name").alias("_a"),
        F.col("duration").alias("_d"),
        "song_id",
        "artist_id",
    )
    length = F.col("length")
    duration = F.col("_d")
    if whole_seconds:
        # A cast from double to an integral type truncates toward zero.
        length = length.try_cast("bigint")
        duration = duration.try_cast("bigint")
    cond = (
        (F.col("song") == F.col("_t"))
        & (F.col("artist") == F.col("_a"))
        & (length == duration)
    )
    return plays.join(rec, cond, "left").drop("_t", "_a", "_d")


def near_misses(looked_up: DataFrame, songs: DataFrame, artists: DataFrame, max_seconds: float) -> DataFrame:
    """One row per distinct (song, artist, length) of unidentified plays that has a song with the
    same title and artist, letter case and outer spaces aside, at most ``max_seconds`` longer or
    shorter: the nearest in length, then the smallest id.

    Lengths are joined by slices of that width, so a very common title isn't compared with all
    of its namesakes."""
    folded = lambda c: F.lower(F.trim(c))
    width = F.lit(float(max(max_seconds, 1.0)))
    played = (
        looked_up.filter("song_id IS NULL AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL")
        .groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
        .withColumns({"_title": folded("song"), "_artist": folded("artist"), "_slice": F.floor(F.col("length") / width)})
    )
    slice_ = F.floor(F.col("duration") / width)
    attributes = songs.select("song_id", "title", "duration", "artist_id")
    known = attributes.join(artists.select("artist_id", "artist_name"), "artist_id").select(
        "song_id", "artist_id", "duration", folded("title").alias("_title"), folded("artist_name").alias("_artist"),
        F.explode(F.array(slice_ - 1, slice_, slice_ + 1)).alias("_slice"),
    )
    off = F.col("length") - F.col("duration")
    nearest = F.min(F.struct(F.abs(off).alias("distance"), "song_id", "artist_id", off.alias("seconds_off"))).alias("n")
    return (
        played.join(known, ["_title", "_artist", "_slice"]).filter(F.abs(off) <= max_seconds)
        .groupBy("song", "artist", "length", "plays").agg(nearest)
        .select("song", "artist", "length", "n.song_id", "n.artist_id", "n.seconds_off", "plays")
    )
