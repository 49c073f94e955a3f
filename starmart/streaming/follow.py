"""Results that stay open for a while, followed as log files arrive.

A listening session can still grow, and an advert can still be followed by an upgrade, until no
more events of its time can come.  These jobs keep the events of open results in a small stored
table, write a result once nothing can change it any more and then forget its events.

Spark's own session windows and stream-to-stream joins give a result only once it is closed, and
decide by batch which rows are late.  Here the open results can be read at any time, and a row is
late by the date of its own file, so that the rows don't depend on how files fall into batches.

Log files arrive in order of the date in their names.  A file holds events of its own day or of up
to ``LATE_DAYS`` days before; older ones are dropped.  Every run reads all files that landed since
the last one as a single batch, since Spark doesn't promise their order within a run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.events import non_empty_user, plays
from starmart.functions.paths import file_date
from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.loads import read_target
from starmart.operators.reports import SESSION_GAP_MS, sessions_by_gap
from starmart.schema import EVENT_COLUMNS, LOG_EVENT

LATE_DAYS = 3
DAY_MS = 24 * 60 * 60 * 1000
UPGRADE_WITHIN_MS = 60 * 60 * 1000

# The batch that a stored state belongs to, and the time before which no more events come.
_STATE = T.StructType([T.StructField("batch", T.LongType()), T.StructField("settled_until", T.LongType())])


@dataclass(frozen=True)
class Following:
    """What to follow.  All times are epoch milliseconds.

    ``pick`` takes what matters from new events, as rows with ``userId`` and ``ts`` in which
    repeated events are equal.  ``results`` makes results of such rows, with ``closes``: events from
    then on can't change the result.  ``keep`` takes the rows, the closed results and the time
    before which no more events come, and returns the rows that are still needed."""

    pick: Callable[[DataFrame], DataFrame]
    results: Callable[[DataFrame], DataFrame]
    keep: Callable[[DataFrame, DataFrame, int], DataFrame]


def _last_state(spark: SparkSession, out: str, before: int | None = None) -> tuple[int, int | None]:
    """Number and settled time of the last complete batch (before a given one); -1 if none is."""
    found = [row for slot in (0, 1) for row in read_target(spark, f"{out}/state{slot}", _STATE).collect()]
    return max(((r.batch, r.settled_until) for r in found if before is None or r.batch < before), default=(-1, None))


def _file_day_ms() -> Column:
    return F.unix_date(file_date("source_path")).cast("long") * DAY_MS


def follow(spark: SparkSession, landing: str, out: str, checkpoint: str, what: Following) -> DataFrame:
    """Take in the files that landed since the last run; returns closed and open results.

    Two states are kept in turn, so that a batch that was stopped half-way starts again from the
    one before it; its closed results replace those of the first try."""
    files = spark.readStream.schema(LOG_EVENT).option("recursiveFileLookup", "true").parquet(landing)
    kept_schema = what.pick(files).schema

    def take_in(batch: DataFrame, number: int) -> None:
        last, settled = _last_state(spark, out, before=number)
        stored = read_target(spark, f"{out}/open{last % 2}", kept_schema) if last >= 0 else None
        latest = batch.agg(F.max(_file_day_ms())).first()[0]
        earliest = F.greatest(_file_day_ms() - LATE_DAYS * DAY_MS, F.lit(settled).cast("long"))
        new = what.pick(batch.filter(F.col("ts") >= F.coalesce(earliest, F.col("ts"))))
        rows = (new if stored is None else stored.unionByName(new)).distinct().checkpoint()
        until = max((t for t in (settled, None if latest is None else latest - LATE_DAYS * DAY_MS) if t is not None), default=None)
        closed_path = f"{out}/closed/batch={number}"
        what.results(rows).filter(F.col("closes") <= F.lit(until).cast("long")).write.mode("overwrite").parquet(closed_path)
        still_open = rows if until is None else what.keep(rows, spark.read.parquet(closed_path), until)
        still_open.write.mode("overwrite").parquet(f"{out}/open{number % 2}")
        spark.createDataFrame([(number, until)], _STATE).write.mode("overwrite").parquet(f"{out}/state{number % 2}")

    query = (
        files.writeStream.foreachBatch(take_in)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last, _ = _last_state(spark, out)
    still_open = what.results(read_target(spark, f"{out}/open{last % 2}", kept_schema))
    closed_schema = T.StructType([*still_open.schema.fields, T.StructField("batch", T.LongType())])
    closed = read_target(spark, f"{out}/closed", closed_schema).filter(F.col("batch") <= last).drop("batch")
    return closed.unionByName(still_open).drop("closes")


def _played(events: DataFrame) -> DataFrame:
    # Hashes skip nulls, so the places of the nulls are hashed as well.
    event = F.xxhash64(*EVENT_COLUMNS, *[F.isnull(c) for c in EVENT_COLUMNS])
    return plays(events).filter(non_empty_user("userId")).select("userId", "ts", event.alias("event"))


def _sessions(rows: DataFrame) -> DataFrame:
    return sessions_by_gap(rows, SESSION_GAP_MS).select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("first_ts").alias("started"),
        epoch_ms_to_timestamp("last_ts").alias("last_play"),
        "plays",
        (F.col("last_ts") + SESSION_GAP_MS).alias("closes"),
    )


def _after_closed_sessions(rows: DataFrame, closed: DataFrame, until: int) -> DataFrame:
    """A listener's closed sessions all come before the open ones."""
    ends = closed.groupBy(F.col("user_id").alias("userId")).agg(F.max("closes").alias("ended"))
    later = F.col("ended").isNull() | (F.col("ts") >= F.col("ended"))
    return rows.join(ends, "userId", "left").filter(later).select(*rows.columns)


def listening_sessions(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Sessions of plays with less than 30 minutes between them, each play counted once however
    often it is delivered."""
    return follow(spark, landing, out, checkpoint, Following(_played, _sessions, _after_closed_sessions))


def _adverts_and_upgrades(events: DataFrame) -> DataFrame:
    wanted = F.col("page").isin("Roll Advert", "Submit Upgrade") & non_empty_user("userId")
    return events.filter(wanted).select("userId", "ts", (F.col("page") == "Submit Upgrade").alias("upgrade"))


def _first_upgrades(rows: DataFrame) -> DataFrame:
    """The first upgrade within an hour of each advert: one later in the same clock hour, or else
    the first of the next.  So no advert is paired with more than one upgrade, and no window holds
    more than one hour of a listener."""
    hours = rows.withColumn("hour", F.floor(F.col("ts") / UPGRADE_WITHIN_MS))
    upgraded = F.when(F.col("upgrade"), F.col("ts"))
    from_now = Window.partitionBy("userId", "hour").orderBy("ts").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    adverts = hours.withColumn("same_hour", F.min(upgraded).over(from_now)).filter(~F.col("upgrade"))
    following = hours.filter("upgrade").groupBy("userId", (F.col("hour") - 1).alias("hour")).agg(F.min("ts").alias("next_hour"))
    in_time = F.when(F.col("next_hour") <= F.col("ts") + UPGRADE_WITHIN_MS, F.col("next_hour"))
    return adverts.join(following, ["userId", "hour"], "left").select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("ts").alias("shown_at"),
        epoch_ms_to_timestamp(F.coalesce("same_hour", in_time)).alias("upgraded_at"),
        (F.col("ts") + UPGRADE_WITHIN_MS + 1).alias("closes"),
    )


def _last_hour(rows: DataFrame, closed: DataFrame, until: int) -> DataFrame:
    return rows.filter(F.col("ts") >= until - UPGRADE_WITHIN_MS)


def adverts_to_upgrades(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Every advert shown to a known listener, with their first upgrade within the hour after it."""
    return follow(spark, landing, out, checkpoint, Following(_adverts_and_upgrades, _first_upgrades, _last_hour))


ADVERTS_TO_UPGRADES_SQL = """WITH e AS (SELECT DISTINCT userId, ts, page FROM log_data
  WHERE userId <> '' AND page IN ('Roll Advert', 'Submit Upgrade'))
SELECT a.userId AS user_id, make_timestamp(a.ts * 1000) AS shown_at, make_timestamp(min(u.ts) * 1000) AS upgraded_at
  FROM e a LEFT JOIN e u ON u.page = 'Submit Upgrade' AND u.userId = a.userId AND u.ts BETWEEN a.ts AND a.ts + 3600000
  WHERE a.page = 'Roll Advert' GROUP BY a.userId, a.ts"""
