"""Every version of a listener's name, gender and level, and the plays made under each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.events import plays, user_id_int
from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.loads import partition_filter, read_target, rewrite_via_staged_copy, single_writer
from starmart.operators.ordered import carry_forward_max, previous_values
from starmart.plans.common import SQL_PLAYS, SQL_USER_INT, inputs
from starmart.plans.lines import SQL_CLEAN_LINES
from starmart.session import new_run_dir, spread
from starmart.sources.log_lines import accepted_lines, validate_log_lines
from starmart.sources.tables import read_input

# Of several plays at one moment the largest by these columns decides, nulls smallest.
ATTRIBUTES = ["level", "last_name", "first_name", "gender"]
HISTORY_SCHEMA = "user_id int, first_name string, last_name string, gender string, level string, valid_from timestamp_ntz, valid_to timestamp_ntz, plays long"
PLAYS_SCHEMA = (
    "user_id int, ts long, first_name string, last_name string, gender string, level string, "
    "source_path string, line_no int, valid_from timestamp_ntz, year int, month int"
)


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def listener_plays(events: DataFrame) -> DataFrame:
    """Plays with a user id and a time; (source_path, line_no) tells landed lines apart."""
    return (
        plays(events)
        .select(
            user_id_int("userId").alias("user_id"), "ts", F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"), "gender", "level", "source_path", "line_no",
        )
        .filter("user_id IS NOT NULL AND ts IS NOT NULL")
    )


def versions(played: DataFrame) -> DataFrame:
    """(user_id, ts, who, n, valid_from): for every moment with plays, who the listener was then
    and since when.  A listener's moments are spread over many tasks by time."""
    moments = played.groupBy("user_id", "ts").agg(F.max(F.struct(*ATTRIBUTES)).alias("who"), F.count("*").alias("n")).checkpoint()
    before = previous_values(moments, ["user_id"], ["ts"], ["who"])
    changed = F.col("prev_who").isNull() | ~F.col("who").eqNullSafe(F.col("prev_who"))
    opened = before.withColumn("opens", F.when(changed, F.col("ts")))
    since = carry_forward_max(opened, ["user_id"], ["ts"], "opens", "since")
    return since.select("user_id", "ts", "who", "n", epoch_ms_to_timestamp("since").alias("valid_from"))


def history_of(moments: DataFrame) -> DataFrame:
    """One row per unbroken run of equal attributes."""
    found = moments.groupBy("user_id", "valid_from").agg(F.min("who").alias("who"), F.sum("n").alias("plays"))
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return found.withColumn("valid_to", following).select(
        "user_id", "who.first_name", "who.last_name", "who.gender", "who.level", "valid_from", "valid_to", "plays"
    )


def merge_history(spark: SparkSession, events: DataFrame, warehouse: str) -> DataFrame:
    """Merge events (with ``line_no``) into the listeners' stored history, however late they are,
    and store their plays with the version valid at their time.  Returns the history.

    Lines that were merged before are left out.  Only listeners with new plays are computed anew,
    and only months in which a play is new or changes its version are rewritten.  The history is
    written first and follows from the plays alone, so a stopped run can be repeated."""
    plays_schema, history_schema = _schema(PLAYS_SCHEMA), _schema(HISTORY_SCHEMA)
    target, history = f"{warehouse}/plays", f"{warehouse}/history"
    cols = plays_schema.fieldNames()
    with single_writer(spark, target, "year", "month"), single_writer(spark, history):
        stored = read_target(spark, target, plays_schema).select(*cols)
        known = stored.filter("line_no IS NOT NULL").select("source_path", "line_no")
        new = listener_plays(events).join(known, ["source_path", "line_no"], "left_anti").checkpoint()
        if new.isEmpty():
            return read_target(spark, history, history_schema)
        users = new.select("user_id").distinct().checkpoint()
        own = stored.join(users, "user_id", "left_semi").select(*cols)
        played = own.select(*new.columns).union(new).checkpoint()
        moments = versions(played).checkpoint()

        others = read_target(spark, history, history_schema).join(users, "user_id", "left_anti")
        rewrite_via_staged_copy(spark, others.unionByName(history_of(moments)), history)

        start = epoch_ms_to_timestamp("ts")
        dated = played.join(moments.select("user_id", "ts", "valid_from"), ["user_id", "ts"])
        dated = dated.withColumn("year", F.year(start)).withColumn("month", F.month(start)).select(*cols).checkpoint()
        months = partition_filter(dated.subtract(own), ["year", "month"])
        kept = stored.filter(months).join(users, "user_id", "left_anti").select(*cols)
        rewrite_via_staged_copy(spark, kept.union(dated.filter(months)), target, "year", "month")
    return read_target(spark, history, history_schema)


def merge_user_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of all listeners in the event log, with the lines merged in that landed later."""
    warehouse = new_run_dir(spark, "merge_user_history")
    merge_history(spark, inputs(spark, root).events.withColumn("line_no", F.lit(None).cast("int")), warehouse)
    lines = validate_log_lines(spread(read_input(spark, root, "log_lines")))
    return merge_history(spark, accepted_lines(lines), warehouse)


_PLAYED = f"""(SELECT {SQL_USER_INT} AS user_id, t, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT userId, make_timestamp(ts * 1000) AS t, firstName, lastName, gender, level FROM {SQL_PLAYS}
  UNION ALL SELECT userId, start_time, firstName, lastName, gender, level FROM {SQL_CLEAN_LINES} WHERE page = 'NextSong')
  WHERE {SQL_USER_INT} IS NOT NULL AND t IS NOT NULL)"""
MERGE_USER_HISTORY_SQL = f"""WITH moments AS (SELECT *, count(*) OVER (PARTITION BY user_id, t) AS n,
    row_number() OVER (PARTITION BY user_id, t ORDER BY level DESC NULLS LAST, last_name DESC NULLS LAST,
      first_name DESC NULLS LAST, gender DESC NULLS LAST) AS place FROM {_PLAYED}),
  before AS (SELECT *, lag((level, last_name, first_name, gender)) OVER (PARTITION BY user_id ORDER BY t) AS was
    FROM moments WHERE place = 1),
  runs AS (SELECT *, sum(CASE WHEN was IS NOT DISTINCT FROM (level, last_name, first_name, gender) THEN 0 ELSE 1 END)
    OVER (PARTITION BY user_id ORDER BY t) AS run FROM before)
SELECT user_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name, any_value(gender) AS gender,
  any_value(level) AS level, min(t) AS valid_from, lead(min(t)) OVER (PARTITION BY user_id ORDER BY min(t)) AS valid_to,
  CAST(sum(n) AS BIGINT) AS plays FROM runs GROUP BY user_id, run"""
