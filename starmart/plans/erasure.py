"""Erasing listeners who ask for it from everything that is stored about them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.events import user_id_int
from starmart.operators import loads
from starmart.plans.common import SQL_USER_INT, inputs
from starmart.plans.star import KEYED_STAR_SQL, build_keyed_star
from starmart.schema import LOG_EVENT, STAR_TABLES
from starmart.session import new_run_dir

REPORT = "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"


def _others(user_id: Column, user_ids: Sequence[int]) -> Column:
    """True for rows of anybody else, and for rows without a listener."""
    return ~F.coalesce(user_id.isin(list(user_ids)), F.lit(False))


def erase_listeners(spark: SparkSession, warehouse: str, user_ids: Sequence[int]) -> DataFrame:
    """Remove these listeners' events, plays and user rows, and the times that only they played at,
    from the tables under ``warehouse``; reports the rows of each table before and after.

    Each table is replaced through a complete copy of the rows that stay, so it is whole at any
    moment, and the erased rows are in neither.  Tables that lose nothing keep their files.  What a
    table loses depends only on what is stored, so a run that stopped can simply be repeated."""

    def stored(name: str) -> DataFrame:
        schema = LOG_EVENT if name == "staging_events" else STAR_TABLES[name].schema
        return loads.read_target(spark, f"{warehouse}/{name}", schema)

    def played_at(times: DataFrame) -> DataFrame:
        return times.join(stored("songplays").select("start_time"), "start_time", "left_semi")

    # The plays come before the times, which depend on the plays that are left.
    kept = {
        "staging_events": lambda rows: rows.filter(_others(user_id_int("userId"), user_ids)),
        "songplays": lambda rows: rows.filter(_others(F.col("user_id"), user_ids)),
        "users": lambda rows: rows.filter(_others(F.col("user_id"), user_ids)),
        "time": played_at,
    }
    report = []
    for name, keep in kept.items():
        with loads.single_writer(spark, f"{warehouse}/{name}"):
            before, after = stored(name).count(), keep(stored(name)).count()
            if after < before:
                loads.rewrite_via_staged_copy(spark, keep(stored(name)).select(*stored(name).columns), f"{warehouse}/{name}")
        report.append((name, before, before - after, after))
    # Songs and artists say nothing about listeners.
    for name in ("songs", "artists"):
        rows = stored(name).count()
        report.append((name, rows, 0, rows))
    return spark.createDataFrame(report, REPORT)


def erase_listener(spark: SparkSession, root: str, user_ids: Sequence[int] = (77,)) -> DataFrame:
    """Load the keyed star and its staged events, then erase these listeners from both."""
    warehouse = new_run_dir(spark, "erase_listener")
    build_keyed_star(spark, root, warehouse)
    loads.append(inputs(spark, root).events, f"{warehouse}/staging_events", LOG_EVENT.fieldNames())
    return erase_listeners(spark, warehouse, user_ids)


# The same loads of all events and of the events of everybody else.
ERASE_LISTENER_SQL = f"WITH others AS (SELECT * FROM log_data WHERE ({SQL_USER_INT}) IS DISTINCT FROM 77)\n" + "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, b AS rows_before, b - a AS rows_erased, a AS rows_after
  FROM (SELECT (SELECT count(*) FROM {rows}) AS b, (SELECT count(*) FROM {rows.replace('log_data', 'others')}) AS a)"""
    for name, rows in {"staging_events": "log_data", **KEYED_STAR_SQL}.items()
)
