"""Jobs that stage raw inputs: song files and raw JSON event lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.common import SQL_RECORDS, inputs
from starmart.session import new_run_dir, spread
from starmart.sources.log_lines import stage_accepted_lines, stage_lines_by_position, validate_log_lines
from starmart.sources.songs import stage_song_files as stage_songs
from starmart.sources.tables import read_input

log = logging.getLogger(__name__)


class RejectedLinesError(ValueError):
    """Strict staging found lines that cannot be staged as they are."""


def stage_song_files(spark: SparkSession, root: str) -> DataFrame:
    """Visible song records staged into a table, replacing earlier staging."""
    staging = new_run_dir(spark, "stage_song_files") + "/songs"
    return stage_songs(inputs(spark, root).records, staging)


def stage_log_lines_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON lines staged by the ordered list of event field paths, replacing earlier
    staging; the number of lines that gave no row is logged."""
    raw = read_input(spark, root, "log_lines")
    lines = spread(raw)
    staging = new_run_dir(spark, "stage_log_lines_by_position") + "/events"
    staged = stage_lines_by_position(lines)
    staged.write.mode("overwrite").parquet(staging)
    result = spark.read.schema(staged.schema).parquet(staging)
    total, staged_rows = raw.count(), result.count()
    log.info("staged %d of %d lines; %d rejected", staged_rows, total, total - staged_rows)
    return result


def split_log_lines(lines: DataFrame, accepted_path: str, quarantine_path: str, strict: bool = False) -> DataFrame:
    """Validate lines strictly, stage the accepted ones and write the rejected ones with
    their reason to a quarantine table.  Validation runs once: its result is written to a
    scratch table that both outputs read.  With ``strict`` any rejected line fails the
    load after the quarantine is written.  Returns the quarantine table."""
    spark = lines.sparkSession
    checked_path = quarantine_path.rstrip("/") + "_checked"
    validate_log_lines(lines).drop("v").write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    rejected = checked.filter(F.col("reason").isNotNull()).select("source_path", "line_no", "reason", "line")
    rejected.write.mode("overwrite").parquet(quarantine_path)
    stage_accepted_lines(checked).write.mode("overwrite").parquet(accepted_path)
    quarantine = spark.read.parquet(quarantine_path)
    if strict:
        n = quarantine.count()
        if n:
            raise RejectedLinesError(f"{n} log lines rejected; see {quarantine_path}")
    return quarantine


def quarantine_bad_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that cannot be staged as they are, with the first reason that applies."""
    out = new_run_dir(spark, "quarantine_bad_log_lines")
    lines = spread(read_input(spark, root, "log_lines"))
    return split_log_lines(lines, f"{out}/events", f"{out}/quarantine")


STAGE_SONG_FILES_SQL = f"""SELECT source_path, num_songs, artist_id, artist_latitude,
  artist_longitude, artist_location, artist_name, song_id, title, duration, year
  FROM {SQL_RECORDS}"""

_KEYS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
]
_KEY_LIST = "[" + ", ".join(f"'{k}'" for k in _KEYS) + "]"
_INTS = {"itemInSession": "INTEGER", "sessionId": "BIGINT", "status": "INTEGER", "ts": "BIGINT"}
_NUMS = {"length": "DOUBLE", "registration": "DOUBLE"}


def _sql_value(k: str) -> str:
    jt = f"json_type(line, '$.\"{k}\"')"
    val = f"json_extract_string(line, '$.\"{k}\"')"
    if k in _INTS or k in _NUMS:
        return f"TRY_CAST({val} AS {(_INTS | _NUMS)[k]}) AS {k}"
    ok = f"{jt} IN ('VARCHAR', 'BIGINT', 'UBIGINT')" if k == "userId" else f"{jt} = 'VARCHAR'"
    return f"CASE WHEN {ok} THEN {val} END AS {k}"


def _sql_wrong(k: str) -> str:
    jt = f"json_type(line, '$.\"{k}\"')"
    if k in _INTS:
        return f"{jt} NOT IN ('BIGINT', 'UBIGINT', 'NULL')"
    if k in _NUMS:
        return f"{jt} NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
    return f"{jt} NOT IN ('VARCHAR', 'NULL')"


_OBJECT_LINES = "(SELECT * FROM log_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT')"
STAGE_LOG_LINES_BY_POSITION_SQL = (
    "SELECT source_path, line_no, "
    + ", ".join(_sql_value(k) for k in _KEYS if k != "ts").replace(
        "AS status,", "AS status, make_timestamp(TRY_CAST(json_extract_string(line, '$.\"ts\"') AS BIGINT) * 1000) AS start_time,"
    )
    + f" FROM {_OBJECT_LINES}"
)
QUARANTINE_BAD_LOG_LINES_SQL = f"""WITH c AS (SELECT source_path, line_no, line,
  CASE WHEN line IS NULL OR regexp_full_match(line, '\\s*') THEN 'blank'
       WHEN NOT json_valid(line) THEN 'malformed'
       WHEN json_type(line) <> 'OBJECT' THEN 'malformed' END AS early FROM log_lines),
o AS (SELECT c.*, json_keys(line) AS keys FROM c WHERE early IS NULL)
SELECT source_path, line_no, early AS reason, line FROM c WHERE early IS NOT NULL
UNION ALL
SELECT source_path, line_no, CASE
  WHEN len(list_filter({_KEY_LIST}, lambda k: NOT list_contains(keys, k))) > 0 THEN 'missing_key'
  WHEN len(list_filter(keys, lambda k: NOT list_contains({_KEY_LIST}, k))) > 0 THEN 'unknown_key'
  WHEN {' OR '.join(_sql_wrong(k) for k in _KEYS)} THEN 'wrong_type' END AS reason, line
FROM o WHERE len(list_filter({_KEY_LIST}, lambda k: NOT list_contains(keys, k))) > 0
  OR len(list_filter(keys, lambda k: NOT list_contains({_KEY_LIST}, k))) > 0
  OR {' OR '.join(_sql_wrong(k) for k in _KEYS)}"""
# Staged rows of the lines that are not quarantined.
SQL_CLEAN_LINES = f"""(SELECT * FROM ({STAGE_LOG_LINES_BY_POSITION_SQL}) s
  WHERE NOT EXISTS (SELECT 1 FROM ({QUARANTINE_BAD_LOG_LINES_SQL}) q
    WHERE q.source_path = s.source_path AND q.line_no = s.line_no))"""
