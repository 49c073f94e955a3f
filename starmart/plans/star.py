"""End-to-end star loads in four styles, the quality gates on them and storage layouts.

Each load writes its tables under one output folder (by default a fresh folder under the
checkpoint root) and returns its fact table as read back from storage.
"""

from __future__ import annotations

import logging
import re
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import dims, quality, reports
from starmart.operators.facts import fact_hourly, fact_keyed, fact_lake, fact_unnumbered, fact_warehouse, title_matched_rows
from starmart.plans.common import (
    SQL_ARTISTS_FIRST,
    SQL_LOOKUP,
    SQL_PLAYS,
    SQL_RECORDS,
    SQL_SONGS_FIRST,
    SQL_USER_INT,
    Inputs,
    JsonTrees,
    inputs,
)
from starmart.schema import SONGPLAYS, STAR_TABLES, Column, TableSpec
from starmart.session import estimated_bytes, new_run_dir, tune
from starmart.sources.sinks import (
    create_tables,
    reset_tables,
    write_bucketed,
    write_bucketed_in_place,
    write_in_place,
    write_parquet,
    write_partitioned,
    write_small_folders,
)

log = logging.getLogger(__name__)

# Order in which the not-empty gate names a failing table.
GATE_ORDER = ["songplays", "users", "songs", "artists", "time"]

LAKE_FACT_SCHEMA = T.StructType(
    SONGPLAYS.schema.fields[1:]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)
LAKE_SONGS_SCHEMA = STAR_TABLES["songs"].schema
LAKE_TIME_SCHEMA = STAR_TABLES["time"].schema


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------------------------------
# Keyed load: one fact row per play, ids by exact lookup, conflict rules on keys.


def keyed_star_tables(spark: SparkSession, root: str, numbered: bool = True) -> dict[str, DataFrame]:
    """The five keyed star tables as lazy DataFrames (nothing written).  Reports that don't
    show the fact's key leave out its dense numbering."""
    src = inputs(spark, root)
    songs, artists = src.songs, src.artists
    return {
        "songplays": (fact_keyed if numbered else fact_unnumbered)(src.events, songs, artists),
        "users": dims.users_latest(src.events),
        "songs": songs,
        "artists": artists,
        "time": dims.time_from_plays(src.events),
    }


def build_keyed_star(spark: SparkSession, root: str, out: str, src: Inputs | None = None) -> dict[str, DataFrame]:
    """Load the keyed star into ``out``: songs and artists first, then users and time,
    then the fact looked up against the stored dimensions; then gate on not-empty,
    primary-key and reference checks, failing the run on any failed check.  ``src`` gives
    inputs of another form than the root's tables."""
    src = src or inputs(spark, root)
    specs = STAR_TABLES
    write_parquet(src.songs, f"{out}/songs")
    write_parquet(src.artists, f"{out}/artists")
    songs = _read(spark, f"{out}/songs", specs["songs"].schema)
    artists = _read(spark, f"{out}/artists", specs["artists"].schema)
    write_parquet(dims.users_latest(src.events), f"{out}/users")
    write_parquet(dims.time_from_plays(src.events), f"{out}/time")
    write_parquet(fact_keyed(src.events, songs, artists), f"{out}/songplays")
    tables = {name: _read(spark, f"{out}/{name}", specs[name].schema) for name in GATE_ORDER}
    report = quality.check_rows_and_keys(tables, specs).unionByName(
        quality.check_star_references(tables, specs)
    )
    quality.raise_on_failure(report, GATE_ORDER)
    return tables


def star_load_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Default load: raw songs and events become the keyed five-table star."""
    out = new_run_dir(spark, "star_load_keyed")
    return build_keyed_star(spark, root, out)["songplays"]


def star_from_json_trees(spark: SparkSession, root: str) -> DataFrame:
    """The keyed star from the raw JSON trees ``song_data`` and ``log_data`` below ``root``."""
    tune(spark)
    trees = JsonTrees(spark, root)
    for name, files in trees.file_counts().items():
        log.info("%s: %d files", name, files)
    return build_keyed_star(spark, root, new_run_dir(spark, "star_from_json_trees"), trees)["songplays"]


def reset_star_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the keyed star into catalogue tables, drop them all, create them empty and load
    again; reports each table's rows after each step."""
    out = new_run_dir(spark, "reset_star_tables")
    database = "starmart_reset_" + out.rsplit("-", 1)[-1]
    specs = STAR_TABLES.values()

    def load() -> None:
        for name, rows in keyed_star_tables(spark, root).items():
            rows.select(*STAR_TABLES[name].schema.fieldNames()).write.insertInto(f"`{database}`.`{name}`")

    def counts() -> list[int]:
        return [spark.table(f"`{database}`.`{name}`").count() for name in STAR_TABLES]

    create_tables(spark, specs, database, f"{out}/warehouse")
    load()
    before = counts()
    reset_tables(spark, specs, database, f"{out}/warehouse")
    reset = counts()
    load()
    return spark.createDataFrame(
        list(zip(STAR_TABLES, before, reset, counts())),
        "table_name string, rows_before long, rows_reset long, rows_after long",
    )


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the five keyed star tables."""
    return quality.row_counts(keyed_star_tables(spark, root, numbered=False))


def check_tables_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Not-empty gate over the keyed star: reports every count, raises on an empty table."""
    tables = keyed_star_tables(spark, root, numbered=False)
    return quality.raise_on_failure(quality.check_not_empty(tables), GATE_ORDER)


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in every required column of the keyed star."""
    return quality.check_star_not_null(keyed_star_tables(spark, root, numbered=False), STAR_TABLES)


def check_text_widths(spark: SparkSession, root: str) -> DataFrame:
    """Text values wider than the declared 256 bytes in the keyed star."""
    return quality.check_star_widths(keyed_star_tables(spark, root, numbered=False), STAR_TABLES)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact references of the keyed star that point to no dimension row."""
    return quality.check_star_references(keyed_star_tables(spark, root, numbered=False), STAR_TABLES)


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated declared keys in the distinct-row star, where users and times
    can repeat and the hashed fact key collides."""
    src = inputs(spark, root)
    fact = fact_hourly(src.events, src.records)
    tables = {
        "songs": dims.songs_distinct(src.records),
        "artists": dims.artists_distinct(src.records),
        "users": dims.users_distinct(src.events),
        "time": dims.title_matched_times(src.plays, src.records),
        "songplays": fact,
    }
    return quality.check_star_keys(tables, STAR_TABLES)


# ---------------------------------------------------------------------------------------
# Warehouse load: staged inputs, title-only matches, distinct rows, key from zero.


BUCKET_BYTES = 128 * 1024 * 1024


def bucket_count(df: DataFrame, least: int = 8) -> int:
    """Buckets for a table made from ``df``, one for each 128 MB of it; a power of two, so that
    tables of different sizes can still be joined bucket by bucket."""
    return max(least, 1 << (estimated_bytes(df) // BUCKET_BYTES).bit_length())


def build_warehouse_star(
    spark: SparkSession, root: str, out: str, buckets: int | None = None, src: Inputs | None = None
) -> dict[str, DataFrame]:
    """Stage both inputs (replacing earlier staging), then write the star and fail if a table is
    empty.  Songs and plays are bucketed on song_id into the same buckets so they join without a
    shuffle; the fact is written before the time table, which is built from it."""
    src = src or inputs(spark, root)
    staged_songs, staged_events = f"{out}/staging/songs", f"{out}/staging/events"
    src.records.write.mode("overwrite").parquet(staged_songs)
    src.events.write.mode("overwrite").parquet(staged_events)
    records = spark.read.schema(src.records.schema).parquet(staged_songs)
    events = spark.read.schema(src.events.schema).parquet(staged_events)
    buckets = buckets or bucket_count(events)
    tag = out.rstrip("/").rsplit("-", 1)[-1]
    fact_table, songs_table = f"starmart_songplays_{tag}", f"starmart_songs_{tag}"
    write_bucketed_in_place(fact_warehouse(events, records), fact_table, "song_id", buckets, f"{out}/songplays")
    write_bucketed(dims.songs_distinct(records), songs_table, "song_id", buckets, f"{out}/songs")
    write_parquet(dims.artists_distinct(records), f"{out}/artists")
    write_parquet(dims.users_distinct(events), f"{out}/users")
    fact = spark.table(fact_table)
    write_parquet(dims.time_from_fact(fact, "sun0", distinct=True), f"{out}/time")
    tables = {"songplays": fact, "songs": spark.table(songs_table)}
    tables |= {name: _read(spark, f"{out}/{name}", STAR_TABLES[name].schema) for name in ("users", "artists", "time")}
    quality.raise_on_failure(quality.check_not_empty(tables), GATE_ORDER)
    return tables


def star_load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse-style load; returns the fact as stored."""
    out = new_run_dir(spark, "star_load_warehouse")
    return build_warehouse_star(spark, root, out)["songplays"]


# ---------------------------------------------------------------------------------------
# Lake load: partitioned Parquet folders; a second run into the same folder fails.


def build_lake_star(spark: SparkSession, root: str, out: str, src: Inputs | None = None) -> dict[str, DataFrame]:
    """Write the five lake tables under ``out`` and fail if one is empty.  Every write refuses an
    existing path, so a repeated run fails before changing anything."""
    src = src or inputs(spark, root)
    write_small_folders(dims.songs_distinct(src.records), f"{out}/songs", ["year", "artist_id"])
    write_parquet(dims.artists_distinct(src.records), f"{out}/artists")
    write_parquet(dims.users_distinct(src.events), f"{out}/users")
    write_partitioned(dims.time_from_plays(src.events, "sun1"), f"{out}/time", ["year", "month"])
    stored_songs = _read(spark, f"{out}/songs", LAKE_SONGS_SCHEMA)
    write_in_place(fact_lake(src.events, stored_songs), f"{out}/songplays", ["year", "month"])
    tables = {"songplays": read_lake_fact(spark, out), "songs": stored_songs}
    tables |= {name: _read(spark, f"{out}/{name}", STAR_TABLES[name].schema) for name in ("users", "artists", "time")}
    quality.raise_on_failure(quality.check_not_empty(tables), GATE_ORDER)
    return tables


def read_lake_fact(spark: SparkSession, out: str) -> DataFrame:
    """The lake fact read back with its declared schema, so partition values keep their
    types and filters on year and month prune folders."""
    return _read(spark, f"{out}/songplays", LAKE_FACT_SCHEMA)


def star_load_lake(spark: SparkSession, root: str) -> DataFrame:
    """Lake-style load; returns the fact as read back."""
    out = new_run_dir(spark, "star_load_lake")
    build_lake_star(spark, root, out)
    return read_lake_fact(spark, out)


def reconcile_star_loads(spark: SparkSession, root: str) -> DataFrame:
    """Day by day, what the four loads make of the same input, before reports move from one to
    another.  The facts are compared as the loads compute them, without being stored; where a title
    is shared by many songs, a play's rows are counted and not built."""
    src = inputs(spark, root)
    facts = {
        "keyed": fact_unnumbered(src.events, src.songs, src.artists),
        "warehouse": title_matched_rows(src.events, src.records, counted=True),
        "lake": fact_lake(src.events, dims.songs_distinct(src.records), counted=True),
        "hourly": fact_hourly(src.events, src.records),
    }
    return reports.compare_facts(src.plays, facts)


def read_month_of_plays(spark: SparkSession, root: str, year: int = 2025, month: int = 4) -> DataFrame:
    """One month of the lake fact, reading only that month's folders."""
    out = new_run_dir(spark, "read_month_of_plays")
    src = inputs(spark, root)
    write_in_place(fact_lake(src.events, dims.songs_distinct(src.records)), f"{out}/songplays", ["year", "month"])
    fact = read_lake_fact(spark, out)
    return fact.filter((F.col("year") == year) & (F.col("month") == month))


def rows_per_stored_partition(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per stored partition folder of each lake table."""
    out = new_run_dir(spark, "rows_per_stored_partition")
    build_lake_star(spark, root, out)
    songs = _read(spark, f"{out}/songs", LAKE_SONGS_SCHEMA)
    time_ = _read(spark, f"{out}/time", LAKE_TIME_SCHEMA)
    fact = read_lake_fact(spark, out)

    def by(df: DataFrame, name: str, a: str, b: str) -> DataFrame:
        part = F.concat(F.lit(f"{a}="), F.col(a).cast("string"), F.lit(f"/{b}="), F.col(b).cast("string"))
        return df.groupBy(part.alias("partition")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "partition", "rows"
        )

    def whole(name: str) -> DataFrame:
        df = spark.read.parquet(f"{out}/{name}")
        return df.agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 0).select(
            F.lit(name).alias("table_name"), F.lit("").alias("partition"), "rows"
        )

    return (
        by(songs, "songs", "year", "artist_id")
        .unionByName(by(time_, "time", "year", "month"))
        .unionByName(by(fact, "songplays", "year", "month"))
        .unionByName(whole("artists"))
        .unionByName(whole("users"))
    )


def write_partitioned_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs written in one folder per year and artist, read back with typed partitions."""
    out = new_run_dir(spark, "write_partitioned_songs") + "/songs"
    write_small_folders(dims.songs_distinct(inputs(spark, root).records), out, ["year", "artist_id"])
    return _read(spark, out, LAKE_SONGS_SCHEMA).select(*dims.SONG_COLUMNS)


def write_bucketed_star(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Fact and songs bucketed and sorted on song_id, artists on artist_id; their join
    on song_id then reads matching buckets without a shuffle."""
    out = new_run_dir(spark, "write_bucketed_star")
    tag = out.rsplit("-", 1)[-1]
    tables = keyed_star_tables(spark, root, numbered=False)
    buckets = buckets or bucket_count(inputs(spark, root).events)
    names = {t: f"starmart_{t}_{tag}" for t in ("songplays", "songs", "artists")}
    write_bucketed(tables["songplays"], names["songplays"], "song_id", buckets, f"{out}/songplays")
    write_bucketed(tables["songs"], names["songs"], "song_id", buckets, f"{out}/songs")
    write_bucketed(tables["artists"], names["artists"], "artist_id", buckets, f"{out}/artists")
    fact = spark.table(names["songplays"]).select("start_time", "user_id", "session_id", "song_id")
    songs = spark.table(names["songs"]).select("song_id", "title", "duration")
    return fact.join(songs, "song_id").select(
        "start_time", "user_id", "session_id", "song_id", "title", "duration"
    )


# ---------------------------------------------------------------------------------------
# Hourly load: create if absent, stage, append hashed facts, replace dimensions, gate.

HOURLY_SPECS: dict[str, TableSpec] = {
    **STAR_TABLES,
    "songplays": TableSpec(
        "songplays",
        (Column("songplay_id", T.StringType(), True),) + SONGPLAYS.columns[1:] + (Column("run_id", T.StringType()),),
        primary_key=("songplay_id",),
        references=SONGPLAYS.references,
        partitioned_by=("run_id",),
    ),
}


def with_retries(task: Callable[[], DataFrame], retries: int = 3, delay_s: float = 300.0) -> DataFrame:
    """Run ``task``, retrying up to ``retries`` times ``delay_s`` seconds apart."""
    for attempt in range(retries + 1):
        try:
            return task()
        except Exception:
            if attempt == retries:
                raise
            log.warning("load failed, retry %d of %d in %.0f s", attempt + 1, retries, delay_s)
            time.sleep(delay_s)
    raise AssertionError("unreachable")


def run_hourly_load(
    spark: SparkSession, root: str, out: str, database: str, run_id: str = "", src: Inputs | None = None
) -> DataFrame:
    """One scheduled run: create the tables if absent, replace staging, append the fact
    (once per ``run_id``, even when the run is retried), truncate and reload the dimensions from
    the fact and staging, then fail when any of the five tables is empty."""
    create_tables(spark, HOURLY_SPECS.values(), database, f"{out}/warehouse")
    src = src or inputs(spark, root)
    staged_songs, staged_events = f"{out}/staging/songs", f"{out}/staging/events"
    src.records.write.mode("overwrite").parquet(staged_songs)
    src.events.write.mode("overwrite").parquet(staged_events)
    records = spark.read.schema(src.records.schema).parquet(staged_songs)
    raw = spark.read.schema(src.events.schema).parquet(staged_events)
    fact = fact_hourly(raw, records)

    def table(name: str) -> str:
        return f"`{database}`.`{name}`"

    # Each run has a partition of its own, so a retry replaces what a stopped try had committed.
    run = re.sub(r"\W", "_", run_id or uuid.uuid4().hex)
    columns = HOURLY_SPECS["songplays"].schema.fieldNames()[:-1]
    spark.sql(
        f"INSERT OVERWRITE TABLE {table('songplays')} PARTITION (run_id = '{run}') SELECT * FROM {{rows}}",
        rows=fact.select(*columns),
    )
    stored_fact = spark.table(table("songplays")).select(*columns)
    dims_now = {
        "songs": dims.songs_distinct(records),
        "artists": dims.artists_distinct(records),
        "users": dims.users_distinct(raw),
        "time": dims.time_from_fact(stored_fact, "sun0", distinct=False),
    }
    for name, df in dims_now.items():
        df.select(*HOURLY_SPECS[name].schema.fieldNames()).write.insertInto(table(name), overwrite=True)
    tables = {name: spark.table(table(name)) for name in GATE_ORDER}
    quality.raise_on_failure(quality.check_not_empty(tables), GATE_ORDER)
    return stored_fact


def star_load_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled hourly load on empty tables, retried on failure; returns the fact."""
    out = new_run_dir(spark, "star_load_hourly")
    database = "starmart_hourly_" + out.rsplit("-", 1)[-1]
    run_id = uuid.uuid4().hex
    return with_retries(lambda: run_hourly_load(spark, root, out, database, run_id))


def star_loads_from_trees(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse, lake and hourly stars from the raw JSON trees below ``root``, each ending with
    its checks; reports the rows and repeated keys of all their tables."""
    tune(spark)
    trees, out = JsonTrees(spark, root), new_run_dir(spark, "star_loads_from_trees")
    tag = out.rsplit("-", 1)[-1]
    database = f"starmart_trees_{tag}"
    run_id = uuid.uuid4().hex
    with_retries(lambda: run_hourly_load(spark, root, f"{out}/hourly", database, run_id, trees))
    loads = {
        "warehouse": build_warehouse_star(spark, root, f"{out}/warehouse-{tag}", src=trees),
        "lake": build_lake_star(spark, root, f"{out}/lake", trees),
        "hourly": {name: spark.table(f"`{database}`.`{name}`") for name in GATE_ORDER},
    }
    keys = {name: spec.primary_key[0] for name, spec in STAR_TABLES.items()}
    report = None
    for name, tables in loads.items():
        known = {table: key for table, key in keys.items() if key in tables[table].columns}
        part = quality.load_report(tables, known).select(F.lit(name).alias("load_name"), "*")
        report = part if report is None else report.unionByName(part)
    return report


_TS = "make_timestamp(p.ts * 1000)"
_UID = SQL_USER_INT.replace("userId", "p.userId")
_FACT_COLS = f"""{_UID} AS user_id, p.level, r.song_id, r.artist_id, p.sessionId AS session_id,
  p.location, p.userAgent AS user_agent"""
STAR_LOAD_WAREHOUSE_SQL = f"""SELECT DISTINCT {_TS} AS start_time, {_FACT_COLS}
  FROM {SQL_PLAYS} p JOIN {SQL_RECORDS} r ON p.song = r.title"""
STAR_LOAD_LAKE_SQL = f"""SELECT DISTINCT {_TS} AS start_time, {_FACT_COLS},
  year({_TS}) AS year, month({_TS}) AS month
  FROM {SQL_PLAYS} p JOIN {SQL_RECORDS} r ON p.song = r.title"""
READ_MONTH_OF_PLAYS_SQL = f"SELECT * FROM ({STAR_LOAD_LAKE_SQL}) WHERE year = 2025 AND month = 4"
_WS = "make_timestamp(CAST(floor(p.ts / 1000) AS BIGINT) * 1000000)"
STAR_LOAD_HOURLY_SQL = f"""SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime({_WS},
  '%Y-%m-%d %H:%M:%S')) AS songplay_id, {_WS} AS start_time, {_FACT_COLS}
  FROM {SQL_PLAYS} p LEFT JOIN {SQL_RECORDS} r ON p.song = r.title AND p.artist = r.artist_name
  AND CAST(trunc(p.length) AS BIGINT) = CAST(trunc(r.duration) AS BIGINT)"""
_KEYED_SQL = f"""SELECT make_timestamp(ts * 1000) AS start_time, {SQL_USER_INT} AS user_id, song_id FROM {SQL_LOOKUP}"""
RECONCILE_STAR_LOADS_SQL = f"""WITH facts AS (
  SELECT 'keyed' AS load_name, start_time, user_id, song_id FROM ({_KEYED_SQL})
  UNION ALL SELECT 'warehouse', start_time, user_id, song_id FROM ({STAR_LOAD_WAREHOUSE_SQL})
  UNION ALL SELECT 'lake', start_time, user_id, song_id FROM ({STAR_LOAD_LAKE_SQL})
  UNION ALL SELECT 'hourly', start_time, user_id, song_id FROM ({STAR_LOAD_HOURLY_SQL})),
days AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays
  FROM {SQL_PLAYS} WHERE ts IS NOT NULL GROUP BY 1)
SELECT day, n.load_name, any_value(plays) AS plays, count(f.load_name) AS fact_rows,
  count(song_id) AS identified, count(DISTINCT user_id) AS listeners
  FROM days CROSS JOIN (SELECT unnest(['keyed', 'warehouse', 'lake', 'hourly']) AS load_name) n
  LEFT JOIN facts f ON f.load_name = n.load_name AND CAST(f.start_time AS DATE) = day
  GROUP BY day, n.load_name"""
WRITE_PARTITIONED_SONGS_SQL = f"""SELECT DISTINCT song_id, title, artist_id, year, duration
  FROM {SQL_RECORDS}"""


LOAD_STYLES = ("keyed", "warehouse", "lake", "hourly")


def build_star(spark: SparkSession, root: str, out: str, style: str = "keyed") -> DataFrame:
    """Raw songs and events to the five stored star tables under ``out`` in one of the
    load styles, quality gates included; returns the fact as stored."""
    if style == "keyed":
        return build_keyed_star(spark, root, out)["songplays"]
    if style == "warehouse":
        return build_warehouse_star(spark, root, out)["songplays"]
    if style == "lake":
        return build_lake_star(spark, root, out)["songplays"]
    if style == "hourly":
        database = "starmart_hourly_" + out.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
        run_id = uuid.uuid4().hex
        return with_retries(lambda: run_hourly_load(spark, root, out, database, run_id))
    raise ValueError(f"unknown load style {style!r}; use one of {LOAD_STYLES}")


# SQL restating the report jobs over the keyed star, for the tests.
_SQL_USERS_LATEST = """(SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT uid AS user_id,
    first_value(firstName) OVER w AS first_name, first_value(lastName) OVER w AS last_name,
    first_value(gender) OVER w AS gender,
    last_value(level) OVER (PARTITION BY uid ORDER BY ts, sessionId, itemInSession, source_path,
      level NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS level,
    row_number() OVER w AS rn
  FROM (SELECT *, CASE WHEN regexp_full_match(userId, '[0-9]+') THEN TRY_CAST(userId AS INTEGER)
    END AS uid FROM log_data WHERE page = 'NextSong') WHERE uid IS NOT NULL
  WINDOW w AS (PARTITION BY uid ORDER BY ts, sessionId, itemInSession, source_path,
    firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST)) WHERE rn = 1)"""
_SQL_TIME = """(SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM log_data
  WHERE page = 'NextSong' AND ts IS NOT NULL)"""
_SQL_FACT = f"""(SELECT make_timestamp(ts * 1000) AS start_time,
  {SQL_USER_INT} AS user_id, level, song_id, artist_id, location, userAgent AS user_agent
  FROM {SQL_LOOKUP})"""
KEYED_STAR_SQL = {
    "songs": SQL_SONGS_FIRST,
    "artists": SQL_ARTISTS_FIRST,
    "users": _SQL_USERS_LATEST,
    "time": _SQL_TIME,
    "songplays": _SQL_FACT,
}


def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


TABLE_ROW_COUNTS_SQL = _union_sql(
    [f"SELECT '{name}' AS table_name, count(*) AS rows FROM {sql}" for name, sql in KEYED_STAR_SQL.items()]
)
CHECK_TABLES_NOT_EMPTY_SQL = _union_sql(
    [
        f"""SELECT '{name}' AS table_name, 'not_empty' AS "check", CAST(NULL AS VARCHAR) AS column_name,
  count(*) AS observed, count(*) >= 1 AS passed FROM {sql}"""
        for name, sql in KEYED_STAR_SQL.items()
    ]
)
CHECK_REQUIRED_COLUMNS_SQL = _union_sql(
    [
        f"""SELECT '{name}' AS table_name, 'not_null' AS "check", '{col}' AS column_name,
  count(*) FILTER (WHERE {'NULL' if col == 'songplay_id' else col} IS NULL) AS observed,
  count(*) FILTER (WHERE {'NULL' if col == 'songplay_id' else col} IS NULL) = 0 AS passed
  FROM {KEYED_STAR_SQL[name]}"""
        if col != "songplay_id"
        else f"""SELECT '{name}', 'not_null', '{col}', 0, true"""
        for name, spec in STAR_TABLES.items()
        for col in spec.required
    ]
)
CHECK_TEXT_WIDTHS_SQL = _union_sql(
    [
        f"""SELECT '{name}' AS table_name, 'max_length' AS "check", '{col}' AS column_name,
  count(*) FILTER (WHERE strlen({col}) > 256) AS observed,
  count(*) FILTER (WHERE strlen({col}) > 256) = 0 AS passed FROM {KEYED_STAR_SQL[name]}"""
        for name, spec in STAR_TABLES.items()
        for col in spec.text_columns
    ]
)
CHECK_FOREIGN_KEYS_SQL = _union_sql(
    [
        f"""SELECT 'songplays' AS table_name, 'foreign_key' AS "check", '{col}' AS column_name,
  count(*) AS observed, count(*) = 0 AS passed FROM {_SQL_FACT} f
  WHERE f.{col} IS NOT NULL AND f.{col} NOT IN (SELECT {pcol} FROM {KEYED_STAR_SQL[parent]} WHERE {pcol} IS NOT NULL)"""
        for col, (parent, pcol) in SONGPLAYS.references.items()
    ]
)
_SQL_HOURLY_KEYS = f"""(SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp(
  CAST(floor(p.ts / 1000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id
  FROM {SQL_PLAYS} p LEFT JOIN {SQL_RECORDS} r ON p.song = r.title AND p.artist = r.artist_name
  AND CAST(trunc(p.length) AS BIGINT) = CAST(trunc(r.duration) AS BIGINT))"""
_SQL_DISTINCT_STAR = {
    "songs": (f"(SELECT DISTINCT song_id, title, artist_id, year, duration FROM {SQL_RECORDS})", "song_id"),
    "artists": (
        f"""(SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude,
  artist_longitude FROM {SQL_RECORDS})""",
        "artist_id",
    ),
    "users": (
        f"""(SELECT DISTINCT {SQL_USER_INT} AS user_id, firstName, lastName, gender, level
  FROM {SQL_PLAYS} WHERE {SQL_USER_INT} IS NOT NULL)""",
        "user_id",
    ),
    "time": (
        f"""(SELECT DISTINCT make_timestamp(p.ts * 1000) AS start_time FROM {SQL_PLAYS} p
  WHERE EXISTS (SELECT 1 FROM {SQL_RECORDS} r WHERE r.title = p.song))""",
        "start_time",
    ),
    "songplays": (_SQL_HOURLY_KEYS, "songplay_id"),
}
CHECK_PRIMARY_KEYS_SQL = _union_sql(
    [
        f"""SELECT '{name}' AS table_name, 'primary_key' AS "check", '{key}' AS column_name,
  count(*) - count(DISTINCT {key}) AS observed, count(*) - count(DISTINCT {key}) = 0 AS passed
  FROM {sql}"""
        for name, (sql, key) in _SQL_DISTINCT_STAR.items()
    ]
)
ROWS_PER_STORED_PARTITION_SQL = f"""
SELECT 'songs' AS table_name, 'year=' || year || '/artist_id=' || artist_id AS partition,
  count(*) AS rows FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM {SQL_RECORDS})
  GROUP BY 2
UNION ALL SELECT 'time', 'year=' || year(start_time) || '/month=' || month(start_time), count(*)
  FROM {_SQL_TIME} GROUP BY 2
UNION ALL SELECT 'songplays', 'year=' || year || '/month=' || month, count(*)
  FROM ({STAR_LOAD_LAKE_SQL}) GROUP BY 2
UNION ALL SELECT 'artists', '', count(*) FROM (SELECT DISTINCT artist_id, artist_name,
  artist_location, artist_latitude, artist_longitude FROM {SQL_RECORDS})
UNION ALL SELECT 'users', '', count(*) FROM (SELECT DISTINCT {SQL_USER_INT} AS user_id, firstName,
  lastName, gender, level FROM {SQL_PLAYS} WHERE {SQL_USER_INT} IS NOT NULL)"""
WRITE_BUCKETED_STAR_SQL = f"""SELECT make_timestamp(l.ts * 1000) AS start_time,
  {SQL_USER_INT.replace('userId', 'l.userId')} AS user_id, l.sessionId AS session_id,
  s.song_id, s.title, s.duration FROM {SQL_LOOKUP} l JOIN {SQL_SONGS_FIRST} s ON l.song_id = s.song_id"""

_SQL_ARTISTS, _SQL_SONGS = _SQL_DISTINCT_STAR["artists"][0], _SQL_DISTINCT_STAR["songs"][0]
_SQL_USERS, _SQL_FACT_TIMES = _SQL_DISTINCT_STAR["users"][0], _SQL_DISTINCT_STAR["time"][0]
_SQL_LOADS = {
    "warehouse": {"songplays": (f"({STAR_LOAD_WAREHOUSE_SQL})", "row_number() OVER ()"), "time": (_SQL_FACT_TIMES, "start_time")},
    "lake": {"songplays": (f"({STAR_LOAD_LAKE_SQL})", None), "time": (_SQL_TIME, "start_time")},
    "hourly": {"songplays": (f"({STAR_LOAD_HOURLY_SQL})", "songplay_id"), "time": (f"({STAR_LOAD_HOURLY_SQL})", "start_time")},
}
_SQL_SHARED = {"users": (_SQL_USERS, "user_id"), "songs": (_SQL_SONGS, "song_id"), "artists": (_SQL_ARTISTS, "artist_id")}
STAR_LOADS_FROM_TREES_SQL = _union_sql(
    [
        f"""SELECT '{load}' AS load_name, '{name}' AS table_name, count(*) AS row_count,
  {f'count(*) - count(DISTINCT k)' if key else 'NULL'} AS repeated_keys, count(*) > 0 AS passed
  FROM (SELECT {key or 'NULL'} AS k FROM {sql})"""
        for load, own in _SQL_LOADS.items()
        for name, (sql, key) in (own | _SQL_SHARED).items()
    ]
)
