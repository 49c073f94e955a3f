"""Where two stored copies of a fact differ, found from checksums that are stored with them.

A copy is stored by day.  Beside it stands one checksum for each of `PARTS` parts of a day; it sums
hashes of the rows, so their order and spread over files don't matter.  Comparing two copies reads
all checksums, but only the days that differ and, of those, only the rows of differing parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import row_hash
from starmart.sources.sinks import write_in_place, write_parquet

PARTS = 256  # parts of a day
FACT_SCHEMA = (
    "start_time timestamp_ntz, user_id int, level string, song_id string, artist_id string, session_id bigint, "
    "location string, user_agent string"
)
FACT_COLUMNS = [column.split()[0] for column in FACT_SCHEMA.split(", ")]


def _with_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", F.pmod(row_hash(FACT_COLUMNS), F.lit(PARTS)).cast("int"))


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a stored copy with their `day`, as text: rows without a time are under 'none'."""
    return spark.read.schema(f"{FACT_SCHEMA}, day string").parquet(f"{path}/rows")


def store_copy(fact: DataFrame, path: str) -> None:
    """Store a fact by day, with its checksums; fails where `path` has one already.  Rows are written by
    the tasks that compute them, so a copy costs no more disk than its files."""
    day = F.coalesce(F.date_format("start_time", "yyyy-MM-dd"), F.lit("none"))
    write_in_place(fact.select(*FACT_COLUMNS, day.alias("day")), f"{path}/rows", ["day"])
    sums = [F.sum(row_hash(FACT_COLUMNS, seed).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    stored = _with_part(_stored_rows(fact.sparkSession, path))
    write_parquet(stored.groupBy("day", "part").agg(F.count(F.lit(1)).alias("rows"), *sums), f"{path}/checksums")


def differing_parts(spark: SparkSession, path_a: str, path_b: str) -> DataFrame:
    """(day, part) of the parts whose checksums differ or that only one copy has."""
    both = spark.read.parquet(f"{path_a}/checksums").unionByName(spark.read.parquet(f"{path_b}/checksums"))
    # A part is equal if both copies have it with the same checksum.
    alike = both.groupBy("day", "part", "rows", "sum_1", "sum_2").agg(F.count(F.lit(1)).alias("copies"))
    return alike.filter("copies < 2").select("day", "part").distinct()


def compare_copies(spark: SparkSession, path_a: str, path_b: str) -> DataFrame:
    """Each distinct row that occurs `rows_a` times in the one copy and `rows_b` times in the other,
    where these differ."""
    parts = differing_parts(spark, path_a, path_b)
    days = [r["day"] for r in parts.select("day").distinct().collect()]  # calendar days
    read = lambda path, a, b: (
        _with_part(_stored_rows(spark, path).filter(F.col("day").isin(days)))
        .join(parts, ["day", "part"], "left_semi").groupBy(*FACT_COLUMNS)
        .agg((F.count(F.lit(1)) * a).alias("rows_a"), (F.count(F.lit(1)) * b).alias("rows_b"))
    )
    return (
        read(path_a, 1, 0).unionByName(read(path_b, 0, 1)).groupBy(*FACT_COLUMNS)
        .agg(F.sum("rows_a").alias("rows_a"), F.sum("rows_b").alias("rows_b")).filter("rows_a <> rows_b")
    )
