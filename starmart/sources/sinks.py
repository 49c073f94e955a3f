"""Writers of stored tables, the table catalogue and SQL over named views."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import TableSpec
from starmart.session import path_exists, rename_own_path

OPEN_FILES = 64

#: For results in which one row's values come again in many others: runs of equal values and of
#: keys that rise evenly take almost no space.
REPETITIVE = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Unpartitioned Parquet output; by default it fails when the path exists."""
    df.write.mode(mode).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    cols: Iterable[str],
    mode: str = "errorifexists",
    partitions: int | None = None,
) -> None:
    """One folder per value of the partition columns.  With mode ``overwrite`` only the
    folders of the given values are replaced; all others keep their files.

    Rows are clustered by the partition columns over ``partitions`` tasks (default: the
    shuffle partitions or the cluster's cores, whichever is more), so a folder is
    normally written by one task as one file.  A partition value holding more than
    1/``partitions`` of the rows (an unknown year, the current month) is salted over
    proportionally many tasks instead, so no task writes a hot value alone.  Finding the
    hot values costs one aggregation over the partition columns; there can be at most
    ``partitions`` of them, so the list is small enough to broadcast.  The input is computed
    once, into the checkpoint folder.
    """
    cols = list(cols)
    (
        _clustered(df, cols, partitions)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def _clustered(df: DataFrame, cols: list[str], partitions: int | None = None) -> DataFrame:
    df = df.checkpoint()
    spark = df.sparkSession
    n = partitions or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism
    )
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    share = total / n
    hot = counts.filter(F.col("_rows") > F.lit(share)).select(
        *cols, F.ceil(F.col("_rows") / F.lit(max(share, 1.0))).cast("int").alias("_spread")
    )
    salt = F.when(
        F.col("_spread").isNotNull(), F.pmod(F.xxhash64(*df.columns), F.col("_spread"))
    ).otherwise(F.lit(0))
    salted = df.join(F.broadcast(hot), cols, "left").select(*df.columns, salt.alias("_salt"))
    return salted.repartition(n, *cols, "_salt").drop("_salt")


def write_small_folders(df: DataFrame, path: str, cols: Iterable[str]) -> None:
    """Like ``write_partitioned``, for partition keys with so many values that creating files takes
    the time: tasks write them with Arrow, which needs far fewer steps for each.  The whole table
    appears at ``path`` at once, when it is complete.  Where Arrow doesn't know the file system,
    Spark writes the files."""
    cols, spark = list(cols), df.sparkSession
    if path_exists(spark, path):
        raise AnalysisException(f"path {path} already exists")
    staged = f"{path.rstrip('/').rpartition('/')[0]}/_staged-{uuid.uuid4().hex[:12]}"
    try:
        files, folder = fs.FileSystem.from_uri(staged)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return write_partitioned(df, path, cols)
    files.create_dir(folder, recursive=True)

    def partition(name: str, value: str | None) -> str:
        # Named as Spark names and reads it.
        if not value:
            return f"{name}=__HIVE_DEFAULT_PARTITION__"
        return f"{name}=" + re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{[\]^]""", lambda c: f"%{ord(c[0]):02X}", value)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(staged)
        task, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in cols)))
            rows, start = pa.Table.from_batches([batch]).drop_columns(cols), 0
            for key, own in groupby(keys):
                size = len(list(own))
                target = "/".join([folder, *map(partition, cols, key)])
                files.create_dir(target, recursive=True)
                pq.write_table(rows.slice(start, size), f"{target}/part-{task:05d}-{written:06d}.parquet", filesystem=files)
                start, written = start + size, written + 1
        yield pa.RecordBatch.from_pydict({"files": pa.array([written], pa.int64())})

    # In full order, so that a task that is tried again writes the same files again.
    text = df.withColumns({c: F.col(c).cast("string") for c in cols})
    _clustered(text, cols).sortWithinPartitions(*cols, *[c for c in df.columns if c not in cols]).mapInArrow(write, "files long").agg(F.sum("files")).collect()
    rename_own_path(spark, staged, path)


@contextmanager
def _files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Lets writing tasks keep a file open for each folder and bucket they meet, up to
    ``OPEN_FILES``, where they otherwise sort their rows first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def write_in_place(df: DataFrame, path: str, cols: Iterable[str], mode: str = "errorifexists") -> None:
    """One folder per value of a few-valued partition key, each with a file from every task that
    has such rows.  Rows are neither moved nor sorted: for results far larger than their inputs.  With
    mode ``overwrite`` only the folders of the given values are replaced."""
    with _files_kept_open(df.sparkSession):
        df.write.mode(mode).options(**REPETITIVE).option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def write_bucketed_in_place(df: DataFrame, table: str, key: str, buckets: int, path: str) -> None:
    """Save a catalogue table bucketed on ``key``, each bucket with a file from every task, again
    without moving or sorting rows."""
    with _files_kept_open(df.sparkSession):
        df.write.format("parquet").options(**REPETITIVE).option("path", path).bucketBy(buckets, key).saveAsTable(table)


def write_bucketed(
    df: DataFrame,
    table: str,
    key: str,
    buckets: int,
    path: str,
    sort: bool = True,
    mode: str = "errorifexists",
) -> None:
    """Save a catalogue table bucketed (and sorted) on ``key`` at ``path``.

    Two tables bucketed on their join key into the same number of buckets join without a
    shuffle.  The writing tasks are a multiple of the buckets.  Each writes one file of one
    bucket, and the rows of a bucket go to its tasks whatever their key, so that a hot key is
    written by all of them; rows without a key, which all belong to one bucket, go to all tasks.
    """
    each = -(-int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // buckets)
    row = F.xxhash64(*df.columns)
    own = F.pmod(F.hash(key), F.lit(buckets)) + buckets * F.pmod(row, F.lit(each))
    task = F.when(F.col(key).isNull(), F.pmod(row, F.lit(buckets * each))).otherwise(own)
    writer = (
        df.repartitionById(buckets * each, task.cast("int"))
        .write.mode(mode)
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, key)
    )
    if sort:
        writer = writer.sortBy(key)
    writer.saveAsTable(table)


def create_tables(
    spark: SparkSession,
    specs: Iterable[TableSpec],
    database: str,
    location: str,
) -> None:
    """Create the database at ``location`` and empty typed tables in it, keeping any
    that already exist.  Tables are managed (stored under the database folder), so
    dropping one also removes its files."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for spec in specs:
        parts = f" PARTITIONED BY ({', '.join(spec.partitioned_by)})" if spec.partitioned_by else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{spec.name}` ({spec.ddl()}) USING parquet{parts}"
        )


def reset_tables(
    spark: SparkSession, specs: Iterable[TableSpec], database: str, location: str
) -> None:
    """Drop the tables, the fact before the dimensions, and create them again empty."""
    specs = list(specs)
    for spec in specs:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{spec.name}`")
    create_tables(spark, specs, database, location)


def sql_over_views(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Name each DataFrame as a temporary view and run SQL on them with bound
    parameters (``:name`` markers), so values never get pasted into the SQL text."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))
