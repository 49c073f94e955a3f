"""Song metadata records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.paths import is_visible_path
from starmart.schema import SONG_RECORD
from starmart.sources.tables import read_input

log = logging.getLogger(__name__)

RECORD_FIELDS = [f.name for f in SONG_RECORD.fields if f.name != "source_path"]


def song_records(spark: SparkSession, root: str) -> DataFrame:
    """Song records of the input root, skipping hidden and underscore folders or files.

    Every record stays: repeats, several records of one file and conflicting values.
    """
    return read_input(spark, root, "song_data").filter(is_visible_path("source_path"))


def read_song_json_tree(spark: SparkSession, path: str, strict: bool = False, infer: bool = False) -> DataFrame:
    """Read every ``*.json`` song file under ``path`` at any depth, with the declared schema.

    Spark's listing skips names starting with '.' or '_' (notebook checkpoint folders
    among them); the file of each record is kept as ``source_path``.  With ``infer`` the
    schema is inferred from the files instead (a full extra scan).
    """
    fields = [f for f in SONG_RECORD.fields if f.name != "source_path"]
    reader = spark.read if infer else spark.read.schema(StructType(fields))
    return (
        reader
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("multiLine", "false")
        .json(path)
        .select(F.col("_metadata.file_path").alias("source_path"), "*")
    )


def stage_song_files(records: DataFrame, staging_path: str) -> DataFrame:
    """Write the visible song records to a staging table, replacing an earlier one, and
    return the staged table as read back.  The number of files read is logged."""
    records.select(*[f.name for f in SONG_RECORD.fields]).write.mode("overwrite").parquet(
        staging_path
    )
    staged = records.sparkSession.read.schema(SONG_RECORD).parquet(staging_path)
    files = staged.agg(F.count_distinct("source_path").alias("files")).first()["files"]
    log.info("staged song records from %d files into %s", files, staging_path)
    return staged
