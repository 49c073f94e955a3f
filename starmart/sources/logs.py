"""Listening-event logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.events import user_id_int
from starmart.functions.time import epoch_ms_to_timestamp, utc_date
from starmart.schema import LOG_EVENT, LOG_FIELDS, TableSpec
from starmart.sources.tables import read_input


def log_events(spark: SparkSession, root: str) -> DataFrame:
    """All logged events of the input root, repeats kept."""
    return read_input(spark, root, "log_data")


def read_log_json(spark: SparkSession, path: str, strict: bool = False, infer: bool = False) -> DataFrame:
    """Read JSON-lines event files under ``path`` (any depth) with the raw declared types.

    ``userId`` is declared as text: reading it as a number would turn every value into a
    null.  With ``infer`` the schema is inferred instead (a full extra scan).  The file of
    each row is kept as ``source_path``.
    """
    fields = T.StructType([f for f in LOG_EVENT.fields if f.name != "source_path"])
    reader = spark.read if infer else spark.read.schema(fields)
    return (
        reader
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .json(path)
        .select(F.col("_metadata.file_path").alias("source_path"), "*")
    )


def log_month(events: DataFrame, year: int, month: int) -> DataFrame:
    """Events of the files of one year and month, chosen by the path they were filed
    under (not by ``ts``), so a late row filed in the next month belongs to that month.

    ``startswith`` on the path is pushed into the Parquet scan as a string-prefix filter.
    """
    prefix = f"log_data/{year:04d}/{month:02d}/"
    return events.filter(F.col("source_path").startswith(prefix))


def typed_events(events: DataFrame) -> DataFrame:
    """Events with target names and types, every row kept, no text trimmed or re-cased.

    ``start_time`` is the UTC timestamp of ``ts`` (milliseconds kept), ``registration``
    the epoch-millisecond double as a long, ``user_id`` the text id as an int when it is
    ASCII digits within int range.
    """
    return events.select(
        "source_path",
        "artist",
        "auth",
        F.col("firstName").alias("first_name"),
        "gender",
        F.col("itemInSession").alias("item_in_session"),
        F.col("lastName").alias("last_name"),
        "length",
        "level",
        "location",
        "method",
        "page",
        F.col("registration").try_cast("bigint").alias("registration"),
        F.col("sessionId").alias("session_id"),
        "song",
        "status",
        "ts",
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userAgent").alias("user_agent"),
        user_id_int("userId").alias("user_id"),
    )


def stage_log_events(events: DataFrame, staging_path: str) -> DataFrame:
    """Write the typed events to a staging table, replacing an earlier one, and return
    the staged table as read back."""
    typed = typed_events(events)
    typed.write.mode("overwrite").parquet(staging_path)
    return events.sparkSession.read.schema(typed.schema).parquet(staging_path)


def as_type(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """A value under the type that a table declares, or null where the type can't hold it.

    Text becomes a number only when it is ASCII digits.  Whole-number decimals drop the
    fraction and never round.  Dates are the UTC date of an epoch-millisecond time."""
    if isinstance(source, T.StringType):
        return c if isinstance(target, T.StringType) else F.when(c.rlike(r"^[0-9]+\z"), c.try_cast(target))
    if isinstance(target, T.DateType):
        return utc_date(c.try_cast("bigint"))
    if isinstance(target, T.DecimalType) and target.scale == 0:
        return (c - c % 1).try_cast(target)
    if isinstance(target, T.FloatType):
        too_large = (F.abs(c.cast(target)) == float("inf")) & (F.abs(c) != float("inf"))
        return F.when(~too_large, c.cast(target))
    return c.try_cast(target)


def stage_by_spec(events: DataFrame, spec: TableSpec, staging_path: str) -> DataFrame:
    """Write the events under the columns and types of a table spec, replacing an earlier
    staging table, and return it as read back.  Column names match in any case."""
    fields = {f.name.lower(): f for f in events.schema}
    typed = events.select([
        as_type(F.col(fields[c.name.lower()].name), fields[c.name.lower()].dataType, c.dtype).alias(c.name)
        for c in spec.columns
    ])
    typed.write.mode("overwrite").parquet(staging_path)
    return events.sparkSession.read.schema(spec.schema).parquet(staging_path)


RAW_EVENT_COLUMNS = ["source_path"] + [name for name, _ in LOG_FIELDS]
