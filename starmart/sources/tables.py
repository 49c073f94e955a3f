"""Reading the input tables of an input root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import INPUT_SCHEMAS


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Passing the schema skips footer inference and fixes the types; Catalyst still prunes
    columns and pushes filters into the Parquet scan.
    """
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
