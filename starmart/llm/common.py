"""Helpers shared by the corpus operators: inputs, stored intermediate results, folding."""

from __future__ import annotations

from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_run_dir, remove_own_path, tune

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: bytes.translate table that lower-cases A-Z and leaves every other byte alone.
ASCII_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, in a session set up for the operators.

    Python workers get 1,000 rows at a time: texts can be long, and a batch has to fit in a
    worker's memory several times over."""
    tune(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{root}/{name}.parquet")


_open_scopes: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back, so that it is
    computed once and a lost executor costs no more than its running tasks."""
    path = new_run_dir(df.sparkSession, name)
    for made in _open_scopes[-1:]:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Keys that every executor can hold in memory, about 100 MB.
MOST_BROADCAST_KEYS = 2_000_000


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose keys, the columns of `dropped`, are not among the dropped ones.

    A short list of keys goes to the rows, so that texts stay where they are; only a list too long
    for memory makes Spark exchange the rows."""
    dropped = stored(dropped, "dropped")
    few = dropped.count() <= MOST_BROADCAST_KEYS
    return rows.join(F.broadcast(dropped) if few else dropped, dropped.columns, "left_anti")


@contextmanager
def intermediate_tables(spark: SparkSession):
    """Delete what `stored` writes inside the block at its end; results that go on have to be
    written elsewhere by then."""
    _open_scopes.append([])
    try:
        yield
    finally:
        for path in _open_scopes.pop():
            remove_own_path(spark, path)


def ascii_lower(column):
    """Lower-case A-Z only."""
    return F.translate(column, UPPER, LOWER)


MOST_FILTER_BITS = 31  # a filter takes at most 256 MB, whatever the input
BLOCK_BITS = 16


def bit_filter(keys: DataFrame, spread: int = 16) -> np.ndarray:
    """A bit array in which the top bits of every `key` (long, spread evenly) are set.

    Other keys may share those bits, at most one in `spread` of them unless the filter has reached
    its largest size; so use it only to leave out work, never rows that count."""
    size = min(MOST_FILTER_BITS, max(BLOCK_BITS, int(keys.count() * spread).bit_length()))

    def block(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(2**BLOCK_BITS, bool)
        bits[group["bit"].to_numpy() % 2**BLOCK_BITS] = True
        return pd.DataFrame({"block": [group["bit"].iloc[0] >> BLOCK_BITS], "bits": [np.packbits(bits).tobytes()]})

    blocks = (
        keys.select(F.shiftrightunsigned("key", 64 - size).alias("bit")).distinct()
        .groupBy(F.shiftright("bit", BLOCK_BITS)).applyInPandas(block, "block long, bits binary")
    )
    found = np.zeros((2 ** (size - BLOCK_BITS), 2**BLOCK_BITS // 8), np.uint8)
    for number, bits in blocks.toLocalIterator():
        found[number] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each key; never false for one that it holds."""
    top = keys >> np.uint64(64 - (8 * len(bits) - 1).bit_length())
    return (bits[top >> np.uint64(3)] >> (np.uint64(7) - (top & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
