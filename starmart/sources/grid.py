"""Tables that are looked up by time as often as by a key, stored once for both.

The rows lie in a grid of folders: slices of time one way, hashes of the key the other.  A lookup
by time reads one strip of the grid, a lookup by key another, and Spark skips all other folders
before it opens a file.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import estimated_bytes
from starmart.sources.sinks import write_partitioned

CELL_BYTES = 128 * 1024 * 1024
LEAST_SLICES = 8
SLICES = ["time_slice", "key_slice"]
_EPOCH = datetime(1970, 1, 1)


def _seconds(time: str | Column) -> Column:
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))


def _time_slice(seconds: Column, cuts: list[int], before: int = 0) -> Column:
    """Number of cuts at or before a time, by halving the cuts at each comparison."""
    if not cuts:
        return F.lit(before)
    middle = len(cuts) // 2
    earlier, later = _time_slice(seconds, cuts[:middle], before), _time_slice(seconds, cuts[middle + 1 :], before + middle + 1)
    return F.when(seconds < cuts[middle], earlier).otherwise(later)


def _key_slice(key: Column, slices: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slices)).cast("int")


def write_grid(df: DataFrame, path: str, time: str, key: str, slices: int | None = None) -> None:
    """Store ``df`` under ``path``; there are as many slices each way as give cells of about 128 MB.

    Time is cut where about equal numbers of rows lie between the cuts, so that a busy day spans
    several slices.  Rows without a key, which no lookup by key wants, are spread over all slices;
    a cell with many rows (a hit song) becomes several files."""
    slices = slices or max(LEAST_SLICES, math.ceil(math.sqrt(estimated_bytes(df) / CELL_BYTES)))
    shares = [i / slices for i in range(1, slices)]
    cuts = df.agg(F.percentile_approx(_seconds(time), shares, 100 * slices)).first()[0] or []
    no_key = F.pmod(F.xxhash64(*df.columns), F.lit(slices)).cast("int")
    key_slice = F.when(F.col(key).isNull(), no_key).otherwise(_key_slice(F.col(key), slices))
    cells = df.withColumns({"time_slice": _time_slice(_seconds(time), cuts), "key_slice": key_slice})
    write_partitioned(cells, f"{path}/rows", SLICES, partitions=slices * slices)
    columns = ", ".join(f"`{name}` {kind}" for name, kind in cells.dtypes)
    layout = [(time, key, slices, cuts, columns)]
    df.sparkSession.createDataFrame(layout, "time string, key string, slices int, cuts array<bigint>, columns string").write.parquet(f"{path}/layout")


class Grid:
    """A table stored by ``write_grid``."""

    def __init__(self, spark: SparkSession, path: str):
        self.layout = spark.read.parquet(f"{path}/layout").first()
        self.cells = spark.read.schema(self.layout.columns).parquet(f"{path}/rows")

    def _strip_of_day(self, day: date) -> Column:
        start = int((datetime.combine(day, datetime.min.time()) - _EPOCH).total_seconds())
        first, last = (bisect_right(self.layout.cuts, second) for second in (start, start + 24 * 60 * 60 - 1))
        return F.col("time_slice").between(first, last)

    def _strip_of_key(self, value: str) -> Column:
        return F.col("key_slice") == _key_slice(F.lit(value), self.layout.slices)

    def day(self, day: date) -> DataFrame:
        """The rows of one UTC day."""
        start, end = (F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in (day, day + timedelta(days=1)))
        time = F.col(self.layout.time)
        return self.cells.filter(self._strip_of_day(day) & (time >= start) & (time < end)).drop(*SLICES)

    def key(self, value: str) -> DataFrame:
        """The rows with one value of the key."""
        return self.cells.filter(self._strip_of_key(value) & (F.col(self.layout.key) == F.lit(value))).drop(*SLICES)

    def _files(self, strip: Column) -> int:
        return self.cells.filter(strip).agg(F.count_distinct("_metadata.file_path")).first()[0]

    def file_counts(self, day: date, value: str | None) -> tuple[int, int, int]:
        """Files that a lookup of the day reads, that a lookup of the key reads, and all files."""
        by_key = 0 if value is None else self._files(self._strip_of_key(value))
        return self._files(self._strip_of_day(day)), by_key, self._files(F.lit(True))
