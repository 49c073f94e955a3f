"""One stored table answers lookups by day and by key from few of its files."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.sources.grid import Grid, write_grid


def _plays(spark, n: int, hot: float = 0.0):
    """``n`` made-up plays over 40 days; a share ``hot`` of them on one day, and as many of one song."""
    number = F.col("id")
    day = F.when(number % 100 < int(hot * 100), 7).otherwise(number % 40)
    song = F.when(number % 7 == 0, None).when(number * 37 % 100 < int(hot * 100), "S7").otherwise(F.concat(F.lit("S"), number % 90))
    start = F.timestamp_add("SECOND", (day * 86_400 + number * 7919 % 86_400).cast("int"), F.lit("2025-03-01 00:00:00").cast("timestamp_ntz"))
    return spark.range(n).select("id", start.alias("start_time"), song.alias("song_id"))


@pytest.mark.parametrize("hot", [0.0, 0.34])
def test_lookups_find_all_rows_in_at_most_half_of_the_files(spark, scratch_dir, hot):
    plays = _plays(spark, 4000, hot)
    write_grid(plays, f"{scratch_dir}/grid", "start_time", "song_id")
    grid = Grid(spark, f"{scratch_dir}/grid")
    day = date(2025, 3, 8)
    assert grid.cells.count() == 4000
    same_day = plays.filter(F.to_date("start_time") == F.lit(day))
    assert sorted(grid.day(day).collect()) == sorted(same_day.collect(), key=lambda r: r.id)
    assert sorted(r.id for r in grid.key("S7").collect()) == sorted(r.id for r in plays.filter("song_id = 'S7'").collect())
    by_day, by_key, files = grid.file_counts(day, "S7")
    assert files >= 32 and 0 < by_day <= files / 2 and 0 < by_key <= files / 2


def test_lookups_skip_folders_before_reading(spark, scratch_dir):
    write_grid(_plays(spark, 1000), f"{scratch_dir}/grid", "start_time", "song_id")
    plan = Grid(spark, f"{scratch_dir}/grid").key("S7")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(key_slice" in plan and "EqualTo(song_id,S7)" in plan


def test_an_empty_table_has_nothing_to_find(spark, scratch_dir):
    write_grid(_plays(spark, 1).filter("id < 0"), f"{scratch_dir}/grid", "start_time", "song_id")
    grid = Grid(spark, f"{scratch_dir}/grid")
    assert grid.day(date(2025, 3, 8)).count() == grid.key("S7").count() == 0
    assert grid.file_counts(date(2025, 3, 8), None) == (0, 0, 0)
