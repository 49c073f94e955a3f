"""Data-quality checks.  Parquet tables enforce no constraints, so each declared constraint
becomes a check that returns report rows

    (table_name, check, column_name, observed, passed)

computed by one aggregation per table; only the small reports reach the driver, and only
when a gate asks whether anything failed.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schema import TableSpec

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class QualityCheckError(ValueError):
    """A quality gate found failed checks."""


# How each check judges its observed count.
_PASSES = {
    "not_empty": lambda o: o >= 1,
    "not_null": lambda o: o == 0,
    "primary_key": lambda o: o == 0,
    "foreign_key": lambda o: o == 0,
    "max_length": lambda o: o == 0,
}


def _report_rows(df: DataFrame, table: str, entries: Sequence[tuple[str, str | None, Column]]) -> DataFrame:
    """One aggregation over ``df`` giving one report row per ``(check, column, observed)``
    entry, so any number of checks on a table cost one scan of it."""
    agg = df.agg(*[c.cast("bigint").alias(f"_o{i}") for i, (_, _, c) in enumerate(entries)])
    rows = F.array(
        *[
            F.struct(
                F.lit(check).alias("check"),
                F.lit(column).cast("string").alias("column_name"),
                F.col(f"_o{i}").alias("observed"),
                _PASSES[check](F.col(f"_o{i}")).alias("passed"),
            )
            for i, (check, column, _) in enumerate(entries)
        ]
    )
    return agg.select(F.explode(rows).alias("r")).select(
        F.lit(table).alias("table_name"),
        F.col("r.check").alias("check"),
        F.col("r.column_name").alias("column_name"),
        F.col("r.observed").alias("observed"),
        F.col("r.passed").alias("passed"),
    )


def _report(df: DataFrame, table: str, check: str, observed: Mapping[str | None, Column]) -> DataFrame:
    return _report_rows(df, table, [(check, column, c) for column, c in observed.items()])


def _distinct_keys(keys: Sequence[str]) -> Column:
    keys = list(keys)
    if len(keys) == 1:
        return F.count_distinct(F.col(keys[0]))
    all_set = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return F.count_distinct(F.when(all_set, F.struct(*keys)))


def check_rows_and_keys(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Not-empty and primary-key checks of each table from a single scan of it."""
    reports = []
    for name, df in tables.items():
        keys = list(specs[name].primary_key)
        entries = [("not_empty", None, F.count(F.lit(1)))]
        if keys:
            entries.append(("primary_key", ",".join(keys), F.count(F.lit(1)) - _distinct_keys(keys)))
        reports.append(_report_rows(df, name, entries))
    return _union(reports)


def _union(reports: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, reports)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` for each table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            for name, df in tables.items()
        ]
    )


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union(
        [
            _report(df, name, "not_empty", {None: F.count(F.lit(1))})
            for name, df in tables.items()
        ]
    )


def check_not_null(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Nulls per required column; empty strings are values, not nulls."""
    observed = {c: F.count_if(F.col(c).isNull()) for c in cols}
    return _report(df, table, "not_null", observed)


def check_primary_key(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows minus distinct non-null keys: every null key and every extra copy counts."""
    keys = list(keys)
    observed = {",".join(keys): F.count(F.lit(1)) - _distinct_keys(keys)}
    return _report(df, table, "primary_key", observed)


def check_foreign_key(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Child rows whose non-null reference has no parent row; nulls pass.

    References are counted per value first (combined inside each task), so the
    anti-join sees one row per distinct value however skewed the references are."""
    parents = parent.select(F.col(parent_column).alias("_k")).distinct()
    refs = (
        child.select(F.col(column).alias("_k"))
        .filter(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    orphans = refs.join(parents, "_k", "left_anti")
    observed = {column: F.coalesce(F.sum("_n"), F.lit(0))}
    return _report(orphans, table, "foreign_key", observed)


def check_max_length(df: DataFrame, table: str, cols: Sequence[str], width: int) -> DataFrame:
    """Values whose UTF-8 encoding is longer than ``width`` bytes (characters are not
    bytes: an accented letter takes two)."""
    observed = {c: F.count_if(F.octet_length(F.col(c)) > F.lit(width)) for c in cols}
    return _report(df, table, "max_length", observed)


def check_star_not_null(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    return _union([check_not_null(tables[n], n, specs[n].required) for n in tables])


def check_star_widths(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    return _union(
        [
            check_max_length(tables[n], n, specs[n].text_columns, specs[n].text_width)
            for n in tables
            if specs[n].text_columns
        ]
    )


def check_star_keys(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    return _union([check_primary_key(tables[n], n, specs[n].primary_key) for n in tables])


def load_report(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """``(table_name, row_count, repeated_keys, passed)`` for each table of a load: repeated and
    missing keys are only reported, a table without rows has not passed."""

    def row(name: str) -> DataFrame:
        key = keys.get(name)
        repeated = F.count(F.lit(1)) - _distinct_keys([key]) if key else F.lit(None).cast("bigint")
        counts = tables[name].agg(F.count(F.lit(1)).alias("row_count"), repeated.alias("repeated_keys"))
        return counts.select(F.lit(name).alias("table_name"), "*", (F.col("row_count") > 0).alias("passed"))

    return _union([row(name) for name in tables])


def check_star_references(
    tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], fact: str = "songplays"
) -> DataFrame:
    """All reference checks of the fact from one scan of it.

    Each reference value is tagged with its column (values as text, which keeps equality
    exact for ids, integers and timestamps), counted per (column, value) inside each
    task, and anti-joined once against the tagged parent keys."""
    refs = specs[fact].references
    tagged = F.explode(
        F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in refs])
    )
    values = (
        tables[fact]
        .select(tagged.alias("r"))
        .select("r.c", "r.v")
        .filter(F.col("v").isNotNull())
        .groupBy("c", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = _union(
        [
            tables[parent].select(F.lit(col).alias("c"), F.col(parent_col).cast("string").alias("v"))
            for col, (parent, parent_col) in refs.items()
        ]
    ).distinct()
    orphans = values.join(parents, ["c", "v"], "left_anti")
    per_column = orphans.groupBy("c").agg(F.sum("n").alias("n"))
    spark = tables[fact].sparkSession
    columns = spark.createDataFrame([(c,) for c in refs], "c string")
    observed = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return columns.join(per_column, "c", "left").select(
        F.lit(fact).alias("table_name"),
        F.lit("foreign_key").alias("check"),
        F.col("c").alias("column_name"),
        observed.alias("observed"),
        (observed == 0).alias("passed"),
    )


def raise_on_failure(report: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
    """Log every report row and raise ``QualityCheckError`` naming the first failed table
    (in ``order`` when given).  The report is small: one row per table and column."""
    rows = report.collect()
    for r in rows:
        log.info(
            "check %s on %s.%s: observed %s, %s",
            r["check"], r["table_name"], r["column_name"], r["observed"],
            "passed" if r["passed"] else "FAILED",
        )
    failed = [r for r in rows if not r["passed"]]
    if failed:
        rank = {name: i for i, name in enumerate(order or [])}
        failed.sort(key=lambda r: rank.get(r["table_name"], len(rank)))
        first = failed[0]
        raise QualityCheckError(
            f"{first['check']} check failed on table {first['table_name']}"
            + (f" column {first['column_name']}" if first["column_name"] else "")
            + f": observed {first['observed']}"
        )
    return report.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
