"""Order-dependent operators that stay distributed: dense sequence keys, "previous row"
lookups and carrying a value forward, per group or over the whole table.

A plain window over a whole group puts the group in one task, and a window without a
partition puts the whole table in one task.  Here rows are first cut into time chunks
(``ts`` divided by a chunk width, monotone with the order), windows run inside each
(group, chunk), and a second, small window over per-chunk summaries stitches the chunks
together.  A hot group is thus spread over as many tasks as it has chunks, and the only
global step runs over one summary row per chunk, whose number is bounded by the time
span divided by the chunk width, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default chunk width: one minute of event time, in milliseconds.
CHUNK_MS = 60_000
DAY_MS = 24 * 60 * 60 * 1000


def _chunk(ts: str, width_ms: int) -> Column:
    return F.floor(F.col(ts) / F.lit(width_ms)).cast("bigint")


def sequence_key(
    df: DataFrame,
    order: Sequence[str],
    ts: str = "ts",
    start_after: int | Column = 0,
    name: str = "seq",
    width_ms: int = CHUNK_MS,
    partition: Sequence[str] = (),
    buckets: int = 1,
    materialize: bool = False,
    reserve: str | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Number rows densely from ``start_after + 1`` in ``order`` (which must start with
    ``ts``), optionally restarting per ``partition`` group.

    Each chunk's rows are counted, the counts are accumulated into per-chunk offsets,
    and each row gets its offset plus its ``row_number`` inside the chunk.  With
    ``buckets == 1`` the result equals a global ``row_number`` in ``order``; it never
    depends on partitioning, provided ``order`` breaks every tie between rows that
    differ.  When only density and repeatability matter (the order is open), ``buckets``
    splits every time chunk further by a hash of the ordering columns, so even one very
    busy minute is numbered by many tasks; ``bucket`` names a column that has the bucket already.
    ``reserve`` names a column that says how many
    numbers each row takes; the row gets the first of them.
    """
    part = list(partition)
    if materialize:
        # Counts and rows are two reads of the input: materialise it once in the shared
        # checkpoint folder instead of computing everything upstream twice.
        df = df.checkpoint()
    chunk = _chunk(ts, width_ms)
    if buckets > 1:
        # Minute-major, bucket-minor: still one dense, repeatable numbering.
        own = F.col(bucket) if bucket else F.pmod(F.xxhash64(*order), F.lit(buckets))
        chunk = chunk * F.lit(buckets) + own
    chunked = df.withColumn("_chunk", chunk)
    taken = F.col(reserve) if reserve else F.lit(1)
    counts = chunked.groupBy(*part, "_chunk").agg(F.sum(taken).alias("_n"))
    # Accumulated within each day, then over one row per day.
    day = F.floor(F.col("_chunk") * F.lit(width_ms) / F.lit(buckets * DAY_MS))
    counts = counts.withColumn("_day", day)

    def before(df: DataFrame, keys: list[str], by: str, name: str) -> DataFrame:
        running = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(name, F.coalesce(F.sum("_n").over(running), F.lit(0)))

    days = before(counts.groupBy(*part, "_day").agg(F.sum("_n").alias("_n")), part, "_day", "_before").drop("_n")
    within = before(counts, [*part, "_day"], "_chunk", "_within")
    offsets = within.join(days, [*part, "_day"]).select(
        *part, "_chunk", (F.col("_before") + F.col("_within")).alias("_off")
    )
    inner = Window.partitionBy(*part, "_chunk").orderBy(*order)
    place = F.row_number().over(inner)
    if reserve:
        place = F.sum(reserve).over(inner.rowsBetween(Window.unboundedPreceding, 0)) - F.col(reserve) + 1
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (
        chunked.join(offsets, [*part, "_chunk"])
        .withColumn(name, (start + F.col("_off") + place).cast("bigint"))
        .drop("_chunk", "_off")
    )


def previous_values(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    ts: str = "ts",
    prefix: str = "prev_",
    width_ms: int = CHUNK_MS,
) -> DataFrame:
    """Add ``prev_<value>`` columns: the values of the previous row of the same group in
    ``order`` (which must start with ``ts``); null on a group's first row."""
    group = list(group)
    chunked = df.withColumn("_chunk", _chunk(ts, width_ms))
    inner = Window.partitionBy(*group, "_chunk").orderBy(*order)
    with_lag = chunked.select(
        "*",
        *[F.lag(v).over(inner).alias(f"{prefix}{v}") for v in values],
        (F.row_number().over(inner) == 1).alias("_first"),
    )
    # The last row of each chunk, reached as the maximum of the order struct.
    last = F.max(F.struct(*order, *[F.col(v).alias(f"_v_{i}") for i, v in enumerate(values)]))
    summary = chunked.groupBy(*group, "_chunk").agg(last.alias("_last"))
    before = Window.partitionBy(*group).orderBy("_chunk")
    carried = summary.select(
        *group,
        "_chunk",
        *[
            F.lag(F.col(f"_last._v_{i}")).over(before).alias(f"_carry_{v}")
            for i, v in enumerate(values)
        ],
    )
    joined = with_lag.join(carried, [*group, "_chunk"])
    return joined.select(
        *[c for c in with_lag.columns if c not in {"_chunk", "_first"} and not c.startswith(prefix)],
        *[
            F.when(F.col("_first"), F.col(f"_carry_{v}"))
            .otherwise(F.col(f"{prefix}{v}"))
            .alias(f"{prefix}{v}")
            for v in values
        ],
    )


def carry_forward_max(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    ts: str = "ts",
    width_ms: int = CHUNK_MS,
) -> DataFrame:
    """Add ``out``: the running maximum of ``value`` (nulls ignored) over the rows of the
    group up to and including the current one in ``order``.  With ``value`` set only on
    rows that open something (a session, say), it names the current opener."""
    group = list(group)
    chunked = df.withColumn("_chunk", _chunk(ts, width_ms))
    inner = (
        Window.partitionBy(*group, "_chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = chunked.withColumn("_local", F.max(value).over(inner))
    summary = chunked.groupBy(*group, "_chunk").agg(F.max(value).alias("_cmax"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = summary.select(*group, "_chunk", F.max("_cmax").over(before).alias("_carry"))
    return (
        local.join(carried, [*group, "_chunk"])
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_chunk", "_local", "_carry")
    )


def dense_ids(df: DataFrame, col: str, out: str, buckets: int = 1024) -> DataFrame:
    """Distinct values of ``col`` numbered densely from 0, without a global sort.

    Values are spread over ``buckets`` hash buckets; per-bucket counts give each bucket
    an offset (a window over ``buckets`` rows only), and values are numbered inside their
    bucket.  Deterministic for the same set of values."""
    values = df.select(col).distinct().withColumn("_b", F.pmod(F.xxhash64(col), F.lit(buckets)))
    counts = values.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    inner = Window.partitionBy("_b").orderBy(col)
    return (
        values.join(offsets, "_b")
        .select(col, (F.col("_off") + F.row_number().over(inner) - 1).cast("int").alias(out))
    )
