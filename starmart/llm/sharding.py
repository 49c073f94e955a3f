"""Sharding: cut ordered groups of equal texts into shards so that the largest is smallest, and
among all such cuts the smallest is largest.

Groups are ordered by a digest of their text, those larger than an even share before all others, and
never split.  The smallest feasible capacity
is found by binary search, each guess checked greedily: a shard takes groups until the next
one would exceed the capacity.  One large group thus sets the capacity, but must not fill the other
shards as well: a second search finds the largest size that every shard can reach.  The driver only sees totals of digest ranges.  A range of
several groups may at first be cut anywhere, which gives a lower bound of the capacity; the
ranges that are cut inside are then asked for in finer steps, until every cut falls between two
groups.  The bound is then reached, so no smaller capacity exists.

A text counts its UTF-8 bytes plus one; a null text is the same as an empty one.  Repeated rows
belong to their text's group.  With fewer groups than shards, the last shards stay empty; a group
larger than an even share makes its shard as large as itself, and the others share the rest.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import stored, table

DIGITS = 3  # hexadecimal digits added to a digest range that is split: 4,096 finer ones
PARTS = 1024  # parts of each shard that are numbered independently


def greedy_ends(ends: list[int], atomic: list[bool], capacity: int, shards: int) -> list[int] | None:
    """Where each shard ends, in bytes, if shards of this capacity are filled one by one; None
    if they don't suffice.  `ends` are running totals; an atomic range can't be cut inside."""
    found, at = [], 0
    while at < ends[-1]:
        if len(found) == shards:
            return None
        reach = at + capacity
        k = bisect_right(ends, reach)  # the first range that ends beyond
        if k < len(ends) and atomic[k]:
            reach = ends[k - 1] if k else 0
        if reach <= at:
            return None
        at = min(reach, ends[-1])
        found.append(at)
    return found


def smallest_capacity(ends: list[int], atomic: list[bool], shards: int) -> int:
    """The smallest capacity for which the greedy ends suffice."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_ends(ends, atomic, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def open_places(ends: list[int], atomic: list[bool], least: int, most: int, shards: int) -> list[list[tuple[int, int]]] | None:
    """For 0, 1, 2, ... shards the places, as intervals, from which that many shards of `least` to
    `most` bytes reach the end exactly; None if all of them can't start at the beginning."""
    allowed = [[0, 0]]
    for end, single in zip(ends, atomic):
        if single:
            allowed.append([end, end])
        else:
            allowed[-1][1] = end
    found = [[(ends[-1], ends[-1])]]
    for _ in range(shards):
        starts: list[list[int]] = []
        for first, last in found[-1]:
            if starts and first - most <= starts[-1][1] + 1:
                starts[-1][1] = last - least
            else:
                starts.append([first - most, last - least])
        here, k = [], 0
        for first, last in starts:
            while k < len(allowed) and allowed[k][1] < first:
                k += 1
            at = k
            while at < len(allowed) and allowed[at][0] <= last:
                here.append((max(first, allowed[at][0]), min(last, allowed[at][1])))
                at += 1
        found.append(here)
    return found if found[-1] and found[-1][0][0] == 0 else None


def best_ends(ends: list[int], atomic: list[bool], shards: int) -> list[int]:
    """Where the shards end, for the smallest capacity and then the largest smallest shard."""
    most = smallest_capacity(ends, atomic, shards)
    low, high = 0, ends[-1] // shards
    while low < high:
        middle = (low + high + 1) // 2
        if open_places(ends, atomic, middle, most, shards):
            low = middle
        else:
            high = middle - 1
    found, at = [], 0
    for left, places in reversed(list(enumerate(open_places(ends, atomic, low, most, shards)[:-1]))):
        wanted, choices = at + (ends[-1] - at) // (left + 1), []
        for first, last in places:
            first, last = max(first, at + low), min(last, at + most)
            if first <= last:
                place = min(max(wanted, first), last)
                k = bisect_right(ends, place)  # rather between two ranges than inside one
                near = [e for e in ends[max(0, k - 1) : k + 1] if first <= e <= last]
                choices.append(min(near, key=lambda e: abs(e - wanted), default=place))
        at = min(choices, key=lambda e: abs(e - wanted))
        found.append(at)
    return found


def find_cuts(groups: DataFrame, shards: int) -> list[str]:
    """From groups (digest, size), the start of the first digest in each shard but the first."""

    def totals(digits: int, inside: list[str] | None = None) -> dict[str, tuple[int, bool]]:
        rows = groups if inside is None else groups.where(F.substring("digest", 1, digits - DIGITS).isin(inside))
        found = rows.groupBy(F.substring("digest", 1, digits).alias("start")).agg(F.sum("size"), F.count("*") == 1)
        return {start: (size, single) for start, size, single in found.collect()}

    ranges = totals(DIGITS)
    while ranges:
        starts = sorted(ranges)
        ends = list(accumulate(ranges[s][0] for s in starts))
        cuts = sorted({c for c in best_ends(ends, [ranges[s][1] for s in starts], shards) if 0 < c < ends[-1]})
        places = [bisect_right(ends, c) for c in cuts]  # the range that begins at or holds the cut
        if all(ends[p - 1] == c for p, c in zip(places, cuts)):
            return [starts[p] for p in places]
        near = {starts[k] for p in places for k in range(max(0, p - 2), min(len(starts), p + 3))}
        for digits in {len(s) for s in near}:
            split = [s for s in near if len(s) == digits and not ranges[s][1]]
            for s in split:
                del ranges[s]
            if split:
                ranges |= totals(digits + DIGITS, split)
    return []


def assign_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, digest, shard, slot) for each row of (doc_id, text); slots
    number each shard's rows from 0 without gaps."""
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        documents.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.sha2(text, 256).alias("digest"),
        ),
        "sizes",
    )
    groups = stored(rows.groupBy("digest").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = [r.digest for r in groups.where(F.col("size") * shards > total).select("digest").collect()]  # fewer than shards
    ordered = F.concat(F.when(F.col("digest").isin(large), "0").otherwise("1"), "digest")
    cuts = find_cuts(groups.withColumn("digest", ordered), shards)
    shard = sum((ordered >= c).cast("int") for c in cuts) if cuts else F.lit(0)
    placed = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "digest")) - 1
    # At most one offset for each part of each shard.
    return (
        placed.withColumn("within", within).join(F.broadcast(offsets), ["shard", "part"])
        .withColumn("slot", F.col("offset") + F.col("within")).drop("part", "within", "offset")
    )


def shard_report(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal bytes."""
    placed = assign_shards(table(spark, root, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
