"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in at most three bits.

By the general pigeonhole principle, cut the 64 bits into parts and give each part i a
threshold t_i with the sum of (t_i + 1) equal to 4: two fingerprints within three bits agree
up to t_i bits in at least one part.  Correlated bits go into the same part, and dynamic
programming picks the parts and thresholds with the lowest cost, from the number of shuffled
keys and of candidates that the bit statistics of all fingerprints predict.  Larger inputs so
get longer keys by themselves.

A threshold is probed with keys that leave out every choice of t_i bits.  Fingerprints that
share a key are compared in numpy; a key shared by more than `BUCKET` fingerprints is
lengthened by the same principle on its remaining bits until every bucket is small, so that
no group is gathered whole and no link is lost.

A null or empty text has fingerprint zero, like any text without words, and such texts are
linked with each other.  Repeated rows stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import ASCII_LOWER, stored, table
from starmart.llm.components import connected_components

DISTANCE = 3
BUCKET = 2048
BLOCK = 8  # bits moved between parts together
KEY_COST = 60.0  # one shuffled key costs about as much as this many comparisons


def simhash(text: str | None, words: int = 3) -> int:
    """Majority vote per bit over the XXH64 hashes (seed 42) of all word shingles."""
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[k:] for k in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096]
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, words: int = 3) -> DataFrame:
    """Add the fingerprint as a long column `fp`."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    return documents.withColumn("fp", fingerprint("text"))


def _bits(fps: pd.Series) -> np.ndarray:
    return np.unpackbits(fps.to_numpy(np.int64).view(np.uint8), bitorder="little").reshape(-1, 64)


def bit_order(fps: DataFrame) -> list[int]:
    """The 64 bits, correlated ones in the same block of eight, from pair counts over all rows."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((64, 64), np.int64)
        for batch in batches:
            x = _bits(batch["fp"]).astype(np.float32)
            total += (x.T @ x).astype(np.int64)
        i, j = np.indices((64, 64))
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel()})

    both = np.zeros((64, 64))
    for i, j, n in fps.mapInPandas(pairs, "i long, j long, n long").groupBy("i", "j").sum("n").collect():
        both[i, j] = n
    rows = max(1, fps.count())
    share = np.diag(both) / rows
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    likeness = np.abs((both / rows - np.outer(share, share)) / np.outer(spread, spread))
    left, order = set(range(64)), []
    while left:
        seed = max(left, key=lambda b: (likeness[b, list(left)].sum(), -b))
        order += sorted(left, key=lambda b: (b != seed, -likeness[seed, b], b))[:BLOCK]
        left -= set(order)
    return order


def block_distances(fps: DataFrame, order: list[int]) -> np.ndarray:
    """For each block of bits, the chance that two fingerprints differ in 0, 1, 2, 3 of them."""
    columns = np.array(order).reshape(-1, BLOCK)

    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = _bits(batch["fp"])
            for block, own in enumerate(columns):
                found, n = np.unique(np.packbits(bits[:, own], axis=1), return_counts=True)
                yield pd.DataFrame({"block": block, "value": found.astype(np.int64), "n": n})

    counts = np.zeros((len(columns), 2**BLOCK))
    for block, value, n in fps.mapInPandas(values, "block long, value long, n long").groupBy("block", "value").sum("n").collect():
        counts[block, value] = n
    share = counts / np.maximum(1, counts.sum(1, keepdims=True))
    v = np.arange(2**BLOCK)
    apart = np.bitwise_count(v[:, None] ^ v)
    return np.array([[p @ (apart == t) @ p for t in range(DISTANCE + 1)] for p in share])


def allocate(distances: np.ndarray, rows: int) -> list[tuple[int, int, int]]:
    """Cheapest parts (first block, end block, threshold) by dynamic programming."""
    blocks = len(distances)

    def cost(a: int, b: int, t: int) -> float:
        chance = np.array([1.0] + [0.0] * DISTANCE)
        for block in distances[a:b]:
            chance = np.convolve(chance, block)[: DISTANCE + 1]
        width = BLOCK * (b - a)
        met = sum(chance[d] * comb(width - d, t - d) for d in range(t + 1))
        return KEY_COST * rows * comb(width, t) + met * rows * rows / 2

    @cache
    def best(a: int, budget: int) -> tuple[float, tuple]:
        if not budget:
            return 0.0, ()  # the rest of the bits needs no probe
        return min(
            ((cost(a, b, t) + rest[0], ((a, b, t),) + rest[1])
             for b in range(a + 1, blocks + 1) for t in range(budget)
             if t < BLOCK * (b - a) and (b < blocks or budget == t + 1)
             for rest in [best(b, budget - t - 1)]),
            default=(float("inf"), ()),
        )

    return list(best(0, DISTANCE + 1)[1])


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def probe_masks(order: list[int], parts: list[tuple[int, int, int]]) -> list[int]:
    """Bit masks of all keys: each part without every choice of as many bits as its threshold."""
    masks = []
    for a, b, t in parts:
        bits = order[a * BLOCK : b * BLOCK]
        masks += [sum(1 << x for x in bits if x not in out) for out in combinations(bits, t)]
    return masks


def longer_masks(mask: int) -> list[int]:
    """The mask with each quarter of its free bits added: two fingerprints within three bits
    that agree on the mask agree on at least one of the longer masks too."""
    free = [x for x in range(64) if not mask >> x & 1]
    return [mask | sum(1 << x for x in free[k :: DISTANCE + 1]) for k in range(DISTANCE + 1)]


def links_in_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each bucket of fingerprints, edges that connect all within the distance."""
    for batch in batches:
        found = []
        for fps in batch["fps"]:
            v = np.sort(np.asarray(fps, np.int64))
            label = np.arange(len(v))
            close = np.bitwise_count((v[:, None] ^ v).view(np.uint64)) <= DISTANCE
            if close.sum() == len(v):
                continue
            while True:
                lower = np.where(close, label, len(v)).min(1)
                lower = lower[lower]
                if (lower == label).all():
                    break
                label = lower
            linked = label != np.arange(len(v))
            found.append((v[linked], v[label[linked]]))
        if found:
            a, b = map(np.concatenate, zip(*found))
            yield pd.DataFrame({"a": a, "b": b})


def near_links(fps: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Edges (a, b) that connect distinct fingerprints `fp` within three bits."""
    spark = fps.sparkSession
    order = bit_order(fps)
    masks = probe_masks(order, allocate(block_distances(fps, order), fps.count()))
    keys = fps.select("fp", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    links = None
    while True:
        keys = keys.withColumn("value", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = keys.groupBy("mask", "value").count().where("count > 1")
        sizes = stored(sizes, "buckets")
        small = (
            keys.join(sizes.where(F.col("count") <= bucket), ["mask", "value"], "left_semi")
            .groupBy("mask", "value").agg(F.collect_list("fp").alias("fps")).select("fps")
            .mapInPandas(links_in_buckets, "a long, b long")
        )
        links = small if links is None else links.union(small)
        large = sizes.where(F.col("count") > bucket)
        masks = [r.mask for r in large.select("mask").distinct().collect()]
        if not masks:
            return links
        longer = spark.createDataFrame(
            [(m, _signed(x)) for m in masks for x in longer_masks(m % (1 << 64))], "mask long, longer long"
        )
        keys = stored(
            keys.join(large, ["mask", "value"], "left_semi").join(F.broadcast(longer), "mask")
            .select("fp", F.col("longer").alias("mask")).distinct(),
            "longer-keys",
        )


def near_duplicates(documents: DataFrame, words: int = 3) -> DataFrame:
    """One row (doc_id, fp, component_id) per document; the component is named after the
    smallest id that links of at most three differing bits reach."""
    prints = stored(with_fingerprint(documents, words).select("doc_id", "fp"), "fingerprints")
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(firsts.select("fp"))).withColumnRenamed("node", "fp")
    classes = firsts.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(classes.join(named, "root").select("fp", "component_id"), "fp")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate class."""
    found = near_duplicates(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
