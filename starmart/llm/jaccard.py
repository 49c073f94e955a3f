"""N-gram Jaccard join: links documents whose sets of five-word shingles overlap by 80% or more.

Texts with equal sets are one set from the start.  Two sets that are similar enough share one of
the rarest fifth of their shingles, whatever order "rare" means, so only sets that share such a
shingle can meet; how common shingles are is kept in bit arrays of bounded size.  Sets that meet,
directly or through others, share a tile, and tiles of more than `TILE` shingles are cut.

Inside a tile every set becomes a point: its shingles are hashed into 64 groups, and the counts
of the groups are its coordinates.  An R-tree holds the points.  Two sets can't share more than
the sum of the smaller of their coordinates, nor can any two sets from two nodes share more than
that of the nodes' upper corners.  Pairs of nodes that can't reach the wanted overlap are dropped
whole, the pairs of points left at the leaves are compared shingle by shingle.

Texts without words have no shingles and link with nothing; repeated rows stay and share a
component.  Rows without an id are found too, but never name a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import ASCII_LOWER, MOST_FILTER_BITS, stored, table
from starmart.llm.components import connected_components

WORDS = 5
SHARE = 80  # percentage of the union that the intersection has to hold
LEVELS = (2, 8, 64, 512)  # numbers of documents from which a shingle counts as more common
GROUPS = 64  # coordinates of a point
LEAF = 32  # points in a leaf of the tree
TILE = 2**22  # shingles that one task compares
BATCH = 2**21  # shingles sorted together


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles."""
    tokens = (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
    if len(tokens) < words:
        found = [b" ".join(tokens)] if tokens else []
    else:
        found = map(b" ".join, zip(*(tokens[k:] for k in range(words))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64))


def common_shingles(documents: DataFrame, words: int = WORDS) -> list[np.ndarray]:
    """For each of LEVELS a bit array with the top bits of all shingles that are as common."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = min(22, max(1, (size >> 22).bit_length()))  # some 700,000 shingles to a shard
    filter_bits = min(MOST_FILTER_BITS, max(shard_bits + 12, (size >> 3).bit_length()))

    def sharded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def blocks(parts: list[np.ndarray]) -> pd.DataFrame:
            hashes = np.sort(np.concatenate(parts))
            shards = hashes >> np.uint64(64 - shard_bits)
            low = ((hashes << np.uint64(shard_bits)) >> np.uint64(32)).astype(np.uint32)
            first = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])[: len(shards)])
            return pd.DataFrame({"shard": shards[first].astype(np.int64), "low": pd.Series([x.tobytes() for x in np.split(low, first[1:])][: len(first)], dtype=object)})

        parts, size = [], 0
        for frame in frames:
            for text in frame["text"]:
                parts.append(shingles(text, words))
                size += len(parts[-1])
                if size >= BATCH:
                    yield blocks(parts)
                    parts, size = [], 0
        if parts:
            yield blocks(parts)

    def slices(group: pd.DataFrame) -> pd.DataFrame:
        low, n = np.unique(np.frombuffer(b"".join(group["low"]), np.uint32), return_counts=True)
        found = []
        for level, least in enumerate(LEVELS):
            width = filter_bits - 2 * level - shard_bits
            bits = np.zeros(2**width, bool)
            bits[low[n >= least] >> np.uint32(32 - width)] = True
            found.append(np.packbits(bits).tobytes())
        return pd.DataFrame({"shard": group["shard"].iloc[0], "level": range(len(LEVELS)), "bits": found})

    found = [np.zeros((2**shard_bits, 2 ** (filter_bits - 2 * level - shard_bits - 3)), np.uint8) for level in range(len(LEVELS))]
    rows = documents.select("text").mapInPandas(sharded, "shard long, low binary").groupBy("shard")
    for shard, level, bits in rows.applyInPandas(slices, "shard long, level int, bits binary").toLocalIterator():
        found[level][shard] = np.frombuffer(bits, np.uint8)
    return [bits.ravel() for bits in found]


def described(documents: DataFrame, words: int = WORDS, share: int = SHARE) -> DataFrame:
    """(doc_id, n_shingles, set_id, keys, shingles): `keys` are those of a set's rarest shingles
    that others may have too; sets without any have no partner, and their shingles are left out."""
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, words))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                own = shingles(text, words)
                level = np.zeros(len(own), np.int64)
                for bits in common.value:
                    top = own >> np.uint64(64 - (8 * len(bits) - 1).bit_length())
                    level += bits[top >> np.uint64(3)] >> (np.uint64(7) - (top & np.uint64(7))).astype(np.uint8) & 1
                # Sets that are similar share at least this many shingles, so one of the others and one more.
                shared = -(-share * len(own) // 100)
                rare = np.lexsort((own, level))[: len(own) - shared + 1]
                keys = own[rare[level[rare] > 0]].view(np.int64)
                name = np.int64(np.uint64(xxhash.xxh3_64_intdigest(own.tobytes())).view(np.int64)) if len(own) else None
                rows.append((len(own), name, keys if len(keys) else None, own.tobytes() if len(keys) else None))
            found = pd.DataFrame(rows, columns=["n_shingles", "set_id", "keys", "shingles"], dtype=object)
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), found], axis=1)

    schema = "doc_id long, n_shingles long, set_id long, keys array<long>, shingles binary"
    return stored(documents.select("doc_id", "text").mapInPandas(describe, schema), "shingle-sets")


def r_tree(points: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Order of the points, and nodes (first, end, upper corner, smallest size, children), the
    last of them the root; nodes are halved along their widest coordinate."""
    order, nodes = np.arange(len(points)), []

    def grow(first: int, end: int) -> int:
        children: tuple = ()
        own = points[order[first:end]]
        if end - first > LEAF:
            by_size = np.ptp(sizes[order[first:end]]) > np.ptp(own, axis=0).max()
            along = sizes[order[first:end]] if by_size else own[:, np.ptp(own, axis=0).argmax()]
            middle = (end - first) // 2
            order[first:end] = order[first:end][np.argsort(along, kind="stable")]
            children = grow(first, first + middle), grow(first + middle, end)
        nodes.append((first, end, own.max(0), sizes[order[first:end]].min(), children))
        return len(nodes) - 1

    grow(0, len(points))
    return order, nodes


def similar_sets(sets: list[np.ndarray], share: int = SHARE) -> list[tuple[int, int]]:
    """Pairs of similar sets, none of them empty, that connect all that similar pairs connect."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    group = (flat % np.uint64(GROUPS)).astype(np.int64)
    points = np.bincount(owner * GROUPS + group, minlength=len(sets) * GROUPS).reshape(-1, GROUPS)
    order, nodes = r_tree(points, sizes)
    points, sizes = points[order], sizes[order]
    distinct, flat = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    start = np.append(0, np.cumsum(sizes))
    marked = np.zeros(len(distinct), bool)
    component = np.arange(len(sets))
    links, pairs = [], [(len(nodes) - 1, len(nodes) - 1)]
    while pairs:
        x, y = pairs.pop()
        (a, a_end, a_corner, a_least, a_below), (b, b_end, b_corner, b_least, b_below) = nodes[x], nodes[y]
        if (100 + share) * np.minimum(a_corner, b_corner).sum() < share * (a_least + b_least):
            continue
        if x == y and a_below:
            pairs += [a_below, (a_below[0],) * 2, (a_below[1],) * 2]
        elif a_below and (not b_below or a_end - a >= b_end - b):
            pairs += [(child, y) for child in a_below]
        elif b_below:
            pairs += [(x, child) for child in b_below]
        else:
            bound = np.minimum(points[a:a_end, None], points[None, b:b_end]).sum(2)
            possible = (100 + share) * bound >= share * (sizes[a:a_end, None] + sizes[b:b_end])
            for i in np.flatnonzero(possible.any(1)) + a:
                apart = possible[i - a] & (component[b:b_end] != component[i])
                if not apart.any():
                    continue
                marked[flat[start[i] : start[i + 1]]] = True
                both = np.add.reduceat(marked[flat[start[b] : start[b_end]]], start[b:b_end] - start[b], dtype=np.int64)
                marked[flat[start[i] : start[i + 1]]] = False
                for j in np.flatnonzero(apart & ((100 + share) * both >= share * (sizes[i] + sizes[b:b_end]))) + b:
                    if component[i] != component[j]:
                        component[component == component[j]] = component[i]
                        links.append((int(order[i]), int(order[j])))
    return links


def tiles(sets: DataFrame, size: int = TILE) -> DataFrame:
    """(set_id, unit, slot): which tiles each set goes to, so that all that share a key meet."""
    rows = sets.where("keys IS NOT NULL").select("set_id", "n_shingles", F.explode("keys").alias("key")).distinct()
    rows = stored(rows, "keys")
    hubs = rows.groupBy("key").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("key", "hub")
    rows = stored(rows.join(hubs, "key"), "shared-keys")
    units = connected_components(rows.select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    members = rows.groupBy("set_id", "n_shingles").agg(F.min("key").alias("key")).join(units.withColumnRenamed("node", "set_id"), "set_id", "left")
    members = stored(members.withColumn("unit", F.coalesce("root", "set_id")), "members")
    # Large units are cut by their sets' first keys, as similar sets mostly have the same; a key
    # that alone is too much for a tile is cut further.
    cuts = members.groupBy("unit").agg(F.ceil(F.sum("n_shingles") / size).alias("cuts"))
    spread = members.groupBy("unit", "key").agg(F.ceil(F.sum("n_shingles") / size).alias("spread"))
    slot = F.pmod(F.xxhash64("key", F.pmod(F.xxhash64("set_id"), "spread")), "cuts").alias("slot")
    home = stored(members.join(cuts, "unit").join(spread, ["unit", "key"]).select("set_id", "unit", slot, "cuts"), "tiles")
    cut = rows.select("key", "set_id").join(home.where("cuts > 1").drop("cuts"), "set_id")
    lower = cut.select("key", F.col("slot").alias("lower")).distinct()
    visits = cut.join(lower, "key").where("lower < slot").select("set_id", "unit", F.col("lower").alias("slot")).distinct()
    return home.drop("cuts").union(visits)


def links(sets: DataFrame, share: int = SHARE, tile: int = TILE) -> DataFrame:
    """Edges (a, b) between sets that connect all similar ones."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("set_id")
        names = group["set_id"].to_numpy()
        found = similar_sets([np.frombuffer(s, np.uint64) for s in group["shingles"]], share)
        return pd.DataFrame([(names[i], names[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    texts = sets.where("keys IS NOT NULL").select("set_id", "shingles").dropDuplicates(["set_id"])
    return texts.join(tiles(sets, tile), "set_id").groupBy("unit", "slot").applyInPandas(compare, "a long, b long")


def similar_documents(documents: DataFrame, words: int = WORDS, share: int = SHARE, tile: int = TILE) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each document (doc_id, text); the component is named
    after the smallest id that links reach."""
    sets = described(documents, words, share)
    firsts = stored(sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first")), "distinct-sets")
    roots = connected_components(links(sets, share, tile)).withColumnRenamed("node", "set_id")
    classes = firsts.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    named = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = classes.join(named, "root").select("set_id", "component_id")
    return sets.join(classes, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similarity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and its class of similar documents."""
    return similar_documents(table(spark, root, "documents"))
