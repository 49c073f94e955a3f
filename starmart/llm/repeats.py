"""Suffix-array dedup: remove passages of `LENGTH` bytes that also start earlier in the corpus.

Every window of 100 bytes is filed under the smallest hash of the 32-byte strings inside it,
so equal windows share a key, and the 30 or so neighbouring windows of one key travel as one
stretch of text.  Windows whose smallest and largest hash don't occur together elsewhere can't be
repeated and are left out.  Each task sorts its stretches by key into
shards of up to 64 KB, which stay in a core's cache, and builds a suffix array of each:
Larsson-Sadakane refinement sorts by the first 6, 18, 54, ... bytes and only touches suffixes that
aren't in place yet.  Kasai's rule then gives the common prefix of neighbours, and runs of at least
100 bytes are equal windows, of which the earliest stays.  A key that goes on in the next shard is merged by binary search: its
windows are looked up in the sorted windows that earlier shards left.

A whole text that an earlier document has too goes at once and takes no part in this, and neither
does its original unless other texts repeat it.

"Earlier" means a smaller document id, or an earlier start in the same document.  Windows never
cross documents; overlaps count.  Null texts are empty; texts under 100 bytes never change.
A row without an id comes after all others.  Different texts under one id are ordered by a hash
of the text; a repeated row is the same document again and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import bit_filter, in_filter, stored, table, without

LENGTH, GRAM = 100, 32
STRINGS = LENGTH - GRAM + 1  # in each window
SHARD = 2**16 - 1  # bytes of a shard: three ranks and a position fit into one 64-bit key
HEAD = 6  # bytes that the first sort compares
BATCH = 2**18  # bytes hashed together

LAST = 2**63 - 1  # stands for a missing id
END = 5  # bytes after each stretch in a shard, enough for 8**5 stretches
_END_BYTES = bytes.maketrans(b"01234567", bytes(range(0xF8, 0x100)))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


@cache
def _first_powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(2**bits, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _powers(base: int, n: int) -> np.ndarray:
    if n <= 2 * BATCH:
        return _first_powers(base, (2 * BATCH).bit_length() - 1)[:n]
    return _first_powers.__wrapped__(base, n.bit_length())[:n]  # a very long text: not kept


def string_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the `length` bytes from each position."""
    n = len(raw) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n)[:-1], out=sums[1:])
    found = (sums[length:] - sums[:-length]) * _powers(_INVERSE, n)[: n - length]
    found ^= found >> np.uint64(31)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(29))


def sliding(best: np.ufunc, values: np.ndarray, wanted: int) -> np.ndarray:
    """The smallest or largest of each `wanted` neighbouring values."""
    width = 1
    while 2 * width <= wanted:
        values = best(values[:-width], values[width:])
        width *= 2
    rest = wanted - width
    return best(values[:-rest], values[rest:]) if rest else values


def filed_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of texts laid end to end: the hash of each string of GRAM bytes, the key of each window
    (the smallest hash in it), the text it starts in, and whether it ends there too."""
    lengths = np.array([len(t) for t in texts])
    hashes = string_hashes(np.frombuffer(b"".join(texts), np.uint8), GRAM)
    keys = sliding(np.minimum, hashes, STRINGS)
    owner = np.repeat(np.arange(len(texts)), lengths)[: len(keys)]
    return hashes, keys, owner, np.arange(len(keys)) + LENGTH <= np.cumsum(lengths)[owner]


def window_pairs(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """One number for the smallest and the largest hash in each window; equal windows have equal ones."""
    pairs = keys ^ (sliding(np.maximum, hashes, STRINGS) * np.uint64(0x94D049BB133111EB))
    pairs *= np.uint64(0xBF58476D1CE4E5B9)
    return pairs ^ (pairs >> np.uint64(31))


def runs(*values: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    new = np.ones(len(values[0]), bool)
    new[1:] = np.logical_or.reduce([v[1:] != v[:-1] for v in values])
    return np.flatnonzero(new)


def pair_places(texts: list[bytes]) -> np.ndarray:
    """The pair of every run of windows that share it; twice where windows of one run may be equal."""
    hashes, keys, owner, inside = filed_windows(texts)
    if not len(keys):
        return keys
    pairs = window_pairs(hashes, keys)
    first = runs(pairs, owner, inside)
    # Equal windows in one run hold their key at two places, with no other key between them.
    around = np.zeros(len(keys) + 2 * (STRINGS - 1), np.uint64)
    around[STRINGS - 1 : STRINGS - 1 + len(keys)] = np.where(inside, keys, 0)
    # No window has a key above the hashes in it, so a string is a key where the largest is equal.
    places = np.flatnonzero(hashes[: len(keys) + STRINGS - 1] == sliding(np.maximum, around, STRINGS))
    twice = np.flatnonzero(hashes[places[1:]] == hashes[places[:-1]])
    edges = np.zeros(len(keys) + 1, np.int64)
    np.add.at(edges, np.maximum(places[twice] - STRINGS + 1, 0), 1)
    np.add.at(edges, np.minimum(places[twice + 1] + 1, len(keys)), -1)
    again = first[np.maximum.reduceat(np.cumsum(edges)[:-1], first) > 0]
    return np.concatenate([pairs[first[inside[first]]], pairs[again[inside[again]]]])


def stretches(texts: list[bytes], repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, text number, first and end window of each run of windows with one key, without those
    whose pair isn't in the filter."""
    hashes, keys, owner, inside = filed_windows(texts)
    if not len(keys):
        return keys, owner, owner, owner
    pairs = window_pairs(hashes, keys)
    found = runs(pairs)
    kept = inside & np.repeat(in_filter(repeated, pairs[found]), np.diff(np.append(found, len(pairs))))
    first = runs(keys, owner, kept)
    end = np.append(first[1:], len(keys))
    first, end = first[kept[first]], end[kept[first]]
    lengths = np.array([len(t) for t in texts])
    offset = (np.cumsum(lengths) - lengths)[owner[first]]
    return keys[first], owner[first], first - offset, end - offset


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[bytes]]]:
    """Documents (id, version) and their texts, about BATCH bytes at a time."""
    ids, texts, size = [], [], 0
    for frame in frames:
        for doc, version, text in zip(frame["doc_id"], frame["version"], frame["text"]):
            ids.append((doc, version))
            texts.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size >= BATCH:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def repeated_pair_filter(documents: DataFrame) -> np.ndarray:
    """A filter of the pairs of all windows that may stand at more than one place."""

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, texts in _batches(frames):
            yield pd.DataFrame({"key": pair_places(texts).view(np.int64)})

    found = documents.mapInPandas(pairs, "key long").groupBy("key").count().where("count > 1").select("key")
    return bit_filter(stored(found, "repeated-pairs"), spread=64)


def _sorted(keys: np.ndarray, width: int, own: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their keys, and where a new key begins."""
    if width + bits <= 64:  # key and suffix in one number: much faster to sort
        order = (keys << np.uint64(bits)) | own.view(np.uint64)
        order.sort()
        own, keys = (order & np.uint64(2**bits - 1)).view(np.int64), order >> np.uint64(bits)
    else:  # a single stretch larger than a shard
        order = np.argsort(keys, kind="stable")
        own, keys = own[order], keys[order]
    return own, np.append(True, keys[1:] != keys[:-1])


def suffix_array(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes and their ranks by Larsson-Sadakane refinement, three ranks at a time."""
    n = len(raw)
    bits = n.bit_length()
    together = 3 if 3 * bits <= 64 else 2
    padded = np.concatenate([raw, np.zeros(HEAD, np.uint8)]).astype(np.uint64)
    head = padded[:n]
    for k in range(1, HEAD):
        head = (head << np.uint64(8)) | padded[k : n + k]
    suffixes, new = _sorted(head, 8 * HEAD, np.arange(n), bits)
    ranks = np.zeros(together * n + HEAD, np.uint16 if bits <= 16 else np.uint64)  # place of the group's first suffix, from 1; 0 beyond the end
    places, depth = np.arange(n), HEAD
    while True:
        own = suffixes[places]
        ranks[own] = np.maximum.accumulate(np.where(new, places, 0)) + 1
        unsettled = ~(new & np.append(new[1:], True))
        places, own = places[unsettled], own[unsettled]
        if not len(places):
            return suffixes, ranks[:n].astype(np.int64) - 1
        keys = ranks.take(own).astype(np.uint64)
        for k in range(1, together):
            keys <<= np.uint64(bits)
            keys |= ranks.take(own + k * depth)
        suffixes[places], new = _sorted(keys, together * bits, own, bits)
        depth *= together


def common_prefixes(raw: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one sorted before it.

    Kasai's rule: the next suffix in the text shares at least one byte less, and exactly one less
    if the same byte stands before both neighbours.  So only the others are compared."""
    n = len(raw)
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    words = np.ndarray((n + 1,), "<u8", padded, strides=(1,)).copy()
    before = suffixes[ranks - 1]
    compared = (raw[before - 1] != raw[np.arange(n) - 1]) | (before == 0) | (ranks == 0)
    compared[0] = True
    compared[1:] |= ranks[:-1] == 0
    own = np.nonzero(compared)[0]
    length = np.zeros(len(own), np.int64)
    going = np.nonzero(ranks[own] > 0)[0]
    while len(going):
        a, b = own[going] + length[going], before[own[going]] + length[going]
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        # Bits below the lowest that differs; 64 if none does.
        same = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.int64) >> 3
        length[going] += same
        going = going[same == 8]
    last = np.cumsum(compared) - 1
    return length[last] - (np.arange(n) - own[last])


def repeats_in_shard(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For stretches in corpus order: the joined text, where each starts, and for every position
    the position of the earliest equal window (itself if there is none; -1 for no window)."""
    # The number of each stretch, in bytes that UTF-8 never uses, ends it: no two ends are alike.
    joined = b"".join(t + (b"%05o" % number).translate(_END_BYTES) for number, t in enumerate(texts))
    raw = np.frombuffer(joined, np.uint8)
    ends = np.cumsum([len(t) + END for t in texts]) - END
    starts = ends - np.array([len(t) for t in texts])
    suffixes, ranks = suffix_array(raw)
    shared = common_prefixes(raw, suffixes, ranks)
    windows = np.zeros(len(raw) + 1, np.int64)
    np.add.at(windows, starts, 1)
    np.add.at(windows, ends - LENGTH + 1, -1)
    is_window = np.cumsum(windows)[:-1] > 0
    order = suffixes[is_window[suffixes]]
    groups = np.nonzero(shared[order] < LENGTH)[0]
    earliest = np.full(len(raw), -1)
    earliest[order] = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    return raw, starts, earliest


def find_repeats(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Byte spans to remove, from stretches sorted by key, document, version and start."""
    known_key, known = None, []  # of a key that may go on: its windows, in sorted runs

    def shard(keys: list, docs: list, versions: list, firsts: list, texts: list) -> pd.DataFrame:
        nonlocal known_key, known
        raw, starts, earliest = repeats_in_shard(texts)
        removed = (earliest >= 0) & (earliest != np.arange(len(raw)))
        keys = np.array(keys)
        if keys[0] == known_key or keys[0] == keys[-1]:
            rows = np.nonzero(keys == keys[0])[0]
            end = starts[rows[-1]] + len(texts[rows[-1]])
            hashes = string_hashes(raw[:end], LENGTH)
            single = np.nonzero((earliest[: len(hashes)] >= 0) & ~removed[: len(hashes)])[0]
            for run in known if keys[0] == known_key else []:
                at = np.minimum(np.searchsorted(run, hashes[single]), len(run) - 1)
                # Windows equal to one that an earlier shard had go too, with all their copies.
                removed[single[run[at] == hashes[single]]] = True
        if keys[-1] != known_key:
            known_key, known = keys[-1], []
        first = starts[np.nonzero(keys == known_key)[0][0]]
        hashes = string_hashes(raw[first:], LENGTH)
        own = earliest[first : first + len(hashes)] == np.arange(first, first + len(hashes))
        if len(unseen := hashes[own & ~removed[first : first + len(hashes)]]):
            known.append(np.sort(unseen))
        # Merging only runs of like size keeps them few, and each window is merged few times.
        while len(known) > 1 and 2 * len(known[-1]) >= len(known[-2]):
            known.append(np.sort(np.concatenate([known.pop(), known.pop()])))
        edges = np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8))
        begin, end = np.nonzero(edges == 1)[0], np.nonzero(edges == -1)[0]
        row = np.searchsorted(starts, begin, side="right") - 1
        shift = np.array(firsts)[row] - starts[row]
        return pd.DataFrame({
            "doc_id": np.array(docs)[row], "version": np.array(versions)[row],
            "start": begin + shift, "end": end + shift + LENGTH - 1,
        })

    rows: list[tuple] = []
    size, before = 0, None
    for frame in frames:
        for row in zip(frame["key"], frame["doc_id"], frame["version"], frame["start"], frame["part"]):
            if row[:4] == before:
                continue  # from a repeated row
            before = row[:4]
            if rows and size + len(row[4]) + END >= SHARD:
                yield shard(*map(list, zip(*rows)))
                rows, size = [], 0
            rows.append(row)
            size += len(row[4]) + END
    if rows:
        yield shard(*map(list, zip(*rows)))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, version, start, end) from (doc_id, version, text), none of the first two null:
    bytes covered by windows that also start earlier; spans may overlap."""
    documents = documents.select("doc_id", "version", "text").where(F.octet_length("text") >= LENGTH)
    bits = documents.sparkSession.sparkContext.broadcast(repeated_pair_filter(documents))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, texts in _batches(frames):
            keys, owner, first, end = stretches(texts, bits.value)
            documents_here = np.array(ids)
            for some in np.array_split(np.arange(len(keys)), max(1, len(keys) // 20_000)):
                yield pd.DataFrame({
                    "key": keys[some].view(np.int64), "doc_id": documents_here[owner[some], 0],
                    "version": documents_here[owner[some], 1], "start": first[some],
                    "part": [texts[o][a : b + LENGTH - 1] for o, a, b in zip(owner[some], first[some], end[some])],
                })

    parts = documents.mapInPandas(cut, "key long, doc_id long, version long, start long, part binary")
    return parts.repartition("key").sortWithinPartitions("key", "doc_id", "version", "start").mapInPandas(
        find_repeats, "doc_id long, version long, start long, end long"
    )


def without_spans(text: str | None, spans: list | None) -> tuple[int, int, int, bytes]:
    """Bytes in all, bytes removed, maximal removed runs, and the bytes that stay."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    parts, done, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else [])):
        if start > done or not runs:
            parts.append(raw[done:start])
            runs += 1
        done = max(done, end)
    kept = b"".join(parts) + raw[done:]
    return len(raw), len(raw) - len(kept), runs, kept


def remove_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of (doc_id, text)."""
    named = documents.select(
        "text", F.col("doc_id").alias("own_id"), F.coalesce("doc_id", F.lit(LAST)).alias("doc_id"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("version")
    )
    sizes = stored(named.select("doc_id", "version", F.octet_length("text").cast("long").alias("end")).where(F.col("end") >= LENGTH), "sizes")
    firsts = sizes.groupBy("version", "end").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = sizes.join(firsts.drop("last"), ["version", "end"]).where("doc_id > first").select("doc_id", "version", F.lit(0).cast("long").alias("start"), "end")
    copies = stored(copies.distinct(), "copies")
    others = repeated_spans(without(named, copies.select("doc_id", "version")))
    spans = others.union(copies).groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def removed(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_spans(t, s) for t, s in zip(texts, spans)], columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = named.join(stored(spans, "repeated-spans"), ["doc_id", "version"], "left")
    return joined.select(F.col("own_id").alias("doc_id"), removed("text", "spans").alias("r")).select("doc_id", "r.*")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occurred before."""
    return remove_repeats(table(spark, root, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
