"""Phrase collocation mining: phrases of two to four words that stand together more often than
their parts suggest, exactly counted per language.

Words that occur often enough get numbers; a phrase is packed into 128 bits, 32 for each word.
An invertible permutation spreads these evenly.  The top bits, the quotient, name the shard that
counts the phrase; the full remainder is kept, so a counter never mixes two phrases and the
phrase can be read back from it.  Every task first counts its own text into such filters, sorted
runs of remainders with their counts, and the runs of one shard are merged afterwards.  A phrase
that many documents repeat thus arrives as one counter per task.

Longer phrases are only counted where both shorter ones inside them are frequent: nothing else
can be.  Null texts hold no words; null languages count as `und`; repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.common import LOWER, UPPER, bit_filter, in_filter, stored, table
from starmart.operators.ordered import dense_ids

LONGEST = 4  # words
BATCH = 2**22  # words counted together
KNOWN = 500_000  # words in one slice of the vocabulary, which every task holds in memory
SHARE = 80  # a phrase goes if a longer one has this percentage of its occurrences

BREAK = b"\xff"  # never part of UTF-8
_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLDED = bytes.maketrans(UPPER.encode() + _ENDS, LOWER.encode() + BREAK * len(_ENDS))


def words(text: str | None) -> list[bytes]:
    """Lower-cased words, with a break where one piece of text ends."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).replace(BREAK, b" " + BREAK + b" ").split()


def word_counts(documents: DataFrame) -> DataFrame:
    """(lang, word, n) from (lang, text)."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = {}

        def rows() -> pd.DataFrame:
            flat = [(lang, w.decode("utf-8", "replace"), n) for lang, c in found.items() for w, n in c.items() if w != BREAK]
            found.clear()
            return pd.DataFrame(flat, columns=["lang", "word", "n"])

        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                found.setdefault(lang, Counter()).update(words(text))
            if sum(map(len, found.values())) > KNOWN:
                yield rows()
        yield rows()

    return documents.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def with_numbers(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(ids): each text as 32-bit word numbers, 0 for breaks and words that have none.

    The vocabulary is taken in slices of bounded size, one pass over the texts for each."""
    size, start = vocabulary.count(), 0
    encoded = documents.select("lang", "text", F.lit(None).cast("binary").alias("ids"))
    while True:
        known: dict[str, dict[bytes, int]] = {}
        for row in vocabulary.where(F.col("id").between(start + 1, start + KNOWN)).toLocalIterator():
            known.setdefault(row.lang, {})[row.word.encode()] = row.id
        start += KNOWN
        last, shared = start >= size, documents.sparkSession.sparkContext.broadcast(known)

        def number(frames: Iterator[pd.DataFrame], shared=shared, last=last) -> Iterator[pd.DataFrame]:
            for frame in frames:
                ids = []
                for lang, text, before in zip(frame["lang"], frame["text"], frame["ids"]):
                    tokens = words(text)
                    found = np.fromiter(map(shared.value.get(lang, {}).get, tokens, repeat(0)), np.uint32, len(tokens))
                    ids.append((found if before is None else found + np.frombuffer(before, np.uint32)).tobytes())
                yield pd.DataFrame({"ids": ids}) if last else frame.assign(ids=ids)

        encoded = stored(encoded.mapInPandas(number, "ids binary" if last else encoded.schema), "numbered-words")
        if last:
            return encoded


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def permuted(front: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spread packed phrases evenly over all 128-bit values."""
    back = back ^ _mix(front)
    return front ^ _mix(back), back


def unpermuted(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed phrases again."""
    front = high ^ _mix(low)
    return front, low ^ _mix(front)


def packed(ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrase of `length` words from each position, permuted."""
    at = [ids[k : len(ids) - length + 1 + k] if k < length else np.uint64(0) for k in range(LONGEST)]
    front = (at[0] << np.uint64(32)) | at[1]
    return permuted(front, np.zeros_like(front) | (at[2] << np.uint64(32)) | at[3])


def merged(high: np.ndarray, low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One sorted filter from several: every phrase once, with its counts added up."""
    order = np.argsort(high)
    same = high[order[1:]] == high[order[:-1]]
    if (low[order[1:]] != low[order[:-1]])[same].any():  # phrases that agree in 64 bits: very rare
        order = np.lexsort((low, high))
    high, low, n = high[order], low[order], n[order]
    first = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))[: len(high)])
    return high[first], low[first], np.add.reduceat(n, first, dtype=n.dtype) if len(first) else n


def frequent_phrases(numbered: DataFrame, length: int, least: int, shard_bits: int, shorter: np.ndarray | None) -> DataFrame:
    """(key, ids, n) of phrases of `length` words that occur at least `least` times.

    `shorter` is a filter of the frequent phrases that are one word shorter."""
    shared = numbered.sparkSession.sparkContext.broadcast(shorter)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0

        def filters() -> pd.DataFrame:
            ids = np.concatenate([np.frombuffer(x, np.uint32) for x in parts]).astype(np.uint64)
            if len(ids) < length:
                return pd.DataFrame(columns=["shard", "high", "low", "n"], dtype=object)
            if shared.value is None:
                inside = ids > 0
            else:
                inside = in_filter(shared.value, packed(ids, length - 1)[0])
            whole = inside[:-1] & inside[1:]
            for k in range(length if shared.value is not None else 0):
                whole &= ids[k : len(whole) + k] > 0
            high, low = packed(ids, length)
            high, low, n = merged(high[whole], low[whole], np.ones(whole.sum(), np.uint32))
            shards = high >> np.uint64(64 - shard_bits)
            first = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])[: len(shards)])
            cut = first[1:]
            return pd.DataFrame({"shard": shards[first].astype(np.int64)} | {
                name: pd.Series([x.tobytes() for x in np.split(values, cut)][: len(first)], dtype=object)
                for name, values in (("high", high), ("low", low), ("n", n))
            })

        for frame in frames:
            for ids in frame["ids"]:
                parts += [ids, bytes(4)]
                size += len(ids) // 4 + 1
                if size >= BATCH:
                    yield filters()
                    parts, size = [], 0
        if parts:
            yield filters()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        high, low, n = merged(
            np.frombuffer(b"".join(group["high"]), np.uint64), np.frombuffer(b"".join(group["low"]), np.uint64),
            np.frombuffer(b"".join(group["n"]), np.uint32).astype(np.int64),
        )
        high, low, n = high[n >= least], low[n >= least], n[n >= least]
        front, back = unpermuted(high, low)
        ids = np.stack([front >> np.uint64(32), front & np.uint64(2**32 - 1), back >> np.uint64(32), back & np.uint64(2**32 - 1)], 1)
        return pd.DataFrame({"key": high.view(np.int64), "ids": pd.Series(list(ids[:, :length].astype(np.int32)), dtype=object), "n": n})

    blocks = numbered.mapInPandas(count, "shard long, high binary, low binary, n binary")
    return stored(blocks.groupBy("shard").applyInPandas(merge, "key long, ids array<int>, n long"), "phrases")


def scored(phrases: DataFrame) -> DataFrame:
    """(ids, a, l, r, score) of phrases (ids, n) that no longer one nearly always contains."""
    several = phrases.where(F.size("ids") > 1).withColumnRenamed("n", "a")
    cuts = (
        several.withColumn("k", F.explode(F.expr("sequence(1, size(ids) - 1)")))
        .withColumn("front", F.expr("slice(ids, 1, k)")).withColumn("back", F.expr("slice(ids, k + 1, size(ids))"))
        .join(phrases.select(F.col("ids").alias("front"), F.col("n").alias("l")), "front")
        .join(phrases.select(F.col("ids").alias("back"), F.col("n").alias("r")), "back")
    )
    score = F.expr("(2000000 * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)")
    lowest = cuts.withColumn("score", score).groupBy("ids", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size(ids) - 1), s -> transform(sequence(1, size(ids) - s + 1), i -> slice(ids, i, s))))")
    longer = several.where(F.size("ids") > 2).select("a", F.explode(inner).alias("ids")).groupBy("ids").agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, "ids", "left").where(F.expr(f"longer IS NULL OR 100 * longer < {SHARE} * a"))
    return kept.select("ids", "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): for each language the `most` best phrases of
    documents (lang, text).  `a` counts the phrase, `l` and `r` the two parts at its weakest cut,
    `n` all words of the language; the score is 2,000,000 a / (l + r), rounded down."""
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stored(word_counts(documents), "word-counts")
    totals = stored(counts.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    often = counts.where(F.col("n") >= least).select(F.struct("lang", "word").alias("entry"), "n")
    numbers = dense_ids(often, "entry", "id").withColumn("id", F.col("id") + 1)
    vocabulary = stored(often.join(numbers, "entry").select("id", "entry.*", "n"), "vocabulary")

    numbered = with_numbers(documents, vocabulary)
    all_words = totals.agg(F.sum("n")).first()[0] or 0
    shard_bits = min(24, max(6, (all_words >> 20).bit_length()))  # about a million words to a shard
    phrases, shorter = [vocabulary.select(F.array("id").alias("ids"), "n")], None
    for length in range(2, LONGEST + 1):
        found = frequent_phrases(numbered, length, least, shard_bits, shorter)
        phrases.append(found.select("ids", "n"))
        shorter = bit_filter(found)
    ranked = stored(scored(phrases[0].union(phrases[1]).union(phrases[2]).union(phrases[3])), "scored")

    places = ranked.select("*", F.posexplode("ids").alias("place", "id")).join(vocabulary.select("id", "lang", "word"), "id")
    spelled = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]), " ")
    named = places.groupBy("ids", "lang", "a", "l", "r", "score").agg(spelled.alias("phrase"))
    # First within parts of each language, so that no task ranks a whole one.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    parts = Window.partitionBy("lang", "part").orderBy(*order)
    best = named.withColumn("part", F.pmod(F.hash("ids"), F.lit(64))).withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= most)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return (
        best.withColumn("rank", rank).where(F.col("rank") <= most).join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return collocations(table(spark, root, "documents"))
