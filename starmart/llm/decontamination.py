"""Benchmark decontamination: find benchmark passages in training texts, changed words included.

Spaced seeds are fixed masks over ten neighbouring words that look at six of them and ignore
the rest.  With the masks used here, any passage of ten words with one of them replaced, of 14
with two or of 15 with three still has a place where one mask meets unchanged words only.
Benchmark items of fewer than ten words are looked up by a hash of all their words.
Equal masked hashes of document and benchmark give a candidate alignment, which is then
compared word by word around the hit: a passage counts when at least `share` of its words are
equal and it spans `overlap` words, or the whole benchmark item if that is shorter.

Words are lower-cased runs of letters and digits; punctuation and white space don't matter.
Null or empty texts contain nothing.  Benchmark items of fewer than ten words are found only word
for word.  Repeated benchmark items are reported each; texts
without an id can't be named and are left out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import stored, table

#: Positions that each mask looks at.
MASKS = [(0, 1, 3, 4, 5, 9), (0, 1, 5, 6, 7, 9), (0, 1, 2, 4, 6, 9), (0, 3, 6, 7, 8, 9), (1, 2, 4, 5, 7, 8)]
SPAN = 10
MARGIN = 16  # words kept on either side of a hit for the comparison
FILTER_BITS = 24  # the filter of benchmark hashes has 2**24 bits whatever the benchmark's size

_SPACES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_WHOLE = np.random.default_rng(8).integers(1, 2**63, SPAN, np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = np.random.default_rng(7).integers(1, 2**63, (len(MASKS), len(MASKS[0])), np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: str | None) -> list[int]:
    return [zlib.crc32(w) for w in (text or "").lower().encode("utf-8", "surrogatepass").translate(_SPACES).split()]


def masked_hashes(words: np.ndarray) -> np.ndarray:
    """One row per mask, one column per window of ten words."""
    n = max(0, len(words) - SPAN + 1)
    out = np.zeros((len(MASKS), n), np.uint64)
    for row, mask, factors in zip(out, MASKS, _FACTORS):
        for at, factor in zip(mask, factors):
            row += words[at : at + n] * factor
        row ^= row >> np.uint64(29)
        row *= np.uint64(0xBF58476D1CE4E5B9)
    return out


def whole_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` words from each place."""
    n = max(0, len(words) - length + 1)
    out = np.full(n, length, np.uint64)
    for at in range(length):
        out += words[at : at + n] * _WHOLE[at]
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def benchmark_index(benchmark: DataFrame) -> DataFrame:
    """(hash, item_id, at, length): every masked hash of every benchmark item; `length` is set for
    items too short for the masks."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                words = np.array(word_hashes(text), np.uint64)
                short = len(words) if len(words) < SPAN else 0
                found = whole_hashes(words, short)[:1][None] if short else masked_hashes(words)
                at = np.tile(np.arange(found.shape[1]), len(found))
                yield pd.DataFrame({"hash": found.view(np.int64).ravel(), "item_id": item, "at": at, "length": short})

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.where("item_id IS NOT NULL").mapInPandas(index, f"hash long, item_id {kind}, at int, length int")


def _hash_filter(index: DataFrame) -> np.ndarray:
    """A bit for each value that the top bits of a benchmark hash take: 2 MB at any size."""
    top = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = index.groupBy(F.shiftright(top, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")
    )
    bits = np.zeros(2 ** (FILTER_BITS - 6), np.int64)
    for word, own in words.collect():
        bits[word] = own
    return np.unpackbits(bits.view(np.uint8), bitorder="little")


def _segments(words: np.ndarray, known: np.ndarray, lengths: list[int]) -> Iterator[tuple]:
    """Stretches of a text with hits close together: start, word hashes, places and hashes of hits."""
    hashes = masked_hashes(words)
    at, found = [], []
    for own in [*hashes, *(whole_hashes(words, n) for n in lengths)]:
        at.append(np.flatnonzero(known[own >> np.uint64(64 - FILTER_BITS)]))
        found.append(own[at[-1]])
    at, found = np.concatenate(at), np.concatenate(found).view(np.int64)
    if not len(at):
        return
    order = np.argsort(at, kind="stable")
    at, found = at[order], found[order]
    for part in np.split(np.arange(len(at)), np.nonzero(np.diff(at) > 2 * MARGIN)[0] + 1):
        start = max(0, at[part[0]] - MARGIN)
        own = words[start : at[part[-1]] + SPAN + MARGIN].astype(np.int64)
        yield int(start), own, at[part] - start, found[part]


def best_overlap(text: np.ndarray, item: np.ndarray, shift: int, overlap: int, share: Fraction) -> tuple[int, int] | None:
    """Start and end in `text` of a passage, aligned by item place = text place + shift.

    Of the stretches of at least `overlap` words, or of the whole item if that is shorter, it is the
    one with the most equal words beyond `share` of its length; None if no stretch has that share."""
    lo, hi = max(0, -shift), min(len(text), len(item) - shift)
    least = min(overlap, len(item))
    if hi - lo < least:
        return None
    equal = text[lo:hi] == item[lo + shift : hi + shift]
    total = np.concatenate([[0], np.cumsum(np.where(equal, share.denominator, 0) - share.numerator)])
    gain = total[least:] - np.minimum.accumulate(total[: len(total) - least])
    if gain.max() < 0:
        return None
    last = int(np.nonzero(gain == gain.max())[0][-1])
    return lo + int(np.argmin(total[: last + 1])), lo + last + least


def find_passages(documents: DataFrame, benchmark: DataFrame, overlap: int = 13, share: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start, end): benchmark passages in texts, in words from 0."""
    spark, wanted = documents.sparkSession, Fraction(str(share))
    benchmark = benchmark.select("item_id", "text")
    index = stored(benchmark_index(benchmark), "benchmark-index")
    known = spark.sparkContext.broadcast(_hash_filter(index))
    lengths = [r.length for r in index.where("length > 0").select("length").distinct().collect()]  # nine at most

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc, *segment)
                for doc, text in zip(batch["doc_id"], batch["text"])
                for segment in _segments(np.array(word_hashes(text), np.uint64), known.value, lengths)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "words", "at", "hash"])

    segments = stored(
        documents.select("doc_id", "text").where("doc_id IS NOT NULL").mapInPandas(
            hits, "doc_id long, start int, words array<long>, at array<int>, hash array<long>"
        ),
        "benchmark-hits",
    )
    probes = segments.select("doc_id", "start", F.explode(F.arrays_zip("at", "hash")).alias("p")).select(
        "doc_id", "start", F.col("p.at").alias("place"), F.col("p.hash").alias("hash")
    )
    alignments = (
        probes.join(index, "hash")
        .select("doc_id", "start", "item_id", (F.col("at") - F.col("place")).alias("shift")).distinct()
    )

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, start, item, shift, words, text in batch.itertuples(index=False):
                item_words = np.array(word_hashes(text), np.int64)
                passage = best_overlap(np.asarray(words), item_words, shift, overlap, wanted)
                if passage:
                    rows.append((doc, item, start + passage[0], start + passage[1]))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end"])

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return (
        alignments.join(segments.select("doc_id", "start", "words"), ["doc_id", "start"]).join(benchmark, "item_id")
        .select("doc_id", "start", "item_id", "shift", "words", "text")
        .mapInPandas(verify, f"doc_id long, item_id {kind}, start int, end int").distinct()
    )


def contaminated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage that a document contains."""
    return find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
