"""Byte-level BPE encoding and decoding with a given vocabulary.

Most texts are encoded where they are.  A text of more than `CHUNK` characters is cut into
overlapping chunks that are split into pre-tokens in parallel.  A chunk may start inside a
word, but its pre-token boundaries soon fall in step with those of the chunk before: the text
is cut at the first boundary before white space that both chunks found in their overlap (a
pre-token never runs from a visible character into white space, so such a boundary holds in
the whole text).  Where an overlap has none, as inside one endless word, the chunks stay
together.  The pieces are encoded in parallel, and their ids and decoded bytes are joined in order.

A null text counts as empty and gives no ids.  Strings of special tokens are ordinary text.
Every row gets a result of its own, also where ids are null or repeated; copies of a long text
are encoded once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.llm.common import table

#: The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 32_768, 1_024
ENCODED = "n_tokens long, ids binary, decoded binary"


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file, loaded once in each Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_decode(text: str | None, path: str) -> tuple[int, bytes, bytes]:
    """Number of ids, the ids as little-endian 32-bit integers, and the bytes they stand for."""
    ids = encoding(path).encode_ordinary(text or "")
    return len(ids), np.array(ids, "<u4").tobytes(), encoding(path).decode_bytes(ids)


def boundaries_before_space(text: str) -> list[int]:
    """Ends of pre-tokens that white space follows, the possibly cut last pre-token aside."""
    ends = [m.end() for m in regex.finditer(PATTERN, text)][:-1]
    return [e for e in ends if text[e].isspace() and not text[e - 1].isspace()]


def _pieces(long_texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """(digest, start, piece) for each row of (digest, text), cut where neighbouring chunks agree."""
    step = chunk - overlap
    chunks = long_texts.select(
        "digest", "text", F.explode(F.expr(f"sequence(0, (char_length(text) - {overlap} - 1) div {step})")).alias("k")
    ).select("digest", "k", F.expr(f"substring(text, int(k * {step} + 1), {chunk})").alias("part"))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for digest, k, part in batch.itertuples(index=False):
                places = np.array(boundaries_before_space(part), np.int64)
                head, tail = places[places < overlap], places[places >= step]
                rows.append((digest, k, head + k * step, tail + k * step))
            yield pd.DataFrame(rows, columns=["digest", "k", "head", "tail"])

    order = Window.partitionBy("digest").orderBy("k")
    marks = chunks.repartition("digest", "k").mapInPandas(mark, "digest string, k long, head array<long>, tail array<long>")
    cuts = (
        marks.withColumn("cut", F.when(F.col("k") == 0, 0).otherwise(F.array_min(F.array_intersect(F.lag("tail").over(order), "head"))))
        .groupBy("digest").agg(F.array_sort(F.collect_set("cut")).alias("cuts"))
    )
    spans = F.expr("transform(cuts, (c, i) -> struct(c AS start, coalesce(get(cuts, i + 1), char_length(text)) AS end))")
    return (
        long_texts.join(cuts, "digest").select("digest", "text", F.explode(spans).alias("s"))
        .select("digest", F.col("s.start").alias("start"), F.expr("substring(text, int(s.start + 1), int(s.end - s.start))").alias("piece"))
        .repartition("digest", "start")
    )


def encode(documents: DataFrame, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for each row of (doc_id, text)."""

    @F.pandas_udf(ENCODED)
    def encoded(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([encode_decode(t, path) for t in texts], columns=["n_tokens", "ids", "decoded"])

    documents = documents.select("doc_id", "text")
    is_long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    short = documents.where(~is_long).select("doc_id", encoded("text").alias("e")).select("doc_id", "e.*")
    long_texts = documents.where(is_long).withColumn("digest", F.sha2("text", 256))
    different = long_texts.select("digest", "text").dropDuplicates(["digest"])
    pieces = _pieces(different, chunk, overlap).select("digest", "start", encoded("piece").alias("e"))
    whole = (
        pieces.groupBy("digest")
        .agg(F.sum("e.n_tokens").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("start", "e.ids", "e.decoded"))).alias("p"))
        .select("digest", "n_tokens", *[F.expr(f"aggregate(p.{c}, X'', (a, x) -> a || x)").alias(c) for c in ("ids", "decoded")])
    )
    return short.union(long_texts.select("doc_id", "digest").join(whole, "digest").drop("digest"))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode(table(spark, root, "documents"), path or vocabulary_path())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
