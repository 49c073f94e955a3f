"""From raw documents to token ids: the corpus operators applied one after another.

Each stage is a function of (spark, docs, root): it takes what the stage before it kept and
returns documents with the same columns; the last returns their tokens.  `root` holds the
tables beside the documents (labels, benchmark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, quality, secrets, simhash, tokens
from starmart.llm.common import intermediate_tables, stored, table, without
from starmart.session import new_run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rules = quality.learn_from_labels(docs, table(spark, root, "labels"))
    rows = docs.select("text", F.struct("*").alias("row"))
    return quality.judge(rows, rules).where("kept").select("row.*")


def with_keys(docs: DataFrame) -> DataFrame:
    """(key, row): every row under a key of its own, as ids can be missing or repeated."""
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each class of near-duplicates, keep the document with the smallest id."""
    keyed = with_keys(docs)
    found = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    classes = found.select(F.col("doc_id").alias("key"), "component_id")
    ids = stored(keyed.select("key", "row.doc_id").join(classes, "key"), "classes")
    # Rows without an id come last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "key"))["key"]
    kept = ids.groupBy("component_id").agg(first.alias("key"))
    return without(keyed, ids.select("key").join(kept, "key", "left_anti")).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    keyed = with_keys(docs)
    found = decontamination.find_passages(keyed.select(F.col("key").alias("doc_id"), "row.text"), table(spark, root, "benchmark"))
    return without(keyed, found.select(F.col("doc_id").alias("key")).distinct()).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder."""
    rows = docs.select("text", F.struct("*").alias("row"))
    found = secrets.with_secrets(rows, secrets.train(secrets.example_findings()))
    text = F.coalesce("secrets.redacted", "text")
    changed = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return found.select([
        changed[f.name].cast(f.dataType).alias(f.name) if f.name in changed else F.col("row")[f.name].alias(f.name)
        for f in docs.schema
    ])


def to_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers."""
    return tokens.encode(docs, tokens.vocabulary_path()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents, each stored before the next reads it."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        with intermediate_tables(spark):
            result = stage(spark, docs, root)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
