"""Merkle dataset manifest: one digest for a whole dataset, and a short proof for every row.

Each row is a leaf.  Leaves of one language are hashed in pairs up to a subroot, subroots likewise
up to the root.  Nodes are stored by content: a record leads from a digest to the up to 64
digests that stand six levels below it.  To prove a leaf, requests go down from the root: the
digits of the leaf's rank choose the children, and the digests not chosen on the way are
collected.  Requests below one node travel as one until they part, so the root is visited once and
not by every leaf.  The segments of the path, put in reverse, lead from the leaf to the root.

A null in any column has an encoding of its own, so that nulls and empty texts differ.  Rows
without a language come first.  Repeated rows are leaves of their own; rows without an id come
first among those of their language, and equal ids are ordered by the leaf digest.  An empty
dataset has no root and no rows.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.common import stored, table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 6  # of pairs in one record
FAN = 2**LEVELS


def leaf_digest(**changed: Column) -> Column:
    """Digest of a row's fields, some of them replaced."""

    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add `rank` (from 0) of each row within its `tree`, and the tree's `size`.

    Rows are sorted into ranges over all tasks; only the number of rows per range and tree is
    added up, so no tree has to fit into one task."""
    placed = stored(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")),
        "sorted",
    )
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(parts, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def levels_above(digests: list[str], levels: int) -> list[list[str]]:
    """The digests and the `levels` levels of pairs above them."""
    found = [list(digests)]
    for _ in range(levels):
        below = found[-1]
        found.append([sha256("".join(below[k : k + 2]).encode()).hexdigest() for k in range(0, len(below), 2)])
    return found


def build(nodes: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """From leaves (tree, rank, size, digest): the records (digest, levels, children), the top
    (tree, digest, height) of each tree, and the largest height in records."""

    @F.pandas_udf("digest string, levels int")
    def above(children: pd.Series, top: pd.Series) -> pd.DataFrame:
        levels = [(len(c) - 1).bit_length() if t else LEVELS for c, t in zip(children, top)]
        return pd.DataFrame({"digest": [levels_above(c, n)[-1][0] for c, n in zip(children, levels)], "levels": levels})

    height, records, tops = 0, None, None
    while True:
        height += 1
        children = F.array_sort(F.collect_list(F.struct("rank", "digest")))["digest"]
        groups = nodes.groupBy("tree", F.shiftright("rank", LEVELS).alias("above")).agg(F.max("size").alias("size"), children.alias("children"))
        top = F.col("size") <= FAN
        found = stored(groups.select("*", above("children", top).alias("r")).select("tree", "above", "size", "children", "r.*"), "records")
        here = found.select("digest", "levels", "children"), found.where(top).select("tree", "digest", F.lit(height).alias("height"))
        records, tops = here if records is None else (records.union(here[0]), tops.union(here[1]))
        nodes = found.where(~top).select("tree", F.col("above").alias("rank"), F.ceil(F.col("size") / FAN).alias("size"), "digest")
        if nodes.isEmpty():
            return records.dropDuplicates(["digest"]), tops, height


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def steps_up(children: pd.Series, levels: pd.Series, digits: pd.Series) -> pd.Series:
    """For each chosen child, the other digest of its pair on every level: `<` stands before one
    to the left, `>` before one to the right, `=` where there is none."""

    def steps(digit: int, above: list[list[str]]) -> list[str]:
        found = []
        for level in above[:-1]:
            other = digit ^ 1
            found.append("=" if other >= len(level) else "<>"[other > digit] + level[other])
            digit >>= 1
        return found

    return pd.Series([
        [steps(int(d), above) for d in chosen] for chosen, above in
        ((chosen, levels_above(c, n)) for c, n, chosen in zip(children, levels, digits))
    ])


def descend(tops: DataFrame, height: int, records: DataFrame, requests: DataFrame) -> DataFrame:
    """Paths for requests (tree, rank, ...): adds `top`, the digest they started from, and `path`,
    the steps from the leaf up.  `tops` are (tree, digest, height, path above)."""
    nodes = tops.select("tree", F.lit(0).cast("long").alias("prefix"), "digest", "height", "path", F.col("digest").alias("top"))
    for level in range(height, 0, -1):
        here = nodes.where(F.col("height") == level).join(records, "digest")
        wanted = requests.withColumn("prefix", F.shiftright("rank", LEVELS * level))
        digit = F.shiftright("rank", LEVELS * (level - 1)).bitwiseAND(FAN - 1).cast("int").alias("digit")
        if level > 1:
            chosen = wanted.select("tree", "prefix", digit).distinct()
        else:
            chosen = wanted.select("tree", "prefix", digit, F.struct(*requests.columns).alias("request"))
        chosen = chosen.groupBy("tree", "prefix").agg(F.collect_list(F.struct(*chosen.columns[2:])).alias("chosen"))
        met = here.join(chosen, ["tree", "prefix"]).withColumn("steps", steps_up("children", "levels", "chosen.digit"))
        one = met.withColumn("one", F.explode(F.arrays_zip("chosen", "steps")))
        path = F.concat("one.steps", "path").alias("path")
        if level == 1:
            return one.select("one.chosen.request.*", "top", path)
        below = one.select(
            "tree", (F.col("prefix") * FAN + F.col("one.chosen.digit")).alias("prefix"),
            F.expr("children[one.chosen.digit]").alias("digest"), F.lit(level - 1).alias("height"), path, "top",
        )
        nodes = nodes.where(F.col("height") < level).union(below)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and its path lead to."""

    def up(digest: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(other, digest)).otherwise(F.concat(digest, other)), 256)

    return F.aggregate(path, leaf, up)


def prove(leaves: DataFrame) -> tuple[DataFrame, str | None]:
    """The root over leaves (lang, doc_id, digest, ...), and the leaves with `subroot` and `path`."""
    # Languages in byte order, the missing one first.
    trees = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")))
    leaves = stored(ranked(trees, ["doc_id", "digest"]), "leaves")
    records, subroots, height = build(leaves)
    subroots = stored(ranked(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("lang_tree"), "digest", "height"), ["lang_tree"]), "subroots")
    top_records, root, top_height = build(subroots)
    root = root.withColumn("path", F.array().cast("array<string>"))
    above = descend(root, top_height, top_records, subroots)
    starts = stored(above.select(F.col("lang_tree").alias("tree"), "digest", "height", "path"), "subroot-paths")
    found = descend(starts, height, records, leaves).withColumnRenamed("top", "subroot").drop("tree", "rank", "size")
    first = root.first()
    return found, first and first.digest


def manifest_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf, subroot, root and a digest of its proof, and whether the proof still
    holds after some documents were tampered with: those whose id has a checksum divisible by
    seven count one character more."""
    documents = table(spark, root, "documents").select(*FIELDS)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = leaf_digest()
    seen = F.when(changed, leaf_digest(n_chars=F.col("n_chars") + 1)).otherwise(F.lit(None))
    found, top = prove(documents.select("lang", "doc_id", leaf.alias("digest"), seen.alias("seen")))
    others = F.array_join(F.transform("path", lambda step: F.substring(step, 2, 64)), "")
    folded = fold(F.coalesce("seen", "digest"), F.col("path"))
    return found.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(top).cast("string").alias("root"),
        F.sha2(others, 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
