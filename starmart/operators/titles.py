"""Closest catalogue titles of misspelt ones: a similarity join within a number of edits.

An edit changes at most `GRAM` of a text's character runs of that length.  So if two texts are
within `max_edits` edits, the `max_edits * GRAM + 1` rarest runs of the one share a run with the
rarest of the other, unless both are too short to have that many.  Only texts that meet at such a
rare run, or for short ones at what is left after deleting up to `max_edits` characters, are
compared.  Frequent endings such as "(Live)" therefore bring no texts together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3


def folded(title: str) -> Column:
    return F.lower(F.trim(title))


def grams(texts: DataFrame) -> DataFrame:
    """(text, gram, nth) for each character run of each text; repeated runs are numbered."""
    starts = F.sequence(F.lit(1), F.char_length("text") - (GRAM - 1))
    runs = F.transform(starts, lambda i: F.substring(F.col("text"), i, F.lit(GRAM)))
    long_enough = texts.filter(F.char_length("text") >= GRAM)
    counted = long_enough.select("text", F.explode(runs).alias("gram")).groupBy("text", "gram").count()
    return counted.select("text", "gram", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("nth"))


def shortened(max_edits: int) -> Column:
    """The text with up to `max_edits` characters deleted, in every way."""
    without = lambda text: F.when(F.char_length(text) > 0, F.transform(
        F.sequence(F.lit(1), F.char_length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))),
    )).otherwise(F.array(text))
    variants = F.array("text")
    for _ in range(max_edits):
        variants = F.array_distinct(F.concat(variants, F.flatten(F.transform(variants, without))))
    return variants


def join_keys(texts: DataFrame, frequency: DataFrame, max_edits: int) -> DataFrame:
    """(text, key): two texts within `max_edits` edits have a key in common."""
    needed = max_edits * GRAM + 1
    ranked = grams(texts).join(frequency, ["gram", "nth"], "left").select(
        "text", F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "gram", "nth").alias("run")
    )
    # A text's runs are as many as its characters.
    rarest = ranked.groupBy("text").agg(F.slice(F.array_sort(F.collect_list("run")), 1, needed).alias("runs"))
    by_run = rarest.select("text", F.explode("runs").alias("run")).select("text", F.struct(F.col("run.nth"), F.col("run.gram").alias("part")).alias("key"))
    short = texts.filter(F.char_length("text") < needed + GRAM - 1).select("text", F.explode(shortened(max_edits)).alias("part"))
    return by_run.unionByName(short.select("text", F.struct(F.lit(0).alias("nth"), "part").alias("key")))


def closest_titles(songs: DataFrame, titles: DataFrame, max_edits: int = 2) -> DataFrame:
    """(song, title, edits, plays) for each (song, plays) that is within `max_edits` edits of a
    title, letter case and outer spaces aside.  Titles that are equally close all appear."""
    played = songs.withColumn("text", folded("song"))
    known = titles.withColumn("known_text", folded("title"))
    known_texts = known.select(F.col("known_text").alias("text")).distinct()
    frequency = grams(known_texts).groupBy("gram", "nth").agg(F.count(F.lit(1)).alias("frequency"))
    left = join_keys(played.select("text").distinct(), frequency, max_edits)
    right = join_keys(known_texts, frequency, max_edits).withColumnRenamed("text", "known_text")
    near = (
        left.join(right, "key").filter(F.abs(F.char_length("text") - F.char_length("known_text")) <= max_edits)
        .select("text", "known_text", F.levenshtein("text", "known_text", max_edits).alias("edits"))
        .filter("edits >= 0").distinct()
    )
    fewest = near.groupBy("text").agg(F.min("edits").alias("edits"))
    return (
        near.join(fewest, ["text", "edits"]).join(played, "text").join(known, "known_text")
        .select("song", "title", "edits", "plays")
    )
