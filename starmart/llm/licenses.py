"""License scan: a positional index of rare words finds license texts, whole or in part.

Reference texts are indexed by word and by every position.  Where a document has one of a text's
key phrases, word for word, the words of that text which stand around it are looked up, rarest
first: the `RARE` ones with the highest inverse document frequency over the corpus.  Words that
stand in the same relative position as in the reference text meet at the same offset; their number
divided by `RARE` is the score.  Fixed phrases and SPDX identifiers give labels of their own in any case.

Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased; null and empty
texts have none.  All steps are DataFrame functions; no document is compared with another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import ascii_lower, stored, table

#: Phrases that prove a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
_GPL = "gnu general public license"
_HEADER = f"this program is free software you can redistribute it and or modify it under the terms of the {_GPL} as published by the free software foundation"
_LATER = "of the license or at your option any later version"
#: (label, notice that documents carry, the phrases of which one has to be present).
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ["permission is hereby granted free of charge"]),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license", [
        "apache license version 2", "apache license v2", "apache license v 2", "apache license 2",
        "apache license you may not use this file", "apache license the license you may not use this file",
    ]),
    *((f"gpl-{n}", text, [key]) for n in "32" for text, key in [
        (f"{_GPL} version {n}", f"{_GPL} version {n}"),
        (f"{_HEADER} either version {n} {_LATER}", f"{_GPL} as published by the free software foundation either version {n}"),
        (f"under the terms of version {n} of the {_GPL} as published by the free software foundation", f"version {n} of the {_GPL}"),
    ]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ["redistribution and use in source and binary forms"]),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", [
        "mozilla public license v 2", "mozilla public license version 2", "mozilla public license 2",
    ]),
    ("cc-by-nc", "licensed under the creative commons attribution noncommercial 4 0 international license", ["attribution noncommercial"]),
    ("cc-by", "licensed under the creative commons attribution 4 0 international license", [
        "creative commons attribution 4 0", "creative commons attribution 3 0", "creative commons attribution license",
        "creative commons attribution international",
    ]),
    ("cc-by", "cc by 4 0", ["cc by 4 0"]),
    ("cc-by-sa", "licensed under the creative commons attribution sharealike 4 0 international license", ["attribution sharealike"]),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", ["gnu lesser general public license"]),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", ["gnu affero general public license"]),
    ("epl", "made available under the terms of the eclipse public license", ["eclipse public license"]),
    ("isc", "distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice", [
        "with or without fee is hereby granted provided that the above copyright notice",
    ]),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["free and unencumbered software released into the public domain"]),
]
#: First words of the identifiers that may follow "SPDX-License-Identifier:".
IDENTIFIERS = {
    "mit": "mit", "apache 2": "apache-2", "gpl 3": "gpl-3", "gpl 2": "gpl-2", "lgpl": "lgpl", "agpl": "agpl", "bsd": "bsd", "mpl 2": "mpl-2",
    "isc": "isc", "epl": "epl", "unlicense": "unlicense", "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by": "cc-by",
}
RARE = 5  # words around a key phrase that are looked up
LEAST = 0.6  # share of them that must meet at one offset
VOCABULARY = sorted({w for _, text, keys in TEMPLATES for part in (text, *keys) for w in part.split()} | {w for p in (*PHRASES, *IDENTIFIERS, "spdx") for w in p.split()} | {"identifier"})


def with_words(documents: DataFrame) -> DataFrame:
    """Add `words`, the words of `text` in order."""
    spaced = F.regexp_replace(ascii_lower(F.coalesce("text", F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return documents.withColumn("words", F.filter(F.split(spaced, " "), lambda w: w != ""))


def phrase_starts(places: Column, phrase: str) -> Column:
    """Where the phrase starts in the sorted (at, word) places of license words, as (nth place, at)."""
    tokens = phrase.split()
    return F.filter(
        F.transform(places, lambda p, i: F.when(
            reduce(Column.__and__, (
                (F.get(places, i + k)["word"] == w) & (F.get(places, i + k)["at"] == p["at"] + k) for k, w in enumerate(tokens)
            )), F.struct(i.alias("nth"), p["at"].alias("at")))),
        lambda start: start.isNotNull(),
    )


def identified(places: Column) -> Column:
    """Labels of the license identifiers in the sorted places of license words."""

    def label(start: Column) -> Column:
        following = [F.get(places, start["nth"] + k) for k in (3, 4, 5)]
        # A word that isn't a license word leaves a gap, which no identifier has.
        words = F.concat(*[F.when(p["at"] == start["at"] + k, F.concat(p["word"], F.lit(" "))).otherwise("? ") for k, p in enumerate(following, 3)])
        return F.coalesce(*[F.when(words.startswith(i + " "), name) for i, name in IDENTIFIERS.items()])

    labels = F.filter(F.transform(phrase_starts(places, "spdx license identifier"), label), lambda name: name.isNotNull())
    return F.when(F.array_contains(places["word"], "spdx"), labels).otherwise(F.array().cast("array<string>"))


def noticed(rows: DataFrame) -> DataFrame:
    """(row, found, score): labels of the notices in each row of (row, places) that has any."""
    spark = rows.sparkSession
    # Document frequencies of the license words, at most one row for each.
    counts = dict(rows.select(F.explode(F.array_distinct("places.word"))).groupBy("col").count().collect())
    texts = [text.split() for _, text, _ in TEMPLATES]
    ranked = F.broadcast(spark.createDataFrame(
        [(n, label, len(texts[n]), sorted(set(texts[n]), key=lambda w: (counts.get(w, 0), w))) for n, (label, _, _) in enumerate(TEMPLATES)],
        "template int, label string, length int, ranked array<string>",
    ))
    index = F.broadcast(spark.createDataFrame(
        [(n, word, at) for n, text in enumerate(texts) for at, word in enumerate(text)], "template int, word string, template_at int"
    ))
    starts = [
        F.struct(F.lit(n).alias("template"), F.concat(*[phrase_starts(F.col("places"), k) for k in keys]).alias("starts"))
        for n, (_, _, keys) in enumerate(TEMPLATES)
    ]
    around = F.slice("places", F.greatest(F.col("start.nth") + 1 - F.col("length"), F.lit(1)), 2 * F.col("length"))
    return (
        rows.select("row", "places", F.explode(F.array(*starts)).alias("t"))
        .select("row", "places", "t.template", F.explode("t.starts").alias("start")).join(ranked, "template")
        .withColumn("near", F.filter(around, lambda p: F.abs(p["at"] - F.col("start.at")) <= F.col("length")))
        .withColumn("rare", F.slice(F.filter("ranked", lambda w: F.array_contains("near.word", w)), 1, RARE))
        .select("row", "template", "label", "start.at", "rare", F.explode("near").alias("p"))
        .where(F.array_contains("rare", F.col("p.word")))
        .select("row", "template", "label", F.col("at").alias("start"), "p.at", "p.word").join(index, ["template", "word"])
        .groupBy("row", "template", "label", "start", (F.col("at") - F.col("template_at")).alias("offset"))
        .agg((F.count_distinct("word") / RARE).alias("score")).where(F.col("score") >= LEAST)
        .groupBy("row").agg(F.collect_set("label").alias("found"), F.max("score").alias("score"))
    )


def scan(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, phrases, base_labels, labels, score) for each row of (doc_id, text)."""
    place = F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word")))
    known = F.filter(place, lambda p: p["word"].isin(VOCABULARY))
    rows = stored(
        with_words(documents.select("doc_id", "text"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"), known.alias("places")),
        "license-words",
    )
    found = [
        F.transform(phrase_starts(F.col("places"), p), lambda start: F.struct(start["at"].alias("at"), F.lit(label).alias("label")))
        for p, label in PHRASES.items()
    ]
    base = F.array_sort(F.array_distinct("phrases.label"))
    rows_found = rows.withColumn("phrases", F.concat(*found)).withColumn("identifiers", identified(F.col("places")))
    return rows_found.join(noticed(rows.select("row", "places")), "row", "left").select(
        "doc_id", "n_words", "phrases", base.alias("base_labels"),
        F.array_sort(F.array_union(F.array_union(base, "identifiers"), F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when((F.size("phrases") > 0) | (F.size("identifiers") > 0), 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    at = F.col("phrases.at")
    return scan(table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
