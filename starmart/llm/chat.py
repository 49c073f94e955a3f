r"""Chat formatting: conversations as one text each, with a mask of what a model learns from.

``<role>`` opens a block of turns by the same role and ``<turn>`` opens each turn in it:
``<role>user<turn>Hello<turn>Anyone?<role>assistant<turn>Yes.``  Inside texts and role names
``\`` is written ``\b`` and ``<`` is written ``\l``, so markers never occur there and every
conversation can be read back.  The mask lists the spans of the assistant's turns.

Turns are sorted by number, then role, then text; null texts count as empty and a null role as
an empty name.  Repeated rows stay turns of their own.  Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, text): `formatted` and
    `learned`, the spans (start, end) in code points that the loss counts."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    # A block is a run of turns by one role: it starts where the role changes.
    blocks = sorted_turns.withColumn(
        "starts", F.expr("filter(sequence(0, size(turns) - 1), i -> i = 0 OR turns[i].role <> turns[i - 1].role)")
    ).withColumn(
        "blocks",
        F.expr("transform(starts, (s, b) -> slice(turns, s + 1, coalesce(get(starts, b + 1), size(turns)) - s))"),
    )
    heading = lambda block: F.concat(F.lit("<role>"), escape(block[0]["role"]))
    merged = F.transform(
        "blocks",
        lambda block: F.concat(
            F.array(F.struct(heading(block).alias("text"), F.lit(False).alias("learned"))),
            F.flatten(F.transform(block, lambda t: F.array(
                F.struct(F.lit("<turn>").alias("text"), F.lit(False).alias("learned")),
                F.struct(escape(t["text"]).alias("text"), (t["role"] == LEARNED_ROLE).alias("learned")),
            ))),
        ),
    )
    parts = blocks.select("conv_id", F.flatten(merged).alias("parts"))
    # Running position, kept with the spans found so far.
    spans = F.aggregate(
        "parts",
        F.expr("struct(0 AS at, cast(array() AS array<struct<start:int,end:int>>) AS spans)"),
        lambda done, part: F.struct(
            (done["at"] + F.char_length(part["text"])).alias("at"),
            F.when(part["learned"], F.array_append(done["spans"], F.struct(
                done["at"].alias("start"), (done["at"] + F.char_length(part["text"])).alias("end")
            ))).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return parts.select("conv_id", F.array_join("parts.text", "").alias("formatted"), spans.alias("learned"))


def read_back(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    blocks = F.filter(F.split(formatted, "<role>"), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda block: F.transform(
        F.slice(F.split(block, "<turn>"), 2, F.size(F.split(block, "<turn>")) - 1),
        lambda text: F.struct(unescape(F.split(block, "<turn>")[0]).alias("role"), unescape(text).alias("text")),
    )))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the mask, as it was written."""
    own = F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
    return F.array_join(own, "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest what came back."""
    read = format_conversations(rows).withColumn("turns", read_back(F.col("formatted"))).withColumn(
        "loss", learned_text(F.col("formatted"), F.col("learned"))
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
