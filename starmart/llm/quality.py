"""Quality rules: a learned, readable decision list over text statistics.

Statistics of each text are computed in Arrow batches.  Sequential covering learns from
labelled texts an ordered list of rules such as ``symbol_share >= 0.21 AND ... -> reject``:
each rule is grown one threshold at a time on two thirds of the examples that no earlier rule
covers, then pruned on the other third.  The list becomes one Spark conditional expression.

A null text counts as empty.  Documents without words fail the length rule.  With no labelled
rows the list is empty and only the two fixed rules decide.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from starmart.llm.common import UPPER, table

SYMBOLS = b"#*$%&|<>"
FEATURES = ["symbol_share", "repeat_share", "dup_line_share", "upper_share", "digit_share",
            "mark_share", "mean_word", "distinct_share"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
STATISTICS = StructType(
    [StructField(c, LongType()) for c in COUNTS] + [StructField(c, DoubleType()) for c in FEATURES]
)


def measure(text: str | None) -> tuple:
    """The counts and shares of one text.  Words are runs of anything but ASCII white space."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    duplicate = len(lines) - len(set(lines))
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    repeated = 0
    if len(found) < len(windows):
        end = 0  # first word not counted yet
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    share = lambda chars: (len(raw) - len(raw.translate(None, chars))) / max(1, len(raw))
    return (
        n, word_chars, symbols, duplicate, repeated,
        symbols / max(1, n), repeated / max(1, n), duplicate / max(1, len(lines)),
        share(UPPER.encode()), share(b"0123456789"), share(b"!?;:"),
        word_chars / max(1, n), len(set(words)) / max(1, n),
    )


@F.pandas_udf(STATISTICS)
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=COUNTS + FEATURES)


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        column = values[:, FEATURES.index(self.feature)]
        return column >= self.threshold if self.at_least else column <= self.threshold

    def expression(self, statistics: Column) -> Column:
        column = statistics[self.feature]
        return column >= self.threshold if self.at_least else column <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(len(values), bool))


def _grow(values: np.ndarray, bad: np.ndarray, steps: int = 40) -> Rule:
    """Add the threshold with the largest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(values), bool)
    while len(rule) < 4 and (~bad & inside).any():
        p0, n0 = (bad & inside).sum(), (~bad & inside).sum()
        best, best_gain = None, 1e-9
        for k, feature in enumerate(FEATURES):
            cuts = np.unique(np.quantile(values[inside & bad, k], np.linspace(0, 1, steps)))
            for cut in cuts:
                for at_least in (True, False):
                    condition = Condition(feature, at_least, float(cut))
                    covered = inside & condition.holds(values)
                    p, n = (bad & covered).sum(), (~bad & covered).sum()
                    gain = p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0))) if p else 0.0
                    if gain > best_gain:
                        best, best_gain = condition, gain
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(values)
    return rule


def _prune(rule: Rule, values: np.ndarray, bad: np.ndarray) -> Rule:
    """The shortest start of the rule that separates best on examples it wasn't grown on."""

    def worth(r: Rule) -> float:
        covered = _covers(r, values)
        p, n = (bad & covered).sum(), (~bad & covered).sum()
        return (p - n) / (p + n) if p + n else -1.0

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())


def learn_rules(values: np.ndarray, bad: np.ndarray, precision: float = 0.97, most: int = 12) -> list[Rule]:
    """Sequential covering: a list of rules that reject, each right in at least `precision` of
    the examples it is the first to cover."""
    rules: list[Rule] = []
    left = np.ones(len(values), bool)
    held_out = np.arange(len(values)) % 3 == 2
    while len(rules) < most:
        grow, prune = left & ~held_out, left & held_out
        if (bad & grow).sum() < 5 or not (~bad & grow).any():
            break
        rule = _prune(_grow(values[grow], bad[grow]), values[prune], bad[prune])
        covered = left & _covers(rule, values)
        if not rule or (bad & covered).sum() < max(5, precision * covered.sum()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def learn_from_labels(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> list[Rule]:
    """Learn the list from at most `max_rows` labelled documents, chosen by a hash of their id.

    The rows are fetched to the driver as eight numbers and a label each."""
    chosen = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("s"))
        .select("doc_id", "quality", *[F.col(f"s.{f}") for f in FEATURES])
        .toPandas().sort_values("doc_id")
    )
    return learn_rules(rows[FEATURES].to_numpy(float), rows["quality"].to_numpy() == 0)


def verdict(rules: list[Rule], statistics: Column) -> Column:
    """Number of the first rule that rejects a text, from 1; 0 where none does."""
    result = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        result = F.when(reduce(Column.__and__, (c.expression(statistics) for c in rule)), number).otherwise(result)
    return result


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add `statistics`, `base_failed`, `rejected_by` (rule number or 0) and `kept`."""
    s = F.col("statistics")
    return (
        documents.withColumn("statistics", text_statistics("text"))
        .withColumn("base_failed", (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"]))
        .withColumn("rejected_by", verdict(rules, s))
        .withColumn("kept", ~F.col("base_failed") & (F.col("rejected_by") == 0))
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    rules = learn_from_labels(documents, table(spark, root, "labels"))
    return judge(documents, rules).select(
        "doc_id", *[F.col(f"statistics.{c}") for c in COUNTS], "base_failed", "kept", "rejected_by"
    )
