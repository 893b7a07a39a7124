"""Mixing the sources of a corpus to target weights by temperature.

A source's weight is its share of all words raised to an exponent, then normalised: 0 makes all sources alike, 1 leaves them
as they are, and more favours the large ones. The exponent is found by bisection: the most even mix that neither exceeds a
target entropy nor repeats any source more often than allowed. Where both cannot be had, the limit of repeats holds, and
the mix comes as near to the target as that allows. Each source is then read in whole passes, each in a
shuffled order of its own, and a last partial pass that ends when its budget of words is used up.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.tables import read, store

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixRule:
    #: Most passes over any source, on average over its documents.
    most_repeats: float = 2.0
    #: Entropy of the weights as a share of its maximum; None for no target.
    entropy: float | None = None
    #: Words in the mix as a multiple of the corpus.
    size: float = 1.0
    #: Documents of a source that are shuffled and counted as one block.
    block_rows: int = 2000
    seed: int = 1


def _weights(words: np.ndarray, exponent: float) -> np.ndarray:
    raw = (words / words.max()) ** exponent
    return raw / raw.sum()


def mix_exponent(words: np.ndarray, rule: MixRule) -> tuple[float, str]:
    """The exponent for sources of so many words (all positive), and what decided it.

    That is ``entropy`` if the target did, ``repeats`` if the limit of repeats did, ``even`` if all sources can weigh the same, and
    ``sources`` if they are so alike that no exponent meets the target; they then stay as they are.
    """
    share = words / words.sum()

    def too_often(exponent: float) -> bool:
        return (rule.size * _weights(words, exponent) / share).max() > rule.most_repeats

    def too_even(exponent: float) -> bool:
        if rule.entropy is None or len(words) == 1:
            return False
        w = _weights(words, exponent)
        w = w[w > 0]
        return -(w * np.log(w)).sum() / np.log(len(words)) > rule.entropy

    def first(low: float, high: float, enough: Callable[[float], bool]) -> tuple[float, float]:
        """The border above which ``enough`` holds, from below and from above."""
        for _ in range(100):
            middle = (low + high) / 2
            low, high = (low, middle) if enough(middle) else (middle, high)
        return low, high

    if not too_even(1):
        if not too_even(0) and not too_often(0):
            return 0.0, "even"
        low, high = first(0, 1, lambda e: not too_even(e) and not too_often(e))
        return high, "entropy" if too_even(low) else "repeats"
    # Above 1, a higher exponent brings the target nearer, but repeats the largest source more often.
    for high in 2.0 ** np.arange(1, 60):
        if too_often(high) or not too_even(high):
            low, high = first(1, high, lambda e: too_often(e) or not too_even(e))
            return (low, "repeats") if too_often(high) else (high, "entropy")
    return 1.0, "sources"


def mix_weights(words: np.ndarray, rule: MixRule) -> tuple[float, np.ndarray]:
    """The exponent and each source's weight, for sources of so many words (all positive)."""
    exponent, _ = mix_exponent(words, rule)
    return exponent, _weights(words, exponent)


def _passes(words: np.ndarray, weights: np.ndarray, rule: MixRule) -> np.ndarray:
    """How often each source is read; what only rounding keeps from a whole number is one."""
    passes = rule.size * weights * words.sum() / words
    return np.where(np.abs(passes - np.round(passes)) < 1e-9, np.round(passes), passes)


def mix_sources(docs: DataFrame, rule: MixRule = MixRule(), keep: tuple[str, ...] = ()) -> DataFrame:
    """Which documents a mix holds, and in which pass.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored, but those in ``keep`` come along. Returns a row for each time that a document
    is used: ``doc_id``, ``source``, ``pass`` (from 0), ``n_words``, ``weight``, the target weight of its source, and
    ``decided_by``, what decided the weights (see ``mix_exponent``; null if there are no words). Rows without a source
    form a source of their own. Texts without words are used in whole passes, since they cost nothing; where rows
    repeat, each counts. An empty table gives an empty mix.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        *keep,
    )
    rows = store(rows, "document-lengths")
    sources = rows.groupBy("source").agg(F.sum("n_words").alias("words"), F.count("*").alias("documents"))
    totals = sources.where("words > 0").orderBy("source").toArrow()
    if not totals.num_rows:
        nothing = F.lit(None).cast("string").alias("decided_by")
        return rows.select("doc_id", "source", F.lit(0).alias("pass"), "n_words", *keep, F.lit(0.0).alias("weight"), nothing)
    words = totals["words"].to_numpy().astype(float)
    exponent, decided_by = mix_exponent(words, rule)
    weights = _weights(words, exponent)
    plan = docs.sparkSession.createDataFrame(
        [
            (source, float(w), float(n), max(1, -(-count // rule.block_rows)))
            for source, w, n, count in zip(
                totals["source"].to_pylist(), weights, _passes(words, weights, rule), totals["documents"].to_pylist(), strict=True
            )
        ],
        "source string, weight double, passes double, blocks long",
    ).withColumnRenamed("source", "of")
    # Sources without words cost nothing, and are read once.
    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    planned = planned.fillna({"weight": 0.0, "passes": 1.0, "blocks": 1})

    whole = F.floor("passes").cast("int")
    repeated = planned.where("passes >= 1").withColumn("pass", F.explode(F.sequence(F.lit(0), whole - 1)))
    last = _partial_pass(planned, rule).withColumn("pass", whole)
    columns = ["doc_id", "source", "pass", "n_words", *keep, "weight"]
    return repeated.select(columns).union(last.select(columns)).withColumn("decided_by", F.lit(decided_by))


def _partial_pass(planned: DataFrame, rule: MixRule) -> DataFrame:
    """Documents of the last pass: whole shuffled blocks first, then part of one block.

    Only blocks are put in order over a whole source; documents only within their block. So a source that holds
    most rows is never in one task.
    """
    key = F.xxhash64(F.lit(rule.seed), "doc_id", "n_words")
    rows = planned.withColumn("key", key).withColumn("block", F.pmod(F.xxhash64("key", F.lit(1)), "blocks"))
    blocks = rows.groupBy("source", "block").agg(
        F.sum("n_words").alias("words"), F.first("passes").alias("passes")
    )
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(rule.seed), "block"), "block")
    budget = F.sum("words").over(Window.partitionBy("source")) * (F.col("passes") - F.floor("passes"))
    left = blocks.select(
        F.col("source").alias("of"),
        F.col("block").alias("in_block"),
        "words",
        (budget - (F.sum("words").over(order) - F.col("words"))).alias("left"),
    ).where("left > 0")
    chosen = rows.join(left, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in_block")))
    within = Window.partitionBy("source", "block").orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cut = chosen.where("words > left").withColumn("used", F.sum("n_words").over(within)).where("used <= left")
    return chosen.where("words <= left").unionByName(cut.drop("used"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of ``documents`` by source at no more than 90 % of the greatest entropy, unless a source would be read more than twice."""
    return mix_sources(read(spark, folder, "documents"), MixRule(entropy=0.9))
