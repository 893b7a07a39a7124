"""Text quality: boosted trees over statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.boosted_trees import BoostedTrees, fit_trees
from starload.llm.tables import read
from starload.llm.words import hash_words, ngrams

_MARKS = {
    "capitals": range(ord("A"), ord("Z") + 1),
    "small letters": range(ord("a"), ord("z") + 1),
    "digits": range(ord("0"), ord("9") + 1),
    "other bytes of UTF-8": range(0x80, 0x100),
    "line ends": b"\n",
    "full stops": b".",
    "commas": b",",
    "shouting": b"!?",
    "brackets and bars": b"|[]{}()<>",
    "symbols": b"#$%&*+/=@\\^_~`:;\"'-",
}
_CLASS = np.full(256, len(_MARKS))
for _i, _bytes in enumerate(_MARKS.values()):
    _CLASS[list(_bytes)] = _i
FEATURES = len(_MARKS) + 8


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text; a null, empty or blank text gets zeros for what it lacks.

    Shares of kinds of characters, length, word length, and how much words, word pairs, five-word runs and lines
    repeat.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    out = np.zeros((len(texts), FEATURES))
    for words in hash_words(texts):
        pairs, pair_inside = ngrams(words, 2)
        runs, run_inside = ngrams(words, 5)
        for i, row in enumerate(range(words.rows.start, words.rows.stop)):
            text = texts[row].as_py() or ""
            data = np.frombuffer(text.encode(), np.uint8)
            if not len(data):
                continue
            kinds = np.bincount(_CLASS[data], minlength=len(_MARKS) + 1)[:-1]
            part = slice(words.first[i], words.first[i + 1])
            count = max(part.stop - part.start, 1)
            lines = text.split("\n")
            _, each = np.unique(words.hashes[part], return_counts=True)
            out[row] = [
                *kinds / len(data),
                np.log1p(len(data)),
                np.log1p(count),
                kinds.sum() / count,
                len(each) / count,
                each.max(initial=0) / count,
                _distinct_share(pairs[part][pair_inside[part]]),
                _distinct_share(runs[part][run_inside[part]]),
                len(set(lines)) / len(lines),
            ]
    return out


def _distinct_share(values: np.ndarray) -> float:
    return len(np.unique(values)) / len(values) if len(values) else 1.0


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept out of training: a fixed quarter of the ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> BoostedTrees:
    """Learn ``labels.quality`` from documents.

    At most ``most_rows`` labels are used, those of the least hashed ids, so the training table fits the driver
    however large the corpus is. Held-out ids and rows without a quality are never used.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
        .where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out())
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(most_rows)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.array([row.tobytes() for row in statistics(batch["text"])], pa.binary())
            yield pa.record_batch([batch["doc_id"], batch["quality"], table], names=["doc_id", "quality", "row"])

    rows = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(measure, "doc_id long, quality int, row binary")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending"), ("row", "ascending")])
    )
    table = np.frombuffer(b"".join(rows["row"].to_pylist()), float).reshape(-1, FEATURES)
    return fit_trees(table, rows["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: BoostedTrees, accept: float = 0.7) -> DataFrame:
    """Score every document's whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``accept`` on). A null text is scored
    as an empty one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.predict(statistics(batch["text"]))
            yield pa.record_batch([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double"
    )
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents`` by a model learned from ``labels``."""
    docs = read(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, read(spark, folder, "labels")))
