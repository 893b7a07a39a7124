"""Finding test items inside training documents, also when they were edited.

1. A copy that scores enough holds a known number of the item's words, so it holds some of any larger choice of them. The rarest words in the
   documents are chosen as the item's seeds, just enough that a copy must hold ``least_hits`` of them.
2. Documents are scanned for seeds. Where enough seeds of an item lie as close as a copy has them, the passage around them is cut out.
   An alignment never scores more than the number of the item's words that the passage has anywhere, so passages with too few are done with.
3. Smith-Waterman alignment of the item's words with the passage's words scores all others. Replaced,
   added or missing words cost half of what an equal word gains.

No copy is missed that aligning every item with every document would find.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.tables import read, store
from starload.llm.words import hash_words


@dataclass(frozen=True)
class LeakRule:
    #: Least alignment score as a share of the item's words.
    least_score: float = 0.5
    #: What a replaced, added or missing word costs; it must cost something.
    penalty: float = 0.5
    #: Seeds that a copy must hold, if the item has so many words.
    least_hits: int = 3
    #: Shorter items are left out, since their words stand in texts that have nothing to do with the test.
    least_words: int = 4
    #: Words of items that are searched for in one scan of the documents; a larger test set takes more scans.
    words_at_once: int = 2_000_000
    #: Latest passages whose scores a task remembers, so that copies are aligned once.
    remembered: int = 10_000


def align(item: np.ndarray, passage: np.ndarray, penalty: float) -> tuple[float, int]:
    """The best local alignment's score (an equal word gains 1) and the place after its last word in ``passage``."""
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    slope = penalty * np.arange(len(passage) + 1)
    for word in item:
        above = row - penalty
        above[1:] = np.maximum(above[1:], row[:-1] + np.where(passage == word, 1.0, -penalty))
        row = np.maximum(np.maximum.accumulate(np.maximum(above, 0) + slope) - slope, 0)
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hash_words(batch["text"]):
            texts = [words.hashes[a:b].view(np.int64) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            yield pa.record_batch([batch["item_id"][words.rows], pa.array(texts, pa.list_(pa.int64()))], names=["item_id", "words"])


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often the documents hold each word of a sorted vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words in hash_words(batch["text"]):
                place, known = _look_up(vocabulary, words.hashes.view(np.int64))
                total += np.bincount(place[known], minlength=len(vocabulary))
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["word", "times"])

    counts = np.zeros(len(vocabulary), np.int64)
    found = docs.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")).toArrow()
    counts[found["word"].to_numpy()] = found["times"].to_numpy()
    return counts


def _look_up(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each word in a sorted vocabulary, and whether it is there."""
    place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return place, vocabulary[place] == words


_LEAK = "doc_id long, item_id long, score double, end_word long"


def _leaks(docs: DataFrame, items: pa.Table, rule: LeakRule) -> DataFrame:
    """Passages of documents around seeds of ``items`` that score enough."""
    item_ids = items["item_id"].to_numpy()
    texts = [x.values.to_numpy() for x in items["words"]]
    vocabulary = np.unique(np.concatenate(texts))
    counts = _word_counts(docs, vocabulary)
    lengths = np.array([len(x) for x in texts])
    may_lack = lengths - np.ceil(rule.least_score * lengths - 1e-9).astype(np.int64)
    needed = np.minimum(rule.least_hits, lengths - may_lack)
    #: A copy with m of n words has at most (m - least_score * n) / penalty others among them.
    longest = lengths + np.ceil((1 - rule.least_score) * lengths / rule.penalty).astype(np.int64)
    seeds = []
    for text, size in zip(texts, may_lack + needed, strict=True):
        place = np.searchsorted(vocabulary, text)
        seeds.append(np.unique(place[np.lexsort((place, counts[place]))[:size]]))
    keys, owners = np.concatenate(seeds), np.repeat(np.arange(len(seeds)), [len(x) for x in seeds])
    order = np.argsort(keys, kind="stable")
    owners, first = owners[order], np.searchsorted(keys[order], np.arange(len(vocabulary) + 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[int, bytes], tuple[float, int]] = {}

        def score(owner: int, words: np.ndarray) -> tuple[float, int]:
            item = texts[owner]
            if np.isin(item, words).sum() < rule.least_score * len(item):
                return 0.0, 0
            key = owner, hashlib.blake2b(words.tobytes(), digest_size=16).digest()
            if key not in known:
                if len(known) >= rule.remembered:
                    known.clear()
                best, end = align(item, words, rule.penalty)
                known[key] = best / len(item), end
            return known[key]

        for batch in batches:
            for words in hash_words(batch["text"]):
                hashes = words.hashes.view(np.int64)
                word, held = _look_up(vocabulary, hashes)
                hits = np.flatnonzero(held)
                low, times = first[word[hits]], np.diff(first)[word[hits]]
                owner = owners[np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())]
                place = np.repeat(hits, times)
                doc = np.searchsorted(words.first, place, "right") - 1
                order = np.lexsort((place, doc, owner))
                owner, place, doc = owner[order], place[order], doc[order]
                dense = _dense(owner, place, doc, needed, longest)
                owner, place, doc = owner[dense], place[dense], doc[dense]
                if not len(place):
                    continue
                new = np.ones(len(place), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (owner[1:] != owner[:-1]) | (np.diff(place) > longest[owner[1:]])
                begin = np.flatnonzero(new)
                stop = np.append(begin[1:], len(place)) - 1
                owner, doc = owner[begin], doc[begin]
                start = np.maximum(words.first[doc], place[begin] - longest[owner])
                end = np.minimum(words.first[doc + 1], place[stop] + 1 + longest[owner])
                found = [score(o, hashes[a:b]) for o, a, b in zip(owner.tolist(), start, end, strict=True)]
                scores, ends = np.array(found).T
                yield pa.record_batch(
                    [
                        batch["doc_id"][words.rows].take(pa.array(doc)),
                        pa.array(item_ids[owner]),
                        pa.array(scores),
                        pa.array(start - words.first[doc] + ends.astype(np.int64)),
                    ],
                    names=["doc_id", "item_id", "score", "end_word"],
                ).filter(pa.array(scores >= rule.least_score - 1e-9))

    return docs.mapInArrow(scan, _LEAK)


def _dense(owner: np.ndarray, place: np.ndarray, doc: np.ndarray, needed: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """Which hits, in order, belong to as many of one item in one document as a copy has, no further apart than in a copy."""
    marks = np.zeros(len(place) + 1, np.int64)
    for size in np.unique(needed):
        at = np.flatnonzero(needed[owner] == size)
        at = at[at + size <= len(place)]
        last = at + size - 1
        at = at[(owner[last] == owner[at]) & (doc[last] == doc[at]) & (place[last] - place[at] < longest[owner[at]])]
        np.add.at(marks, at, 1)
        np.add.at(marks, at + size, -1)
    return np.cumsum(marks[:-1]) > 0


def leaked_items(docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """Documents that hold test items, exactly or edited.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of items; other columns are ignored. Returns a
    row per document and item found in it: ``doc_id``, ``item_id``, ``score`` (1 for a whole exact copy) and ``end_word``, the
    number of the document's word after the best copy. Null and empty texts, and items of fewer than ``least_words``, match nothing. Rows
    that repeat an id give one result with the best score. An empty table on either side gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = store(
        items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        .where("item_id is not null")
        .distinct()
        .mapInArrow(_item_words, "item_id long, words array<long>")
        .where(F.size("words") >= max(1, rule.least_words)),
        "test-items",
    )
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    scans = max(1, -(-total // rule.words_at_once))
    found = docs.sparkSession.createDataFrame([], _LEAK)
    for scan in range(scans):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(scans)) == scan).toArrow()
        if part.num_rows:
            found = found.union(_leaks(docs, part, rule))
    return found.groupBy("doc_id", "item_id").agg(
        F.max("score").alias("score"), F.max_by("end_word", F.struct("score", "end_word")).alias("end_word")
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` that ``documents`` hold."""
    return leaked_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
