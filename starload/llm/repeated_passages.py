"""Passages that occur more than once in a corpus, by a sparse suffix array.

Of all suffixes (a text from one word to its end), only those are kept that begin at a minimiser: the word position with the least
hash among its neighbours. Which positions those are depends on the words alone, so every
copy of a passage keeps the same ones. Sorted by what follows, suffixes with a long common beginning are neighbours, and
each match is extended to the left.

1. Suffixes whose first words occur only once anywhere are dropped by counting a hash of these words.
2. The rest get the words around them and are sorted. For each number of words to the right that suffixes have in common, they
   are sorted by the words to the left, so the longest match of each one is next to it.
3. First words that begin more suffixes than one task should hold are left out of that. There, each run of words as long as the
   shortest passage is counted instead, which spreads over all tasks and finds the same passages.
4. Matches of enough words are merged into passages of each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.document_files import file_list, read_document_file, write_document_files
from starload.llm.tables import read, store, whole_groups
from starload.llm.words import Words, hash_words, mix, ngrams


@dataclass(frozen=True)
class PassageRule:
    #: Fewest words of a passage that counts.
    least_words: int = 50
    #: A suffix is kept in every run of so many positions.
    window: int = 24
    #: Words that decide which positions are kept.
    anchor_words: int = 6
    #: Most suffixes with the same first words that one task compares.
    together: int = 50_000

    @property
    def common(self) -> int:
        """Words after a kept position that copies of a passage share at least."""
        return self.least_words - self.window + 1


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def anchors(words: Words, rule: PassageRule) -> np.ndarray:
    """Word positions at which suffixes are kept: those with the least hash of some window.

    Where one word goes on repeating, only every ``window``-th position is kept, counted from the first and from the last: a
    passage may begin or end inside the repetition, so its copies need not have both ends in common.
    """
    if len(words.hashes) < rule.window:
        return np.zeros(0, np.int64)
    grams, inside = ngrams(words, rule.anchor_words)
    grams = mix(grams)
    edge = np.zeros(rule.window - 1, np.uint64)
    least = np.concatenate([edge, _slide(grams, rule.window, np.minimum), edge])
    chosen = _slide(least, rule.window, np.maximum) == grams
    begins = np.flatnonzero(np.r_[True, (grams[1:] != grams[:-1]) | (inside[1:] != inside[:-1])])
    lengths = np.diff(np.r_[begins, len(grams)])
    place = np.arange(len(grams)) - np.repeat(begins, lengths)
    left = np.repeat(lengths, lengths) - 1 - place
    return np.flatnonzero(chosen & ((place % rule.window == 0) | (left % rule.window == 0)))


def _suffixes(path: str, rule: PassageRule) -> Iterator[tuple[pa.Array, int, Words, np.ndarray, np.ndarray]]:
    """Document ids, number of the first row, words, kept positions and hashes of what begins there."""
    row = 0
    for batch in read_document_file(path):
        for words in hash_words(batch["text"]):
            hashes, inside = ngrams(words, rule.common)
            at = anchors(words, rule)
            at = at[inside[at]]
            yield batch["doc_id"][words.rows], row, words, at, hashes[at].view(np.int64)
            row += words.rows.stop - words.rows.start


def _keys(batches: Iterator[pa.RecordBatch], rule: PassageRule) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            found = [keys for *_, keys in _suffixes(file["path"], rule)]
            keys, counts = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
            files = np.full(len(keys), file["file"])
            for part in range(0, len(keys), 50_000):
                cut = slice(part, part + 50_000)
                yield pa.record_batch([files[cut], keys[cut], counts[cut]], names=["file", "key", "times"])


_SUFFIX = "key long, many boolean, doc_id long, row long, at long, ahead binary, behind binary, n_ahead int, n_behind int"


def _contexts(batches: Iterator[pa.RecordBatch], paths: dict[int, str], rule: PassageRule) -> Iterator[pa.RecordBatch]:
    """Suffixes with repeated keys, with the words after and (backwards) before them."""
    after, before = np.arange(rule.least_words), -1 - np.arange(rule.window - 1)
    for table in whole_groups(batches, "file"):
        table = table.sort_by("key")
        files, wanted, many = (table[c].to_numpy() for c in ("file", "key", "many"))
        for file in np.unique(files).tolist():
            mine, mine_many = wanted[files == file], many[files == file]
            for doc_ids, row, words, at, keys in _suffixes(paths[file], rule):
                place = np.minimum(np.searchsorted(mine, keys), len(mine) - 1)
                at, keys, place = (x[mine[place] == keys] for x in (at, keys, place))
                for part in range(0, len(at), 10_000):
                    here, key = at[part : part + 10_000], keys[part : part + 10_000]
                    doc = np.searchsorted(words.first, here, "right") - 1
                    codes = np.maximum(words.hashes >> np.uint64(32), 1).astype(">u4")
                    sizes = [
                        np.minimum(words.first[doc + 1] - here, len(after)).astype(np.int32),
                        np.minimum(here - words.first[doc], len(before)).astype(np.int32),
                    ]
                    sides = []
                    for steps, size in zip((after, before), sizes, strict=True):
                        side = codes[np.clip(here[:, None] + steps, 0, len(codes) - 1)]
                        side[np.arange(len(steps)) >= size[:, None]] = 0
                        sides.append(pa.array([x.tobytes() for x in side], pa.binary()))
                    yield pa.record_batch(
                        [
                            pa.array(key),
                            pa.array(mine_many[place[part : part + 10_000]]),
                            doc_ids.take(pa.array(doc)),
                            pa.array((file << 32) + row + doc),
                            pa.array(here - words.first[doc]),
                            *sides,
                            *map(pa.array, sizes),
                        ],
                        names=["key", "many", "doc_id", "row", "at", "ahead", "behind", "n_ahead", "n_behind"],
                    )


_MATCH = "doc_id long, row long, start long, stop long, other_id long"


def _shared(one: np.ndarray, two: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many first words each row of ``one`` has in common with that of ``two``, up to ``most``."""
    differ = one != two
    return np.minimum(np.where(differ.any(1), differ.argmax(1), one.shape[1]), most)


def _next_others(groups: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions: each one with the nearest before it, then after it, of its group and another document."""
    begins = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]) | (rows[1:] != rows[:-1])])
    ends = np.r_[begins[1:], len(rows)]
    lengths = ends - begins
    for near in (np.repeat(begins - 1, lengths), np.repeat(ends, lengths)):
        own = np.flatnonzero((near >= 0) & (near < len(rows)))
        own = own[groups[near[own]] == groups[own]]
        yield own, near[own]


def _compare(batches: Iterator[pa.RecordBatch], rule: PassageRule) -> Iterator[pa.RecordBatch]:
    """For each suffix, the words around it that some other document has too."""
    for table in whole_groups(batches, "key"):
        keys, rows, at, n_ahead, n_behind = (table[c].to_numpy() for c in ("key", "row", "at", "n_ahead", "n_behind"))
        ahead, behind = (np.frombuffer(b"".join(table[c].to_pylist()), ">u4").reshape(len(keys), -1) for c in ("ahead", "behind"))
        order = pc.rank(table["behind"], tiebreaker="dense").to_numpy()
        ids = table["doc_id"].combine_chunks()
        id_order = pc.rank(ids, tiebreaker="first").to_numpy().astype(np.int64)
        left_most, right_most = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        other = np.full(len(keys), -1)
        common = _shared(ahead[1:], ahead[:-1], np.minimum(n_ahead[1:], n_ahead[:-1]))
        common[keys[1:] != keys[:-1]] = 0
        for right in range(rule.least_words, rule.common - 1, -1):
            groups = np.r_[0, np.cumsum(common < right)]
            grown = np.zeros(groups[-1] + 1, bool)
            grown[groups[1:][common == right]] = True
            members = np.flatnonzero(grown[groups])
            members = members[np.lexsort((rows[members], order[members], groups[members]))]
            for own, near in _next_others(groups[members], rows[members]) if len(members) else ():
                own, near = members[own], members[near]
                left = _shared(behind[own], behind[near], np.minimum(n_behind[own], n_behind[near]))
                enough = left + right >= rule.least_words
                own, near, left = own[enough], near[enough], left[enough]
                left_most[own] = np.maximum(left_most[own], left)
                right_most[own] = np.maximum(right_most[own], right)
                less = (other[own] < 0) | (id_order[near] < id_order[other[own]])
                other[own[less]] = near[less]
        found = np.flatnonzero(other >= 0)
        yield pa.record_batch(
            [
                ids.take(pa.array(found)),
                pa.array(rows[found]),
                pa.array(at[found] - left_most[found]),
                pa.array(at[found] + right_most[found]),
                ids.take(pa.array(other[found])),
            ],
            names=["doc_id", "row", "start", "stop", "other_id"],
        )


def _count_runs(suffixes: DataFrame, rule: PassageRule) -> DataFrame:
    """Runs of ``least_words`` words around the suffixes that several documents have."""
    left = F.explode(F.sequence(F.lit(0), F.lit(rule.window - 1)))
    runs = (
        suffixes.withColumn("left", left)
        .withColumn("right", rule.least_words - F.col("left"))
        .where("left <= n_behind and right <= n_ahead")
        .select(
            "doc_id",
            "row",
            (F.col("at") - F.col("left")).alias("start"),
            (F.col("at") + F.col("right")).alias("stop"),
            "left",
            F.md5(F.concat(F.expr("substring(behind, 1, 4 * left)"), F.expr("substring(ahead, 1, 4 * right)"))).alias("run"),
        )
    )
    shared = (
        runs.groupBy("left", "run")
        .agg(F.min(F.struct("row", "doc_id")).alias("low"), F.max(F.struct("row", "doc_id")).alias("high"))
        .where("low.row < high.row")
    )
    other = F.when(F.col("row") == F.col("low.row"), F.col("high.doc_id")).otherwise(F.col("low.doc_id"))
    return runs.join(shared, ["left", "run"]).select("doc_id", "row", "start", "stop", other.alias("other_id"))


def repeated_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Passages of ``least_words`` words or more that other documents have too, word for word.

    Takes ``doc_id`` and ``text``; other columns are ignored, and so is the case of A-Z. Returns one row per passage, overlapping ones
    merged: ``doc_id``, ``start_word`` (from 0), ``n_words`` and ``other_id``, a document that shares a part of it. Rows that repeat,
    also under one doc_id, count as different documents. Null, empty and short texts have no passages; an empty table gives an
    empty result.
    """
    stored = write_document_files(docs)
    paths = dict(enumerate(stored.inputFiles()))
    files = file_list(paths, docs)
    keys = store(files.mapInArrow(lambda b: _keys(b, rule), "file long, key long, times long"), "suffix-keys")
    repeated = keys.groupBy("key").agg(F.sum("times").alias("all")).where("all > 1")
    suffixes = (
        keys.join(repeated, "key")
        .select("file", "key", (F.col("all") > rule.together).alias("many"))
        .repartitionByRange(max(1, len(paths)), "file")
        .sortWithinPartitions("file")
        .mapInArrow(lambda b: _contexts(b, paths, rule), _SUFFIX)
    )
    suffixes = store(suffixes, "suffixes")
    matches = (
        suffixes.where("not many")
        .repartition("key")
        .sortWithinPartitions("key", "ahead")
        .mapInArrow(lambda b: _compare(b, rule), _MATCH)
        .union(_count_runs(suffixes.where("many"), rule))
    )
    before = Window.partitionBy("row").orderBy("start", "stop")
    reach = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("start") <= reach, 0).otherwise(1)
    return (
        matches.groupBy("doc_id", "row", "start")
        .agg(F.max("stop").alias("stop"), F.min("other_id").alias("other_id"))
        .withColumn("new", new)
        .withColumn("passage", F.sum("new").over(before))
        .groupBy("doc_id", "row", "passage")
        .agg(F.min("start").alias("start_word"), F.max("stop").alias("stop"), F.min("other_id").alias("other_id"))
        .select("doc_id", "start_word", (F.col("stop") - F.col("start_word")).alias("n_words"), "other_id")
    )


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several ``documents`` share."""
    return repeated_passages(read(spark, folder, "documents"))
