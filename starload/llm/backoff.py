"""How likely a document's words are under all other documents: stupid backoff over n-gram counts.

A word scores the share of its n-gram among occurrences of the words before it. If no other document has the n-gram, the
score falls back to the next shorter one times a factor. Counts come from the whole corpus, less what the
document itself adds, since every document's own n-grams would otherwise always be known.

Exploded n-grams of a large corpus outweigh its text many times, so documents are cut into blocks, and
each block sends its distinct n-grams once, sorted and packed, to the tables that count them:

1. documents are written as files, which are read in blocks of about a million words;
2. each block's n-grams go to the table of their hash range, one packed list per block and table;
3. each table adds up the counts and answers every block in the order of its list;
4. each block joins the answers to its documents' n-grams and sums per document.

However many blocks and tables there are, no more lists are sent than there are n-grams.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.document_files import file_list, read_document_file, write_document_files
from starload.llm.mixing import WORD
from starload.llm.tables import read, whole_groups
from starload.llm.words import Words, hash_words, ngrams


@dataclass(frozen=True)
class BackoffRule:
    order: int = 3
    factor: float = 0.4
    #: Most documents in a file, and about how many words are counted as one block.
    file_rows: int = 10_000
    block_words: int = 1_000_000
    #: Bits of an n-gram's hash that are kept. 48 bits confuse one n-gram in 300,000 at a billion distinct ones.
    hash_bits: int = 48
    #: About how many n-grams of all blocks one table gets.
    table_grams: int = 3_000_000


class _Block:
    """Consecutive documents of one file and their n-grams."""

    def __init__(self, doc_ids: list, chunks: list[Words], rule: BackoffRule):
        self.doc_ids = doc_ids
        self.words = Words(
            np.concatenate([c.hashes for c in chunks]),
            np.cumsum(np.concatenate([[0], *(c.counts() for c in chunks)])),
            np.zeros(0, np.int64),
            slice(0),
        )
        grams, self.inside = zip(*(ngrams(self.words, n) for n in range(1, rule.order + 1)), strict=True)
        #: The n-grams of all orders, end to end.
        self.keys = np.concatenate([g[i] for g, i in zip(grams, self.inside, strict=True)]) >> np.uint64(64 - rule.hash_bits)


def _blocks(uri: str, rule: BackoffRule) -> Iterator[_Block]:
    """The same blocks each time that a file is read."""
    doc_ids, chunks, size = [], [], 0
    for batch in read_document_file(uri):
        for words in hash_words(batch["text"]):
            doc_ids += batch["doc_id"][words.rows].to_pylist()
            chunks.append(words)
            size += len(words.hashes)
            if size >= rule.block_words:
                yield _Block(doc_ids, chunks, rule)
                doc_ids, chunks, size = [], [], 0
    if chunks:
        yield _Block(doc_ids, chunks, rule)


def pack_sorted(values: np.ndarray) -> bytes:
    """Distinct sorted integers: the first, then the differences in as few bytes as the largest needs."""
    steps = np.diff(values).astype("<u8")
    width = (int(steps.max(initial=1)).bit_length() + 7) // 8
    return values[:1].astype("<u8").tobytes() + bytes([width]) + steps.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=9).reshape(data[8], -1)
    steps = np.zeros((planes.shape[1] + 1, 8), np.uint8)
    steps[0] = np.frombuffer(data, np.uint8, 8)
    steps[1:, : data[8]] = planes.T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _pack_counts(counts: np.ndarray) -> bytes:
    return zlib.compress(np.ascontiguousarray(counts.astype("<u4").view(np.uint8).reshape(-1, 4).T), 1)


def _unpack_counts(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _requests(batches: Iterator[pa.RecordBatch], tables: int, rule: BackoffRule) -> Iterator[pa.RecordBatch]:
    borders = np.array([(i << rule.hash_bits) // tables for i in range(1, tables)], np.uint64)
    for batch in batches:
        for row in batch.to_pylist():
            for number, block in enumerate(_blocks(row["path"], rule)):
                grams, counts = np.unique(block.keys, return_counts=True)
                cuts = [0, *np.searchsorted(grams, borders).tolist(), len(grams)]
                parts = [(t, a, b) for t, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
                yield pa.record_batch(
                    [
                        pa.array([t for t, _, _ in parts], pa.int64()),
                        pa.array([row["file"]] * len(parts), pa.int64()),
                        pa.array([number] * len(parts), pa.int64()),
                        pa.array([pack_sorted(grams[a:b]) for _, a, b in parts], pa.binary()),
                        pa.array([_pack_counts(counts[a:b]) for _, a, b in parts], pa.binary()),
                    ],
                    names=["table", "file", "block", "grams", "counts"],
                )


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for groups in whole_groups(batches, "table"):
        tables = groups["table"].to_numpy()
        edges = np.flatnonzero(np.r_[True, tables[1:] != tables[:-1], True])
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            part = groups.slice(lo, hi - lo)
            lists = [unpack_sorted(x) for x in part["grams"].to_pylist()]
            counts = np.concatenate([_unpack_counts(x) for x in part["counts"].to_pylist()])
            _, place = np.unique(np.concatenate(lists), return_inverse=True)
            totals = np.bincount(place, counts)[place]
            cuts = np.cumsum([len(x) for x in lists])[:-1]
            answers = pa.array([_pack_counts(x) for x in np.split(totals, cuts)], pa.binary())
            for batch in part.select(["table", "file", "block"]).append_column("totals", answers).combine_chunks().to_batches():
                yield batch


def _scores(
    batches: Iterator[pa.RecordBatch], paths: dict[int, str], corpus: int, rule: BackoffRule
) -> Iterator[pa.RecordBatch]:
    for answers in whole_groups(batches, "file"):
        files, numbers = answers["file"].to_numpy(), answers["block"].to_numpy()
        for file in np.unique(files).tolist():
            for number, block in enumerate(_blocks(paths[file], rule)):
                mine = np.flatnonzero((files == file) & (numbers == number))
                totals = [_unpack_counts(answers["totals"][i].as_py()) for i in mine.tolist()]
                counts = block.words.counts()
                words = _word_scores(block, np.concatenate(totals or [np.zeros(0, np.int64)]), corpus, rule)
                sums = np.bincount(block.words.owners(), words, len(counts))
                mean = pa.array(sums / np.maximum(counts, 1), mask=counts == 0)
                yield pa.record_batch(
                    [pa.array(block.doc_ids, pa.int64()), pa.array(counts), mean], names=["doc_id", "n_words", "log_score"]
                )


def _word_scores(block: _Block, totals: np.ndarray, corpus: int, rule: BackoffRule) -> np.ndarray:
    """The logarithm of each word's score; ``totals`` are the whole corpus's counts of the block's n-grams."""
    owner, size = block.words.owners(), len(block.words.hashes)
    places = np.unique(block.keys, return_inverse=True)[1]
    out = shorter = None
    begin = 0
    for order, inside in enumerate(block.inside, 1):
        at = np.flatnonzero(inside)
        place = places[begin : begin + len(at)]
        begin += len(at)
        others = np.zeros(size)
        others[at] = totals[place]
        often = totals[place] > 1
        own = (place[often].astype(np.uint64) << np.uint64(32)) | owner[at[often]].astype(np.uint64)
        _, which, times = np.unique(own, return_inverse=True, return_counts=True)
        others[at[often]] -= times[which]
        others[at[~often]] = 0
        if order == 1:
            rest = np.maximum(corpus - block.words.counts(), 1)[owner]
            out = np.log(np.maximum(others, 0.5)) - np.log(rest)
        else:
            last, known = at + order - 1, (others[at] > 0) & (shorter[at] > 0)
            out[last] += np.log(rule.factor)
            out[last[known]] = np.log(np.minimum(others[at[known]] / shorter[at[known]], 1))
        shorter = others
    return out


def score_documents(docs: DataFrame, rule: BackoffRule = BackoffRule()) -> DataFrame:
    """Score every document's whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``, ``n_words`` and
    ``log_score``, the mean natural logarithm of its words' scores. A word that no other document has counts as seen half
    a time. Null, empty and blank texts have no words and a null score. Rows that repeat, also whole copies, count as other
    documents. An empty table gives an empty result.
    """
    stored = write_document_files(docs, rule.file_rows)
    corpus = stored.agg(F.sum(F.regexp_count("text", F.lit(WORD)).cast("long"))).first()[0] or 0
    if not corpus:
        return stored.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("double").alias("log_score"))
    paths = dict(enumerate(stored.inputFiles()))
    files = file_list(paths, docs)
    tables = -(-corpus * rule.order // rule.table_grams)
    answers = (
        files.mapInArrow(
            lambda b: _requests(b, tables, rule), "table long, file long, block long, grams binary, counts binary"
        )
        .repartition(tables, "table")
        .sortWithinPartitions("table")
        .mapInArrow(_answers, "table long, file long, block long, totals binary")
    )
    empty = files.select(F.lit(-1).cast("long"), "file", F.lit(-1).cast("long"), F.lit(b""))
    return (
        answers.union(empty)
        .repartitionByRange(len(paths), "file")
        .sortWithinPartitions("file", "block", "table")
        .mapInArrow(lambda b: _scores(b, paths, corpus, rule), "doc_id long, n_words long, log_score double")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents`` under trigrams of the others."""
    return score_documents(read(spark, folder, "documents"))
