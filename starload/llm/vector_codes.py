"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook learnt for that part.

Codebooks are learnt by k-means. Between rounds each part keeps a short list: the entry it has, the next nearest ones with a lower bound for the distance to
each, and one outer bound for all other entries. When entries move, bounds shrink by as much. A part whose own entry is nearer than every bound
keeps it without looking at another; else the listed entries that might be nearer, or at last all, are compared by exact whole
numbers. Lists get shorter when their ends are no longer needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.packed_vectors import finite_vectors, packed_blocks, unpack, whole_numbers
from starload.llm.tables import read, store


@dataclass(frozen=True)
class CodeRule:
    parts: int = 8
    entries: int = 16
    rounds: int = 6
    #: Components of a vector, a multiple of ``parts``; rows of another length are left out.
    size: int = 64
    #: Components are compared as ``floor(scale * x)``.
    scale: int = 4096
    #: Entries that a part lists besides its own, at first and at least.
    most_listed: int = 4
    least_listed: int = 2


def _below(values: np.ndarray) -> np.ndarray:
    """As 32-bit floats, never above the true values."""
    return np.nextafter(values.astype(np.float32), np.float32(-np.inf))


def _squares(numbers: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row to each of its own entries."""
    return ((numbers[:, None, :] - entries) ** 2).sum(2)


@dataclass
class Nearest:
    """For parts of the same place in many vectors: listed entries, own one first, and bounds for the others."""

    listed: np.ndarray
    #: Lower bounds for the distances to the listed entries after the own one, then to all entries not listed.
    bounds: np.ndarray

    @classmethod
    def search(cls, numbers: np.ndarray, book: np.ndarray, count: int) -> Nearest:
        """Compare with every entry, and list the own one and the ``count`` next ones."""
        squares = _squares(numbers, book[None])
        order = np.lexsort((np.broadcast_to(np.arange(len(book)), squares.shape), squares), axis=1)
        further = np.sqrt(np.take_along_axis(squares, order[:, 1 : count + 2], 1).astype(np.float64))
        if further.shape[1] <= count:
            further = np.hstack([further, np.full((len(numbers), 1), np.inf)])
        return cls(order[:, : count + 1].astype(np.uint8), _below(further))

    def follow(self, numbers: np.ndarray, book: np.ndarray, moved: np.ndarray, least: int) -> Nearest:
        """The same after each entry moved by at most ``moved`` to its place in ``book``."""
        listed, bounds, count = self.listed.copy(), self.bounds.copy(), self.listed.shape[1] - 1
        bounds[:, :count] = _below(bounds[:, :count] - moved[listed[:, 1:]])
        bounds[:, count] = _below(bounds[:, count] - moved.max())
        from_here = np.minimum.accumulate(bounds[:, ::-1], 1)[:, ::-1]
        own = np.sqrt(_squares(numbers, book[listed[:, :1]])[:, 0].astype(np.float64)) * (1 + 1e-12)
        clear = own[:, None] < from_here
        doubtful = np.where(clear.any(1), clear.argmax(1), count + 1)
        for size in range(1, count + 1):
            at = np.flatnonzero(doubtful == size)
            if len(at):
                near = listed[at, : size + 1]
                squares = _squares(numbers[at], book[near])
                order = np.lexsort((near, squares), axis=1)
                listed[at, : size + 1] = np.take_along_axis(near, order, 1)
                bounds[at, :size] = _below(np.sqrt(np.take_along_axis(squares, order, 1)[:, 1:].astype(np.float64)))
        at = np.flatnonzero(doubtful > count)
        if len(at):
            found = Nearest.search(numbers[at], book, count)
            listed[at], bounds[at] = found.listed, found.bounds
        needed = max(min(least, count), int(doubtful[doubtful <= count].max(initial=0)))
        bounds[:, needed] = bounds[:, needed:].min(1)
        return Nearest(listed[:, : needed + 1], bounds[:, : needed + 1])


_STATE = "vec_id array<long>, label array<int>, numbers binary, listed array<binary>, bounds array<binary>, totals array<long>"


def _reassign(books: np.ndarray, moved: np.ndarray | None, rule: CodeRule):
    """A pass over the blocks that gives each part its nearest entry, and adds up the parts of each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1)
                rows = len(block["vec_id"][0])
                numbers = unpack(block["numbers"][0].as_py(), rows * rule.size).reshape(rows, rule.parts, -1)
                lists, bounds, totals = [], [], []
                for part, book in enumerate(books):
                    own = numbers[:, part]
                    if moved is None:
                        near = Nearest.search(own, book, min(rule.most_listed, len(book) - 1))
                    else:
                        old = np.frombuffer(block["listed"][0][part].as_py(), np.uint8).reshape(rows, -1)
                        low = np.frombuffer(block["bounds"][0][part].as_py(), "<f4").reshape(rows, -1)
                        near = Nearest(old, low).follow(own, book, moved[part], rule.least_listed)
                    lists.append(near.listed.tobytes())
                    bounds.append(near.bounds.tobytes())
                    codes = near.listed[:, 0]
                    totals += [np.append(own[codes == e].sum(0), (codes == e).sum()) for e in range(len(book))]
                state = [pa.array([lists]), pa.array([bounds]), pa.array([np.concatenate(totals)])]
                yield pa.record_batch(
                    [block["vec_id"], block["label"], block["numbers"], *state],
                    names=["vec_id", "label", "numbers", "listed", "bounds", "totals"],
                )

    return run


def _codes(books: np.ndarray, rule: CodeRule):
    """A pass that unpacks each vector's code and its error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, data, lists in zip(*(batch[c] for c in ("vec_id", "label", "numbers", "listed")), strict=True):
                rows = len(ids)
                numbers = unpack(data.as_py(), rows * rule.size).reshape(rows, rule.parts, -1)
                codes = np.stack([np.frombuffer(part.as_py(), np.uint8).reshape(rows, -1)[:, 0] for part in lists], 1)
                error = ((numbers - books[np.arange(rule.parts), codes]) ** 2).sum((1, 2))
                text = pa.array([code.tobytes().hex() for code in codes], pa.string())
                yield pa.record_batch([ids.values, labels.values, text, pa.array(error)], names=["vec_id", "label", "code", "error"])

    return run


def _next_books(books: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Each entry as the mean of its parts, rounded down; unused entries stay."""
    added = blocks.select(F.posexplode("totals").alias("place", "total")).groupBy("place").agg(F.sum("total")).collect()
    totals = np.array([total for _, total in sorted(added)], np.int64).reshape(*books.shape[:2], -1)
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def compress_vectors(vectors: DataFrame, rule: CodeRule = CodeRule()) -> DataFrame:
    """Learn the codebooks and encode every vector.

    Takes ``vec_id``, ``label`` and ``embedding``; other columns are ignored. Returns ``vec_id``, ``code``, the entries of its parts in two hex digits
    each, ``error``, the squared distance to them, ``label_error``, the errors summed over equal labels, nulls together, and ``codebooks_sha256``. Rows
    whose vector is null, has another length or a component that is null, infinite or not a number are left out. A row without ``vec_id`` is encoded,
    but starts no entry; repeated rows count each. With fewer vectors than entries there are fewer entries, and without any an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<double>"))
    rows = finite_vectors(rows, rule.size)
    first = rows.where("vec_id is not null").orderBy("vec_id", "embedding").limit(rule.entries).collect()
    if not first:
        return rows.sparkSession.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    start = whole_numbers(np.array([r.embedding for r in first]), rule.scale)
    books = start.reshape(len(first), rule.parts, -1).transpose(1, 0, 2)
    blocks, moved = packed_blocks(rows, rule.scale, ["vec_id", "label"]), None
    for _ in range(rule.rounds):
        # Blocks in memory that are lost with an executor are made again from the written ones.
        after = blocks.mapInArrow(_reassign(books, moved, rule), _STATE).persist(StorageLevel.MEMORY_AND_DISK)
        renewed = _next_books(books, after)
        if moved is not None:
            blocks.unpersist()
        moved = np.sqrt(((renewed - books) ** 2).sum(2).astype(np.float64)) * (1 + 1e-12)
        blocks, books = after, renewed
    last = blocks.mapInArrow(_reassign(books, moved, rule), _STATE)
    coded = store(last.mapInArrow(_codes(books, rule), "vec_id long, label int, code string, error long"), "vector-codes")
    blocks.unpersist()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes for all ``embeddings``."""
    return compress_vectors(read(spark, folder, "embeddings"))
