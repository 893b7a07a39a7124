"""Vectors as blocks of whole numbers, for clustering jobs that go over them many times."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import store

#: Largest whole number of a component. Squared distances of up to 512 components then fit 64 bits.
LARGEST = 1 << 26


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST / scale:g}; its distances would not fit 64 bits")
    return scaled.astype(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in the narrowest type that holds them all."""
    least, most = values.min(initial=0), values.max(initial=0)
    return values.astype(np.promote_types(np.min_scalar_type(least), np.min_scalar_type(-1 - most))).tobytes()


def unpack(data: bytes, count: int) -> np.ndarray:
    """The ``count`` whole numbers of ``pack``."""
    return np.frombuffer(data, f"<i{len(data) // count}").astype(np.int64)


def finite_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Rows whose ``embedding`` has ``size`` components, none of them null, infinite or not a number."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where((F.size(numbers) == size) & finite)


def packed_blocks(vectors: DataFrame, scale: int, keep: list[str], block_rows: int = 4096) -> DataFrame:
    """The vectors in blocks of at most ``block_rows``, written once.

    Returns ``block``, a number of its own for each; each column in ``keep`` as an array; and ``numbers``, the packed components, row by row.
    """
    kept = [(name, vectors.schema[name].dataType.simpleString()) for name in keep]
    schema = ", ".join(["block long", *(f"{name} array<{kind}>" for name, kind in kept), "numbers binary"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                rows = batch.slice(start, block_rows)
                numbers = rows["embedding"].flatten().to_numpy(zero_copy_only=False)
                lists = [pa.ListArray.from_arrays([0, rows.num_rows], rows[name]) for name, _ in kept]
                packed = pa.array([pack(whole_numbers(numbers, scale))], pa.binary())
                yield pa.record_batch([pa.array([number]), *lists, packed], names=["block", *keep, "numbers"])
                number += 1

    rows = vectors.select(*keep, F.col("embedding").cast("array<double>"))
    return store(rows.mapInArrow(blocks, schema), "vector-blocks")
