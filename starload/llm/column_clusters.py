"""Clustering vectors around centroids, with the columns of vectors and centroids spread over tasks.

Each task holds some columns of a block of vectors. In a round of Lloyd's algorithm it adds up squared distances over its columns to the
same columns of the centroids. These partial distances are added by block, which gives each vector its nearest
centroid. That choice goes back to the tasks that hold the block's columns, and each slice of the centroids is
renewed from its own columns alone. All sums are of whole numbers, so the result does not depend on their order. Only centroids reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.packed_vectors import finite_vectors, pack, packed_blocks, unpack, whole_numbers
from starload.llm.tables import read, store


@dataclass(frozen=True)
class ClusterRule:
    clusters: int = 8
    rounds: int = 10
    #: Components of a vector; rows of another length are left out.
    size: int = 64
    #: Components are compared as ``floor(scale * x)``.
    scale: int = 1024
    #: Columns that one task holds of a block.
    shard_columns: int = 32
    seed: int = 3


def first_centroids(vectors: DataFrame, rule: ClusterRule) -> np.ndarray:
    """The vectors whose ids have the least hashes; vectors without an id are none of them."""
    key = F.sha2(F.concat(F.lit(f"{rule.seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where("vec_id is not null").select(F.col("embedding").cast("array<double>"), key.alias("key"))
    rows = chosen.orderBy("key", "embedding").limit(rule.clusters).collect()
    return whole_numbers(np.array([r.embedding for r in rows]).reshape(-1, rule.size), rule.scale)


def _column_blocks(blocks: DataFrame, rule: ClusterRule) -> RDD:
    """``((block, shard), (rows, columns))``, dealt to tasks once and read again in each round."""

    def shards(row):
        count = len(row.vec_id)
        numbers = unpack(row.numbers, count * rule.size).reshape(count, rule.size)
        for shard, first in enumerate(range(0, rule.size, rule.shard_columns)):
            yield (row.block, shard), (count, pack(numbers[:, first : first + rule.shard_columns]))

    rows = blocks.select("block", "vec_id", "numbers").rdd
    return rows.flatMap(shards).partitionBy(max(rows.getNumPartitions(), blocks.sparkSession.sparkContext.defaultParallelism))


def _numbers(value: tuple[int, bytes], width: int) -> np.ndarray:
    count, data = value
    return unpack(data, count * width).reshape(count, width)


def _nearest(columns: RDD, slices: list[np.ndarray]) -> RDD:
    """For each block its vectors' nearest centroids, the smaller number among equals, and the squared distances."""

    def distances(item):
        (block, shard), value = item
        part = slices[shard]
        numbers = _numbers(value, part.shape[1])
        return block, np.stack([((numbers - c) ** 2).sum(1) for c in part], 1)

    def choose(total):
        nearest = total.argmin(1)
        return nearest.astype(np.uint16), total[np.arange(len(total)), nearest]

    return columns.map(distances).reduceByKey(np.add, columns.getNumPartitions()).mapValues(choose)


def _renewed(columns: RDD, nearest: RDD, slices: list[np.ndarray]) -> list[np.ndarray]:
    """Each slice with the means of its columns, rounded down; a centroid without vectors stays."""
    shards, clusters = range(len(slices)), len(slices[0])
    choices = nearest.flatMap(lambda item: [((item[0], shard), item[1][0]) for shard in shards])

    def sums(items):
        totals = {}
        for (_, shard), (value, choice) in items:
            numbers = _numbers(value, slices[shard].shape[1])
            part = np.stack([numbers[choice == c].sum(0) for c in range(clusters)])
            counts = np.bincount(choice, minlength=clusters)[:, None]
            totals[shard] = totals.get(shard, 0) + np.hstack([counts, part])
        return totals.items()

    joined = columns.join(choices.partitionBy(columns.getNumPartitions()), columns.getNumPartitions())
    totals = dict(joined.mapPartitions(sums).reduceByKey(np.add, len(slices)).collect())
    out = []
    for shard, part in enumerate(slices):
        counts, added = totals[shard][:, :1], totals[shard][:, 1:]
        out.append(np.where(counts > 0, added // np.maximum(counts, 1), part))
    return out


def _per_vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, clusters, distances in zip(batch["vec_id"], batch["clusters"], batch["distances"], strict=True):
            columns = [ids.values, np.frombuffer(clusters.as_py(), "<u2").astype("<i4"), np.frombuffer(distances.as_py(), "<i8")]
            yield pa.record_batch([pa.array(c) for c in columns], names=["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, rule: ClusterRule = ClusterRule()) -> DataFrame:
    """Cluster the vectors in ``embedding`` by Lloyd's algorithm on whole numbers.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Returns ``vec_id``, ``cluster``, ``distance``, the squared distance to its
    centroid, ``cluster_inertia`` and ``inertia``, the distances summed over the cluster and over all, and ``centroid_sha256``. Rows whose
    vector is null, has another length or a component that is null, infinite or not a number are left out. A row without ``vec_id`` takes part, but
    starts no cluster; repeated rows count each. With fewer vectors than clusters there are fewer clusters, and without any an empty result.
    """
    vectors = finite_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding"), rule.size)
    centroids = first_centroids(vectors, rule)
    spark = vectors.sparkSession
    if not len(centroids):
        return spark.createDataFrame([], f"{_RESULT}, {_CLUSTER}")
    blocks = packed_blocks(vectors, rule.scale, ["vec_id"])
    columns = _column_blocks(blocks, rule)
    slices = [centroids[:, i : i + rule.shard_columns] for i in range(0, rule.size, rule.shard_columns)]
    for _ in range(rule.rounds):
        slices = _renewed(columns, _nearest(columns, slices), slices)
    rows = _nearest(columns, slices).map(lambda item: (item[0], item[1][0].tobytes(), item[1][1].tobytes()))
    chosen = spark.createDataFrame(rows, "block long, clusters binary, distances binary")
    found = store(blocks.select("block", "vec_id").join(chosen, "block").drop("block").mapInArrow(_per_vector, _RESULT), "clusters")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in np.hstack(slices).tolist()]
    clusters = [(i, total, sum(inertia.values()), digests[i]) for i, total in inertia.items()]
    return found.join(spark.createDataFrame(clusters, f"cluster int, {_CLUSTER}"), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


_RESULT = "vec_id long, cluster int, distance long"
_CLUSTER = "cluster_inertia long, inertia long, centroid_sha256 string"


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The clusters of all ``embeddings``."""
    return cluster_vectors(read(spark, folder, "embeddings"))
