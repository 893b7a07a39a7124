"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

1. Each text becomes its set of word shingles; texts with equal sets form one class, which is
   compared once however many copies it has.
2. Classes that agree on a whole band of their MinHash signature are candidates. Their
   signatures are compared batch by batch, and a pair is dropped as soon as the posterior probability
   that its similarity reaches the threshold falls below a chosen miss probability.
3. Survivors are compared on their full shingle sets; only that decides a link.

Steps 2 and 3 skip pairs that are linked already through others, and return a spanning forest, so a
group of n similar texts yields fewer than n links. Large groups are compared in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.components import connected_components
from starload.llm.tables import meetings, read, store, whole_groups
from starload.llm.words import hash_words, shingles


@dataclass(frozen=True)
class NearDuplicateRule:
    """When two texts count as near duplicates, and how surely such pairs are found."""

    #: Least similarity (intersection over union) in hundredths.
    percent: int = 85
    shingle_words: int = 5
    bands: int = 24
    band_hashes: int = 5
    #: Signature values compared at a time.
    batch: int = 20
    #: A pair is dropped once its chance to reach the similarity is below this.
    miss: float = 1e-5
    #: Most signatures, and most shingle sets, that are compared in one block.
    signature_block: int = 1000
    set_block: int = 400

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes


def least_matches(rule: NearDuplicateRule) -> dict[int, int]:
    """For each number of compared values, the fewest matches that keep a pair in play.

    With a uniform prior, the chance that the similarity s is at least t after m matches of n is the
    chance of at most m successes in n + 1 trials of probability t.
    """
    t, out = rule.percent / 100, {}
    for n in range(rule.batch, rule.hashes + 1, rule.batch):
        chance = np.cumsum([comb(n + 1, k) * t**k * (1 - t) ** (n + 1 - k) for k in range(n + 1)])
        out[n] = int(np.searchsorted(chance, rule.miss))
    return out


def _digest(shingle_set: bytes) -> bytes | None:
    """Names a class of texts with equal sets; None for the empty set."""
    return hashlib.blake2b(shingle_set, digest_size=16).digest() if shingle_set else None


def _sketch(rule: NearDuplicateRule, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(11).integers(1, 1 << 63, rule.hashes, dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        for words in hash_words(batch["text"]):
            hashes, first = shingles(words, rule.shingle_words)
            full = np.flatnonzero(np.diff(first))
            signature = np.zeros((len(first) - 1, rule.hashes), "<u2")
            if len(full):
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat((hashes * factor) >> np.uint64(32), first[full])
                    signature[full, k] = (least * np.uint64(0x9E3779B1)) >> np.uint64(8)
            digests = [_digest(hashes[a:b].tobytes()) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch(
                [
                    batch["doc_id"][words.rows],
                    pa.array(np.diff(first), pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([row.tobytes() for row in signature], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "node", "signature"],
            )


class _Forest:
    """Groups that grow together; rows of one table."""

    def __init__(self, size: int):
        self.label, self.rows, self.links = np.arange(size), {}, []

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            x, y = self.label[i], self.label[j]
            if x != y:
                xs, ys = self.rows.pop(x, [int(x)]), self.rows.pop(y, [int(y)])
                if len(xs) < len(ys):
                    x, xs, ys = y, ys, xs
                self.label[ys] = x
                self.rows[x] = xs + ys
                self.links.append((i, j))


def _link_batch(nodes: pa.Array, forest: _Forest) -> pa.RecordBatch:
    a, b = np.array(forest.links, np.int64).reshape(-1, 2).T
    return pa.record_batch([nodes.take(pa.array(a)), nodes.take(pa.array(b))], names=["a", "b"])


def _compare_signatures(rule: NearDuplicateRule, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bounds = least_matches(rule)
    for table in whole_groups(batches, "meeting"):
        keys = table["meeting"].to_numpy()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2").reshape(len(keys), -1)
        forest = _Forest(len(keys))
        for step in range(1, len(keys)):
            at = np.flatnonzero(keys[step:] == keys[:-step])
            if not len(at):
                break
            at = at[forest.label[at] != forest.label[at + step]]
            matches = np.zeros(len(at), np.int64)
            for n, least in bounds.items():
                part = slice(n - rule.batch, n)
                matches += (signatures[at, part] == signatures[at + step, part]).sum(1)
                at, matches = at[matches >= least], matches[matches >= least]
            forest.join(at, at + step)
        yield _link_batch(table["node"].combine_chunks(), forest)


def _compare_sets(rule: NearDuplicateRule, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "meeting"):
        keys = table["meeting"].to_numpy()
        sets = [np.frombuffer(x, "<u8") for x in table["shingles"].to_pylist()]
        forest = _Forest(len(keys))
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            common = _intersections(sets[lo:hi])
            sizes = np.array([len(x) for x in sets[lo:hi]])
            union = sizes[:, None] + sizes - common
            a, b = np.nonzero(np.triu(100 * common >= rule.percent * union, 1))
            forest.join(a + lo, b + lo)
        yield _link_batch(table["node"].combine_chunks(), forest)


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each pair of sets shares."""
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    everywhere = counts == len(sets)
    out = np.full((len(sets), len(sets)), int(everywhere.sum()), np.int64)
    some = (counts > 1) & ~everywhere
    column = np.cumsum(some) - 1
    used = some[codes]
    owner, code = owner[used], column[codes[used]]
    order = np.argsort(code, kind="stable")
    owner, code, width = owner[order], code[order], 4096
    for start in range(0, int(some.sum()), width):
        part = slice(*np.searchsorted(code, [start, start + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[part], code[part] - start] = 1
        out += (has @ has.T).astype(np.int64)
    return out


def _shingle_sets(rule: NearDuplicateRule, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full sets of texts; a text that only shares its doc_id with the wanted class is left out."""
    for batch in batches:
        for words in hash_words(batch["text"]):
            hashes, first = shingles(words, rule.shingle_words)
            sets = [hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            out = pa.record_batch(
                [batch["node"][words.rows], batch["meetings"][words.rows], pa.array(sets, pa.binary())],
                names=["node", "meetings", "shingles"],
            )
            nodes = batch["node"][words.rows].to_pylist()
            yield out.filter(pa.array([_digest(x) == node for x, node in zip(sets, nodes, strict=True)]))


def near_duplicates(docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the least doc_id that chains of links reach) and ``kept``.
    A null, empty or blank text has no shingles and stands alone. Rows that repeat a doc_id each get a row, and are
    kept or dropped alike. A row without doc_id takes part; it is kept only if it stands alone or all its
    group lacks ids. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = store(
        docs.mapInArrow(
            lambda b: _sketch(rule, b), "doc_id long, n_shingles long, node binary, signature binary"
        ),
        "sketches",
    )
    classes = sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature")
    )
    classes = store(classes, "shingle-classes")
    families = connected_components(_candidates(classes, rule), "a", "b")
    links = _confirmed(docs, classes, families, rule)
    groups = connected_components(links, "a", "b")
    labelled = classes.select("node", "doc_id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = labelled.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labelled = labelled.join(least, "root").select("node", "component_id")
    return sketches.join(labelled, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _candidates(classes: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Links between classes whose signatures may belong to similar sets."""
    size = 2 * rule.band_hashes
    bands = F.array(
        *(F.xxhash64(F.lit(i), F.substring("signature", i * size + 1, size)) for i in range(rule.bands))
    )
    buckets = classes.select("node", F.explode(bands).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return (
        buckets.join(shared, "bucket")
        .select("node", meetings("bucket", "node", "members", rule.signature_block).alias("meetings"))
        .join(classes.select("node", "signature"), "node")
        .select(F.explode("meetings").alias("meeting"), "node", "signature")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(lambda b: _compare_signatures(rule, b), "a binary, b binary")
    )


def _confirmed(docs: DataFrame, classes: DataFrame, families: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Links between classes whose full shingle sets are similar enough."""
    sizes = families.groupBy("root").agg(F.count("*").alias("members"))
    wanted = (
        families.join(sizes, "root")
        .withColumn("meetings", meetings("root", "node", "members", rule.set_block))
        .join(classes.select("node", "doc_id"), "node")
        .select("doc_id", "node", "meetings")
    )
    return (
        docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"]))
        .select("text", "node", "meetings")
        .mapInArrow(lambda b: _shingle_sets(rule, b), "node binary, meetings array<long>, shingles binary")
        .select(F.explode("meetings").alias("meeting"), "node", "shingles")
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(lambda b: _compare_sets(rule, b), "a binary, b binary")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates in ``documents``: 85 hundredths of all five-word shingles in common."""
    return near_duplicates(read(spark, folder, "documents"))
