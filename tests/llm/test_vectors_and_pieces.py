"""Vector clusters, vector codes and SentencePiece ids against plain versions, on rows made up for the tests."""

import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starload.llm.column_clusters import ClusterRule, cluster_vectors
from starload.llm.sentence_pieces import PieceEncoder, _id_lists, decode_pieces, encode_pieces
from starload.llm.vector_codes import CodeRule, Nearest, compress_vectors

COLUMNS = "vec_id long, label int, embedding array<float>, block long, cluster string, error string"


def _digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.fixture(scope="module")
def vectors():
    """Vectors around a few places, with ties, repeated rows, null ids and labels, and rows that must be left out."""
    rng = random.Random(5)
    places = [[rng.randint(-3, 3) / 4 for _ in range(8)] for _ in range(6)]
    rows = [(i, rng.choice([None, 1, 2]), [x + rng.choice([0, 0.25, -0.125]) for x in rng.choice(places)]) for i in range(300)]
    rows += [(None, 1, places[0]), rows[7], rows[7], (7, 2, places[1])]
    return rows, [(900, 1, None), (901, 1, [0.5] * 7), (902, 1, [0.5] * 7 + [None]), (903, 1, [math.nan] * 8), (904, 1, [math.inf] * 8), (905, 1, [])]


def _frame(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", "y") for row in rows], COLUMNS).repartition(3)


def _nearest(numbers, centres):
    distances = [sum((a - b) ** 2 for a, b in zip(numbers, c)) for c in centres]
    return min(range(len(centres)), key=lambda i: (distances[i], i)), min(distances)


def _lloyd(points, centres, rounds):
    for _ in range(rounds):
        groups = defaultdict(list)
        for p in points:
            groups[_nearest(p, centres)[0]].append(p)
        centres = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if groups[i] else old for i, old in enumerate(centres)]
    return centres, [_nearest(p, centres) for p in points]


@pytest.mark.parametrize("columns", [3, 8])
def test_clusters_equal_plain_lloyd(spark, vectors, columns):
    good, bad = vectors
    rule = ClusterRule(clusters=5, rounds=4, size=8, shard_columns=columns)
    points = [[math.floor(1024 * x) for x in v] for _, _, v in good]
    order = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v, n) for n, (i, _, v) in enumerate(good) if i is not None)
    centres, nearest = _lloyd(points, [points[n] for _, _, n in order[:5]], 4)
    inertia = defaultdict(int)
    for cluster, distance in nearest:
        inertia[cluster] += distance
    total = sum(inertia.values())
    want = [(i, c, d, inertia[c], total, _digest(centres[c])) for (i, _, _), (c, d) in zip(good, nearest, strict=True)]
    got = [tuple(r) for r in cluster_vectors(_frame(spark, good + bad), rule).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert cluster_vectors(_frame(spark, bad), rule).collect() == []


def test_codes_equal_plain_search(spark, vectors):
    good, bad = vectors
    rule = CodeRule(parts=2, entries=7, rounds=5, size=8)
    points = [[math.floor(4096 * x) for x in v] for _, _, v in good]
    start = [n for _, _, n in sorted((i, v, n) for n, (i, _, v) in enumerate(good) if i is not None)[:7]]
    books, parts = zip(*(_lloyd([p[a : a + 4] for p in points], [points[n][a : a + 4] for n in start], 5) for a in (0, 4)), strict=True)
    digest = _digest([x for book in books for entry in book for x in entry])
    rows = [(i, label, f"{a[0]:02x}{b[0]:02x}", a[1] + b[1]) for (i, label, _), a, b in zip(good, *parts, strict=True)]
    by_label = defaultdict(int)
    for _, label, _, error in rows:
        by_label[label] += error
    want = [(i, code, error, by_label[label], digest) for i, label, code, error in rows]
    got = [tuple(r) for r in compress_vectors(_frame(spark, good + bad), rule).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert compress_vectors(_frame(spark, bad), rule).collect() == []
    assert {r.code for r in compress_vectors(_frame(spark, good[:1]), rule).collect()} == {"0000"}


def test_bounds_never_miss_a_nearer_entry():
    rng = np.random.default_rng(1)
    numbers, book = rng.integers(-9, 9, (2000, 3)), rng.integers(-9, 9, (16, 3))
    near = Nearest.search(numbers, book, 4)
    for _ in range(20):
        after = book + rng.integers(-2, 3, book.shape) * (rng.random((16, 1)) < 0.3)
        near = near.follow(numbers, after, np.sqrt(((after - book) ** 2).sum(1)) * (1 + 1e-12), 2)
        book = after
        assert (near.listed[:, 0] == ((numbers[:, None] - book) ** 2).sum(2).argmin(1)).all()


def test_piece_ids_equal_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(2)
    marks = [*"aabtheein  ▁\n\t.,éñ日гд😀\x00<>0²", "      ", "the ", "².", "́"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 60))) for _ in range(500)] + [None, "", " ", "the" * 20_000]
    rows = [(i if i % 9 else None, text, "x") for i, text in enumerate(texts)]
    encoded = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model)
    encoder = PieceEncoder(model)
    assert all(encoder.merge(encoder.library.normalize(t or "")) == encoder.library.encode(t or "") for t in texts)
    want = [(i, encoder.library.encode(t or ""), True, encoder.library.decode(encoder.library.encode(t or ""))) for i, t, _ in rows]
    assert sorted(map(str, decode_pieces(encoded, model).collect())) == sorted(
        f"Row(doc_id={i}, ids={ids}, agreed={ok}, text={text!r})" for i, ids, ok, text in want
    )
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []


def test_lists_of_ids_of_part_of_an_array():
    ids = pa.array([[9], [1, 2], None, [], [3]], pa.list_(pa.int32()))
    assert _id_lists(ids.slice(1)) == [[1, 2], [], [], [3]]
