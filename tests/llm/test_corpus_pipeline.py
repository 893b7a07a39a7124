"""Stages of the corpus pipeline on small rows made for the test."""

import random

import corpus_pipeline
from starload.llm.tables import store

DOCS = "doc_id long, text string, source string"


def _words(name, count):
    return [f"{name}{i}" for i in range(count)]


def test_copies_with_four_fifths_in_common_go(spark):
    text = _words("w", 54)
    near = text[:20] + ["other"] + text[21:]  # 45 of 55 shingles in common
    far = text[:10] + ["new"] + text[11:30] + ["words"] + text[31:]  # 40 of 60
    docs = spark.createDataFrame([(i, " ".join(t), "s") for i, t in enumerate([text, near, far])], DOCS)
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_documents_without_their_own_id_are_judged_one_by_one(spark, scratch):
    rng = random.Random(5)
    good = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(103)]
    bad = "BUY!! " * 60  # made up for the test, as all texts here
    known = [(i, good[i // 2] if i % 2 else bad, "s") for i in range(200)]
    spark.createDataFrame(known, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, good[102])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    copy = good[100].rsplit(" ", 1)[0] + " other"
    texts = [(None, good[100]), (None, bad), (None, copy), (5, good[101]), (5, bad), (None, good[102])]
    extra = ["_row", "row_", "_pass", "weight", "component_id", "predicted"]
    docs = spark.createDataFrame([(i, t, "s", *range(6)) for i, t in texts], DOCS + "".join(f", {c} int" for c in extra))
    left = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = store(stage(spark, docs, scratch), "stage")
        left.append(sorted(r.text for r in docs.collect()))
    assert left[0] == sorted([good[100], copy, good[101], good[102]])
    assert len(left[1]) == 3 and {good[101], good[102]} < set(left[1])
    assert left[2] == left[3] == [t for t in left[1] if t != good[102]]
    assert docs.columns == ["doc_id", "text", "source", *extra]
    assert {tuple(r)[3:] for r in docs.collect()} == {(0, 1, 2, 3, 4, 5)}
