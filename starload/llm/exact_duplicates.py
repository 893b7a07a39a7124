"""Exact duplicates of whole texts by a distributed content sort.

Texts are range-partitioned at sampled splitters and sorted, so equal texts become neighbours and are
recognised by comparing neighbours in full. The sort key starts with a short prefix and a hash of
the text, so splitters stay small, and a salt taken from the row's id, so the copies of one very common text
spread over many partitions. The few results of each salt are then combined by SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.tables import lower_ascii, read, store

#: Parts that the copies of one text are spread over.
SALTS = 64


def exact_duplicates(docs: DataFrame, keep: str = "least") -> DataFrame:
    """For each document, which one of its equal texts stays.

    Texts are equal when identical after lower-casing A-Z; a null text equals an empty one. ``keep`` says
    whether the row with the ``least`` or the ``greatest`` doc_id stays. Takes ``doc_id`` and ``text``;
    other columns are ignored. Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` (of the lower-cased text in UTF-8). Exactly one row of each group is kept, also when
    rows repeat a doc_id; a row without doc_id stays only in a group without any id.
    """
    if keep not in ("least", "greatest"):
        raise ValueError(f"keep must be 'least' or 'greatest', not {keep!r}")
    choose = F.min if keep == "least" else F.max
    first = F.col("doc_id").asc_nulls_last() if keep == "least" else F.col("doc_id").desc_nulls_last()

    rows = docs.select(
        F.col("doc_id").cast("long"), lower_ascii(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("body")
    ).select(
        "*",
        F.substring("body", 1, 16).alias("head"),
        F.xxhash64("body").alias("hash"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
    )
    equal = Window.partitionBy("head", "hash", "salt", "body")
    neighbours = store(
        rows.repartitionByRange("head", "hash", "salt")
        .select(
            "doc_id",
            "salt",
            "body",
            F.row_number().over(equal.orderBy(first)).alias("place"),
            F.count("*").over(equal).alias("copies"),
        )
        .select("doc_id", "salt", "place", "copies", F.sha2("body", 256).alias("text_sha256")),
        "equal-neighbours",
    )
    whole = Window.partitionBy("text_sha256")
    parts = neighbours.where("place = 1").select(
        "text_sha256",
        "salt",
        choose("doc_id").over(whole).alias("keep_id"),
        F.sum("copies").over(whole).alias("group_size"),
    )
    return neighbours.join(parts, ["text_sha256", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts in ``documents``; of each group, the row with the greatest doc_id stays."""
    return exact_duplicates(read(spark, folder, "documents"), keep="greatest")
