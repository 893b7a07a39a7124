"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and encode a corpus.

Each stage takes the session, the documents that the stage before it kept and the folder with the other tables, and returns a
DataFrame. All but the last return documents with the columns they came with. Since documents may lack a doc_id or share one, stages tell them
apart by row numbers. The first stage adds these in a column of a name that the documents do not use, and marks it; the mix, where documents
repeat, takes it away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.decontamination import leaked_items
from starload.llm.mixing import MixRule, mix_sources
from starload.llm.near_duplicates import NearDuplicateRule, near_duplicates
from starload.llm.quality import fit_quality, score_quality
from starload.llm.tables import read, store
from starload.llm.token_files import tokenised_documents

#: Copies with four fifths of their shingles in common are too much alike for one corpus. The less alike a pair may be, the more
#: bands it takes to find it as surely.
ALIKE = NearDuplicateRule(percent=80, bands=36)


MARK = "numbers_rows"


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, written once so that it stays the same, and the name of its column."""
    for field in docs.schema:
        if field.metadata.get(MARK):
            return docs, field.name
    row = "row" + "_" * max(map(len, docs.columns))
    number = F.monotonically_increasing_id().alias(row, metadata={MARK: True})
    return store(docs.select("*", number), "numbered-documents"), row


def _by_row(docs: DataFrame, row: str) -> DataFrame:
    """The documents with the number of their row as doc_id."""
    return docs.withColumn("doc_id", F.col(row))


def _rows(found: DataFrame, row: str) -> DataFrame:
    """The row numbers in what an operator found in documents ``_by_row``."""
    return found.select(F.col("doc_id").alias(row))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    numbered, row = _numbered(docs)
    model = fit_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    scores = score_quality(_by_row(numbered, row), model)
    return numbered.join(_rows(scores.where("predicted = 1"), row), row, "left_semi").select(numbered.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the least doc_id, if any has one."""
    numbered, row = _numbered(docs)
    groups = near_duplicates(_by_row(numbered, row), ALIKE).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))).alias("first")
    kept = numbered.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first).select(F.col("first.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(numbered.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    numbered, row = _numbered(docs)
    leaks = leaked_items(_by_row(numbered, row), read(spark, folder, "benchmark"))
    return numbered.join(_rows(leaks, row), row, "left_anti").select(numbered.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their weights in the mix; a document appears once for each pass that uses it."""
    numbered, row = _numbered(docs)
    uses = mix_sources(_by_row(numbered, row), MixRule(entropy=0.9)).select(F.col("doc_id").alias(row))
    return numbered.join(uses, row).drop(row)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mix into token files, and list what they hold."""
    return tokenised_documents(spark, folder, docs=docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("source mixing", mix_by_source),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``documents`` through all stages; each stage's result is written before the next begins."""
    docs = read(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs = store(docs, f"stage-{number}")
    return docs
