"""Small helpers that the corpus jobs share: reading tables, keeping results, walking sorted groups."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The Parquet table of that name in ``folder``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back.

    Later steps then start from files, so a lost executor costs only its own running tasks.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(column):
    """Lower-case A-Z only."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut a stream sorted by ``key`` into tables that hold every row of the keys in them."""
    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = table[key].combine_chunks().to_numpy(zero_copy_only=False)
        cut = int((keys != keys[-1]).nonzero()[0][-1]) + 1 if (keys != keys[-1]).any() else 0
        if cut:
            yield table.slice(0, cut).combine_chunks()
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks()


def meetings(group: str, member: str, count: str, size: int) -> Column:
    """Keys under which a member of a group meets all others, in blocks of about ``size`` rows.

    A group of ``count`` members, at most ``size``, meets under one key. A larger one is cut into blocks, and
    each pair of blocks has a key, so no task ever holds a whole hot group.
    """
    blocks = F.ceil(F.col(count) / size).cast("int")
    own = F.pmod(F.xxhash64(F.lit("block"), member), blocks).cast("int")
    return F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.xxhash64(F.col(group), F.least(own, other), F.greatest(own, other)),
    )
