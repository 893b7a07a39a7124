"""Dense, deterministic surrogate keys.

``with_identity`` numbers rows ``start, start + step, ...`` in a total order
given by the sort columns (NULLs first).  It never moves all rows to one
partition: rows are range-partitioned on the full sort key (which also splits
a hot value of the leading column), sorted within each partition and
checkpointed, so the numbering is fixed even if tasks are retried.  A small
table of per-partition row counts, one row per partition, gives each
partition its offset; it is broadcast, and its size is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.session import ensure_checkpoint_dir, settings

_PART = "__pid"
_POS = "__pos"


def with_identity(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    start: int = 0,
    step: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add column ``name`` holding ``start + step * rank`` in ``order_by`` order, NULLs first."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
    )
    # monotonically_increasing_id is (partition << 33) + position within the partition.
    ranged = ranged.withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)
    )
    # The driver finds the ranges from samples of whole keys, by default 300 for each partition.
    with settings(spark, {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "20"}):
        ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna({"__offset": 0})
    numbered = ranged.join(F.broadcast(offsets), on=_PART, how="inner")
    ident = (F.lit(start) + F.lit(step) * (F.col("__offset") + F.col(_POS))).cast("long")
    return numbered.select(ident.alias(name), *[F.col(c) for c in df.columns])
