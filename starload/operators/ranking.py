"""Top-k with ties kept at the cut.

``rank = 1 + the number of rows with strictly more of the measure`` (SQL
``rank()`` in descending order).  For a global top-k the k-th largest value
is found with a distributed top-k (each partition keeps k rows), rows at or
above it are kept, and ranks are computed for their distinct values, at most
``k``; since every row with a larger value is also kept, those ranks equal the
global ones.  Neither a sort of all groups nor one task for all ties is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, measure: str, k: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows whose descending ``rank`` of ``measure`` is at most ``k``, with a ``rank`` column."""
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc())
        ranked = df.withColumn("rank", F.rank().over(w).cast("int"))
        return ranked.where(F.col("rank") <= k)
    cut = df.orderBy(F.col(measure).desc()).limit(k).agg(F.min(measure)).scalar()
    kept = df.where(F.col(measure) >= cut)
    above = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = kept.groupBy(measure).agg(F.count(F.lit(1)).alias("__n")).select(
        measure, (F.coalesce(F.sum("__n").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    )
    return kept.join(F.broadcast(ranks), measure).select(*df.columns, "rank")
