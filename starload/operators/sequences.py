"""Ordered scans per key that stay balanced when one key is huge.

A plain ``Window.partitionBy(user_id)`` sends every row of a key to one task;
a key holding a third of the log would then sit in a single task.  These
helpers split each key's rows into time buckets (``ts div bucket_ms``):

* within a ``(key, bucket)`` partition a window finds the previous row;
* the first row of a bucket takes the last row of the key's nearest earlier
  non-empty bucket, found with a window over the small table of one summary
  row per ``(key, bucket)``;
* running counts add, to the running count within the bucket, the total of
  all earlier buckets of the key, again from the small table.

Bucket order agrees with ``ts`` order, so the results equal those of one
window per key.  The small tables hold at most one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000

_BUCKET = "__bucket"


def sort_keys(ts: str, then: Sequence[str] = (), nulls_last: Sequence[str] = ()) -> list[Column]:
    """Ascending sort key columns; columns in ``nulls_last`` sort their NULLs after values.

    The same list works both as window ordering and as a struct compared by
    ``max`` (which puts NULL fields first), because a NULL flag precedes each
    nulls-last column.
    """
    keys: list[Column] = [F.col(ts)]
    for c in then:
        if c in nulls_last:
            keys.append(F.col(c).isNull())
        keys.append(F.col(c))
    return keys


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    ts: str = "ts",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the previous row of the key.

    ``order`` must begin with ``ts`` (non-NULL) and should make rows unique
    within a key, or ties are broken arbitrarily.
    """
    keys = list(keys)
    bucketed = df.withColumn(_BUCKET, F.call_function("div", F.col(ts), F.lit(bucket_ms)))
    order_names = [f"__o{i}" for i in range(len(order))]
    bucketed = bucketed.select("*", *[o.alias(n) for o, n in zip(order, order_names)])
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order_names)
    within = bucketed.select(
        "*", *[F.lag(F.col(v)).over(w).alias(prefix + v) for v in values],
        F.row_number().over(w).alias("__rn"),
    )
    # Last row of each (key, bucket): the greatest sort key, carrying the values.
    last_struct = F.struct(*[F.col(n) for n in order_names], *[F.col(v).alias(v) for v in values])
    summary = bucketed.groupBy(*keys, _BUCKET).agg(F.max(last_struct).alias("__last"))
    wk = Window.partitionBy(*keys).orderBy(_BUCKET)
    summary = summary.select(*keys, _BUCKET, F.lag("__last").over(wk).alias("__before"))
    joined = within.join(summary, on=[*keys, _BUCKET], how="left")
    out_cols = [c for c in df.columns]
    fixed = [
        F.when(F.col("__rn") == 1, F.col(f"__before.{v}")).otherwise(F.col(prefix + v)).alias(prefix + v)
        for v in values
    ]
    return joined.select(*[F.col(c) for c in out_cols], *fixed)


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    flag: str,
    name: str,
    ts: str = "ts",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``name``: the number of rows of the key up to and including this one with ``flag`` true."""
    keys = list(keys)
    bucketed = df.withColumn(_BUCKET, F.call_function("div", F.col(ts), F.lit(bucket_ms)))
    order_names = [f"__o{i}" for i in range(len(order))]
    bucketed = bucketed.select("*", *[o.alias(n) for o, n in zip(order, order_names)])
    hits = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order_names).rowsBetween(Window.unboundedPreceding, 0)
    within = bucketed.select("*", F.sum(hits).over(w).alias("__run"))
    totals = bucketed.groupBy(*keys, _BUCKET).agg(F.sum(hits).alias("__total"))
    wk = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _BUCKET, F.coalesce(F.sum("__total").over(wk), F.lit(0)).alias("__offset"))
    joined = within.join(offsets, on=[*keys, _BUCKET], how="inner")
    return joined.select(*[F.col(c) for c in df.columns], (F.col("__offset") + F.col("__run")).alias(name))


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    ts: str = "ts",
    upto: int = 0,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the key's rows up to this one; ``upto=-1`` leaves this one out.

    ``order`` must begin with ``ts`` (non-NULL). NULL keys form a key of their own.
    """
    bucketed = df.withColumn(_BUCKET, F.call_function("div", F.col(ts), F.lit(bucket_ms)))
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    within = bucketed.select("*", F.max(value).over(w).alias("__within"))
    tops = bucketed.groupBy(*keys, _BUCKET).agg(F.max(value).alias("__top"))
    wk = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = tops.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col(_BUCKET).alias("__b"), F.max("__top").over(wk).alias("__before")
    )
    same = F.col(_BUCKET) == F.col("__b")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"__k{i}"))
    joined = within.join(before, same)
    return joined.select(*df.columns, F.greatest("__within", "__before").alias(name))


def as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    name: str,
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Add to each row of ``left`` the latest row of ``right`` with the same keys that is not after it.

    ``name`` is a struct of that row's ``order`` and ``values`` columns, NULL if there is none. Rows are compared by ``order``, whose first
    column is a non-NULL time; among equal ones the greatest ``values`` count. Both tables are sorted together in time buckets, so no pairs of rows
    are formed, and a key that holds much of the data is spread over its buckets.
    """
    state = right.select(*keys, *order, F.struct(*order, *values).alias("__state"))
    rows = left.select(*keys, *order, F.struct("*").alias("__row"))
    both = state.unionByName(rows, allowMissingColumns=True).withColumn("__asks", F.col("__row").isNotNull())
    found = running_max(both, keys, [*order, "__asks"], "__state", "__found", order[0], bucket_ms=bucket_ms)
    return found.where("__asks").select("__row.*", F.col("__found").alias(name))
