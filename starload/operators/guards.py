"""Insert guards and constraint checks.

* ``not_exists`` drops rows whose composite key is already stored, with plain
  equality, so a NULL in any key column never matches (a correlated
  ``NOT EXISTS``).
* ``not_in`` keeps SQL ``NOT IN`` semantics for one key column: against an
  empty target every row passes (NULL keys included); against a target that
  holds a NULL key nothing passes; otherwise a NULL key is dropped.  Spark's
  own null-aware anti join would broadcast the target, which grows with the
  data, so this is a shuffle anti join plus two probes of the target, for any
  row and for any NULL key, evaluated as scalar subqueries.
* ``value_range`` and ``within`` limit the stored side of a guard to the
  values that a batch can hold, so the scan skips the rest of the history.
* ``require_not_null`` makes the job fail (and so write nothing) when a
  required column holds NULL.
* ``duplicate_keys`` reports declared-but-unenforced primary keys that occur
  more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_exists(df: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no row in ``target`` equal on every key column."""
    stored = target.select(*keys)
    return df.join(stored, on=list(keys), how="left_anti").select(*df.columns)


def value_range(df: DataFrame, column: str) -> tuple | None:
    """The least and greatest value of ``column``, or None if it holds no value."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return None if low is None else (low, high)


def within(df: DataFrame, column: str, bounds: tuple | None) -> DataFrame:
    """Rows of ``df`` whose ``column`` lies in ``bounds``, as ``value_range`` gives them."""
    return df.where(F.lit(False) if bounds is None else F.col(column).between(*bounds))


def not_in(
    df: DataFrame, target: DataFrame, key: str, target_key: str | None = None, held: DataFrame | None = None
) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NOT IN ``target[target_key]`` (SQL semantics).

    ``held`` may name the part of ``target`` that can match ``df`` at all; only the two probes then look at the rest.
    """
    target_key = target_key or key
    keys = target.select(F.col(target_key).alias(key))
    stored = keys if held is None else held.select(F.col(target_key).alias(key))
    any_row = keys.limit(1).agg(F.count(F.lit(1))).scalar()
    any_null = keys.where(F.col(key).isNull()).limit(1).agg(F.count(F.lit(1))).scalar()
    unmatched = df.join(stored.where(F.col(key).isNotNull()).distinct(), on=key, how="left_anti")
    kept = unmatched.where((any_row == 0) | ((any_null == 0) & F.col(key).isNotNull()))
    return kept.select(*df.columns)


def require_not_null(df: DataFrame, columns: Sequence[str], table: str = "table") -> DataFrame:
    """Fail the job that evaluates ``df`` if a required column holds NULL."""
    required = set(columns)
    out = []
    for name in df.columns:
        if name in required:
            out.append(
                F.when(
                    F.col(name).isNull(),
                    F.raise_error(F.lit(f"NULL value in required column {table}.{name}")),
                )
                .otherwise(F.col(name))
                .alias(name)
            )
        else:
            out.append(F.col(name))
    return df.select(*out)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the number of rows and of NULLs in each named column."""
    return df.select(
        F.count(F.lit(1)).alias("candidate_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """``(key, n_rows, n_variants)`` for each non-NULL key held by two or more rows."""
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(whole_row).alias("n_variants"))
        .where(F.col("n_rows") > 1)
    )
