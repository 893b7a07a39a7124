"""Shared pieces of the activity reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.star import PLAY_PAGE
from starload.sources.tables import read_table


def listen_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listen_events")


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


ROWS_AT_ONCE = 100_000


def dealt_by(df: DataFrame, *columns: str) -> DataFrame:
    """The same rows, dealt out by ``columns`` over more partitions the more rows there are."""
    return df.repartition(df.count() // ROWS_AT_ONCE + 1, *columns)


def dealt_by_content(df: DataFrame) -> DataFrame:
    """The same rows, with equal ones in one partition.

    Use it before comparing whole rows of which few repeat: each task holds its different rows in memory.
    Floating-point columns do not decide the partition, since 0.0 equals -0.0.
    """
    return dealt_by(df, *[name for name, kind in df.dtypes if kind not in ("double", "float")])


def play_rows(events: DataFrame, *not_null: str, distinct: bool = False) -> DataFrame:
    """Play events with the named columns non-NULL; ``distinct`` counts exact repeats once."""
    cond = is_play()
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    plays = events.where(cond)
    return plays.distinct() if distinct else plays


def with_not_null(events: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return events.where(cond)


def plays_and_listeners(df: DataFrame, keys: Sequence[str], plays: str = "plays") -> DataFrame:
    """Rows and distinct non-NULL user_id per group, in two aggregation steps.

    The first step groups by ``keys + user_id`` with a map-side partial
    aggregate, so a very active user never concentrates in one task; the
    second counts the surviving user rows per group.
    """
    per_user = df.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("__n"))
    return per_user.groupBy(*keys).agg(
        F.sum("__n").alias(plays), F.count("user_id").alias("listeners")
    )


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def total_over_all(df: DataFrame, column: str) -> Column:
    """The sum of ``column`` over all rows of ``df``, as a scalar subquery."""
    return df.select(F.sum(column)).scalar()


def paid_first_level(ts: str = "ts") -> Column:
    """Struct whose ``max`` is the row with the greatest ``ts``, ties going to 'paid'."""
    return F.struct(F.col(ts), (F.col("level") == "paid"), F.col("level").alias("level"))
