"""Approximate reports: distinct counts, quantiles and heavy hitters in one pass.

* Daily listeners use mergeable HyperLogLog sketches (``hll_sketch_agg``,
  about 0.8% relative standard error at ``lg_k = 14``; small counts are
  kept nearly exactly by the sketch's list mode).  Per-day sketches can be
  stored and unioned for any longer period.
* The listener roll-up keeps one such sketch per day, state and platform in a
  summary table, and merges them for every subtotal.
* Session-length quantiles use ``percentile_approx`` with a rank error of
  ``1 / accuracy``.
* Heavy hitters group plays by song with a map-side partial aggregate (one
  scan of the log; only per-partition song counts are shuffled) and keep the
  songs above the threshold share of all plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import platform_of, state_of
from starload.functions.timeparts import utc_date
from starload.plans.common import listen_events, play_rows, with_not_null
from starload.session import work_dir

HLL_LG_K = 14


def approx_daily_listeners_of(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    plays = play_rows(events, "user_id", "ts")
    sketches = plays.groupBy(utc_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    return sketches.select("day", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("listeners_est"))


def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct listeners per UTC day from HyperLogLog sketches."""
    return approx_daily_listeners_of(listen_events(spark, folder))


ROLLUP_COLUMNS = ("day", "state", "platform")
#: About 0.6% relative standard error, so that none of many thousand groups is far off.
ROLLUP_LG_K = 15


def listener_summary(events: DataFrame) -> DataFrame:
    """A sketch of the listeners of each day, state and platform; summaries of further days can simply be added."""
    plays = play_rows(events, "user_id", "ts")
    columns = (utc_date("ts"), state_of(F.col("location")), platform_of(F.col("user_agent")))
    groups = [column.alias(name) for column, name in zip(columns, ROLLUP_COLUMNS)]
    return plays.groupBy(*groups).agg(F.hll_sketch_agg("user_id", ROLLUP_LG_K).alias("listeners"))


def roll_up_listeners(summary: DataFrame) -> DataFrame:
    """Estimated listeners for every choice of day, state and platform, from summaries alone.

    A column over whose values a row counts is NULL, and its ``all_`` column true.
    """
    merged = summary.cube(*ROLLUP_COLUMNS).agg(
        *(F.grouping(name).cast("boolean").alias(f"all_{name}s") for name in ROLLUP_COLUMNS),
        F.round(F.hll_sketch_estimate(F.hll_union_agg("listeners"))).cast("bigint").alias("listeners_est"),
        F.count(F.lit(1)).alias("summaries"),
    )
    return merged.where("summaries > 0").drop("summaries")


def listener_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate listeners by day, state and platform with all subtotals, from a stored summary table."""
    path = work_dir(spark, "listener-summary")
    listener_summary(listen_events(spark, folder)).write.partitionBy("day").parquet(path)
    return roll_up_listeners(spark.read.schema("state string, platform string, listeners binary, day date").parquet(path))


QUANTILES = (0.5, 0.9, 0.99)


def approx_session_length_quantiles_of(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = with_not_null(events, "user_id", "session_id", "ts")
    sessions = rows.groupBy("user_id", "session_id").agg((F.max("ts") - F.min("ts")).alias("duration_ms"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = sessions.agg(F.percentile_approx("duration_ms", qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("bigint")
    )


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session duration in milliseconds."""
    return approx_session_length_quantiles_of(listen_events(spark, folder))


def approx_top_songs_of(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    plays = play_rows(events, "song", "artist")
    counts = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays_est"))
    total = counts.select(F.sum("plays_est")).scalar()
    return counts.where(F.col("plays_est") >= total * F.lit(min_share))


def approx_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs taking at least one percent of all plays, with their play counts."""
    return approx_top_songs_of(listen_events(spark, folder))
