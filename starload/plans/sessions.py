"""Ordered, per-user and per-session views of the activity log.

Ordering within a user or session uses ``starload.operators.sequences``,
which splits each key's rows into time buckets so that a very active user
never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.sequences import previous_values, running_count, sort_keys
from starload.plans.common import listen_events, play_rows, with_not_null
from starload.sources.tables import read_table

SESSION_GAP_MS = 1_800_000


def gap_session_ids(plays: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``(user_id, ts, n, session_no)`` for each distinct play time of each user.

    ``plays`` holds ``user_id`` and ``ts`` (non-NULL).  A session starts at a
    user's first play and at every play more than ``gap_ms`` after the
    previous one; equal times share a session.  ``n`` counts the rows at that
    time.
    """
    times = plays.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    prev = previous_values(times, ["user_id"], sort_keys("ts"), ["ts"])
    starts = prev.withColumn(
        "__start", F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > gap_ms)
    )
    return running_count(starts, ["user_id"], sort_keys("ts"), "__start", "session_no").drop("__start", "prev_ts")


def gap_sessions_of(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    plays = play_rows(events, "user_id", "ts", distinct=True)
    numbered = gap_session_ids(plays, gap_ms)
    return numbered.groupBy("user_id", F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.sum("n").alias("plays")
    )


def gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's plays split into listening sessions by gaps of more than thirty minutes."""
    return gap_sessions_of(listen_events(spark, folder))


def page_transitions_of(events: DataFrame) -> DataFrame:
    rows = with_not_null(events, "session_id", "ts").distinct().select("session_id", "ts", "item_in_session", "page")
    order = sort_keys("ts", ["item_in_session", "page"], nulls_last=["item_in_session", "page"])
    prev = previous_values(rows, ["session_id"], order, ["page", "ts"])
    pairs = prev.where(F.col("prev_ts").isNotNull()).select(
        F.col("prev_page").alias("page"), F.col("page").alias("next_page"), "session_id"
    )
    return pairs.groupBy("page", "next_page").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("session_id").alias("sessions")
    )


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each page followed by the next page within the same session."""
    return page_transitions_of(listen_events(spark, folder))


def level_changes_of(events: DataFrame) -> DataFrame:
    """Rows where a user's level differs from the level of their previous row.

    Rows need non-NULL user_id, ts and level and are ordered by ts, then
    item_in_session, then level; exact repeats count once.
    """
    rows = with_not_null(events, "user_id", "ts", "level").select("user_id", "ts", "item_in_session", "level").distinct()
    order = sort_keys("ts", ["item_in_session", "level"])
    prev = previous_values(rows, ["user_id"], order, ["level"])
    return prev.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level"))).select(
        "user_id", "ts", F.col("prev_level").alias("from_level"), F.col("level").alias("to_level"), "item_in_session"
    )


def user_level_history_of(events: DataFrame) -> DataFrame:
    rows = with_not_null(events, "user_id", "ts", "level").select("user_id", "ts", "item_in_session", "level").distinct()
    order = sort_keys("ts", ["item_in_session", "level"])
    prev = previous_values(rows, ["user_id"], order, ["level"])
    flagged = prev.withColumn("__start", F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    numbered = running_count(flagged, ["user_id"], order, "__start", "run_no")
    starts = numbered.where(F.col("__start")).select("user_id", "run_no", "level", F.col("ts").alias("valid_from"))
    following = starts.select(
        "user_id", (F.col("run_no") - 1).alias("run_no"), F.col("valid_from").alias("valid_to")
    )
    periods = starts.join(following, ["user_id", "run_no"], "left")
    return periods.select(
        "user_id", "level", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def user_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Slowly changing users dimension: one row per user and period on one level."""
    return user_level_history_of(listen_events(spark, folder))


def upsert_user_levels_of(events: DataFrame, users: DataFrame) -> DataFrame:
    """Users after merging the batch: each user's attributes from their latest play.

    Ties at the latest ts go to the greatest (level, first_name, last_name,
    gender) with NULL lowest; users without plays keep their greatest prior
    row.  ``changed`` marks rows equal to no prior row of the user.
    """
    plays = play_rows(events, "user_id", "ts")
    latest = plays.groupBy("user_id").agg(
        F.max(F.struct("ts", "level", "first_name", "last_name", "gender")).alias("n")
    ).select("user_id", "n.first_name", "n.last_name", "n.gender", "n.level")
    prior = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.struct("level", "first_name", "last_name", "gender")).alias("p")
    ).select("user_id", "p.first_name", "p.last_name", "p.gender", "p.level")
    keep_prior = prior.join(latest.select("user_id"), "user_id", "left_anti")
    merged = latest.unionByName(keep_prior)
    cols = ["user_id", "first_name", "last_name", "gender", "level"]
    same = merged.alias("m").join(
        users.alias("u"),
        [F.col(f"m.{c}").eqNullSafe(F.col(f"u.{c}")) for c in cols],
        "left_semi",
    ).select("user_id").withColumn("__same", F.lit(True))
    out = merged.join(same, "user_id", "left")
    return out.select(*cols, F.col("__same").isNull().alias("changed"))


def upsert_user_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The users dimension merged with the batch: one row per user with their latest attributes."""
    return upsert_user_levels_of(listen_events(spark, folder), read_table(spark, folder, "prior_users"))


# Reference SQL (DuckDB dialect) over views named after the input tables.
GAP_SESSIONS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT user_id, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > {SESSION_GAP_MS} THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
n AS (SELECT user_id, ts, sum(s) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS plays
FROM n GROUP BY 1, 2
"""

PAGE_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_events WHERE session_id IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT session_id, page, lead(page) OVER w AS next_page, lead(ts) OVER w AS next_ts
      FROM r WINDOW w AS (PARTITION BY session_id ORDER BY ts, item_in_session NULLS LAST, page NULLS LAST))
SELECT page, next_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM t WHERE next_ts IS NOT NULL GROUP BY 1, 2
"""

USER_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT user_id, ts, item_in_session, level FROM listen_events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL),
o AS (SELECT *, lag(level) OVER w AS prev_level, row_number() OVER w AS rn
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, item_in_session, level)),
s AS (SELECT * FROM o WHERE prev_level IS NULL OR prev_level <> level)
SELECT user_id, level, ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY rn) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY rn) IS NULL AS is_current
FROM s
"""

UPSERT_USER_LEVELS_SQL = """
WITH l AS (SELECT user_id, max((ts, level IS NOT NULL, level, first_name IS NOT NULL, first_name,
                                 last_name IS NOT NULL, last_name, gender IS NOT NULL, gender)) AS v
           FROM listen_events WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
latest AS (SELECT user_id, v[5] AS first_name, v[7] AS last_name, v[9] AS gender, v[3] AS level FROM l),
p AS (SELECT user_id, max((level IS NOT NULL, level, first_name IS NOT NULL, first_name, last_name IS NOT NULL, last_name,
                           gender IS NOT NULL, gender)) AS v FROM prior_users WHERE user_id IS NOT NULL GROUP BY 1),
prior AS (SELECT user_id, v[4] AS first_name, v[6] AS last_name, v[8] AS gender, v[2] AS level FROM p
          WHERE user_id NOT IN (SELECT user_id FROM latest)),
m AS (SELECT * FROM latest UNION ALL SELECT * FROM prior)
SELECT m.*, NOT EXISTS (SELECT 1 FROM prior_users u WHERE u.user_id IS NOT DISTINCT FROM m.user_id
        AND u.first_name IS NOT DISTINCT FROM m.first_name AND u.last_name IS NOT DISTINCT FROM m.last_name
        AND u.gender IS NOT DISTINCT FROM m.gender AND u.level IS NOT DISTINCT FROM m.level) AS changed
FROM m
"""


def song_transitions_of(events: DataFrame) -> DataFrame:
    """Weighted edges ``(src, dst, weight)`` between consecutive songs of a session.

    Plays with non-NULL session_id, ts, song and artist (exact repeats once)
    are ordered by ts, then item_in_session, within each session_id.
    """
    plays = play_rows(events, "session_id", "ts", "song", "artist", distinct=True).select(
        "session_id", "ts", "item_in_session", F.struct("song", "artist").alias("node")
    )
    order = sort_keys("ts", ["item_in_session"])
    prev = previous_values(plays, ["session_id"], order, ["node"])
    edges = prev.where(F.col("prev_node").isNotNull()).groupBy(
        F.col("prev_node").alias("src"), F.col("node").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return edges


def song_transition_rank_of(events: DataFrame, damping: float = 0.85) -> DataFrame:
    from starload.operators.graph import pagerank

    nodes = play_rows(events, "session_id", "ts", "song", "artist").select(
        F.struct("song", "artist").alias("id")
    ).distinct()
    ranks = pagerank(nodes, song_transitions_of(events), damping=damping)
    return ranks.select(F.col("id.song").alias("song"), F.col("id.artist").alias("artist"), "rank")


def song_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of songs on the graph of which song users play next in a session."""
    return song_transition_rank_of(listen_events(spark, folder))
