"""Listening and engagement reports over the staged activity log.

All days are UTC calendar dates of the epoch-millisecond ``ts``; no result
depends on the session time zone.  Where a report says exact repeats count
once, rows equal in all 18 columns are collapsed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import platform_of, state_of
from starload.functions.timeparts import (
    extract_hour,
    extract_weekday,
    floor_div,
    iso_week_start,
    month_start,
    utc_date,
)
from starload.operators.ranking import top_with_ties
from starload.plans.common import (
    dealt_by,
    is_play,
    listen_events,
    paid_first_level,
    play_rows,
    plays_and_listeners,
    share,
    total_over_all,
    with_not_null,
)


def daily_active_users_of(events: DataFrame) -> DataFrame:
    rows = with_not_null(events, "ts").select(
        utc_date("ts").alias("day"),
        "user_id",
        is_play().alias("play"),
        (is_play() & (F.col("level") == "paid")).alias("paid_play"),
    )
    per_user = rows.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.coalesce("play", F.lit(False))).alias("played"),
        F.max(F.coalesce("paid_play", F.lit(False))).alias("paid"),
    )
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("day").agg(
        F.count("user_id").alias("active_users"),
        F.count_if(known & F.col("played")).alias("listeners"),
        F.count_if(known & F.col("paid")).alias("paid_listeners"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("anonymous_events"),
    )


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: active users, users who played, those who played at the paid level, anonymous rows."""
    return daily_active_users_of(listen_events(spark, folder))


def paid_play_share_by_day_of(events: DataFrame) -> DataFrame:
    plays = play_rows(events, "ts", distinct=True).select(utc_date("ts").alias("day"), "level")
    out = plays.groupBy("day").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.count_if(F.col("level") == "free").alias("free_plays"),
    )
    return out.withColumn("paid_share", share(F.col("paid_plays"), F.col("plays")))


def paid_play_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's plays made at the paid level."""
    return paid_play_share_by_day_of(listen_events(spark, folder))


def plays_by_state_of(events: DataFrame) -> DataFrame:
    plays = play_rows(events, distinct=True).select(state_of(F.col("location")).alias("state"), "user_id")
    return plays_and_listeners(plays, ["state"])


def plays_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per state code read from the logged location."""
    return plays_by_state_of(listen_events(spark, folder))


def platform_share_of(events: DataFrame) -> DataFrame:
    plays = play_rows(events, distinct=True).select(platform_of(F.col("user_agent")).alias("platform"), "user_id")
    out = plays_and_listeners(plays, ["platform"])
    return out.withColumn("play_share", share(F.col("plays"), total_over_all(out, "plays")))


def platform_share(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners by device platform, from the user agent string."""
    return platform_share_of(listen_events(spark, folder))


def plays_by_weekday_hour_of(events: DataFrame) -> DataFrame:
    plays = play_rows(events, "ts", distinct=True).select(
        extract_weekday("ts").alias("weekday"), extract_hour("ts").alias("hour"), "user_id"
    )
    return plays_and_listeners(plays, ["weekday", "hour"])


def plays_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Listening heat map: plays and listeners per weekday (Sunday = 0) and hour."""
    return plays_by_weekday_hour_of(listen_events(spark, folder))


def top_songs_of(events: DataFrame, k: int = 10) -> DataFrame:
    plays = play_rows(events, "song", "artist", distinct=True).select("song", "artist", "user_id")
    counts = plays_and_listeners(plays, ["song", "artist"])
    return top_with_ties(counts, "plays", k)


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played (song, artist) pairs as logged, ties at the cut kept."""
    return top_songs_of(listen_events(spark, folder))


def top_artists_by_week_of(events: DataFrame, k: int = 5) -> DataFrame:
    plays = play_rows(events, "artist", "ts", distinct=True).select(
        iso_week_start("ts").alias("week_start"), "artist", "user_id"
    )
    counts = plays_and_listeners(plays, ["week_start", "artist"])
    return top_with_ties(counts, "plays", k, partition_by=["week_start"])


def top_artists_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """The five most played artists of each ISO week (Monday start), ties kept."""
    return top_artists_by_week_of(listen_events(spark, folder))


def repeat_listens_of(events: DataFrame, min_plays: int = 5) -> DataFrame:
    plays = play_rows(events, "user_id", "song", "artist", distinct=True)
    out = plays.groupBy("user_id", "song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(utc_date("ts")).alias("days_active"),
    )
    return out.where(F.col("plays") >= min_plays)


def repeat_listens(spark: SparkSession, folder: str) -> DataFrame:
    """(user, song) pairs with at least five plays, with first and last play and active days."""
    return repeat_listens_of(listen_events(spark, folder))


def listening_seconds_by_user_month_of(events: DataFrame) -> DataFrame:
    plays = play_rows(events, "user_id", "ts", "length", distinct=True)
    zero = F.lit(0.0)
    return plays.groupBy("user_id", month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("length").alias("seconds"),
        F.sum(F.when(F.col("level") == "paid", F.col("length")).otherwise(zero)).alias("paid_seconds"),
        F.sum(F.when(F.col("level") == "free", F.col("length")).otherwise(zero)).alias("free_seconds"),
    )


def listening_seconds_by_user_month(spark: SparkSession, folder: str) -> DataFrame:
    """Listening seconds per user and calendar month, split by level."""
    return listening_seconds_by_user_month_of(listen_events(spark, folder))


def daily_user_activity_of(events: DataFrame) -> DataFrame:
    rows = with_not_null(events, "user_id", "ts").distinct()
    known_level = F.when(F.col("level").isNotNull(), paid_first_level())
    return rows.groupBy("user_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(known_level)["level"].alias("end_level"),
    )


def daily_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user and UTC day: events, plays, sessions, time range and end-of-day level."""
    return daily_user_activity_of(listen_events(spark, folder))


def session_summary_of(events: DataFrame) -> DataFrame:
    rows = with_not_null(events, "user_id", "session_id", "ts").distinct()
    song = F.when(
        is_play() & F.col("song").isNotNull() & F.col("artist").isNotNull(), F.struct("song", "artist")
    )
    out = rows.groupBy("user_id", "session_id").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.count_distinct(song).alias("distinct_songs"),
        F.max(paid_first_level())["level"].alias("last_level"),
    )
    return out.select(
        "user_id", "session_id", "start_ts", "end_ts",
        (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"),
        "events", "plays", "distinct_songs", "last_level",
    )


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (user_id, session_id): time range, events, plays, distinct songs, last level."""
    return session_summary_of(listen_events(spark, folder))


CHURN_SLICES = 64


def churned_users_of(events: DataFrame) -> DataFrame:
    known = with_not_null(events, "user_id", "ts")
    churn = (
        known.where(F.col("page") == "Cancellation Confirmation")
        .groupBy("user_id")
        .agg(F.min("ts").alias("churn_ts"))
    )
    # A user may hold much of the log, so each one's rows are cut into slices.
    slices = churn.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(CHURN_SLICES - 1))))
    sliced = known.withColumn("slice", F.pmod(F.xxhash64("ts"), F.lit(CHURN_SLICES)).cast("int"))
    rows = dealt_by(sliced, "user_id", "slice").join(slices, ["user_id", "slice"]).distinct()
    at_churn = F.when(F.col("ts") == F.col("churn_ts"), F.struct((F.col("level") == "paid"), F.col("level").alias("level")))
    return rows.groupBy("user_id", "churn_ts").agg(
        F.min("ts").alias("first_ts"),
        F.count_if(is_play() & (F.col("ts") < F.col("churn_ts"))).alias("plays_before"),
        F.max(at_churn)["level"].alias("level_at_churn"),
    ).select("user_id", "churn_ts", "first_ts", "plays_before", "level_at_churn")


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users who reached cancellation confirmation, with churn time and plays before it."""
    return churned_users_of(listen_events(spark, folder))


def upgrade_funnel_of(events: DataFrame) -> DataFrame:
    rows = with_not_null(events, "user_id", "ts")

    def first(page: str):
        return F.min(F.when(F.col("page") == page, F.col("ts")))

    def last(page: str):
        return F.max(F.when(F.col("page") == page, F.col("ts")))

    per_user = rows.groupBy("user_id").agg(
        first("Upgrade").alias("up"), last("Submit Upgrade").alias("up_done"),
        first("Downgrade").alias("down"), last("Submit Downgrade").alias("down_done"),
    )
    totals = per_user.agg(
        F.count("up").alias("up_entered"),
        F.count_if(F.col("up_done") >= F.col("up")).alias("up_converted"),
        F.count("down").alias("down_entered"),
        F.count_if(F.col("down_done") >= F.col("down")).alias("down_converted"),
    )
    funnels = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("upgrade").alias("funnel"), F.col("up_entered").alias("entered"), F.col("up_converted").alias("converted")),
                F.struct(F.lit("downgrade").alias("funnel"), F.col("down_entered").alias("entered"), F.col("down_converted").alias("converted")),
            )
        ).alias("f")
    ).select("f.*")
    return funnels.withColumn("rate", share(F.col("converted"), F.col("entered")))


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrade and downgrade funnels: users entering and users submitting afterwards."""
    return upgrade_funnel_of(listen_events(spark, folder))


def user_first_seen_of(events: DataFrame) -> DataFrame:
    rows = with_not_null(events, "user_id", "ts")
    level_rank = F.when(F.col("level") == "paid", 0).when(F.col("level").isNotNull(), 1).otherwise(2)
    registration = F.trim(F.col("registration")).try_cast("decimal(38,6)").try_cast("bigint")
    out = rows.groupBy("user_id").agg(
        F.min(F.struct(F.col("ts"), level_rank, F.col("level").alias("level"))).alias("first"),
        F.min(registration).alias("registration_ms"),
    )
    return out.select(
        "user_id",
        F.col("first.ts").alias("first_ts"),
        F.col("first.level").alias("first_level"),
        "registration_ms",
        F.call_function("div", F.col("first.ts") - F.col("registration_ms"), F.lit(86_400_000)).alias("days_to_first"),
    )


def user_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: registration time, first event and level, days from registration to first activity."""
    return user_first_seen_of(listen_events(spark, folder))


def weekly_retention_cohorts_of(events: DataFrame) -> DataFrame:
    plays = play_rows(events, "user_id", "ts")
    weeks = plays.select("user_id", iso_week_start("ts").alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohorts, "user_id").select(
        "cohort_week",
        floor_div(F.datediff(F.col("week"), F.col("cohort_week")), 7).cast("int").alias("week_offset"),
        "user_id",
    )
    out = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return out.join(sizes, "cohort_week").select("cohort_week", "week_offset", "active_users", "cohort_size")


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Users by week of first play, and how many of them play in each later week."""
    return weekly_retention_cohorts_of(listen_events(spark, folder))


def sampled_plays_by_level_of(events: DataFrame, rates: dict[str, float] | None = None, seed: int = 7) -> DataFrame:
    """Sample plays read from files; a row's draw depends on its file and its place there, not on how Spark splits files."""
    row = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    draw = F.pmod(row, F.lit(1 << 53)) / (1 << 53)
    rates = rates or {"free": 0.01, "paid": 0.05}
    plays = play_rows(events.withColumn("_draw", draw))
    rate = F.lit(None).cast("double")
    for level, p in rates.items():
        rate = F.when(F.col("level") == level, F.lit(p)).otherwise(rate)
    return plays.where(F.col("_draw") < F.coalesce(rate, F.lit(0.0))).select(*events.columns)


def sampled_plays_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Stratified sample of plays: 1% of free plays and 5% of paid plays, fixed seed."""
    return sampled_plays_by_level_of(listen_events(spark, folder))



# Reference SQL (DuckDB dialect) over views named after the input tables; each states
# what its job returns and is compared with the job in the tests.
_DAY = "(DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER))"
_PLAYS_DISTINCT = "(SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong')"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN user_id END) AS listeners,
       count(DISTINCT CASE WHEN page = 'NextSong' AND level = 'paid' THEN user_id END) AS paid_listeners,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous_events
FROM listen_events WHERE ts IS NOT NULL GROUP BY 1
"""

PAID_PLAY_SHARE_BY_DAY_SQL = f"""
SELECT {_DAY} AS day, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       count(*) FILTER (WHERE level = 'free') AS free_plays,
       (count(*) FILTER (WHERE level = 'paid'))::DOUBLE / count(*) AS paid_share
FROM {_PLAYS_DISTINCT} WHERE ts IS NOT NULL GROUP BY 1
"""

PLAYS_BY_STATE_SQL = f"""
SELECT CASE WHEN strpos(location, ', ') > 0
            THEN trim(split_part(regexp_extract(location, '.*, (.*)$', 1), '-', 1)) END AS state,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM {_PLAYS_DISTINCT} GROUP BY 1
"""

PLATFORM_SHARE_SQL = f"""
WITH p AS (
  SELECT user_id, CASE WHEN user_agent IS NULL THEN 'unknown'
    WHEN strpos(user_agent, 'iPhone') > 0 OR strpos(user_agent, 'iPad') > 0 THEN 'ios'
    WHEN strpos(user_agent, 'Android') > 0 THEN 'android'
    WHEN strpos(user_agent, 'Windows') > 0 THEN 'windows'
    WHEN strpos(user_agent, 'Macintosh') > 0 THEN 'mac'
    WHEN strpos(user_agent, 'Linux') > 0 OR strpos(user_agent, 'X11') > 0 THEN 'linux'
    ELSE 'other' END AS platform
  FROM {_PLAYS_DISTINCT})
SELECT platform, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*)::DOUBLE / (SELECT count(*) FROM p) AS play_share
FROM p GROUP BY 1
"""

PLAYS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(dayofweek(DATE '1970-01-01' + CAST(floor((ts // 1000) / 86400.0) AS INTEGER)) AS INTEGER) AS weekday,
       CAST(((ts // 1000) % 86400) // 3600 AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM {_PLAYS_DISTINCT} WHERE ts IS NOT NULL GROUP BY 1, 2
"""

TOP_SONGS_SQL = f"""
SELECT * FROM (
  SELECT song, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners,
         CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM {_PLAYS_DISTINCT} WHERE song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 10
"""

TOP_ARTISTS_BY_WEEK_SQL = f"""
SELECT * FROM (
  SELECT {_DAY} - CAST(isodow({_DAY}) - 1 AS INTEGER) AS week_start, artist,
         count(*) AS plays, count(DISTINCT user_id) AS listeners,
         CAST(rank() OVER (PARTITION BY {_DAY} - CAST(isodow({_DAY}) - 1 AS INTEGER) ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM {_PLAYS_DISTINCT} WHERE artist IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 5
"""

REPEAT_LISTENS_SQL = f"""
SELECT user_id, song, artist, count(*) AS plays, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT {_DAY}) AS days_active
FROM {_PLAYS_DISTINCT}
WHERE user_id IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""

LISTENING_SECONDS_BY_USER_MONTH_SQL = f"""
SELECT user_id, CAST(date_trunc('month', {_DAY}) AS DATE) AS month, count(*) AS plays,
       sum(length) AS seconds,
       coalesce(sum(length) FILTER (WHERE level = 'paid'), 0.0) AS paid_seconds,
       coalesce(sum(length) FILTER (WHERE level = 'free'), 0.0) AS free_seconds
FROM {_PLAYS_DISTINCT}
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND length IS NOT NULL GROUP BY 1, 2
"""

DAILY_USER_ACTIVITY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, {_DAY} AS day, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT session_id) AS sessions, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max(level, (ts, level = 'paid', level)) FILTER (WHERE level IS NOT NULL) AS end_level
FROM r GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_events
           WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL),
last AS (SELECT user_id, session_id, level,
                row_number() OVER (PARTITION BY user_id, session_id
                                   ORDER BY ts DESC, (level = 'paid') DESC NULLS LAST, level DESC NULLS LAST) AS rn
         FROM r)
SELECT r.user_id, r.session_id, min(ts) AS start_ts, max(ts) AS end_ts, max(ts) - min(ts) AS duration_ms,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                           THEN (song, artist) END) AS distinct_songs,
       any_value(l.level) AS last_level
FROM r JOIN (SELECT * FROM last WHERE rn = 1) l USING (user_id, session_id)
GROUP BY 1, 2
"""

CHURNED_USERS_SQL = """
WITH k AS (SELECT * FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(ts) AS churn_ts FROM k WHERE page = 'Cancellation Confirmation' GROUP BY 1),
d AS (SELECT DISTINCT * FROM k)
SELECT c.user_id, c.churn_ts, min(d.ts) AS first_ts,
       count(*) FILTER (WHERE d.page = 'NextSong' AND d.ts < c.churn_ts) AS plays_before,
       arg_max(d.level, (d.level = 'paid', d.level)) FILTER (WHERE d.ts = c.churn_ts) AS level_at_churn
FROM c JOIN d USING (user_id) GROUP BY 1, 2
"""

UPGRADE_FUNNEL_SQL = """
WITH u AS (
  SELECT user_id,
         min(ts) FILTER (WHERE page = 'Upgrade') AS up, max(ts) FILTER (WHERE page = 'Submit Upgrade') AS up_done,
         min(ts) FILTER (WHERE page = 'Downgrade') AS down, max(ts) FILTER (WHERE page = 'Submit Downgrade') AS down_done
  FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1)
SELECT 'upgrade' AS funnel, count(up) AS entered, count(*) FILTER (WHERE up_done >= up) AS converted,
       CASE WHEN count(up) > 0 THEN (count(*) FILTER (WHERE up_done >= up))::DOUBLE / count(up) END AS rate FROM u
UNION ALL
SELECT 'downgrade', count(down), count(*) FILTER (WHERE down_done >= down),
       CASE WHEN count(down) > 0 THEN (count(*) FILTER (WHERE down_done >= down))::DOUBLE / count(down) END FROM u
"""

USER_FIRST_SEEN_SQL = """
WITH k AS (SELECT * FROM listen_events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT user_id, min(ts) AS first_ts,
             min(CAST(trunc(TRY_CAST(trim(registration) AS DECIMAL(38, 6))) AS BIGINT)) AS registration_ms
      FROM k GROUP BY 1),
l AS (SELECT k.user_id, arg_min(k.level, (CASE WHEN k.level = 'paid' THEN 0 WHEN k.level IS NOT NULL THEN 1 ELSE 2 END, k.level)) AS first_level
      FROM k JOIN f ON k.user_id = f.user_id AND k.ts = f.first_ts GROUP BY 1)
SELECT f.user_id, f.first_ts, l.first_level, f.registration_ms,
       CAST(trunc((f.first_ts - f.registration_ms) / 86400000.0) AS BIGINT) AS days_to_first
FROM f JOIN l USING (user_id)
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, {_DAY} - CAST(isodow({_DAY}) - 1 AS INTEGER) AS week
           FROM listen_events WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2
"""
