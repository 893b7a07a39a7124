"""Reports on what was in force at a moment: a subscription level, the song playing, the number of people listening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.sequences import as_of, running_max
from starload.operators.star import plays
from starload.pipeline import parse_log_lines
from starload.plans.common import listen_events, play_rows, with_not_null
from starload.session import ensure_checkpoint_dir
from starload.sources.json_files import BLANK
from starload.sources.json_load import ERROR
from starload.sources.tables import read_table

HOUR_MS = 3_600_000
#: Plays that claim to last longer are cut, far beyond any period that a log covers.
LONGEST_PLAY_MS = 10**15
REACTIONS = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}


def play_levels_as_of_history(new_events: DataFrame, history: DataFrame) -> DataFrame:
    """Each new play's logged level, and the level of the same user's latest event in ``history`` by then."""
    asked = plays(with_not_null(new_events, "user_id", "ts")).select("user_id", "session_id", "ts", "level").distinct()
    known = with_not_null(history, "user_id", "ts", "level")
    found = as_of(asked, known, ["user_id"], ["ts"], ["level"], "in_force")
    return found.select(*asked.columns, F.col("in_force.level").alias("level_in_force"), F.col("in_force.ts").alias("in_force_ts"))


def play_levels_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Newly delivered plays with their logged subscription level and the one in force by the staged history, to check before billing."""
    lines = read_table(spark, folder, "log_lines")
    parsed = parse_log_lines(lines.where(~F.col("line").rlike(BLANK)))
    # Written before it is filtered, since each filter on parsed columns would parse the lines again.
    ensure_checkpoint_dir(spark)
    parsed = parsed.select("user_id", "session_id", "ts", "level", "page", ERROR).checkpoint()
    return play_levels_as_of_history(parsed.where(F.col(ERROR).isNull()), listen_events(spark, folder))


def song_reactions_of(events: DataFrame) -> DataFrame:
    events = with_not_null(events, "session_id", "ts")
    reactions = events.where(F.col("page").isin(*REACTIONS)).distinct().select("session_id", "user_id", "ts", "item_in_session", "page")
    credited = as_of(
        reactions, plays(events), ["session_id", "user_id"], ["ts", "item_in_session"], ["song", "artist"], "playing"
    ).where("playing IS NOT NULL")
    return credited.groupBy("playing.song", "playing.artist").agg(
        *(F.count_if(F.col("page") == page).alias(name) for page, name in REACTIONS.items())
    )


def song_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Thumbs up, thumbs down and playlist adds, each credited to the song that its session played last."""
    return song_reactions_of(listen_events(spark, folder))


def peak_listeners_by_hour_of(events: DataFrame) -> DataFrame:
    """For each hour in which a play starts, the most users listening at once and when that was first so.

    A play adds the time that the user's earlier plays do not cover. Starts and ends of these pieces are summed per
    millisecond and added up within each hour, after the sum of all earlier hours.
    """
    played = F.least(F.col("length") * 1000, F.lit(float(LONGEST_PLAY_MS))).cast("long")
    heard = play_rows(events, "user_id", "ts").where((F.col("length") >= 0.001) & (F.col("length") < float("inf")))
    spans = heard.groupBy("user_id", "ts").agg(F.max(F.col("ts") + played).alias("until"))
    spans = running_max(spans, ["user_id"], ["ts"], "until", "covered", upto=-1)
    start = F.greatest("ts", "covered")
    steps = [F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"))]
    changes = spans.where(F.col("until") > start).select(F.explode(F.array(*steps)).alias("step")).select("step.*", F.lit(False).alias("asked"))
    hour_of = lambda at: F.col(at) - F.pmod(F.col(at), F.lit(HOUR_MS))
    hours = spans.select(hour_of("ts").alias("at"), F.lit(0).alias("change"), F.lit(True).alias("asked")).distinct()
    moments = changes.union(hours).groupBy("at").agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    moments = moments.withColumn("hour_start", hour_of("at"))
    before = moments.groupBy(F.col("hour_start").alias("hour")).agg(F.sum("change").alias("change")).select(
        "hour", F.coalesce(F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    listening = F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))
    counted = moments.select("hour_start", "at", "asked", listening.alias("added")).join(before, F.col("hour_start") == F.col("hour"))
    peak = F.max(F.struct((F.col("before") + F.col("added")).alias("listeners"), (-F.col("at")).alias("ago"))).alias("peak")
    peaks = counted.groupBy("hour_start").agg(peak, F.max("asked").alias("asked")).where("asked")
    return peaks.select("hour_start", F.col("peak.listeners").alias("peak_listeners"), (-F.col("peak.ago")).alias("peak_ts"))


def peak_listeners_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest number of people listening at the same moment in each hour, for capacity and licences."""
    return peak_listeners_by_hour_of(listen_events(spark, folder))


# Reference SQL (DuckDB dialect) over views named after the input tables.
SONG_REACTIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM listen_events WHERE session_id IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT row_number() OVER () AS id, * FROM e WHERE page IN ('Thumbs Up', 'Thumbs Down', 'Add to Playlist')),
c AS (SELECT r.id, r.page, p.song, p.artist FROM r JOIN e p
      ON p.page = 'NextSong' AND p.session_id = r.session_id AND p.user_id IS NOT DISTINCT FROM r.user_id
      AND (p.ts < r.ts OR p.ts = r.ts AND coalesce(p.item_in_session, -2147483649) <= coalesce(r.item_in_session, -2147483649))
      QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.ts DESC, p.item_in_session DESC NULLS LAST,
                                 p.song DESC NULLS LAST, p.artist DESC NULLS LAST) = 1)
SELECT song, artist, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up, count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
FROM c GROUP BY ALL
"""

PEAK_LISTENERS_BY_HOUR_SQL = """
WITH p AS (SELECT user_id, ts, ts + CAST(trunc(length * 1000) AS BIGINT) AS until FROM listen_events
           WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(length) AND length >= 0.001),
m AS (SELECT ts - ts % 3600000 AS hour_start, ts AS moment FROM p UNION SELECT ts - ts % 3600000, ts - ts % 3600000 FROM p),
c AS (SELECT hour_start, moment, count(DISTINCT user_id) AS n
      FROM m LEFT JOIN p ON p.ts <= m.moment AND m.moment < p.until GROUP BY ALL)
SELECT hour_start, n AS peak_listeners, moment AS peak_ts FROM c
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, moment) = 1
"""
