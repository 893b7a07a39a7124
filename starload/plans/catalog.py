"""Matching plays to the song catalogue: the fact's candidate rows and match-health reports.

A play matches a catalogue row when ``song = title``, ``artist = artist_name``
and ``length = duration``, all exactly (no trimming, case folding or
rounding; NULL never matches).  Reports that only ask *whether* a play
matches first collapse plays to their distinct match keys and the catalogue
to distinct keys, so a hot song or a repeated catalogue row cannot multiply
rows in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.timeparts import utc_date
from starload.operators import star
from starload.operators.guards import null_counts, value_range, within
from starload.plans.common import is_play, listen_events, play_rows, share, total_over_all
from starload.sources.tables import read_table

MATCH_KEYS = ("title", "artist_name", "duration")


def song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_catalog")


def catalogue_keys(songs: DataFrame, *cols: str) -> DataFrame:
    """Distinct non-NULL key tuples of the catalogue."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return songs.where(cond).select(*cols).distinct()


def with_match_flag(plays: DataFrame, songs: DataFrame, flag: str = "matched") -> DataFrame:
    """Add a boolean: does the play match at least one catalogue row?"""
    keys = catalogue_keys(songs, *MATCH_KEYS).withColumn(flag, F.lit(True))
    joined = plays.join(
        keys,
        (plays["song"] == keys["title"]) & (plays["artist"] == keys["artist_name"]) & (plays["length"] == keys["duration"]),
        "left",
    )
    return joined.select(*[plays[c] for c in plays.columns], F.coalesce(keys[flag], F.lit(False)).alias(flag))


def match_plays_to_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of a first load without ids: each play paired with each catalogue row it matches."""
    return star.match_songs(listen_events(spark, folder), song_catalog(spark, folder))


def match_rate_by_day_of(events: DataFrame, songs: DataFrame) -> DataFrame:
    plays = events.where(is_play() & F.col("ts").isNotNull())
    grouped = plays.groupBy(utc_date("ts").alias("day"), "song", "artist", "length").agg(F.count(F.lit(1)).alias("n"))
    flagged = with_match_flag(grouped, songs)
    out = flagged.groupBy("day").agg(
        F.sum("n").alias("plays"),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("n"))), F.lit(0)).alias("matched_plays"),
    )
    return out.withColumn("match_rate", share(F.col("matched_plays"), F.col("plays")))


def match_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of plays that find at least one catalogue match."""
    return match_rate_by_day_of(listen_events(spark, folder), song_catalog(spark, folder))


def catalog_coverage_of(events: DataFrame, songs: DataFrame) -> DataFrame:
    catalogue = songs.where(F.col("song_id").isNotNull())
    per_song = catalogue.groupBy("song_id").agg(F.min("year").alias("first_year"))
    decade = F.when(
        F.col("first_year").isNotNull() & (F.col("first_year") != 0),
        (F.col("first_year") - F.pmod(F.col("first_year"), F.lit(10))),
    ).cast("int")
    played_keys = events.where(is_play()).select("song", "artist", "length").distinct()
    played = catalogue.join(
        played_keys,
        (catalogue["title"] == played_keys["song"])
        & (catalogue["artist_name"] == played_keys["artist"])
        & (catalogue["duration"] == played_keys["length"]),
        "left_semi",
    ).select("song_id").distinct().withColumn("played", F.lit(True))
    flagged = per_song.join(played, "song_id", "left").select(decade.alias("decade"), F.coalesce("played", F.lit(False)).alias("played"))
    out = flagged.groupBy("decade").agg(F.count(F.lit(1)).alias("songs"), F.count_if("played").alias("played_songs"))
    return out.withColumn("played_share", share(F.col("played_songs"), F.col("songs")))


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue songs with and without matching plays, by release decade."""
    return catalog_coverage_of(listen_events(spark, folder), song_catalog(spark, folder))


def catalog_fanout_report_of(songs: DataFrame) -> DataFrame:
    rows = songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull())
    whole = F.struct(*[F.col(c) for c in songs.columns])
    out = rows.groupBy(*MATCH_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("song_id").alias("n_song_ids"),
        F.count_distinct(whole).alias("__variants"),
    )
    return out.where(F.col("n_rows") >= 2).select(
        *MATCH_KEYS, "n_rows", "n_song_ids", (F.col("n_rows") - F.col("__variants")).alias("n_exact_copies")
    )


def catalog_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue entries sharing title, artist name and duration; each matching play loads once per row."""
    return catalog_fanout_report_of(song_catalog(spark, folder))


def unmatched_plays_report_of(events: DataFrame, songs: DataFrame) -> DataFrame:
    plays = events.where(is_play()).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("n"))
    full = catalogue_keys(songs, "title", "artist_name", "duration").withColumn("m3", F.lit(True))
    pair = catalogue_keys(songs, "title", "artist_name").withColumn("m2", F.lit(True))
    title = catalogue_keys(songs, "title").withColumn("m1", F.lit(True))
    lower = catalogue_keys(songs, "title").select(F.lower("title").alias("lower_title")).distinct().withColumn("m0", F.lit(True))
    j = plays.join(full, (plays.song == full.title) & (plays.artist == full.artist_name) & (plays.length == full.duration), "left")
    j = j.select(plays["*"], "m3")
    j = j.join(pair, (j.song == pair.title) & (j.artist == pair.artist_name), "left").select(*[j[c] for c in j.columns], "m2")
    j = j.join(title, j.song == title.title, "left").select(*[j[c] for c in j.columns], "m1")
    j = j.join(lower, F.lower(j.song) == lower.lower_title, "left").select(*[j[c] for c in j.columns], "m0")
    reason = (
        F.when(F.col("m3"), "matched")
        .when(F.col("m2"), "length_differs")
        .when(F.col("m1"), "artist_differs")
        .when(F.col("m0"), "case_differs")
        .otherwise("unknown_title")
    )
    out = j.groupBy(reason.alias("reason")).agg(F.sum("n").alias("plays"))
    return out.withColumn("share", share(F.col("plays"), total_over_all(out, "plays")))


def unmatched_plays_report(spark: SparkSession, folder: str) -> DataFrame:
    """Plays counted by the nearest kind of catalogue mismatch."""
    return unmatched_plays_report_of(listen_events(spark, folder), song_catalog(spark, folder))


def near_miss_song_links_of(events: DataFrame, songs: DataFrame) -> DataFrame:
    """For each unmatched (song, artist, length) of plays, the catalogue song within a second that only spelling keeps apart.

    Titles and artists are compared without outer spaces and letter case. Both sides are reduced to distinct values
    first, and meet by the whole second of their duration, so a common title does not meet all its versions.
    """
    def plain(name: str):
        return F.lower(F.trim(name))

    plays = play_rows(events, "song", "artist", "length").groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("plays"))
    exact = catalogue_keys(songs, "title", "artist_name", "duration").toDF("song", "artist", "length")
    unmatched = plays.join(exact, ["song", "artist", "length"], "left_anti")
    second = F.floor("length")
    wanted = unmatched.select(
        "*",
        plain("song").alias("_title"),
        plain("artist").alias("_artist"),
        F.explode(F.array(second - 1, second, second + 1)).alias("_second"),
    )
    known = (
        songs.where(F.col("song_id").isNotNull())
        .groupBy(plain("title").alias("_title"), plain("artist_name").alias("_artist"), "duration")
        .agg(F.min("song_id").alias("song_id"))
        .withColumn("_second", F.floor("duration"))
    )
    off = F.abs(F.col("length") - F.col("duration"))
    nearest = F.min(F.struct(off.alias("seconds_off"), "song_id"))
    return (
        wanted.join(known, ["_title", "_artist", "_second"])
        .where(off <= 1)
        .groupBy("song", "artist", "length", "plays")
        .agg(nearest.alias("near"))
        .select("song", "artist", "length", "plays", "near.song_id", "near.seconds_off")
    )


def near_miss_song_links(spark: SparkSession, folder: str) -> DataFrame:
    """The song meant by plays that miss the catalogue by letter case, outer spaces or up to a second of length."""
    return near_miss_song_links_of(listen_events(spark, folder), song_catalog(spark, folder))


def redelivered_plays_of(events: DataFrame, songs: DataFrame, fact: DataFrame) -> DataFrame:
    candidates = star.match_songs(events, songs)
    keys = list(star.FACT_GUARD_KEYS)
    fact = within(fact, "start_time", value_range(star.plays(events), "ts"))
    stored = fact.groupBy(*keys).agg(F.min("songplay_id").alias("prior_songplay_id"))
    held = candidates.join(stored, keys, "inner")
    return held.select("start_time", "user_id", "session_id", "song_id", "prior_songplay_id")


def redelivered_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Matched plays of the batch whose (start_time, user_id, session_id) the fact already holds."""
    return redelivered_plays_of(
        listen_events(spark, folder), song_catalog(spark, folder), read_table(spark, folder, "prior_songplays")
    )


def required_null_counts_of(events: DataFrame, songs: DataFrame) -> DataFrame:
    checks = [
        ("songplays", star.match_songs(events, songs), ["user_id", "session_id"]),
        ("users", star.user_rows(events), ["user_id"]),
        ("songs", star.song_rows(songs), ["song_id"]),
        ("artists", star.artist_rows(songs), ["artist_id"]),
        ("time", star.time_keys(events), ["start_time"]),
    ]
    frames = []
    for table, rows, cols in checks:
        counts = null_counts(rows, cols)
        for c in cols:
            frames.append(
                counts.select(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                    F.col(c).cast("long").alias("null_rows"), F.col("candidate_rows").cast("long"),
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def required_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in each required column among the rows each load would append to empty targets."""
    return required_null_counts_of(listen_events(spark, folder), song_catalog(spark, folder))


# Reference SQL (DuckDB dialect) over views named after the input tables.
_DAY = "(DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER))"

MATCH_PLAYS_TO_SONGS_SQL = """
SELECT e.ts AS start_time, e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
FROM listen_events e JOIN song_catalog s
  ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
WHERE e.page = 'NextSong'
"""

NEAR_MISS_SONG_LINKS_SQL = """
WITH plays AS (
  SELECT song, artist, length, count(*) AS plays FROM listen_events e
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
  GROUP BY ALL
)
SELECT song, artist, length, plays, song_id, abs(length - duration) AS seconds_off
FROM plays JOIN song_catalog ON lower(trim(song, ' ')) = lower(trim(title, ' '))
  AND lower(trim(artist, ' ')) = lower(trim(artist_name, ' ')) AND abs(length - duration) <= 1
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY abs(length - duration), song_id) = 1
"""

MATCH_RATE_BY_DAY_SQL = f"""
SELECT {_DAY} AS day, count(*) AS plays,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_catalog s
              WHERE s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)) AS matched_plays,
       (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_catalog s
              WHERE s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)))::DOUBLE / count(*) AS match_rate
FROM listen_events e WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""

CATALOG_COVERAGE_SQL = """
WITH songs AS (SELECT song_id, min(year) AS y FROM song_catalog WHERE song_id IS NOT NULL GROUP BY 1),
played AS (SELECT DISTINCT s.song_id FROM song_catalog s JOIN listen_events e
           ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
           WHERE e.page = 'NextSong' AND s.song_id IS NOT NULL)
SELECT CASE WHEN y IS NULL OR y = 0 THEN NULL ELSE CAST(y - (y % 10) AS INTEGER) END AS decade,
       count(*) AS songs, count(p.song_id) AS played_songs, count(p.song_id)::DOUBLE / count(*) AS played_share
FROM songs LEFT JOIN played p USING (song_id) GROUP BY 1
"""

CATALOG_FANOUT_REPORT_SQL = """
SELECT title, artist_name, duration, count(*) AS n_rows, count(DISTINCT song_id) AS n_song_ids,
       count(*) - count(DISTINCT (num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
                                  artist_name, song_id, title, duration, year)) AS n_exact_copies
FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

UNMATCHED_PLAYS_REPORT_SQL = """
WITH r AS (
  SELECT CASE
    WHEN EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length) THEN 'matched'
    WHEN EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = e.song AND s.artist_name = e.artist) THEN 'length_differs'
    WHEN EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = e.song) THEN 'artist_differs'
    WHEN EXISTS (SELECT 1 FROM song_catalog s WHERE lower(s.title) = lower(e.song)) THEN 'case_differs'
    ELSE 'unknown_title' END AS reason
  FROM listen_events e WHERE page = 'NextSong')
SELECT reason, count(*) AS plays, count(*)::DOUBLE / (SELECT count(*) FROM r) AS share FROM r GROUP BY 1
"""

REDELIVERED_PLAYS_SQL = f"""
WITH c AS ({MATCH_PLAYS_TO_SONGS_SQL}),
p AS (SELECT start_time, user_id, session_id, min(songplay_id) AS prior_songplay_id FROM prior_songplays GROUP BY 1, 2, 3)
SELECT c.start_time, c.user_id, c.session_id, c.song_id, p.prior_songplay_id
FROM c JOIN p ON c.start_time = p.start_time AND c.user_id = p.user_id AND c.session_id = p.session_id
"""

REQUIRED_NULL_COUNTS_SQL = f"""
WITH m AS ({MATCH_PLAYS_TO_SONGS_SQL}),
u AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_events WHERE page = 'NextSong'),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
a AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog),
t AS (SELECT DISTINCT ts FROM listen_events)
SELECT 'songplays' AS table_name, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_rows, count(*) AS candidate_rows FROM m
UNION ALL SELECT 'songplays', 'session_id', count(*) FILTER (WHERE session_id IS NULL), count(*) FROM m
UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL), count(*) FROM u
UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL), count(*) FROM s
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL), count(*) FROM a
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE ts IS NULL), count(*) FROM t
"""
