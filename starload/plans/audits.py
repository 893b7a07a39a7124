"""Data-quality audits of the staged log and of the loaded star tables, plus clean copies.

The warehouse declares primary keys but cannot enforce them, and staged logs
carry re-delivered and repeated rows; these jobs report such rows and write
the de-duplicated or date-partitioned copies that daily jobs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.functions.timeparts import calendar_fields, extract_year, month_start, utc_date
from starload.operators.guards import duplicate_keys
from starload.operators.sequences import previous_values, running_count, sort_keys
from starload.plans.common import dealt_by_content, is_play, listen_events
from starload.session import ensure_checkpoint_dir, work_dir
from starload.sources.tables import read_table

EVENT_COLUMNS = schemas.STAGING_EVENTS.columns


def duplicate_event_rows_of(events: DataFrame) -> DataFrame:
    counts = dealt_by_content(events).groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def duplicate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows occurring more than once as exact copies (NULL equals NULL), with copy counts."""
    return duplicate_event_rows_of(listen_events(spark, folder))


def deduplicate(events: DataFrame) -> DataFrame:
    """Distinct rows over all columns, NULL equal to NULL, text compared exactly."""
    return dealt_by_content(events).distinct()


def write_deduplicated(events: DataFrame, path: str) -> DataFrame:
    """Write the distinct rows of ``events`` as Parquet at ``path`` and return the written table."""
    deduplicate(events).write.mode("overwrite").parquet(path)
    return events.sparkSession.read.parquet(path)


def dedupe_listen_events(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of the staged activity log without exact repeated rows, written to a new folder."""
    return write_deduplicated(listen_events(spark, folder), work_dir(spark, "deduplicated_events"))


def write_by_event_date(events: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Rewrite ``events`` under ``path`` partitioned by the UTC date of ``ts`` (NULL ts in its own partition).

    Rows are range-partitioned on (event_date, ts), so a busy day is split over
    several tasks and each task writes only a few date folders.  The folder is
    replaced on a re-run.  Returns ``(event_date, rows)`` read back from the folder.
    """
    spark = events.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = events.withColumn("event_date", utc_date("ts"))
    dated.repartitionByRange(parts, "event_date", "ts").write.mode("overwrite").partitionBy("event_date").parquet(path)
    schema = dated.schema
    written = spark.read.schema(schema).parquet(path)
    return written.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def events_by_day_layout(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The activity log rewritten into date partitions under ``target`` (by default a new folder); one row per partition with its row count."""
    return write_by_event_date(listen_events(spark, folder), target or work_dir(spark, "events_by_day"))


# Declared keys of the loaded tables audited by ``duplicate_key_audit``.
AUDITED_KEYS = (
    ("songplays", "prior_songplays", "songplay_id"),
    ("users", "prior_users", "user_id"),
    ("songs", "prior_songs", "song_id"),
    ("artists", "prior_artists", "artist_id"),
)


def duplicate_key_audit_of(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table, _, key in AUDITED_KEYS:
        dups = duplicate_keys(tables[table], key)
        frames.append(
            dups.select(
                F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "n_rows", "n_variants"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def loaded_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star tables an earlier load left behind, by table name."""
    return {table: read_table(spark, folder, source) for table, source, _ in AUDITED_KEYS}


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Primary key values held by more than one row of the loaded fact and dimensions."""
    return duplicate_key_audit_of(loaded_tables(spark, folder))


def orphan_fact_keys_of(fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    frames = []
    for key, dim in (("user_id", users), ("song_id", songs), ("artist_id", artists)):
        known = dim.select(key).where(F.col(key).isNotNull()).distinct()
        missing = fact.select("songplay_id", key).join(known, key, "left_anti")
        frames.append(
            missing.select("songplay_id", F.lit(key).alias("key_name"), F.col(key).cast("string").alias("key_value"))
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose user, song or artist key has no row in its dimension."""
    t = loaded_tables(spark, folder)
    return orphan_fact_keys_of(t["songplays"], t["users"], t["songs"], t["artists"])


# Expected period of the staged batch: 2026-12-07 up to 2027-01-17 UTC, plus one day of slack.
BATCH_PERIOD_START = 1796601600000
BATCH_PERIOD_END = 1800144000000
SLACK_MS = 86_400_000


def event_time_outliers_of(
    events: DataFrame, period_start: int = BATCH_PERIOD_START, period_end: int = BATCH_PERIOD_END
) -> DataFrame:
    ts = F.col("ts")
    outside = ts.isNull() | (ts < period_start) | (ts >= period_end + SLACK_MS)
    rows = events.where(outside)
    return rows.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_play()).alias("plays"),
        F.count_distinct("user_id").alias("users"),
    )


def event_time_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Events dated outside the batch's expected period, per UTC day (NULL ts as its own row)."""
    return event_time_outliers_of(listen_events(spark, folder))


def out_of_order_pairs(rows: DataFrame) -> DataFrame:
    """``(session_id, out_of_order)``: pairs of a session's rows where the larger item has a strictly smaller ts.

    ``rows`` holds session_id, item_in_session and ts, none of them NULL. Sessions without such a pair are left out.

    Two different positions agree in their leading bits up to one bit, where the smaller has 0 and the larger 1. So each
    row is listed once for each bit, with the bits before it as its group, and every pair meets in exactly one
    group. There, each row with a 0 counts the earlier rows with a 1, which ``running_count`` does in time buckets.
    """
    before = previous_values(
        rows, ["session_id"], sort_keys("item_in_session", ["ts"]), ["ts"], ts="item_in_session", bucket_ms=4096
    )
    mixed = before.where(F.col("prev_ts") > F.col("ts")).select("session_id").distinct()
    rows = rows.join(mixed, "session_id", "left_semi")
    first = rows.groupBy("session_id").agg(
        F.min("item_in_session").cast("long").alias("least"), F.max("item_in_session").cast("long").alias("most")
    )
    bits = F.sequence(F.lit(0), F.length(F.bin(F.col("most") - F.col("least"))) - 1)
    position = F.col("item_in_session") - F.col("least")
    listed = rows.join(first, "session_id").select("session_id", "ts", position.alias("position"), F.explode(bits).alias("bit"))
    ahead = F.call_function("shiftright", F.col("position"), F.col("bit"))
    listed = listed.select("session_id", "ts", "bit", F.call_function("div", ahead, F.lit(2)).alias("lead"), (ahead % 2 == 1).alias("larger"))
    counted = running_count(listed, ["session_id", "bit", "lead"], sort_keys("ts", ["larger"]), "larger", "pairs")
    return counted.where(~F.col("larger")).groupBy("session_id").agg(F.sum("pairs").alias("out_of_order"))


def session_sequence_gaps_of(events: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(events.sparkSession)
    rows = deduplicate(events.where(F.col("session_id").isNotNull() & F.col("item_in_session").isNotNull()))
    # Whole rows are compared once; all further steps read these three columns.
    rows = rows.select("session_id", "item_in_session", "ts").checkpoint()
    stats = rows.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("item_in_session").alias("max_item"),
        F.count_distinct("item_in_session").alias("__items"),
        F.count_distinct(F.when(F.col("item_in_session") >= 0, F.col("item_in_session"))).alias("__held"),
    )
    stats = stats.select(
        "session_id", "events", "max_item",
        F.when(F.col("max_item") >= 0, F.col("max_item").cast("long") + 1 - F.col("__held")).otherwise(F.lit(0)).alias("missing_items"),
        (F.col("events") - F.col("__items")).alias("repeated_items"),
    )
    timed = rows.where(F.col("ts").isNotNull()).select("session_id", "item_in_session", "ts")
    out = stats.join(out_of_order_pairs(timed), "session_id", "left").withColumn("out_of_order", F.coalesce("out_of_order", F.lit(0)))
    flagged = (F.col("missing_items") > 0) | (F.col("repeated_items") > 0) | (F.col("out_of_order") > 0)
    return out.where(flagged).select("session_id", "events", "max_item", "missing_items", "repeated_items", "out_of_order")


def session_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose item positions are missing, repeated or out of step with time."""
    return session_sequence_gaps_of(listen_events(spark, folder))


def songplays_wide_of(fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    user_one = users.groupBy("user_id", "level").agg(
        F.max(F.struct("first_name", "last_name", "gender")).alias("u")
    )
    song_one = songs.groupBy("song_id").agg(F.max(F.struct("title", "year", "duration")).alias("s"))
    artist_one = artists.groupBy("artist_id").agg(F.min("name").alias("artist_name"))
    wide = fact.join(user_one, ["user_id", "level"], "left").join(song_one, "song_id", "left").join(artist_one, "artist_id", "left")
    fields = calendar_fields("start_time")
    by_name = {"hour": fields[0], "week": fields[2], "weekday": fields[5]}
    return wide.select(
        *[F.col(c) for c in fact.columns],
        F.col("u.first_name").alias("first_name"), F.col("u.last_name").alias("last_name"), F.col("u.gender").alias("gender"),
        F.col("s.title").alias("title"), F.col("s.year").alias("year"), F.col("s.duration").alias("duration"),
        "artist_name",
        by_name["hour"], by_name["weekday"], by_name["week"],
        extract_year("start_time").alias("cal_year"),
    )


def songplays_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded songplay with its user, song, artist and calendar attributes."""
    t = loaded_tables(spark, folder)
    return songplays_wide_of(t["songplays"], t["users"], t["songs"], t["artists"])


def artist_monthly_plays_of(fact: DataFrame, artists: DataFrame) -> DataFrame:
    rows = fact.where(F.col("start_time").isNotNull() & F.col("artist_id").isNotNull())
    keys = ["artist_id", "month"]
    per_user = rows.groupBy("artist_id", month_start("start_time").alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("level") == "paid").alias("paid")
    )
    out = per_user.groupBy(*keys).agg(
        F.sum("n").alias("plays"), F.sum("paid").alias("paid_plays"), F.count("user_id").alias("listeners")
    )
    names = artists.groupBy("artist_id").agg(F.min("name").alias("artist_name"))
    return out.join(names, "artist_id", "left").select("artist_id", "month", "artist_name", "plays", "paid_plays", "listeners")


def artist_monthly_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, paid plays and listeners per artist and calendar month, from the loaded fact."""
    t = loaded_tables(spark, folder)
    return artist_monthly_plays_of(t["songplays"], t["artists"])


# Reference SQL (DuckDB dialect) over views named after the input tables.
_DAY = "(DATE '1970-01-01' + CAST(floor(ts / 86400000.0) AS INTEGER))"
_ALL = ", ".join(EVENT_COLUMNS)

DUPLICATE_EVENT_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM listen_events GROUP BY ALL HAVING count(*) >= 2
"""

DEDUPE_LISTEN_EVENTS_SQL = "SELECT DISTINCT * FROM listen_events"

EVENTS_BY_DAY_LAYOUT_SQL = f"SELECT {_DAY} AS event_date, count(*) AS rows FROM listen_events GROUP BY 1"

DUPLICATE_KEY_AUDIT_SQL = """
SELECT 'songplays' AS table_name, CAST(songplay_id AS VARCHAR) AS key_value, count(*) AS n_rows,
       count(DISTINCT (songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent)) AS n_variants
FROM prior_songplays WHERE songplay_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), count(*), count(DISTINCT (user_id, first_name, last_name, gender, level))
FROM prior_users WHERE user_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*), count(DISTINCT (song_id, title, artist_id, year, duration))
FROM prior_songs WHERE song_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*), count(DISTINCT (artist_id, name, location, latitude, longitude))
FROM prior_artists WHERE artist_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

ORPHAN_FACT_KEYS_SQL = """
SELECT songplay_id, 'user_id' AS key_name, CAST(user_id AS VARCHAR) AS key_value FROM prior_songplays f
WHERE NOT EXISTS (SELECT 1 FROM prior_users d WHERE d.user_id = f.user_id)
UNION ALL
SELECT songplay_id, 'song_id', song_id FROM prior_songplays f
WHERE NOT EXISTS (SELECT 1 FROM prior_songs d WHERE d.song_id = f.song_id)
UNION ALL
SELECT songplay_id, 'artist_id', artist_id FROM prior_songplays f
WHERE NOT EXISTS (SELECT 1 FROM prior_artists d WHERE d.artist_id = f.artist_id)
"""

EVENT_TIME_OUTLIERS_SQL = f"""
SELECT {_DAY} AS day, count(*) AS rows, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT user_id) AS users
FROM listen_events
WHERE ts IS NULL OR ts < {BATCH_PERIOD_START} OR ts >= {BATCH_PERIOD_END + SLACK_MS}
GROUP BY 1
"""

SESSION_SEQUENCE_GAPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_events WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL),
s AS (SELECT session_id, count(*) AS events, max(item_in_session) AS max_item,
             CASE WHEN max(item_in_session) >= 0
                  THEN max(item_in_session) + 1 - count(DISTINCT item_in_session) FILTER (WHERE item_in_session >= 0)
                  ELSE 0 END AS missing_items,
             count(*) - count(DISTINCT item_in_session) AS repeated_items
      FROM r GROUP BY 1),
o AS (SELECT a.session_id, count(*) AS out_of_order FROM r a JOIN r b
      ON a.session_id = b.session_id AND b.item_in_session > a.item_in_session AND b.ts < a.ts
      GROUP BY 1)
SELECT s.session_id, s.events, s.max_item, s.missing_items, s.repeated_items, coalesce(o.out_of_order, 0) AS out_of_order
FROM s LEFT JOIN o USING (session_id)
WHERE s.missing_items > 0 OR s.repeated_items > 0 OR coalesce(o.out_of_order, 0) > 0
"""

SONGPLAYS_WIDE_SQL = """
WITH u AS (SELECT user_id, level, max((first_name IS NOT NULL, first_name, last_name IS NOT NULL, last_name,
                                        gender IS NOT NULL, gender)) AS v FROM prior_users GROUP BY 1, 2),
s AS (SELECT song_id, max((title IS NOT NULL, title, year IS NOT NULL, year, duration IS NOT NULL, duration)) AS v
      FROM prior_songs GROUP BY 1),
a AS (SELECT artist_id, min(name) AS artist_name FROM prior_artists GROUP BY 1),
f AS (SELECT *, DATE '1970-01-01' + CAST(floor((start_time // 1000) / 86400.0) AS INTEGER) AS d FROM prior_songplays)
SELECT f.songplay_id, f.start_time, f.user_id, f.level, f.song_id, f.artist_id, f.session_id, f.location, f.user_agent,
       u.v[2] AS first_name, u.v[4] AS last_name, u.v[6] AS gender,
       s.v[2] AS title, s.v[4] AS year, s.v[6] AS duration, a.artist_name,
       CAST(((f.start_time // 1000) % 86400) // 3600 AS INTEGER) AS hour,
       CAST(dayofweek(f.d) AS INTEGER) AS weekday, CAST(week(f.d) AS INTEGER) AS week,
       CAST(year(f.d) AS INTEGER) AS cal_year
FROM f LEFT JOIN u ON f.user_id = u.user_id AND f.level = u.level
LEFT JOIN s ON f.song_id = s.song_id LEFT JOIN a ON f.artist_id = a.artist_id
"""

ARTIST_MONTHLY_PLAYS_SQL = """
SELECT f.artist_id,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(start_time / 86400000.0) AS INTEGER)) AS DATE) AS month,
       any_value(a.artist_name) AS artist_name, count(*) AS plays,
       count(*) FILTER (WHERE level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners
FROM prior_songplays f LEFT JOIN (SELECT artist_id, min(name) AS artist_name FROM prior_artists GROUP BY 1) a
  ON f.artist_id = a.artist_id
WHERE start_time IS NOT NULL AND f.artist_id IS NOT NULL GROUP BY 1, 2
"""
