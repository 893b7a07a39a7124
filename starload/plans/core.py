"""The load's building blocks run one at a time over the given tables.

Each job exercises one operator of the star load (a source step, a guard, a
builder or a calendar function) on the tables an earlier load and the new
batch left behind, so the operator can be inspected and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.functions import timeparts as tp
from starload.operators import star
from starload.operators.guards import duplicate_keys, not_exists, not_in
from starload.operators.identity import with_identity
from starload.pipeline import parse_log_lines, parse_song_lines
from starload.plans.common import listen_events
from starload.sources.json_files import BLANK
from starload.sources.json_load import ERROR, apply_error_budget, truncate_utf8
from starload.sources.tables import read_table


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_catalog")


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank activity-log lines of the ``log_lines`` table, with their positions."""
    lines = read_table(spark, folder, "log_lines")
    return lines.where(~F.col("line").rlike(BLANK)).select("file_path", "line_no", "line")


def song_records(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines of each song file body, with their 1-based record number."""
    files = read_table(spark, folder, "song_files")
    records = F.filter(F.split(F.col("body"), "\n"), lambda x: ~x.rlike(BLANK))
    exploded = files.select("file_path", F.posexplode(records).alias("pos", "line"))
    return exploded.select("file_path", (F.col("pos") + 1).alias("record_no"), "line")


def _with_reason(parsed: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    return parsed.select(
        *keys, *columns, F.col(f"{ERROR}.reason").alias("reason"), F.col(f"{ERROR}.column_name").alias("column_name")
    )


def load_json_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Activity-log lines mapped by JSON path to typed staging_events columns, with any error."""
    parsed = parse_log_lines(log_records(spark, folder))
    return _with_reason(parsed, schemas.STAGING_EVENTS.columns, ["file_path", "line_no"])


def load_json_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Song records mapped by key name to typed staging_songs columns, with any error."""
    parsed = parse_song_lines(song_records(spark, folder))
    return _with_reason(parsed, schemas.STAGING_SONGS.columns, ["file_path", "record_no"])


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Song records whose values do not convert to the declared column types."""
    return load_json_auto(spark, folder).where(F.col("reason").isNotNull()).select(
        "file_path", "record_no", "reason", "column_name"
    )


def truncate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Song titles over 256 UTF-8 bytes, with their byte length before and after cutting."""
    songs = load_json_auto(spark, folder)
    raw = parse_song_lines(song_records(spark, folder)).select("file_path", "record_no", "_raw")
    long_titles = raw.select(
        "file_path", "record_no", F.try_variant_get(F.try_parse_json("_raw"), "$['title']", "string").alias("raw_title")
    ).where(F.octet_length("raw_title") > schemas.MAX_STRING_BYTES)
    out = long_titles.join(songs.select("file_path", "record_no", "title"), ["file_path", "record_no"])
    return out.select(
        "file_path", "record_no",
        F.octet_length("raw_title").alias("bytes_before"),
        F.octet_length("title").alias("bytes_after"),
        (F.col("title") == truncate_utf8(F.col("raw_title"))).alias("whole_characters"),
    )


def load_error_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Good and bad song records against the budget of 250, and whether the load would fail."""
    parsed = parse_song_lines(song_records(spark, folder))
    result = apply_error_budget(parsed, schemas.STAGING_SONGS.columns, schemas.SONG_ERROR_BUDGET)
    good = result.good.count()
    return spark.createDataFrame(
        [(good, result.bad_records, schemas.SONG_ERROR_BUDGET, result.failed)],
        "good_records bigint, bad_records bigint, budget int, load_failed boolean",
    )


def identity_key(spark: SparkSession, folder: str) -> DataFrame:
    """Matched plays numbered 0, 1, ... in (start_time, user_id, ..., user_agent) order, NULLs first."""
    rows = star.match_songs(listen_events(spark, folder), _catalog(spark, folder))
    return with_identity(rows, "songplay_id", star.FACT_COLUMNS)


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts in the required columns of the rows each load would append to empty targets."""
    from starload.plans.catalog import required_null_counts

    return required_null_counts(spark, folder)


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Primary keys held by more than one row of the loaded tables."""
    from starload.plans.audits import duplicate_key_audit

    return duplicate_key_audit(spark, folder)


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue artist columns renamed to the artists dimension's names (no de-duplication)."""
    songs = _catalog(spark, folder)
    return songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def filter_next_song(spark: SparkSession, folder: str) -> DataFrame:
    """Play events: rows whose page is exactly NextSong."""
    return star.plays(listen_events(spark, folder))


def derived_table(spark: SparkSession, folder: str) -> DataFrame:
    """The time load's inner table: distinct event milliseconds with their whole-second timestamp."""
    keys = star.time_keys(listen_events(spark, folder))
    return keys.select(
        "start_time",
        tp.epoch_ms_to_seconds("start_time").alias("seconds"),
        tp.epoch_to_timestamp(tp.epoch_ms_to_seconds("start_time")).alias("t"),
    )


def join_event_song(spark: SparkSession, folder: str) -> DataFrame:
    """Plays joined to catalogue rows on title, artist name and duration."""
    return star.match_songs(listen_events(spark, folder), _catalog(spark, folder))


def anti_join_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Matched plays whose (start_time, user_id, session_id) the loaded fact does not hold."""
    rows = star.match_songs(listen_events(spark, folder), _catalog(spark, folder))
    return not_exists(rows, read_table(spark, folder, "prior_songplays"), star.FACT_GUARD_KEYS)


def anti_join_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct play-user rows whose user_id is NOT IN the loaded users dimension."""
    return not_in(star.user_rows(listen_events(spark, folder)), read_table(spark, folder, "prior_users"), "user_id")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) rows of play events."""
    return star.user_rows(listen_events(spark, folder))


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The set of user_ids the loaded users dimension holds."""
    return read_table(spark, folder, "prior_users").select("user_id").distinct()


def _times(spark: SparkSession, folder: str) -> DataFrame:
    return star.time_keys(listen_events(spark, folder)).where(F.col("start_time").isNotNull())


def epoch_ms_to_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct event milliseconds and their whole seconds, truncated toward zero."""
    return _times(spark, folder).select("start_time", tp.epoch_ms_to_seconds("start_time").alias("seconds"))


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct event milliseconds and their whole-second timestamp without time zone."""
    return _times(spark, folder).select(
        "start_time", tp.epoch_to_timestamp(tp.epoch_ms_to_seconds("start_time")).alias("t")
    )


def _field(fn, name):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _times(spark, folder).select("start_time", fn("start_time").alias(name))

    job.__name__ = f"extract_{name}"
    job.__doc__ = f"Distinct event milliseconds with their {name} field."
    return job


extract_hour = _field(tp.extract_hour, "hour")
extract_day = _field(tp.extract_day, "day")
extract_week = _field(tp.extract_week, "week")
extract_month = _field(tp.extract_month, "month")
extract_year = _field(tp.extract_year, "year")
extract_weekday = _field(tp.extract_weekday, "weekday")


def fact_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows the batch would append to the loaded songplays, with ids after its maximum."""
    return star.build_songplays(
        listen_events(spark, folder), _catalog(spark, folder), read_table(spark, folder, "prior_songplays")
    )


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """User rows the batch would append to the loaded users dimension."""
    return star.build_users(listen_events(spark, folder), read_table(spark, folder, "prior_users"))


def dim_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Song rows the catalogue would append to the loaded songs dimension."""
    return star.build_songs(_catalog(spark, folder), read_table(spark, folder, "prior_songs"))


def dim_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artist rows the catalogue would append to the loaded artists dimension."""
    return star.build_artists(_catalog(spark, folder), read_table(spark, folder, "prior_artists"))


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Time rows of a first load: one per distinct event millisecond."""
    return star.build_time(listen_events(spark, folder))


def duplicate_users(spark: SparkSession, folder: str) -> DataFrame:
    """user_ids of the loaded users dimension held by more than one row."""
    return duplicate_keys(read_table(spark, folder, "prior_users"), "user_id")


# Reference SQL (DuckDB dialect) over views named after the input tables.
_SECOND_DATE = "(DATE '1970-01-01' + CAST(floor((ts // 1000) / 86400.0) AS INTEGER))"

MATCH_SQL = """
SELECT e.ts AS start_time, e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
FROM listen_events e JOIN song_catalog s
  ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
WHERE e.page = 'NextSong'
"""

JOIN_EVENT_SONG_SQL = MATCH_SQL

FILTER_NEXT_SONG_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"

PROJECT_RENAME_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude FROM song_catalog
"""

DISTINCT_ROWS_SQL = """
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_events WHERE page = 'NextSong'
"""

DISTINCT_KEYS_SQL = "SELECT DISTINCT user_id FROM prior_users"

ANTI_JOIN_COMPOSITE_SQL = f"""
SELECT m.* FROM ({MATCH_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM prior_songplays p
                  WHERE p.start_time = m.start_time AND p.user_id = m.user_id AND p.session_id = m.session_id)
"""

ANTI_JOIN_NOT_IN_SQL = f"""
SELECT * FROM ({DISTINCT_ROWS_SQL}) WHERE user_id NOT IN (SELECT user_id FROM prior_users)
"""

DIM_USERS_SQL = ANTI_JOIN_NOT_IN_SQL

DIM_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
WHERE song_id NOT IN (SELECT song_id FROM prior_songs)
"""

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM song_catalog WHERE artist_id NOT IN (SELECT artist_id FROM prior_artists)
"""

TIME_FIELDS_SQL = f"""
SELECT ts AS start_time,
       CAST(((ts // 1000) % 86400) // 3600 AS INTEGER) AS hour,
       CAST(day({_SECOND_DATE}) AS INTEGER) AS day,
       CAST(week({_SECOND_DATE}) AS INTEGER) AS week,
       CAST(month({_SECOND_DATE}) AS INTEGER) AS month,
       CAST(year({_SECOND_DATE}) AS INTEGER) AS year,
       CAST(dayofweek({_SECOND_DATE}) AS INTEGER) AS weekday
FROM (SELECT DISTINCT ts FROM listen_events)
"""

DIM_TIME_SQL = TIME_FIELDS_SQL

EPOCH_MS_TO_SECONDS_SQL = """
SELECT DISTINCT ts AS start_time, ts // 1000 AS seconds FROM listen_events WHERE ts IS NOT NULL
"""


def _field_sql(name: str) -> str:
    return f"SELECT start_time, {name} FROM ({TIME_FIELDS_SQL}) WHERE start_time IS NOT NULL"


EXTRACT_HOUR_SQL = _field_sql("hour")
EXTRACT_DAY_SQL = _field_sql("day")
EXTRACT_WEEK_SQL = _field_sql("week")
EXTRACT_MONTH_SQL = _field_sql("month")
EXTRACT_YEAR_SQL = _field_sql("year")
EXTRACT_WEEKDAY_SQL = _field_sql("weekday")
