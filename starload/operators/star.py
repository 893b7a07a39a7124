"""Builders of the star schema from the two staging tables.

Each ``build_*`` returns the rows to append to its target.  ``existing`` is
the current content of that target, or ``None`` for an empty one.  The
builders only read; ``starload.warehouse`` writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import schemas
from starload.functions.timeparts import calendar_fields
from starload.operators.guards import not_exists, not_in, value_range, within
from starload.operators.identity import with_identity

PLAY_PAGE = "NextSong"
FACT_GUARD_KEYS = ("start_time", "user_id", "session_id")
FACT_COLUMNS = [c for c in schemas.SONGPLAYS.columns if c != "songplay_id"]


def plays(events: DataFrame) -> DataFrame:
    """Play events: ``page`` exactly ``NextSong`` (a NULL page is not a play)."""
    return events.where(F.col("page") == PLAY_PAGE)


def match_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play paired with every catalogue row equal on title, artist name and duration.

    The join is an exact inner equi-join: no trimming, case folding or
    rounding, and NULL never matches.  Repeated plays and repeated or
    re-issued catalogue rows multiply.  Spark picks the join strategy at run
    time (broadcast only when the measured catalogue side is small).
    """
    e = plays(events).select(
        "ts", "user_id", "level", "session_id", "location", "user_agent", "song", "artist", "length"
    )
    s = songs.select("song_id", "artist_id", "title", "artist_name", "duration")
    joined = e.join(
        s,
        (e["song"] == s["title"]) & (e["artist"] == s["artist_name"]) & (e["length"] == s["duration"]),
        "inner",
    )
    return joined.select(
        F.col("ts").alias("start_time"),
        "user_id",
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        "user_agent",
    )


def max_id(existing: DataFrame | None, column: str = "songplay_id") -> int | None:
    if existing is None:
        return None
    return existing.select(F.max(column)).first()[0]


def songplay_candidates(events: DataFrame, songs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Matched plays not yet held by the fact, compared on (start_time, user_id, session_id).

    Only the part of the fact from the time of these plays is read.
    """
    candidates = match_songs(events, songs)
    if existing is not None:
        stored = within(existing, "start_time", value_range(plays(events), "ts"))
        candidates = not_exists(candidates, stored, FACT_GUARD_KEYS)
    return candidates


def build_songplays(events: DataFrame, songs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Fact rows to append, with ``songplay_id`` continuing after the stored maximum."""
    candidates = songplay_candidates(events, songs, existing)
    top = max_id(existing)
    start = 0 if top is None else top + 1
    return with_identity(candidates, "songplay_id", FACT_COLUMNS, start=start)


def user_rows(events: DataFrame) -> DataFrame:
    return plays(events).select(*schemas.USERS.columns).distinct()


def song_rows(songs: DataFrame) -> DataFrame:
    return songs.select(*schemas.SONGS.columns).distinct()


def artist_rows(songs: DataFrame) -> DataFrame:
    return songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def time_keys(events: DataFrame) -> DataFrame:
    return events.select(F.col("ts").alias("start_time")).distinct()


def time_rows(keys: DataFrame) -> DataFrame:
    """Calendar fields of each ``start_time`` (epoch ms), from its whole second."""
    return keys.select("start_time", *calendar_fields("start_time"))


def build_users(events: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct user attribute rows of play events for user_ids the target lacks."""
    rows = user_rows(events)
    return rows if existing is None else not_in(rows, existing, "user_id")


def build_songs(songs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct song rows of the catalogue for song_ids the target lacks."""
    rows = song_rows(songs)
    return rows if existing is None else not_in(rows, existing, "song_id")


def build_artists(songs: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct, renamed artist rows of the catalogue for artist_ids the target lacks."""
    rows = artist_rows(songs)
    return rows if existing is None else not_in(rows, existing, "artist_id")


def build_time(events: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per distinct event millisecond not yet stored, compared in milliseconds.

    Keys are de-duplicated before the calendar fields are computed, and compared
    with the stored times of the same period.
    """
    keys = time_keys(events)
    if existing is not None:
        stored = within(existing, "start_time", value_range(events, "ts"))
        keys = not_in(keys, existing, "start_time", held=stored)
    return time_rows(keys)
