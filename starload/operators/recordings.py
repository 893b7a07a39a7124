"""Recordings that the catalogue issued under several song ids, and plays counted once for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import schemas
from starload.operators.graph import components

SAME_RECORDING = ("title", "artist_name", "duration")
_KEPT = ("songplay_id", "artist_id")


def recordings(songs: DataFrame) -> DataFrame:
    """``(song_id, recording)`` for each song id that shares its recording with another one.

    Ids belong together if rows with them agree in title, artist and duration, none of these NULL, and so do ids that a third one
    joins. ``recording`` is the least of them in byte order. Each id is linked to the least one of its group, so a recording with many ids forms no pairs.
    """
    named = songs.select("song_id", *SAME_RECORDING).dropna().distinct()
    least = named.groupBy(*SAME_RECORDING).agg(F.min("song_id").alias("least"), F.count("*").alias("ids")).where("ids > 1")
    links = named.join(least, list(SAME_RECORDING)).select(F.col("song_id").alias("a"), F.col("least").alias("b"))
    return components(links).select(F.col("node").alias("song_id"), F.col("component").alias("recording"))


def one_row_per_play(songplays: DataFrame, same: DataFrame) -> DataFrame:
    """The fact's rows with the least ``songplay_id`` of each play, with ``recording`` of ``same`` as their ``song_id``.

    Rows of a play agree in the recording and in all other columns but ``songplay_id`` and ``artist_id``; NULLs are equal.
    """
    of_recording = songplays.join(same, "song_id", "left").withColumn("song_id", F.coalesce("recording", "song_id"))
    play = [c for c in schemas.SONGPLAYS.columns if c not in _KEPT]
    first = of_recording.groupBy(*play).agg(F.min(F.struct(*_KEPT)).alias("first"))
    return first.select(*play, "first.*").select(*schemas.SONGPLAYS.columns)
