"""Merging a new batch into a dimension: one row per key after the merge.

Parquet tables have no MERGE, so a merge computes the whole new dimension
(new winners plus untouched prior rows) and the warehouse replaces the
table with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SONG_ATTRS = ("title", "artist_id", "year", "duration")


def merge_songs(new_records: DataFrame, prior: DataFrame) -> DataFrame:
    """Songs after merging newly delivered records into the prior dimension.

    ``new_records`` holds song columns plus ``file_path`` and ``record_no``.
    For a song_id with several new records, the record from the greatest
    file_path wins, and within a file the last record.  Songs without new
    records keep their greatest prior (title, artist_id, year, duration),
    NULL lowest.  ``source`` tells which side a row came from.  Both sides are read once.
    """
    new = new_records.select("song_id", F.lit(True).alias("is_new"), "file_path", "record_no", *SONG_ATTRS)
    old = prior.select("song_id", F.lit(False).alias("is_new"), *SONG_ATTRS)
    records = new.unionByName(old, allowMissingColumns=True).where(F.col("song_id").isNotNull())
    last = records.groupBy("song_id").agg(F.max(F.struct("is_new", "file_path", "record_no", *SONG_ATTRS)).alias("last"))
    source = F.when(F.col("last.is_new"), "new").otherwise("prior")
    return last.select("song_id", *[F.col(f"last.{c}").alias(c) for c in SONG_ATTRS], source.alias("source"))
