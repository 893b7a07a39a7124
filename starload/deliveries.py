"""Daily deliveries of log files, each file loaded once however often it comes.

``delivered_files`` lists every file that came, with a digest of its content, and ``deliveries`` every delivery that was loaded to
the end. A delivery's rows are appended to each table as a batch under its name. So after a failure at any moment, the same
call finishes the work: it writes the same batches again, in place of what the failed attempt left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators import star
from starload.pipeline import stage_lines_with_quarantine
from starload.session import ensure_checkpoint_dir, tables_sized_as_rows
from starload.sources.json_files import read_text_files, relative_path, split_lines
from starload.warehouse import Warehouse


TABLES = ("staging_songs", "staging_events", "staging_events_quarantine", "songplays", "delivered_files", "deliveries")


def stage_delivery(wh: Warehouse, delivery: str, folder: str, relative_to: str) -> None:
    """The first half of ``load_once``: list the delivery's files, and stage the lines of those that are no copies."""
    wh.create_missing(TABLES)
    files = read_text_files(wh.spark, folder).withColumn("file_path", relative_path(F.col("file_uri"), relative_to))
    digests = files.select("file_path", F.sha2("text", 256).alias("content_sha256"))
    known = wh.without_batch("delivered_files", delivery).select("content_sha256", F.lit(True).alias("known")).distinct()
    first = F.min("file_path").over(Window.partitionBy("content_sha256"))
    listed = digests.withColumn("first", first).join(known, "content_sha256", "left").select(
        F.lit(delivery), "file_path", "content_sha256", (F.col("known").isNotNull() | (F.col("file_path") != F.col("first")))
    )
    wh.append("delivered_files", listed, delivery)
    new = wh.batch("delivered_files", delivery).where("NOT is_copy").select("file_path")
    lines = split_lines(files.join(new, "file_path", "left_semi"), relative_to)
    # A file is read by one task, but its lines are parsed on all cores.
    lines = lines.repartition(wh.spark.sparkContext.defaultParallelism)
    stage_lines_with_quarantine(wh, lines, batch=delivery)


def _append_songplays(wh: Warehouse, delivery: str) -> None:
    """Append the delivery's staged plays that match a staged song and that the fact lacks."""
    staged, songs = wh.batch("staging_events", delivery), wh.table("staging_songs")
    with tables_sized_as_rows(wh.spark):
        wh.append("songplays", star.build_songplays(staged, songs, wh.without_batch("songplays", delivery)), delivery)


def load_once(wh: Warehouse, delivery: str, folder: str, relative_to: str | None = None) -> DataFrame:
    """Load the log files at any depth under ``folder`` that no delivery brought before.

    Lines are staged or set aside as by ``stage_events_with_quarantine``; then the delivery's plays are appended to
    ``songplays``. A file is a copy if a file of the same content came in another delivery, or has a lesser path in this one. Returns the
    delivery's row of ``deliveries``. A delivery that was loaded to the end is not read again: bring further files under a new name. Finish
    a failed delivery before any of these tables is overwritten, since that ends its batches.
    """
    ensure_checkpoint_dir(wh.spark)
    wh.create_missing(TABLES)
    if wh.batch("deliveries", delivery).isEmpty():
        stage_delivery(wh, delivery, folder, relative_to or folder)
        _append_songplays(wh, delivery)
        staged, rejected, plays = (wh.batch(name, delivery).count() for name in TABLES[1:4])
        copies, files = wh.batch("delivered_files", delivery).agg(F.count_if("is_copy"), F.count("*")).first()
        row = (delivery, files - copies, copies, staged, rejected, plays)
        wh.append("deliveries", wh.spark.createDataFrame([row], wh.spec("deliveries").schema), delivery)
    return wh.batch("deliveries", delivery)
