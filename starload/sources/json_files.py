"""Reading JSON text files found at any depth under a folder, one record per line.

``read_lines`` gives the lines alone, and a large file is split over several
tasks.  Where a line's position matters, ``read_json_lines`` reads each file
whole: every non-blank line becomes one row carrying its file path, its
1-based line number and its 1-based position among the file's non-blank lines.
Nested folders are included (``recursiveFileLookup``).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import settings

_STRING_OR_BRACE = re.compile(rb'"[^"\\]*(?:\\.[^"\\]*)*"|[{}]', re.DOTALL)
BLANK = r"^\s*$"
RECORDS_AT_ONCE = 2_000
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def _path_part(location: str) -> str:
    """A location without its URI scheme and authority, as an absolute path."""
    if re.match(_SCHEME, location):
        return re.sub(_SCHEME, "", location).rstrip("/")
    return os.path.abspath(location).rstrip("/")


def relative_path(uri: F.Column, base: str) -> F.Column:
    """``uri`` relative to the folder ``base`` (both compared without scheme)."""
    prefix = _path_part(base) + "/"
    path = F.regexp_replace(uri, _SCHEME, "")
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def read_lines(spark: SparkSession, folder: str, multiline: bool = False) -> DataFrame:
    """``(line)``: the non-blank lines of every file at any depth under ``folder``, without their positions.

    With ``multiline``, records are JSON objects that may go over several lines (see ``split_objects``).
    """
    if multiline:
        return split_objects(read_text_files(spark, folder), folder).select("line")
    files = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    return files.select(F.col("value").alias("line")).where(~F.col("line").rlike(BLANK))


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_uri, text)``: one row per file at any depth under ``folder``."""
    # The path comes percent-encoded, but with a plain "+".
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    files = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    return files.select(path.alias("file_uri"), F.col("value").alias("text"))


def _lines(text: F.Column) -> F.Column:
    """The lines of a text. ``split`` replaces bytes that are not UTF-8, so such a text is split byte by byte to keep them."""
    single = "ISO-8859-1"
    pieces = F.split(F.decode(text.cast("binary"), single), "\n")
    kept = F.transform(pieces, lambda piece: F.encode(piece, single).cast("string"))
    return F.when(F.is_valid_utf8(text), F.split(text, "\n")).otherwise(kept)


def split_lines(files: DataFrame, base: str, keep_blank: bool = False) -> DataFrame:
    """``(file_path, line_no, record_no, line)`` from ``(file_uri, text)`` rows, one per file.

    ``file_path`` is relative to the folder ``base``.  ``record_no`` counts
    non-blank lines only; blank lines are dropped unless ``keep_blank`` is
    set, in which case ``record_no`` is NULL.
    """
    lines = _lines(F.col("text"))
    numbered = F.arrays_zip(lines.alias("line"), F.sequence(F.lit(1), F.size(lines)).alias("line_no"))
    kept = numbered if keep_blank else F.filter(numbered, lambda z: ~z["line"].rlike(BLANK))
    rows = files.select(relative_path(F.col("file_uri"), base).alias("file_path"), F.posexplode(kept))
    out = rows.select(
        "file_path",
        F.col("col.line_no").cast("long").alias("line_no"),
        (F.col("pos") + 1).cast("int").alias("record_no"),
        F.col("col.line").alias("line"),
    )
    if keep_blank:
        out = out.withColumn("record_no", F.lit(None).cast("int"))
    return out


def _objects(text: memoryview) -> Iterator[tuple[int, bytes]]:
    """The top-level JSON objects of ``text``, each with the number of the line where the one before it ended."""
    depth = start = 0
    line_no = 1
    for mark in _STRING_OR_BRACE.finditer(text):
        depth += {b"{": 1, b"}": -1}.get(mark[0], 0)
        if mark[0] == b"}" and depth <= 0:
            piece = bytes(text[start : mark.end()])
            yield line_no, piece
            line_no += piece.count(b"\n")
            depth, start = 0, mark.end()
    if (rest := bytes(text[start:])).strip():
        yield line_no, rest


def split_objects(files: DataFrame, base: str) -> DataFrame:
    """``(file_path, line_no, record_no, line)``: the JSON objects that follow each other in each file.

    An object may go over several lines; ``line_no`` is the line of its first character. What stands between two
    objects belongs to the later one, and makes it a bad record unless it is white space.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(*batch.columns):
                # The text is not copied, and only some of its records are held at a time.
                records = enumerate(_objects(memoryview(text.as_buffer())), 1)
                while some := list(islice(records, RECORDS_AT_ONCE)):
                    yield pa.RecordBatch.from_pydict({
                        "file_path": [path.as_py()] * len(some),
                        "line_no": [n + piece[: len(piece) - len(piece.lstrip())].count(b"\n") for _, (n, piece) in some],
                        "record_no": pa.array([record_no for record_no, _ in some], pa.int32()),
                        "line": [piece.strip() for _, (_, piece) in some],
                    })

    texts = files.select(relative_path(F.col("file_uri"), base).alias("file_path"), F.col("text").cast("binary"))
    records = texts.mapInArrow(split, "file_path string, line_no long, record_no int, line binary")
    return records.withColumn("line", F.col("line").cast("string"))


def read_json_lines(
    spark: SparkSession,
    folder: str,
    relative_to: str | None = None,
    keep_blank: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """The lines of every file at any depth under ``folder`` (see ``split_lines``).

    ``file_path`` is relative to ``relative_to`` (``folder`` by default). With ``multiline``, the objects instead of
    the lines (see ``split_objects``).
    """
    if multiline:
        return split_objects(read_text_files(spark, folder), relative_to or folder)
    return split_lines(read_text_files(spark, folder), relative_to or folder, keep_blank)


def many_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Files read inside are dealt to tasks by their size, also if they are tiny, and listed by a few tasks for each core.

    By default Spark gives a task at most 32 files, and lists the files of a micro-batch by up to 10,000 tasks. Tiny tasks
    then take longer than the files, and each reports to the driver. The hosts that hold each file are not asked for, since a
    task reads files of many hosts; they would make up much of the list.
    """
    return settings(spark, {
        "spark.sql.files.openCostInBytes": str(64 * 1024),
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
    })


def stream_text_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(file_uri, text)``: each new file at any depth under ``folder``, read whole, once."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", True)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(folder)
    return files.select(F.col("path").alias("file_uri"), F.col("content").cast("string").alias("text"))
