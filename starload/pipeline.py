"""The star-schema load job.

Steps, each a separate all-or-nothing write:

1. ``reset`` - drop and recreate the seven tables.
2. ``stage_events`` - load activity-log JSON (any depth under a folder)
   through the fixed key-to-column mapping into ``staging_events``; one bad
   record fails the load and leaves staging unchanged.
3. ``stage_songs`` - load song JSON by matching keys to column names into
   ``staging_songs``, cutting strings to 256 bytes and skipping bad records
   within a budget of 250.
4. ``populate`` - append to songplays, users, songs, artists and time, in that
   order, only rows whose keys the targets do not hold yet.

The first failure stops the run; earlier tables keep their rows and later
ones are not attempted.  Re-running ``populate`` on unchanged staging appends
nothing (except plays whose ``ts`` is NULL, which no stored key can equal).

Command line::

    python -m starload.pipeline --log-data DIR --song-data DIR --warehouse DIR

``merge_song_catalog``, ``merge_user_levels`` and ``write_level_history`` keep
dimensions up to date where appending new keys is not enough.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starload import schemas
from starload.operators import star
from starload.operators.merge import merge_songs
from starload.operators.recordings import one_row_per_play, recordings
from starload.plans.sessions import upsert_user_levels_of, user_level_history_of
from starload.session import ensure_checkpoint_dir, tables_sized_as_rows
from starload.sources.json_files import many_small_files, read_json_lines, read_lines
from starload.sources.json_load import (
    ERROR,
    LoadError,
    apply_error_budget,
    column_paths,
    fail_on_error,
    parse_records,
)
from starload.warehouse import Warehouse

CANCELLED_PAGE = "Cancellation Confirmation"
POSITION = ("file_path", "line_no", "record_no")


def parse_log_lines(lines: DataFrame, paths: Sequence[str] = schemas.LOG_JSON_PATHS) -> DataFrame:
    """Activity-log lines mapped to staging_events columns, with ``_error``; the n-th path fills the n-th column."""
    return parse_records(
        lines,
        schemas.STAGING_EVENTS.schema,
        paths,
        max_bytes=schemas.MAX_STRING_BYTES,
        truncate=False,
        keep=[c for c in POSITION if c in lines.columns],
    )


def parse_song_lines(lines: DataFrame) -> DataFrame:
    """Song records mapped by key name to staging_songs columns, strings cut to 256 bytes."""
    return parse_records(
        lines,
        schemas.STAGING_SONGS.schema,
        column_paths(schemas.STAGING_SONGS.schema),
        max_bytes=schemas.MAX_STRING_BYTES,
        truncate=True,
        keep=[c for c in POSITION if c in lines.columns],
    )


def stage_events_with_quarantine(
    wh: Warehouse,
    folder: str,
    relative_to: str | None = None,
    mode: str = "append",
    paths: Sequence[str] = schemas.LOG_JSON_PATHS,
    multiline: bool = False,
    batch: str | None = None,
) -> DataFrame:
    """Stage valid activity-log lines and set every invalid line aside with its reason.

    Valid lines are appended to staging_events; invalid ones (not an object, a
    value that does not convert, a string over 256 bytes) go to
    ``staging_events_quarantine``.  Blank lines go to neither.  Returns the
    quarantined lines of this load.  ``paths``, ``multiline`` and ``batch`` are those of ``stage_events``.
    """
    return stage_lines_with_quarantine(wh, read_json_lines(wh.spark, folder, relative_to, multiline=multiline), mode, paths, batch)


def stage_lines_with_quarantine(
    wh: Warehouse, lines: DataFrame, mode: str = "append", paths: Sequence[str] = schemas.LOG_JSON_PATHS, batch: str | None = None
) -> DataFrame:
    """The same for lines with their ``file_path`` and ``line_no``."""
    from pyspark import StorageLevel
    from pyspark.sql import functions as F

    parsed = parse_log_lines(lines, paths).persist(StorageLevel.MEMORY_AND_DISK)
    good = parsed.where(F.col(ERROR).isNull()).select(*schemas.STAGING_EVENTS.columns)
    bad = parsed.where(F.col(ERROR).isNotNull()).select(
        "file_path", "line_no", F.col(f"{ERROR}.reason").alias("reason"), F.col(f"{ERROR}.column_name").alias("column_name")
    )
    try:
        _stage(wh, "staging_events", good, mode, batch)
        wh.append("staging_events_quarantine", bad, batch)
    finally:
        parsed.unpersist()
    return bad


def stage_events(
    wh: Warehouse,
    folder: str,
    mode: str = "append",
    paths: Sequence[str] = schemas.LOG_JSON_PATHS,
    multiline: bool = False,
    batch: str | None = None,
) -> None:
    """Load every activity-log file under ``folder``; any bad line fails the whole load.

    ``paths`` are the JSON paths that fill the columns, in their order. With ``multiline``, a
    record is an object that may go over several lines. Rows of a named ``batch`` replace those that an
    earlier attempt appended under that name.
    """
    parsed = parse_log_lines(read_lines(wh.spark, folder, multiline), paths)
    rows = fail_on_error(parsed, schemas.STAGING_EVENTS.columns, what="log line")
    _stage(wh, "staging_events", rows, mode, batch)


@dataclass
class SongLoad:
    bad_records: int
    failed: bool
    rejects: DataFrame


def stage_songs(
    wh: Warehouse,
    folder: str,
    relative_to: str | None = None,
    mode: str = "append",
    max_errors: int = schemas.SONG_ERROR_BUDGET,
    batch: str | None = None,
) -> SongLoad:
    """Load every song file under ``folder``, skipping bad records within ``max_errors``.

    Raises ``LoadError`` (staging unchanged) when ``max_errors`` or more
    records are bad.
    """
    from pyspark.sql import functions as F

    with many_small_files(wh.spark):
        parsed = parse_song_lines(read_json_lines(wh.spark, folder, relative_to))
        result = apply_error_budget(parsed, schemas.STAGING_SONGS.columns, max_errors)
    rejects = result.rejects.select(
        "file_path",
        F.col("record_no").cast("int"),
        F.col(f"{ERROR}.reason").alias("reason"),
        F.col(f"{ERROR}.column_name").alias("column_name"),
        F.lit(result.failed).alias("load_failed"),
    )
    try:
        wh.append("staging_songs_rejects", rejects, batch)
        report = SongLoad(result.bad_records, result.failed, wh.table("staging_songs_rejects"))
        if result.failed:
            raise LoadError(f"song load: {result.bad_records} bad records, budget {max_errors}")
        _stage(wh, "staging_songs", result.good, mode, batch)
    finally:
        result.release()
    return report


def _stage(wh: Warehouse, name: str, rows: DataFrame, mode: str, batch: str | None = None) -> None:
    if mode == "append":
        wh.append(name, rows, batch)
    elif mode == "overwrite":
        wh.overwrite(name, rows)
    else:
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")


def load_staging(wh: Warehouse, events: DataFrame, songs: DataFrame, mode: str = "append") -> None:
    """Stage already-parsed event and song frames (append by default, as the loads do)."""
    _stage(wh, "staging_events", events, mode)
    _stage(wh, "staging_songs", songs, mode)


# Builders of the five star tables, in load order.
def _songplays(wh: Warehouse) -> DataFrame:
    return star.build_songplays(wh.table("staging_events"), wh.table("staging_songs"), wh.table("songplays"))


def _users(wh: Warehouse) -> DataFrame:
    return star.build_users(wh.table("staging_events"), wh.table("users"))


def _songs(wh: Warehouse) -> DataFrame:
    return star.build_songs(wh.table("staging_songs"), wh.table("songs"))


def _artists(wh: Warehouse) -> DataFrame:
    return star.build_artists(wh.table("staging_songs"), wh.table("artists"))


def _time(wh: Warehouse) -> DataFrame:
    return star.build_time(wh.table("staging_events"), wh.table("time"))


LOADS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "songplays": _songplays,
    "users": _users,
    "songs": _songs,
    "artists": _artists,
    "time": _time,
}


def load_table(wh: Warehouse, name: str) -> int:
    """Append the new rows of one star table; returns the number of rows appended."""
    before = wh.count(name)
    with tables_sized_as_rows(wh.spark):
        wh.append(name, LOADS[name](wh))
    return wh.count(name) - before


def append_new(wh: Warehouse, name: str) -> DataFrame:
    """Append the new rows of one star table and return exactly the rows appended.

    The rows are materialised (checkpointed) before the append, because
    evaluating the builder again afterwards would compare against the filled
    target and find nothing new.
    """
    ensure_checkpoint_dir(wh.spark)
    rows = wh.conform(name, LOADS[name](wh))
    from starload.operators.guards import require_not_null

    rows = require_not_null(rows, wh.spec(name).required, table=name).checkpoint(eager=True)
    wh.append(name, rows)
    return rows


def merge_song_catalog(wh: Warehouse, folder: str, relative_to: str | None = None) -> DataFrame:
    """Update known songs from the song files under ``folder`` and insert new ones.

    Bad records are left out. Returns the ``songs`` table after the merge, with the ``source`` of each row.
    """
    ensure_checkpoint_dir(wh.spark)
    with many_small_files(wh.spark):
        parsed = parse_song_lines(read_json_lines(wh.spark, folder, relative_to))
        merged = merge_songs(parsed.where(parsed[ERROR].isNull()), wh.table("songs")).checkpoint()
    wh.overwrite("songs", merged.select(*schemas.SONGS.columns))
    return merged


def merge_user_levels(wh: Warehouse) -> DataFrame:
    """Give each user of the staged plays the attributes of their latest play, and insert new users.

    Returns the ``users`` table after the merge, one row per user, with a ``changed`` mark.
    """
    ensure_checkpoint_dir(wh.spark)
    merged = upsert_user_levels_of(wh.table("staging_events"), wh.table("users")).checkpoint()
    wh.overwrite("users", merged.select(*schemas.USERS.columns))
    return merged


def write_level_history(wh: Warehouse) -> DataFrame:
    """Write ``user_level_history`` from the staged events, in place of what it held, and return it."""
    wh.overwrite("user_level_history", user_level_history_of(wh.table("staging_events")))
    return wh.table("user_level_history")


def erase_cancelled_users(wh: Warehouse) -> DataFrame:
    """Remove every user who cancelled their account from the staged events, the fact and the users.

    Returns the erased ``user_id``s with the number of rows that left each table. The staged events, which tell who
    cancelled, are rewritten last: after a failure, the next call finishes the work.
    """
    from pyspark.sql import functions as F

    ensure_checkpoint_dir(wh.spark)
    removed_from = {"songplays": "songplays_removed", "users": "users_removed", "staging_events": "events_removed"}
    cancelled = wh.table("staging_events").where(F.col("page") == CANCELLED_PAGE).select("user_id").distinct()
    held = [wh.table(name).select("user_id", F.lit(name).alias("name")) for name in removed_from]
    erased = (
        held[0].union(held[1]).union(held[2])
        .join(cancelled, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(*(F.count_if(F.col("name") == name).alias(column) for name, column in removed_from.items()))
        .select("user_id", "events_removed", "songplays_removed", "users_removed")
        .checkpoint()
    )
    for name in removed_from:
        wh.empty_old_version(name)
    if not erased.isEmpty():
        for name in removed_from:
            kept = wh.table(name).join(erased.select("user_id"), "user_id", "left_anti")
            wh.overwrite(name, kept.select(*wh.spec(name).columns))
    return erased


def restate_songplays(wh: Warehouse) -> DataFrame:
    """Rewrite the fact so that it holds each play once, and return it.

    Repeated log rows, repeated catalogue rows and songs issued again under another id multiply plays as they are loaded. Song ids belong
    to one recording if ``staging_songs`` names them with the same title, artist and duration, also by way of a third id. Rows of one play
    agree in all columns but ``songplay_id`` and ``artist_id``, with the recording in place of the song; NULLs are equal. The row with the
    least ``songplay_id`` stays, and takes the least ``song_id`` of its recording. A song without a known twin is a recording of its own.
    """
    wh.overwrite("songplays", one_row_per_play(wh.table("songplays"), recordings(wh.table("staging_songs"))))
    return wh.table("songplays")


def populate(wh: Warehouse, tables: Sequence[str] = tuple(LOADS)) -> dict[str, int]:
    """Run the table loads in order, stopping at the first failure (which propagates)."""
    return {name: load_table(wh, name) for name in tables}


def load_delivery(wh: Warehouse, log_folder: str, song_folder: str | None = None) -> dict[str, int]:
    """Add newly delivered files to staging, and what is new in staging to the five tables.

    Returns the number of rows appended to each table. The tables must exist and keep their rows; the first failure
    propagates. Staged rows are batches named after their folders, so repeating a failed delivery does not stage them twice.
    """
    wh.open()
    staged = {"staging_events": log_folder, "staging_songs": song_folder}
    stage_events(wh, log_folder, batch=log_folder)
    if song_folder is not None:
        stage_songs(wh, song_folder, batch=song_folder)
    return {name: wh.batch(name, folder).count() if folder else 0 for name, folder in staged.items()} | populate(wh)


@dataclass
class RunResult:
    appended: dict[str, int] = field(default_factory=dict)
    failed_step: str | None = None
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.failed_step is None


def run(
    wh: Warehouse,
    log_folder: str,
    song_folder: str,
    relative_to: str | None = None,
    max_errors: int = schemas.SONG_ERROR_BUDGET,
    reset: bool = False,
    log_paths: Sequence[str] = schemas.LOG_JSON_PATHS,
    multiline: bool = False,
    mode: str = "overwrite",
) -> RunResult:
    """Stage events then songs, then add what is new to the five tables; stop at the first failure.

    The staging tables hold this run's files only, unless ``mode`` is ``append``; records staged twice match twice. The five tables keep
    their rows, and absent ones are created. ``reset`` empties all tables first. ``log_paths`` and ``multiline`` are
    those of ``stage_events``.
    """
    result = RunResult()
    steps: list[tuple[str, Callable[[], object]]] = [
        ("tables", wh.reset if reset else wh.create_missing),
        ("staging_events", lambda: stage_events(wh, log_folder, mode, log_paths, multiline)),
        ("staging_songs", lambda: stage_songs(wh, song_folder, relative_to, mode=mode, max_errors=max_errors)),
    ]
    return _run_steps(steps + _load_steps(wh, result), result)


def run_loads(wh: Warehouse) -> RunResult:
    """Add to the five tables what is new in staging as it is, for instance after bad input was mended."""
    result = RunResult()
    return _run_steps([("tables", wh.create_missing), *_load_steps(wh, result)], result)


def _load_steps(wh: Warehouse, result: RunResult) -> list[tuple[str, Callable[[], object]]]:
    return [(name, (lambda n=name: result.appended.__setitem__(n, load_table(wh, n)))) for name in LOADS]


def _run_steps(steps: list[tuple[str, Callable[[], object]]], result: RunResult) -> RunResult:
    for name, step in steps:
        try:
            step()
        except Exception as exc:  # the run reports the failing step instead of raising
            result.failed_step, result.error = name, f"{type(exc).__name__}: {exc}"
            break
    return result


def read_json_paths(spark: SparkSession, file: str) -> list[str]:
    """The paths that a mapping file lists, in column order: ``{"jsonpaths": ["$['artist']", ...]}``."""
    return json.loads(spark.read.text(file, wholetext=True).first().value)["jsonpaths"]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--log-data", help="folder of activity-log JSON files")
    parser.add_argument("--song-data", help="folder of song JSON files")
    parser.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    parser.add_argument("--database", default="starload", help="catalog database of the tables")
    parser.add_argument("--max-errors", type=int, default=schemas.SONG_ERROR_BUDGET)
    parser.add_argument("--log-json-paths", help="file mapping log keys to columns: {\"jsonpaths\": [...]}")
    parser.add_argument("--multiline", action="store_true", help="log records may go over several lines")
    parser.add_argument("--reset", action="store_true", help="empty all tables before the load")
    parser.add_argument("--append", action="store_true", help="keep what the staging tables hold")
    parser.add_argument("--only", choices=("tables", "loads"), help="create the absent tables, or fill the five tables from staging, and stop")
    args = parser.parse_args(argv)
    if not args.only and not (args.log_data and args.song_data):
        parser.error("--log-data and --song-data are required, unless --only is given")
    if spark is None:
        from starload.session import build_session

        spark = build_session("starload-pipeline")
    wh = Warehouse(spark, args.warehouse, args.database)
    paths = read_json_paths(spark, args.log_json_paths) if args.log_json_paths else schemas.LOG_JSON_PATHS
    if args.only:
        if args.reset:
            wh.reset()
        wh.create_missing()
        result = run_loads(wh) if args.only == "loads" else RunResult()
    else:
        result = run(
            wh, args.log_data, args.song_data, max_errors=args.max_errors, reset=args.reset, log_paths=paths, multiline=args.multiline,
            mode="append" if args.append else "overwrite",
        )
    for row in wh.row_counts().collect():
        print(f"{row.table_name}\t{row.row_count}")
    if not result.ok:
        print(f"failed at {result.failed_step}: {result.error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
