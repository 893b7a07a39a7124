"""The warehouse: typed Parquet tables registered in the Spark catalog.

Each table is registered under a database of its own, so a later session can
open the same tables by name again (``Warehouse.open``).  This module is the
only one that writes tables.

A table's rows live in the folder of its current version: ``<root>/<table
name>`` at first, ``<root>/<table name>-v<n>`` after n overwrites.  An overwrite
writes the new version's folder, then marks it under ``<root>/_versions`` and
points the catalog at it, and only then empties the old one.  Whatever fails,
the table reads whole: the old rows before the mark, the new ones after it.

* ``create`` / ``create_missing`` - ``CREATE TABLE IF NOT EXISTS``.
* ``drop`` - empties the table's files, then drops its catalog entry (a
  table with an explicit location keeps its files on ``DROP``).
* ``append`` - binds a frame to the table's columns by position, casts to the
  declared types, checks required columns and appends.  The check runs in
  the same job as the write, so a failing append leaves the table unchanged.
  Rows appended as a named batch replace what an earlier attempt left of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.operators.guards import require_not_null
from starload.schemas import TableSpec


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "starload",
        specs: Sequence[TableSpec] = schemas.ALL_TABLES,
        side_tables: Sequence[TableSpec] = schemas.SIDE_TABLES,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.specs = {spec.name: spec for spec in specs}
        self.side = {spec.name: spec for spec in side_tables}
        self._pointed: dict[str, str] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'"
        )

    # -- naming -----------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}-v{version}" if version else f"{self.root}/{name}"

    def version(self, name: str) -> int:
        """How often the table was overwritten."""
        marks, fs = self._path(f"{self.root}/_versions/{name}-v*")
        return max((int(mark.getPath().getName().rpartition("-v")[2]) for mark in fs.globStatus(marks) or []), default=0)

    def location(self, name: str) -> str:
        """The folder of the table's current version."""
        return self._folder(name, self.version(name))

    def spec(self, name: str) -> TableSpec:
        return self.specs[name] if name in self.specs else self.side[name]

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    # -- table management -------------------------------------------------
    def create(self, name: str) -> bool:
        """Create the table if it is absent; returns whether it was created."""
        if self.exists(name):
            return False
        location = self.location(name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({self.spec(name).ddl()}) "
            f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION '{location}'"
        )
        path, fs = self._path(location)
        fs.mkdirs(path)
        self._pointed[name] = location
        return True

    def create_missing(self, names: Iterable[str] | None = None) -> list[str]:
        """Create every absent table, leaving existing ones and their rows untouched."""
        return [n for n in (names or self.specs) if self.create(n)]

    def open(self) -> None:
        """Register the tables of an earlier session from their folders; a missing folder is an error."""
        missing = [name for name in self.specs if not self.exists(name) and not self._has_files(name)]
        if missing:
            raise FileNotFoundError(f"{self.root} has no folder for {', '.join(missing)}")
        for name in self.specs:
            if not self.create(name):
                self._point(name)

    def _point(self, name: str) -> None:
        """Point the catalog at the table's current version."""
        location = self.location(name)
        if self._pointed.get(name) != location:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self._pointed[name] = location

    def _path(self, location: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(location)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _has_files(self, name: str) -> bool:
        path, fs = self._path(self.location(name))
        return fs.exists(path)

    def _empty(self, name: str, version: int) -> None:
        """Leave no rows in the folder of a version."""
        empty = self.spark.createDataFrame([], self.spec(name).schema)
        empty.write.mode("overwrite").parquet(self._folder(name, version))

    def drop(self, name: str) -> None:
        """Drop the table and its rows (nothing to do when neither exists)."""
        if not self.exists(name) and not self._has_files(name):
            return
        self._empty(name, self.version(name))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self._pointed.pop(name, None)

    def drop_all(self) -> None:
        for name in self.specs:
            self.drop(name)

    def reset(self) -> None:
        """Drop every table, then create them empty."""
        self.drop_all()
        self.create_missing()

    # -- reading and writing ----------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Bind ``df`` to the table's columns by position and cast to the declared types."""
        spec = self.spec(name)
        if len(df.columns) != len(spec.columns):
            raise ValueError(
                f"{name} takes {len(spec.columns)} columns, got {len(df.columns)}: {df.columns}"
            )
        bound = df.toDF(*spec.columns)
        return bound.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])

    def _checked(self, name: str, df: DataFrame) -> DataFrame:
        return require_not_null(self.conform(name, df), self.spec(name).required, table=name)

    def append(self, name: str, df: DataFrame, batch: str | None = None) -> None:
        """Add rows to the table. With ``batch``, they take the place of rows added under that name before.

        An overwrite of the table ends its batches: their rows are then like all others.
        """
        self.create(name)
        self._point(name)
        rows = self._checked(name, df)
        if batch is None:
            rows.write.insertInto(self.qualified(name))
        else:
            rows.write.mode("overwrite").parquet(self._batch_folder(name, batch))
        self.spark.catalog.refreshTable(self.qualified(name))

    def _batch_folder(self, name: str, batch: str) -> str:
        return f"{self.location(name)}/batch-{hashlib.sha256(batch.encode()).hexdigest()[:16]}"

    def batch(self, name: str, batch: str) -> DataFrame:
        """The rows added under that name."""
        path, fs = self._path(self._batch_folder(name, batch))
        schema = self.spec(name).schema
        return self.spark.read.schema(schema).parquet(path.toString()) if fs.exists(path) else self.spark.createDataFrame([], schema)

    def without_batch(self, name: str, batch: str) -> DataFrame:
        """The table's rows, except those added under that name."""
        folder = self._batch_folder(name, batch).rpartition("/")[2]
        return self.table(name).where(~F.contains("_metadata.file_path", F.lit(f"/{folder}/")))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the table's rows, by rows computed from (possibly) itself."""
        self.create(name)
        old = self.version(name)
        self._checked(name, df).write.mode("overwrite").parquet(self._folder(name, old + 1))
        self._switch(name, old + 1)
        self._empty(name, old)

    def _switch(self, name: str, version: int) -> None:
        """Make a version that is written whole the current one."""
        mark, fs = self._path(f"{self.root}/_versions/{name}-v{version}")
        fs.mkdirs(mark.getParent())
        fs.create(mark, True).close()
        self._point(name)
        self.spark.catalog.refreshTable(self.qualified(name))

    def empty_old_version(self, name: str) -> None:
        """Empty the version before the current one, which an interrupted overwrite leaves."""
        if current := self.version(name):
            self._empty(name, current - 1)

    def count(self, name: str) -> int:
        return self.table(name).count()

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """``(table_name, row_count)`` for the named tables (all by default)."""
        frames = [
            self.table(n).select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            for n in (names or self.specs)
        ]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out
