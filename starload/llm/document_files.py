"""Documents kept as files, for jobs that go over the same texts twice without shuffling them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.files import open_store
from starload.session import work_dir

_SCHEMA = "doc_id long, text string"


def write_document_files(docs: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """Write ``doc_id`` and ``text`` to files of at most ``most_rows`` rows, and read them as a table."""
    folder = work_dir(docs.sparkSession, "documents")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.write.option("maxRecordsPerFile", most_rows).option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(_SCHEMA).parquet(folder)


def file_list(paths: dict[int, str], docs: DataFrame) -> DataFrame:
    """The files (``file``, ``path``), each in a partition of its own as far as hashing allows."""
    files = docs.sparkSession.createDataFrame(list(paths.items()), "file long, path string")
    return files.repartitionByRange(max(1, len(paths)), "file")


def read_document_file(path: str) -> Iterator[pa.RecordBatch]:
    """The rows of one file in order, the same batches each time."""
    system, inner = open_store(path)
    with system.open_input_file(inner) as file:
        yield from pq.ParquetFile(file).iter_batches(512, columns=["doc_id", "text"])
