"""Token ids of a corpus in compact binary files.

A file holds the ids of consecutive documents as blocks of 256. Each block stores its least value, its other values
less that minimum in as many bits as a chosen share of them needs (patched frame of reference), and the high bits of
the few larger ones in a list of exceptions. Layout, all little-endian:

- each block: ``minimum u32, width u8, exceptions u16``; ``4 * width`` packed words ``u64``; then the exceptions'
  places ``u8`` and high bits ``u32``
- byte position of each block ``u64``
- for each document its id ``i64``, a byte that says whether it has one, and its token count ``u64``
- trailer: number of ids, of blocks and of documents ``u64``, and the mark ``PFORTOK1``
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.files import new_file, open_store
from starload.llm.tables import read, store
from starload.session import work_dir

BLOCK = 256
MARK = b"PFORTOK1"
_LANES = 64


class TokenEncoder:
    """Ids of texts by a ``tokenizers`` file, with the ids of words seen before kept.

    The tokenizer lower-cases, splits at white space and never merges across it, so ids of a text are those of
    its words. Texts in which that might not hold (control characters that count as white space only here, special
    tokens, letters whose lower case depends on their place) are encoded whole.
    """

    _WHOLE = ("<|", "\x1c", "\x1d", "\x1e", "\x1f", "Σ", "İ")

    def __init__(self, path: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most_words, self.words = Tokenizer.from_file(path), most_words, {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 16-bit integers."""
        if any(mark in text for mark in self._WHOLE):
            return self._encode(text)
        words, known = text.lower().split(), self.words
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > self.most_words:
            known.clear()
        for word in words:
            if word not in known:
                stem, end = word[:-1], word[-1]
                if end in ",." and stem.isalpha():
                    for part in (stem, end):
                        if part not in known:
                            known[part] = self._encode(part)
                    known[word] = known[stem] + known[end]
                else:
                    known[word] = self._encode(word)
        return b"".join(map(known.__getitem__, words))


@lru_cache(1)
def shared_encoder(path: str) -> TokenEncoder:
    """One encoder for all tasks of a worker process, so that words stay known from task to task."""
    return TokenEncoder(path)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values of ``width`` bits each, as ``width`` words of 64 bits."""
    out = np.zeros((len(values), width), np.uint64)
    for lane in range(_LANES if width else 0):
        word, shift = divmod(lane * width, 64)
        out[:, word] |= values[:, lane] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= values[:, lane] >> np.uint64(64 - shift)
    return out


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(words), _LANES), np.uint64)
    for lane in range(_LANES):
        word, shift = divmod(lane * width, 64)
        out[:, lane] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, lane] |= words[:, word + 1] << np.uint64(64 - shift)
    return out & np.uint64((1 << width) - 1)


def encode_blocks(ids: np.ndarray, percentile: float = 90) -> list[bytes]:
    """Blocks of 256 ids each; the last one is filled up with its own last id."""
    count = -(-len(ids) // BLOCK)
    table = np.pad(ids.astype(np.uint64), (0, count * BLOCK - len(ids)), "edge").reshape(count, BLOCK)
    least = table.min(1)
    table -= least[:, None]
    bits = np.frexp(table.astype(np.float64))[1].astype(np.uint8)
    place = min(BLOCK - 1, int(BLOCK * percentile / 100))
    widths = np.partition(bits, place, axis=1)[:, place]
    out: list[bytes] = [b""] * count
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        values = table[at]
        packed = _pack((values & np.uint64((1 << width) - 1)).reshape(-1, _LANES), width).reshape(len(at), -1)
        high = (values >> np.uint64(width)).astype("<u4")
        for i, row, words, rest in zip(at.tolist(), least[at].tolist(), packed, high, strict=True):
            odd = np.flatnonzero(rest)
            head = np.uint32(row).tobytes() + bytes([width]) + np.uint16(len(odd)).tobytes()
            out[i] = head + words.tobytes() + odd.astype(np.uint8).tobytes() + rest[odd].tobytes()
    return out


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    byte = lambda offset: raw[starts + offset].astype(np.uint64)
    least = byte(0) | byte(1) << np.uint64(8) | byte(2) << np.uint64(16) | byte(3) << np.uint64(24)
    widths, odd = raw[starts + 4], (byte(5) | byte(6) << np.uint64(8)).astype(np.int64)
    table = np.zeros((len(starts), BLOCK), np.uint64)
    for width in np.unique(widths[widths > 0]).tolist():
        at, size = np.flatnonzero(widths == width), 32 * width
        packed = raw[(starts[at] + 7)[:, None] + np.arange(size)].reshape(-1, 8 * width).copy()
        table[at] = _unpack(packed.view("<u8").reshape(-1, width), width).reshape(len(at), BLOCK)
    for i in np.flatnonzero(odd).tolist():
        at, n, width = int(starts[i]) + 7 + 32 * int(widths[i]), int(odd[i]), int(widths[i])
        high = np.frombuffer(data, "<u4", n, at + n).astype(np.uint64)
        table[i, raw[at : at + n]] |= high << np.uint64(width)
    return (table + least[:, None]).ravel()


class TokenWriter:
    """Writes one file, a bounded number of ids at a time."""

    def __init__(self, uri: str, hold: int = 1 << 19):
        system, path = open_store(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.hold = system.open_output_stream(path), hold // BLOCK * BLOCK
        self.parts, self.held, self.ids, self.at = [], 0, 0, 0
        self.starts, self.docs, self.counts = [], [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.counts.append(len(ids))
        self.parts.append(ids)
        self.held += len(ids)
        self.ids += len(ids)
        if self.held >= self.hold:
            held = np.concatenate(self.parts)
            whole = len(held) // BLOCK * BLOCK
            self._write(held[:whole])
            self.parts, self.held = [held[whole:]], len(held) - whole

    def _write(self, ids: np.ndarray) -> None:
        if len(ids):
            blocks = encode_blocks(ids)
            sizes = np.array([len(b) for b in blocks])
            self.starts.append(self.at + np.cumsum(sizes) - sizes)
            self.at += int(sizes.sum())
            self.out.write(b"".join(blocks))

    def close(self) -> None:
        self._write(np.concatenate(self.parts) if self.parts else np.zeros(0, np.uint32))
        starts = np.concatenate(self.starts) if self.starts else np.zeros(0, np.int64)
        self.out.write(starts.astype("<u8").tobytes())
        self.out.write(np.array([d or 0 for d in self.docs], "<i8").tobytes())
        self.out.write(bytes(d is not None for d in self.docs))
        self.out.write(np.array(self.counts, "<u8").tobytes())
        self.out.write(np.array([self.ids, len(starts), len(self.docs)], "<u8").tobytes() + MARK)
        self.out.close()


def read_documents(uri: str, blocks_at_once: int = 2048) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a file with its ids, in order; only some blocks are in memory at a time."""
    system, path = open_store(uri)
    with system.open_input_file(path) as file:
        size = file.size()
        file.seek(size - 32)
        trailer = file.read(32)
        if trailer[24:] != MARK:
            raise ValueError(f"{uri} is not a complete token file")
        total, blocks, docs = np.frombuffer(trailer[:24], "<u8").astype(np.int64).tolist()
        index = size - 32 - 17 * docs - 8 * blocks
        file.seek(index)
        starts = np.frombuffer(file.read(8 * blocks), "<u8").astype(np.int64)
        names = np.frombuffer(file.read(8 * docs), "<i8")
        named = np.frombuffer(file.read(docs), np.uint8)
        counts = np.frombuffer(file.read(8 * docs), "<u8").astype(np.int64)
        ends = np.append(starts[1:], index)
        rest, block = np.zeros(0, np.uint32), 0
        for name, known, count in zip(names.tolist(), named.tolist(), counts.tolist(), strict=True):
            parts, have = [rest], len(rest)
            while have < count:
                last = min(block + blocks_at_once, blocks)
                file.seek(int(starts[block]))
                data = file.read(int(ends[last - 1] - starts[block]))
                ids = decode_blocks(data, starts[block:last] - starts[block])
                ids = ids[: total - block * BLOCK].astype("<u4")
                parts.append(ids)
                have, block = have + len(ids), last
            held = np.concatenate(parts) if len(parts) > 1 else rest
            yield (name if known else None), held[:count]
            rest = held[count:]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode every text and write the ids in ascending doc_id order, one file per partition.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty, and each document ends
    with ``end_id``. Rows without doc_id come first; rows that repeat a doc_id follow each other in the order of
    their texts. Returns the list of files: ``part`` (their order), ``file`` and ``ids``. It is written before this
    returns, and names only files of tasks that succeeded. An empty table gives an empty list.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, writer, uri = shared_encoder(tokenizer), None, new_file(folder, ".tok")
        end = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                writer = writer or TokenWriter(uri)
                ids = np.frombuffer(encoder.encode(text.as_py() or ""), "<u2").astype("<u4")
                writer.add(doc_id, np.concatenate([ids, end]))
        if writer:
            writer.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": uri, "ids": writer.ids}])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return store(ordered.mapInArrow(write, "part long, file string, ids long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Read token files back: for each document its id, place, length and checksum.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own, and ``ids_crc32`` is the CRC-32 of
    its ids as little-endian unsigned 32-bit integers.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start, rows = row["before"], []
                for doc_id, ids in read_documents(row["file"]):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield _documents(rows)
                        rows = []
                if rows:
                    yield _documents(rows)

    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "file", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("before"))
    return placed.repartitionByRange(max(1, files.count()), "part").mapInArrow(
        scan, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
    return pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def tokenised_documents(
    spark: SparkSession, folder: str, tokenizer: str | None = None, docs: DataFrame | None = None
) -> DataFrame:
    """Write ``documents`` as token files in the shared work folder and read them back.

    ``tokenizer`` is a file of the tokenizers library; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read(spark, folder, "documents") if docs is None else docs
    return read_token_files(write_token_files(docs, tokenizer, work_dir(spark, "token-files")))
