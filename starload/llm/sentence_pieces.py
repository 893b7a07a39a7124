"""Token ids of texts by a SentencePiece vocabulary of the merge type, and texts of token ids.

A text starts as single characters. An agenda holds each pair of neighbours whose join is in the vocabulary, best score first
and leftmost first among equals; its top is merged, and the pairs that this makes join the agenda, until it is empty. Characters that are
not in the vocabulary become one piece for each of their bytes. Texts share most of their words, so each is cut where no piece of the vocabulary could
join it again, and a part's ids are kept. The new parts of every Arrow batch are encoded by the sentencepiece library too, and compared.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain
from operator import add

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.tables import read

#: What the library writes for a space.
SPACE = "▁"
#: Spaces, then punctuation and the like, then letters and digits.
_PART = re.compile(rf"{SPACE}*(?:[^\w{SPACE}]|_)*[^\W_]*")


def merge_pairs(text: str, order: Mapping[str, float]) -> list[str]:
    """Merge neighbouring symbols of ``text``, least ``order`` first, until no two neighbours join to a symbol that has one."""
    symbols, count = list(text), len(text)
    agenda = [(order[pair], i, pair) for i, pair in enumerate(map(add, text, text[1:])) if pair in order]
    if not agenda:
        return symbols
    heapify(agenda)
    before, after = list(range(-1, count - 1)), list(range(1, count + 1))
    symbols.append("")
    while agenda:
        _, left, joined = heappop(agenda)
        right = after[left]
        if not symbols[left] or symbols[left] + symbols[right] != joined:
            continue  # one of the two was merged with another neighbour since
        symbols[left], symbols[right] = joined, ""
        after[left] = right = after[right]
        if right < count:
            before[right] = left
            pair = joined + symbols[right]
            if pair in order:
                heappush(agenda, (order[pair], left, pair))
        left = before[left]
        if left >= 0:
            pair = symbols[left] + joined
            if pair in order:
                heappush(agenda, (order[pair], left, pair))
    return [s for s in symbols if s]


class PieceEncoder:
    """Ids of texts by a model file, with the ids of up to ``most_characters`` of parts kept."""

    def __init__(self, path: str, most_characters: int = 5_000_000):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        self.bytes = {self.library.id_to_piece(i): i for i in ids if self.library.is_byte(i)}
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.ids = {self.library.id_to_piece(i): i for i in ids if i not in special}
        self.order = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        #: Pieces that a cut would part; texts that hold one are not cut.
        self.uncut = [piece for piece in self.ids if not _PART.fullmatch(piece)]
        self.most_characters, self.characters = most_characters, 0
        self.known, self.corrected = {}, set()

    def _unknown(self, symbol: str) -> list[int]:
        return [self.bytes[f"<0x{b:02X}>"] for b in symbol.encode()] if self.bytes else [self.library.unk_id()]

    def merge(self, text: str) -> list[int]:
        """The ids of a text that is already normalised, by merging its characters."""
        pieces = merge_pairs(text, self.order)
        try:
            return [self.ids[piece] for piece in pieces]
        except KeyError:
            return list(chain.from_iterable([self.ids[p]] if p in self.ids else self._unknown(p) for p in pieces))

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts, and compare with what the library makes of them after a letter."""
        letter = self.library.encode("a")
        for part, right in zip(parts, self.library.encode(["a" + p for p in parts], num_threads=1), strict=True):
            ids = self.merge(part)
            if letter + ids != right:
                self.corrected.add(part)
            self.known[part] = tuple(ids)
            self.characters += len(part)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """The ids of each text, and whether the library agrees on all its parts; if not, they are the library's own."""
        if self.characters > self.most_characters:
            self.known, self.corrected, self.characters = {}, set(), 0
        normal = map(self.library.normalize, texts)
        cut = [[t] if any(piece in t for piece in self.uncut) else _PART.findall(t) for t in normal]
        self._learn(list(set().union(*cut).difference(self.known)))
        found = [list(chain.from_iterable(map(self.known.__getitem__, parts))) for parts in cut]
        agreed = [self.corrected.isdisjoint(parts) for parts in cut] if self.corrected else [True] * len(texts)
        for i in (i for i, right in enumerate(agreed) if not right):
            found[i] = self.library.encode(texts[i])
        return found, agreed


@lru_cache(1)
def shared_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process, so that parts stay known from task to task."""
    return PieceEncoder(path)


def _slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose ``column`` takes about so many bytes."""
    rows = max(1, int(batch.num_rows * most_bytes / max(batch[column].nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _id_lists(ids: pa.ListArray) -> list[list[int]]:
    """The lists of an array, empty for null. Its values are converted at once, since ``to_pylist`` takes them one by one."""
    values = ids.flatten().to_numpy(zero_copy_only=False).tolist()
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_pylist()
    return [values[end - size : end] for size, end in zip(sizes, accumulate(sizes))]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """The ids of every whole text, without begin or end ids.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``ids`` and ``agreed``: whether the agenda gave what
    the library gives. Where it did not, ``ids`` are the library's. A null or empty text has no ids.
    Rows come back one for one, also where they repeat or lack a doc_id.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model)
        for batch in batches:
            for rows in _slices(batch, "text", 4_000_000):
                found, agreed = encoder.encode([t or "" for t in rows["text"].to_pylist()])
                ids = pa.array(found, pa.list_(pa.int32()))
                yield pa.record_batch([rows["doc_id"], ids, pa.array(agreed, pa.bool_())], names=["doc_id", "ids", "agreed"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, agreed boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add the ``text`` that the library makes of ``ids``; null or no ids make an empty text. Other columns stay."""
    schema = encoded.select("*", F.lit("").alias("text")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = shared_encoder(model).library
        for batch in batches:
            for rows in _slices(batch, "ids", 4_000_000):
                texts = library.decode(_id_lists(rows["ids"]), num_threads=1)
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, "text"])

    return encoded.mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode and decode all ``documents``: the number of ids, and digests of the ids and of the decoded text.

    ``model`` is a file of the sentencepiece library; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "agreed",
    )
