"""Token ids in seekable zstandard files.

A corpus becomes a folder of shards in ascending order of the document
identifier. A shard is a valid zstandard file in the public seekable format:
one independent frame per document (with its own checksum), a skippable frame
with the identifiers, and a trailing seek table that holds each frame's
compressed size, plain size and checksum. A reader looks the document up in the
table and decompresses that frame alone.

Encoding caches the ids of words: where a tokenizer drops white space, a text's
ids are those of its words in a row, so the library only sees each new word once
per task.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickwise.llm.words import find_words, hash_ranges, text_slices

_ID_FRAME, _SEEK_FRAME, _SEEK_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_NO_ID = -(1 << 63)
_SLICE_BYTES = 4 << 20
_MOST_WORDS, _MOST_PIECES, _AT_ONCE = 1_500_000, 200_000, 20_000


class WordEncoder:
    """Ids of texts under a tokenizer that splits at white space and drops it."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content.encode() for token in added]
        probe = "a b\n\tc  d"
        ids = self.tokenizer.encode(probe, add_special_tokens=False).ids
        apart = [i for w in probe.split() for i in self.tokenizer.encode(w, add_special_tokens=False).ids]
        self.splits_words = ids == apart
        parts = self.tokenizer.pre_tokenizer
        fold = self.tokenizer.normalizer
        self.ignores_case = fold is not None and fold.normalize_str("AbZ") == "abz"
        # Words of ASCII letters then need no normalizing or splitting.
        self.keeps_letters = self.ignores_case and parts is not None and [p for p, _ in parts.pre_tokenize_str("abz qrs")] == ["abz", "qrs"]
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted word hashes, with the place of their ids
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.pieces: dict[str, list[int]] = {}

    def _piece_ids(self, piece: str) -> list[int]:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) > _MOST_PIECES:
                self.pieces.clear()
            ids = self.pieces[piece] = [token.id for token in self.model.tokenize(piece)]
        return ids

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        out: list[list[int]] = [[] for _ in words]
        other = []
        for i, word in enumerate(words):
            if self.keeps_letters and word.isascii() and word.isalpha():
                out[i] = self._piece_ids(word.lower())
            else:
                other.append(i)
        if not other:
            return out
        fold, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        joined = " ".join([words[i] for i in other])
        joined = fold.normalize_str(joined) if fold else joined
        ends = np.cumsum([len(w) + 1 for w in joined.split(" ")])
        if len(ends) != len(other) or not parts:  # a word holds other white space
            encoded = self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)
            for i, e in zip(other, encoded):
                out[i] = e.ids
            return out
        pieces = parts.pre_tokenize_str(joined)
        places = np.searchsorted(ends, np.array([begin for _, (begin, _) in pieces], np.int64), "right")
        for place, (piece, _) in zip(places.tolist(), pieces):
            out[other[place]] = out[other[place]] + self._piece_ids(piece)
        return out

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(first row, last row, flat ids, offsets of each row)`` by slices of a string column."""
        for piece in text_slices(column, _SLICE_BYTES):
            n = piece.last - piece.first
            raw = piece.data.tobytes()
            if not self.splits_words or any(s in raw for s in self.special):
                texts = [t or "" for t in column.slice(piece.first, n).to_pylist()]
                lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                yield piece.first, piece.last, np.array([i for x in lists for i in x], np.uint32), np.cumsum([0, *map(len, lists)])
                continue
            words = find_words(piece)
            hashes = hash_ranges(piece.data, words.start, words.end, self.ignores_case)
            if len(self.known) > _MOST_WORDS:
                self._forget()
            distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            at = np.minimum(np.searchsorted(self.known, distinct), max(len(self.known) - 1, 0))
            new = self.known[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
            if new.any():
                index = first[new]
                texts = [raw[a:b].decode() for a, b in zip(words.start[index].tolist(), words.end[index].tolist())]
                found = [self._encode_words(texts[i : i + _AT_ONCE]) for i in range(0, len(texts), _AT_ONCE)]
                lengths = np.array([len(ids) for part in found for ids in part], np.int64)
                ids = np.fromiter((i for part in found for ids in part for i in ids), np.uint32, int(lengths.sum()))
                start = len(self.ids) + np.cumsum(lengths) - lengths
                self.ids = np.concatenate([self.ids, ids])
                order = np.argsort(known := np.concatenate([self.known, distinct[new]]), kind="stable")
                self.known = known[order]
                self.start = np.concatenate([self.start, start])[order]
                self.length = np.concatenate([self.length, lengths])[order]
                at = np.searchsorted(self.known, distinct)
            if not len(distinct):
                yield piece.first, piece.last, np.zeros(0, np.uint32), np.zeros(n + 1, np.int64)
                continue
            length = self.length[at][inverse]
            before = np.cumsum(length) - length
            ids = self.ids[np.repeat(self.start[at][inverse] - before, length) + np.arange(length.sum())]
            per_row = np.bincount(words.row, length, n).astype(np.int64)
            yield piece.first, piece.last, ids, np.concatenate([[0], np.cumsum(per_row)])


_encoders: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a file, kept for the tasks that one Python worker runs in turn."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if ":/" in path else (pafs.LocalFileSystem(), path)


class ShardWriter:
    """Writes one shard: ``add`` documents, then ``close``."""

    def __init__(self, path: str):
        self.files, place = _open(path)
        self.stream = self.files.open_output_stream(place, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        plain = ids.astype("<u4").tobytes()
        frame = self.compressor.compress(plain)
        self.stream.write(frame)
        self.entries.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.doc_ids.append(_NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        names = np.array(self.doc_ids, "<i8").tobytes()
        self.stream.write(struct.pack("<II", _ID_FRAME, len(names)) + names)
        table = np.array(self.entries, "<u4").tobytes()
        self.stream.write(struct.pack("<II", _SEEK_FRAME, len(table) + 9) + table)
        self.stream.write(struct.pack("<IBI", len(self.entries), 0x80, _SEEK_MAGIC))
        self.stream.close()


class ShardReader:
    """Random access to the documents of a shard; each read decompresses one frame."""

    def __init__(self, path: str):
        files, place = _open(path)
        self.file = files.open_input_file(place)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != _SEEK_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = end - 9 - 12 * count
        self.entries = np.frombuffer(self._at(table, 12 * count), "<u4").reshape(count, 3).astype(np.int64)
        self.doc_ids = np.frombuffer(self._at(table - 8 - 8 * count, 8 * count), "<i8")
        self.offsets = np.cumsum(self.entries[:, 0]) - self.entries[:, 0]
        self.decompressor = zstandard.ZstdDecompressor()

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def read(self, index: int) -> np.ndarray:
        """Ids of the document at ``index``; raises on a damaged frame."""
        size, plain_size, checksum = self.entries[index]
        plain = self.decompressor.decompress(self._at(int(self.offsets[index]), int(size))) if plain_size else b""
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError("checksum mismatch")
        return np.frombuffer(plain, "<u4")

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Ids of every document with this identifier."""
        return [self.read(int(i)) for i in np.flatnonzero(self.doc_ids == doc_id)]

    def close(self) -> None:
        self.file.close()


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the shards; return their manifest.

    The manifest, also kept as a table in the folder, has ``file, first_id,
    n_docs, n_tokens``, one row per shard. ``folder`` must be new and visible
    to all executors. A retried task writes a file of another name, and only
    files in the manifest count. Null texts are empty documents, null
    identifiers come first and repeated rows are written each; other columns
    are ignored. An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    files, place = _open(folder)
    files.create_dir(f"{place}/shards", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        path = f"{folder}/shards/{uuid.uuid4().hex}.tokens.zst"
        writer, first_id, n_docs, n_tokens = None, None, 0, 0
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, last, ids, offsets in encoder.encode(batch.column(1)):
                for k in range(last - first):
                    if writer is None:
                        writer, first_id = ShardWriter(path), names[first + k]
                    document = np.append(ids[offsets[k] : offsets[k + 1]], np.uint32(end_id))
                    writer.add(names[first + k], document)
                    n_docs += 1
                    n_tokens += len(document)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"file": path, "first_id": first_id, "n_docs": n_docs, "n_tokens": n_tokens}], schema=manifest_schema
            )

    manifest_schema = pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = chosen.repartitionByRange("id").sortWithinPartitions("id")
    shards = ordered.mapInArrow(write, "file string, first_id long, n_docs long, n_tokens long")
    shards.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """Every document of the shards: ``doc_id, start, n_tokens, ids_crc32`` and, if wanted, ``ids``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of the ids as little-endian unsigned 32-bit integers.
    """
    # One row per shard, so this window stays small.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                reader, start, rows = ShardReader(shard["file"]), shard["start"], []
                for index, doc_id in enumerate(reader.doc_ids.tolist()):
                    ids = reader.read(index)
                    row = (None if doc_id == _NO_ID else doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
                    rows.append((*row, ids) if with_ids else row)
                    start += len(ids)
                    if len(rows) == 1000:
                        yield _batch(rows, schema)
                        rows = []
                reader.close()
                if rows:
                    yield _batch(rows, schema)

    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int64()))] * with_ids)
    columns = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    shards = manifest.sparkSession.sparkContext.defaultParallelism * 4
    return placed.repartition(shards, "file").mapInArrow(read, columns)


def _batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
