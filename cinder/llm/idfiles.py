"""Binary files of token ids in patched frame-of-reference blocks.

Ids are cut into blocks of 512. A block stores its minimum, then every id's distance from it in as many
bits as 90 % of the distances need; the few larger ones are listed apart with their positions. Blocks
are found through an index of their starts, so a reader can decode any stretch of ids.

File layout, all integers little-endian:
    blocks        per block: minimum u4, width u1, 3 unused bytes, number of listed ids u4, packed distances
                  (8 * width words of 8 bytes), positions u2 and distances u4 of the listed ids
    index         u8 start of each block, then u8 end of the last
    documents     i8 ids, then i8 lengths, then u1 marks, 1 where the id is null
    footer        u8 tokens, u8 documents, u8 start of the index, 8 bytes ``IDBLOCK2``

Files are written from executors to the shared working folder through Arrow's file systems. Every
attempt of a task writes a file of its own, and only files listed by finished tasks are read.
A null text counts as empty, and documents with a null id come first; each document holds at least its end token.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.encoding import WORD_PIECES, text_encoder, tokenizer_path
from cinder.llm.shared import create_file, open_file
from cinder.llm.tables import read_table
from cinder.session import work_path

END_ID = 2
BLOCK = 512
WIDTH_PERCENTILE = 90
MAGIC = b"IDBLOCK2"
RUN_BLOCKS = 1024

FILE_TYPE = "path string, part long, n_documents long, n_tokens long"
DOCUMENT_TYPE = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _lanes(width: int) -> Iterator[tuple[int, int, int]]:
    """Where each of 64 packed values lies: its lane, its word and the shift within the word."""
    for lane in range(64):
        yield lane, lane * width // 64, lane * width % 64


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 64 values below 2**width into rows of ``width`` words of 64 bits."""
    columns = np.ascontiguousarray(values.T, np.uint64)
    words = np.zeros((width, len(values)), np.uint64)
    for lane, word, shift in _lanes(width) if width else ():
        words[word] |= columns[lane] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= columns[lane] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T)


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """Undo ``pack_bits``."""
    columns = np.ascontiguousarray(words.T)
    values = np.zeros((64, len(words)), np.uint64)
    for lane, word, shift in _lanes(width) if width else ():
        values[lane] = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            values[lane] |= columns[word + 1] << np.uint64(64 - shift)
    return values.T & np.uint64((1 << width) - 1)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Encode a multiple of ``BLOCK`` ids, one byte string per block."""
    blocks = ids.reshape(-1, BLOCK).astype(np.uint32)
    lows = blocks.min(axis=1)
    above = blocks - lows[:, None]
    typical = np.partition(above, BLOCK * WIDTH_PERCENTILE // 100 - 1, axis=1)[:, BLOCK * WIDTH_PERCENTILE // 100 - 1]
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(int)
    encoded: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        listed = above[rows] >> np.uint32(width) > 0 if width < 32 else np.zeros((len(rows), BLOCK), bool)
        packed = pack_bits(np.where(listed, 0, above[rows]).reshape(-1, 64), int(width)).reshape(len(rows), -1)
        for i, row in enumerate(rows):
            places = np.flatnonzero(listed[i])
            head = np.array([lows[row], width, len(places)], "<u4").tobytes()
            encoded[row] = b"".join([head, packed[i].astype("<u8").tobytes(), places.astype("<u2").tobytes(),
                                     above[row][places].astype("<u4").tobytes()])
    return encoded


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Ids of consecutive blocks; ``starts`` are their positions in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    heads = raw[starts[:, None] + np.arange(12)].view("<u4")
    ids = np.empty((len(starts), BLOCK), np.uint32)
    for width in np.unique(heads[:, 1]):
        rows = np.flatnonzero(heads[:, 1] == width)
        size = BLOCK // 8 * int(width)
        packed = raw[starts[rows][:, None] + 12 + np.arange(size)].view("<u8").reshape(-1, int(width)) \
            if width else np.zeros((len(rows) * BLOCK // 64, 0), "<u8")
        ids[rows] = unpack_bits(packed, int(width)).reshape(len(rows), BLOCK)
        for row in rows[heads[rows, 2] > 0]:
            count, at = int(heads[row, 2]), int(starts[row]) + 12 + size
            places = np.frombuffer(data, "<u2", count, at)
            ids[row, places] = np.frombuffer(data, "<u4", count, at + 2 * count)
    return (ids + heads[:, :1]).ravel()


def write_file(path: str, documents: Iterator[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write documents' ids to one file; returns how many documents and ids it holds."""
    starts, names, sizes = [0], [], []
    waiting: list[np.ndarray] = []
    held = 0
    with create_file(path) as out:
        def store(ids: np.ndarray) -> None:
            for block in encode_blocks(ids):
                out.write(block)
                starts.append(starts[-1] + len(block))

        for name, ids in documents:
            names.append(name)
            sizes.append(len(ids))
            waiting.append(ids)
            held += len(ids)
            if held >= RUN_BLOCKS * BLOCK:
                run = np.concatenate(waiting)
                whole = held // BLOCK * BLOCK
                store(run[:whole])
                waiting, held = [run[whole:]], held - whole
        if held:
            run = np.concatenate(waiting)
            store(np.pad(run, (0, -held % BLOCK), mode="edge"))
        out.write(np.array(starts, "<u8").tobytes() + np.array([name or 0 for name in names], "<i8").tobytes()
                  + np.array(sizes, "<i8").tobytes() + bytes(name is None for name in names)
                  + np.array([sum(sizes), len(sizes), starts[-1]], "<u8").tobytes() + MAGIC)
    return len(sizes), sum(sizes)


def read_file(path: str) -> Iterator[tuple[int | None, int, int, int]]:
    """Documents of a file in order: id, ids before it in the file, number of ids, their CRC-32."""
    with open_file(path) as file:
        end = file.size()
        footer = file.read_at(32, end - 32)
        if footer[24:] != MAGIC:
            raise ValueError(f"{path} is not a complete file of id blocks")
        tokens, documents, index_at = np.frombuffer(footer[:24], "<u8").astype(int).tolist()
        tail = file.read_at(end - 32 - index_at, index_at)
        split = len(tail) - 17 * documents
        starts = np.frombuffer(tail[:split], "<u8").astype(np.int64)
        names = np.frombuffer(tail[split:], "<i8", documents)
        unnamed = tail[len(tail) - documents:]
        bounds = np.append(0, np.cumsum(np.frombuffer(tail[split:], "<i8", documents, 8 * documents)))
        at, crc = 0, 0
        for first in range(0, len(starts) - 1, RUN_BLOCKS):
            last = min(first + RUN_BLOCKS, len(starts) - 1)
            data = file.read_at(int(starts[last] - starts[first]), int(starts[first]))
            ids = decode_blocks(data, starts[first:last] - starts[first]).astype("<u4")
            base, stop = first * BLOCK, min(last * BLOCK, tokens)
            while at < documents and bounds[at] < stop:
                crc = crc32(ids[max(bounds[at], base) - base:min(bounds[at + 1], stop) - base], crc)
                if bounds[at + 1] > stop:
                    break
                yield None if unnamed[at] else int(names[at]), int(bounds[at]), int(bounds[at + 1] - bounds[at]), crc
                at, crc = at + 1, 0


def write_ids(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents' ids below ``folder`` in ascending doc_id order; returns the file list.

    The list has a row per file: path, place in the order, documents and ids. It is stored beside the
    files, so that later reads do not write them again.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file, WORD_PIECES)
        part = TaskContext.get().partitionId()

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield name, encoder.encode([text.as_py()], end_id)[0]

        path = f"{folder}/ids/{part:06d}-{uuid.uuid4().hex}.ids"
        n_documents, n_tokens = write_file(path, documents())
        yield pa.RecordBatch.from_pydict({"path": [path], "part": [part], "n_documents": [n_documents],
                                          "n_tokens": [n_tokens]})

    # documents without an id are ordered by their text's hash, which spreads them over the files
    order = ["doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))]
    ordered = (docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    ordered.mapInArrow(write, FILE_TYPE).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.schema(FILE_TYPE).parquet(f"{folder}/files")


def read_ids(files: DataFrame) -> DataFrame:
    """Read the files back: per document its id, the ids before it, its length and checksum."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(name, start + row["ids_before"], size, crc)
                         for name, start, size, crc in read_file(row["path"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (zip(*found) if found else [[]] * 4)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", "part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("ids_before"))
    return placed.repartition(max(files.count(), 1)).mapInArrow(read, DOCUMENT_TYPE)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, write the ids to files in doc_id order, and read them back."""
    docs = read_table(spark, data_dir, "documents")
    return read_ids(write_ids(docs, work_path(spark, "token-ids"), tokenizer_path("word_bpe_49k.json")))
