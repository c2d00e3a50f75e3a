"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix. Its output names each part by a mark: prefix, suffix, middle (psm) or
suffix, prefix, middle (spm). Some documents stay plain, among them all that hold a mark themselves.

Documents travel as pieces of at most ``UNIT`` characters, keyed by document and place in the output. One shuffle brings
a document's pieces together and sorts them, so tasks write or digest an output piece by piece and never hold a long
text. To restore the texts, the pieces are sorted again where they lie, by the place that the marks give them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SOURCE_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
UNIT = 1 << 15
BATCH_CHARACTERS = 1 << 22

DOCUMENT = "document long, doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECE_TYPE = f"{DOCUMENT}, place long, piece string"
RESULT = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
_ARROW = {"long": pa.int64(), "string": pa.string()}


def arrangement(doc_id: int | None, text: str, seed: int, plain: int, spm: int) -> tuple[str, int, int]:
    """Form, end of the prefix and end of the middle; they depend on the id and the text alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in SOURCE_ORDER) or h3 % 100 >= 100 - plain:
        return "plain", 0, 0
    first, last = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    return "spm" if h4 % 100 < spm else "psm", first, last


def units(text: str, mark: str = "") -> Iterator[str]:
    """The pieces of one part, the first behind its mark. An empty part is a single piece."""
    yield mark + text[:UNIT]
    for start in range(UNIT, len(text), UNIT):
        yield text[start:start + UNIT]


def batches_of(rows: Iterable[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``BATCH_CHARACTERS``; the last column holds the text."""
    names, kinds = zip(*(c.split() for c in columns.split(", ")))
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[k]) for c, k in zip(zip(*held), kinds)], names)

    for row in rows:
        held.append(row)
        size += 64 + len(row[-1])
        if size > BATCH_CHARACTERS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """The outputs of all documents as pieces; within a partition each document's follow one another in order.

    ``plain`` is the percentage left as it is, ``spm`` the percentage of the others that begin with the suffix. A null
    text counts as empty. Each row is a document of its own, named by ``document``, even if rows or ids repeat or an
    id is null. prefix_chars and middle_chars are null for plain documents.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for document, doc_id, text in rows_of(batches):
                text = text or ""
                form, first, last = arrangement(doc_id, text, seed, plain, spm)
                if form == "plain":
                    parts, sizes = [units(text)], (None, None)
                else:
                    prefix, suffix = units(text[:first], PREFIX), units(text[last:], SUFFIX)
                    parts = [prefix, suffix] if form == "psm" else [suffix, prefix]
                    parts.append(units(text[first:last], MIDDLE))
                    sizes = first, last - first
                place = 0
                for part in parts:
                    for piece in part:
                        yield document, doc_id, len(text), form, *sizes, place, piece
                        place += 1

        return batches_of(pieces(), PIECE_TYPE)

    rows = docs.select(F.monotonically_increasing_id().alias("document"), docs["doc_id"].cast("long").alias("doc_id"),
                       docs["text"].cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECE_TYPE).repartition("document").sortWithinPartitions("document", "place")


def restored(outputs: DataFrame) -> DataFrame:
    """The pieces of the original texts, in order, from those of :func:`fill_in_middle` and their form.

    Each document begins with a piece at place -1 that holds the SHA-256 of its whole output.
    """
    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for _, document in groupby(rows_of(batches), key=lambda row: row[0]):
                digest, part = hashlib.sha256(), 0
                for *about, place, piece in document:
                    digest.update(piece.encode())
                    if about[3] != "plain" and piece[:3] in SOURCE_ORDER:
                        part, piece = SOURCE_ORDER[piece[:3]], piece[3:]
                    yield *about, (part << 40) + place, piece
                yield *about, -1, digest.hexdigest()

        return batches_of(pieces(), PIECE_TYPE)

    return outputs.mapInArrow(put_back, PIECE_TYPE).sortWithinPartitions("document", "place")


def output_digests(docs: DataFrame, seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """Per document its form, the sizes of its parts, and SHA-256 digests of the output and of the text restored from it."""
    result_type = ", ".join(c for c in DOCUMENT.split(", ")[1:]) + ", output_sha256 string, restored_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple]:
            for _, document in groupby(rows_of(batches), key=lambda row: row[0]):
                *about, _, output = next(document)
                text = hashlib.sha256()
                for row in document:
                    text.update(row[-1].encode())
                yield *about[1:], output, text.hexdigest()

        return batches_of(documents(), result_type)

    return restored(fill_in_middle(docs, seed, plain, spm)).mapInArrow(digest, result_type)


def infill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrangement of every document, with digests that prove it can be undone."""
    return output_digests(read_table(spark, data_dir, "documents")).select(RESULT)
