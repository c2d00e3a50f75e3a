"""Removing passages that occur more than once anywhere in a corpus, byte for byte.

A byte goes when some string of ``LENGTH`` bytes that covers it also starts elsewhere, in the same text or
another. Looking up every start would move each text a hundred times over, so starts are looked up in
steps:

1. Every window of ``LENGTH`` bytes is represented by its anchor, the 40-byte string in it with the smallest
   fingerprint. Equal windows have equal anchors at equal places, and neighbouring windows share theirs.
   Texts list each anchor with the whole stretch of windows that it represents.
2. An anchor found once means that none of its windows is repeated, and a stretch found again that all are.
   Only an anchor that occurs in different stretches, as at the edges of a copied passage, leaves them open.
   They are cut into cells of ``CELL`` windows, whose common bytes serve as anchor in the same way, and only the
   windows of cells that stay open are listed one by one. Copies of a stretch or cell leave that to the first.

Anchors are kept by fingerprint in a family of tables of geometric sizes: each new batch of texts becomes a
table, and two tables of one size merge into one of the next size. Matches are found by grouping the rows of
all tables by anchor, so each search reads the whole family, however small the last batch was.

Matches never cross texts. Null and short texts lose nothing, and equal texts long enough lose everything.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.components import stored
from cinder.llm.tables import read_table
from cinder.llm.textblock import TextBlock, mix, text_blocks
from cinder.session import work_path

LENGTH = 200
ANCHOR = 40
CELL = 16
BATCHES = 3

RESULT_TYPE = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the place of its smallest one, the first if several are."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    places = np.arange(len(padded), dtype=np.int64).reshape(rows.shape)
    ahead = np.minimum.accumulate(rows, axis=1)
    lower = np.ones(rows.shape, bool)
    lower[:, 1:] = rows[:, 1:] < ahead[:, :-1]
    ahead_at = np.maximum.accumulate(np.where(lower, places, 0), axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1]
    behind_at = np.minimum.accumulate(
        np.where(rows == behind, places, len(padded))[:, ::-1], axis=1)[:, ::-1].ravel()
    left, right = behind.ravel()[:count], ahead.ravel()[width - 1:width - 1 + count]
    return np.where(left <= right, behind_at[:count], ahead_at[width - 1:width - 1 + count])


@dataclass
class Stretches:
    """Runs of windows of a block: starts ``first`` to ``last`` - 1 in text ``text``.

    ``anchor`` is the fingerprint of bytes that all windows of the run hold, at a place fixed by ``origin``, and
    ``whole`` that of everything the run covers.
    """

    block: TextBlock
    first: np.ndarray
    last: np.ndarray
    text: np.ndarray
    origin: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> Stretches:
        """All windows of a block's texts, those with the same anchor together."""
        count = len(block.data) - LENGTH + 1
        if count <= 0:
            none, keys = np.empty(0, np.int64), np.empty(0, np.uint64)
            return cls(block, none, none, none, none, keys, keys)
        starts, grams = np.arange(count), np.arange(len(block.data) - ANCHOR + 1)
        prints = block.span_hashes(grams, grams + ANCHOR)
        anchors = first_smallest(prints, LENGTH - ANCHOR + 1)
        inside = np.repeat(np.arange(block.size), np.diff(block.offsets))
        valid = inside[starts] == inside[starts + LENGTH - 1]
        first, last = _runs(anchors, valid, inside[starts])
        first, last = first[valid[first]], last[valid[first]]
        return cls(block, first, last, inside[first], anchors[first], prints[anchors[first]],
                   mix(block.span_hashes(first, last - 1 + LENGTH) + np.uint64(1)))

    def windows(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each window of the ``asked`` stretches: its start and its stretch."""
        chosen = np.flatnonzero(asked)
        counts = self.last[chosen] - self.first[chosen]
        stretch = np.repeat(chosen, counts)
        return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + self.first[stretch], stretch

    def cells(self, asked: np.ndarray) -> Stretches:
        """The ``asked`` stretches cut into cells, at equal distances from their anchors."""
        starts, stretch = self.windows(asked)
        row = (starts - self.origin[stretch]) // CELL
        at, end = _runs(stretch, row)
        first, last, origin = starts[at], starts[end - 1] + 1, self.origin[stretch[at]] + row[at] * CELL
        return Stretches(self.block, first, last, self.text[stretch[at]], origin,
                         self.block.span_hashes(origin + CELL - 1, origin + LENGTH),
                         mix(self.block.span_hashes(first, last - 1 + LENGTH) + np.uint64(2)))

    def among(self, keys: pa.Array) -> np.ndarray:
        """Which stretches are in their text's list of a column of key lists."""
        return _among(_owned(self.text, self.whole), _known(keys, self.block))


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs in which all columns stay equal."""
    fresh = np.ones(len(columns[0]), bool)
    fresh[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    first = np.flatnonzero(fresh)
    return first, np.append(first[1:], len(fresh))[:len(first)]


def _owned(texts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix(keys ^ mix(texts.astype(np.uint64) + np.uint64(99)))


def _known(lists: pa.Array, block: TextBlock) -> np.ndarray:
    """The block's part of a column of key lists, each key tied to its text."""
    part = lists.slice(block.first_row, block.size)
    sizes = np.array([len(x) if x.is_valid else 0 for x in part], np.int64)
    return np.sort(_owned(np.repeat(np.arange(block.size), sizes), part.flatten().to_numpy().view(np.uint64)))


def _among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    return known[at] == keys if len(known) else np.zeros(len(keys), bool)


def _lists(rows: int, parts: list[tuple[np.ndarray, ...]], names: tuple[str, ...] = ()) -> pa.Array:
    """Arrow lists of keys, or of structs of keys, from arrays (row, key...) with ascending rows."""
    owner, *keys = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.uint64),) * (1 + max(len(names), 1))
    offsets = pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32))
    columns = [pa.array(x.view(np.int64)) for x in keys]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names) if names else columns[0])


def list_stretches(texts: pa.Array) -> pa.Array:
    """Per text, the fingerprints of its anchors, each with that of its stretch."""
    found = map(Stretches.of, text_blocks(texts))
    return _lists(len(texts), [(x.text + x.block.first_row, x.anchor, x.whole) for x in found], ("anchor", "stretch"))


def list_cells(texts: pa.Array, asked: pa.Array) -> pa.Array:
    """The same for the cells of the ``asked`` stretches."""
    found = [x.cells(x.among(asked)) for x in map(Stretches.of, text_blocks(texts))]
    return _lists(len(texts), [(x.text + x.block.first_row, x.anchor, x.whole) for x in found], ("anchor", "stretch"))


def list_windows(texts: pa.Array, asked: pa.Array, asked_cells: pa.Array) -> pa.Array:
    """Per text, the fingerprints of the windows in its ``asked_cells``."""
    parts = []
    for found in map(Stretches.of, text_blocks(texts)):
        cells = found.cells(found.among(asked))
        starts, cell = cells.windows(cells.among(asked_cells))
        parts.append((cells.text[cell] + found.block.first_row, found.block.span_hashes(starts, starts + LENGTH)))
    return _lists(len(texts), parts)


def remove_repeats(texts: pa.Array, repeated: pa.Array, asked: pa.Array, repeated_cells: pa.Array,
                   asked_cells: pa.Array, windows: pa.Array) -> tuple[list[tuple], list[bytes]]:
    """Per text its counts and the bytes that stay."""
    rows, kept_texts = [], []
    for block in text_blocks(texts):
        found = Stretches.of(block)
        cells = found.cells(found.among(asked))
        starts, cell = cells.windows(cells.among(asked_cells))
        single = starts[_among(_owned(cells.text[cell], block.span_hashes(starts, starts + LENGTH)), _known(windows, block))]
        whole, part = found.among(repeated), cells.among(repeated_cells)
        change = np.zeros(len(block.data) + 1, np.int64)
        np.add.at(change, np.concatenate([found.first[whole], cells.first[part], single]), 1)
        np.subtract.at(change, np.concatenate([found.last[whole] - 1, cells.last[part] - 1, single]) + LENGTH, 1)
        gone = np.cumsum(change[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = block.offsets[:-1][np.diff(block.offsets) > 0]
        begins[inner] = gone[inner]
        low, high = block.offsets[:-1], block.offsets[1:]
        removed, spans = block.count(gone, low, high), block.count(begins, low, high)
        for a, b, n, s in zip(low.tolist(), high.tolist(), removed.tolist(), spans.tolist()):
            stays = block.data[a:b][~gone[a:b]].tobytes() if n else block.data[a:b].tobytes()
            rows.append((b - a, n, s, hashlib.sha256(stays).hexdigest()))
            kept_texts.append(stays)
    return rows, kept_texts


class SuffixTables:
    """A family of sorted tables of anchors, each level twice as large as the one before.

    A row is an anchor with one of its stretches: how often it occurs, and the smallest doc_id that has it.
    """

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}

    def add(self, batch: DataFrame) -> None:
        """Add a batch of texts' stretches: columns doc_id, anchor, stretch."""
        rows, level = batch.select("anchor", "stretch", F.lit(1).alias("copies"), F.col("doc_id").alias("first_doc")), 0
        while level in self.levels:
            rows, level = rows.unionAll(self.levels.pop(level)), level + 1
        self.levels[level] = stored(self._merged(rows).sortWithinPartitions("anchor"), "suffixes")

    @staticmethod
    def _merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("anchor", "stretch").agg(
            F.sum("copies").alias("copies"), F.min("first_doc").alias("first_doc"))

    def matches(self) -> DataFrame:
        """The stretches whose anchor occurs twice or more, and whether the anchor has several stretches."""
        rows = self._merged(reduce(DataFrame.unionAll, self.levels.values()))
        anchors = rows.groupBy("anchor").agg(F.sum("copies").alias("total"), (F.count("*") > 1).alias("differs")) \
            .where("total > 1")
        return rows.join(anchors, "anchor").select("stretch", "copies", "first_doc", "differs")


def repeated_stretches(listed: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Per doc_id, its ``repeated`` stretches and those whose windows are ``asked`` for."""
    tables = SuffixTables()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for i in range(batches):
        tables.add(listed.where(part == i).select("doc_id", F.inline("keys")))
    asks = F.col("differs") & ((F.col("copies") == 1) | (F.col("doc_id") == F.col("first_doc")))
    return (listed.select("doc_id", F.inline("keys")).select("doc_id", "stretch").join(tables.matches(), "stretch")
            .groupBy("doc_id").agg(F.collect_set(F.when(F.col("copies") > 1, F.col("stretch"))).alias("repeated"),
                                   F.collect_set(F.when(asks, F.col("stretch"))).alias("asked")))


def repeated_windows(listed: DataFrame) -> DataFrame:
    """Per doc_id, which of its listed windows are listed twice or more."""
    rows = listed.select("doc_id", F.explode("keys").alias("key"))
    twice = rows.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1").select("key")
    return rows.join(twice, "key").groupBy("doc_id").agg(F.collect_set("key").alias("windows"))


def bucketed(docs: DataFrame) -> DataFrame:
    """Store the texts by doc_id, so that later joins on it move only the other side."""
    spark = docs.sparkSession
    name = f"texts_{uuid.uuid4().hex}"
    (docs.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
     .option("path", work_path(spark, "texts")).option("compression", "zstd").saveAsTable(name))
    return spark.table(name)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans and kept_sha256, as ``RESULT_TYPE`` says."""
    def result(texts: pa.Array, repeated: pa.Array, asked: pa.Array, repeated_cells: pa.Array,
               asked_cells: pa.Array, windows: pa.Array) -> pa.Array:
        rows, _ = remove_repeats(texts, repeated, asked, repeated_cells, asked_cells, windows)
        names = [x.split()[0] for x in RESULT_TYPE.split(", ")]
        return pa.StructArray.from_arrays(
            [pa.array(x, k) for x, k in zip(zip(*rows) if rows else [[]] * 4, [pa.int64()] * 3 + [pa.string()])], names)

    texts = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    key_type = "array<struct<anchor long, stretch long>>"
    stretches = stored(texts.select("doc_id", F.arrow_udf(list_stretches, key_type)("text").alias("keys"))
                       .where(F.size("keys") > 0), "stretches")
    known = stored(repeated_stretches(stretches), "repeated")
    open_texts = texts.join(known.where(F.size("asked") > 0).select("doc_id", "asked"), "doc_id")
    cells = stored(open_texts.select("doc_id", F.arrow_udf(list_cells, key_type)("text", "asked").alias("keys")), "cells")
    known_cells = stored(repeated_stretches(cells, batches=1).withColumnsRenamed(
        {"repeated": "repeated_cells", "asked": "asked_cells"}), "repeated")
    open_cells = known_cells.where(F.size("asked_cells") > 0).select("doc_id", "asked_cells")
    windows = stored(open_texts.join(open_cells, "doc_id").select(
        "doc_id", F.arrow_udf(list_windows, "array<long>")("text", "asked", "asked_cells").alias("keys")), "windows")
    keys = known.join(known_cells, "doc_id", "left").join(repeated_windows(windows), "doc_id", "left")
    remove = F.arrow_udf(result, RESULT_TYPE)
    return (texts.join(keys, "doc_id", "left")
            .select("doc_id", remove("text", "repeated", "asked", "repeated_cells", "asked_cells", "windows").alias("result"))
            .select("doc_id", "result.*"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur again."""
    return without_repeats(bucketed(read_table(spark, data_dir, "documents").select("doc_id", "text")))
