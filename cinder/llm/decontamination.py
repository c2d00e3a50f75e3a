"""Finding benchmark items in documents by fingerprints of item-sized windows.

A benchmark item of n words is compared with document windows of n words. Each window and item has a
64-bit SimHash of its words. The Hamming index cuts fingerprints into ``RADIUS`` + 1 blocks: two that
differ in at most ``RADIUS`` bits agree in at least one block, so looking up every block finds all items
within the radius. Those candidates are then compared exactly: the similarity of the two multisets of
five-word shingles, sum of smaller counts over sum of larger ones, must reach ``SIMILARITY``.

Only windows with enough shingles that occur in some item are fingerprinted; no other can be similar to one.
Long texts are worked through in slices of windows, so memory does not grow with the matches in a text.
Case is ignored. A document shorter than an item counts as one window. Empty and null texts, and
items without words, match nothing; items with fewer than five words are one shingle. An item whose id is
null is looked for like any other and reported with a null id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.tables import read_table
from cinder.llm.textblock import TextBlock, text_blocks

SHINGLE = 5
SIMILARITY = 0.75
RADIUS = 20
ITEMS_PER_PASS = 20_000
SLICE_WINDOWS = 1 << 17
_FILTER = np.uint64((1 << 20) - 1)

MATCH_TYPE = "array<struct<item_id long, similarity double, start_word long, n_words long>>"


def _bits(words: np.ndarray) -> np.ndarray:
    """Running sums of the words' bits as +1 and -1: row i covers the words before i."""
    signs = np.unpackbits(words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])


def simhashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of word windows from the running sums of their bits."""
    return np.packbits(sums[ends] > sums[starts], axis=1).view("<u8").ravel()


def shingles(block: TextBlock, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of all five-word shingles; a shorter text is a single shingle."""
    first, hashes = block.window_hashes(words, SHINGLE)
    sizes = np.diff(block.word_bounds)
    for text in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)):
        at = block.word_bounds[text]
        alone = TextBlock.window_hashes(_OneText(sizes[text]), words[at:at + sizes[text]], int(sizes[text]))[1]
        place = np.searchsorted(first, at)
        first, hashes = np.insert(first, place, at), np.insert(hashes, place, alone[0])
    return first, hashes


@dataclass
class _OneText:
    """Stands for a block whose words all belong to one text."""

    size: int

    @property
    def text_of_word(self) -> np.ndarray:
        return np.zeros(self.size, np.int64)


class ItemIndex:
    """Benchmark items with their shingles, and the block index over their fingerprints."""

    def __init__(self, ids: Sequence[int | None], texts: pa.Array, radius: int = RADIUS):
        self.radius = radius
        names, sizes, prints, self.items = [], [], [], []
        for block in text_blocks(texts):
            words = block.word_hashes(folded=True)
            first, hashes = shingles(block, words)
            sums = _bits(words)
            for i in range(block.size):
                a, b = block.word_bounds[i:i + 2]
                if a < b:
                    own = hashes[np.searchsorted(first, a):np.searchsorted(first, b)]
                    names.append(ids[block.first_row + i])
                    sizes.append(b - a)
                    self.items.append(np.unique(own, return_counts=True))
                    prints.append(simhashes(sums, np.array([a]), np.array([b]))[0])
        self.ids = [None if name is None else int(name) for name in names]
        self.sizes = np.array(sizes, np.int64)
        self.prints = np.array(prints, np.uint64)
        self.lengths = np.unique(self.sizes)
        self.shingles = np.unique(np.concatenate([k for k, _ in self.items])) if names else np.empty(0, np.uint64)
        self.known = np.zeros(int(_FILTER) + 1, bool)
        self.known[self.shingles & _FILTER] = True
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges[:-1], edges[1:])]
        self.tables = []
        for shift, mask in self.blocks:
            keys = self._keys(self.sizes, self.prints, shift, mask)
            order = np.argsort(keys, kind="stable")
            self.tables.append((keys[order], order))

    @staticmethod
    def _keys(sizes: np.ndarray, prints: np.ndarray, shift: np.uint64, mask: np.uint64) -> np.ndarray:
        return sizes.astype(np.uint64) << np.uint64(32) | prints >> shift & mask

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of hashes that are a shingle of some item."""
        at = np.flatnonzero(self.known[hashes & _FILTER])
        index = np.minimum(np.searchsorted(self.shingles, hashes[at]), max(len(self.shingles) - 1, 0))
        return at[self.shingles[index] == hashes[at]] if len(at) else at

    def near(self, sizes: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (window, item) pairs of one length whose fingerprints are within the radius."""
        pairs = [np.empty(0, np.int64)]
        for (shift, mask), (keys, order) in zip(self.blocks, self.tables):
            wanted = self._keys(sizes, prints, shift, mask)
            low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
            counts = high - low
            window = np.repeat(np.arange(len(wanted)), counts)
            item = order[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[window]]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= self.radius
            pairs.append(window[close] * len(self.ids) + item[close])
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.ids), 1))


def weighted_similarity(keys: np.ndarray, counts: np.ndarray, window: np.ndarray) -> float:
    """Shared over combined shingle counts of an item and a window."""
    own, own_counts = np.unique(window, return_counts=True)
    _, a, b = np.intersect1d(keys, own, assume_unique=True, return_indices=True)
    shared = int(np.minimum(counts[a], own_counts[b]).sum())
    return shared / (int(counts.sum()) + len(window) - shared)


def block_matches(index: ItemIndex, block: TextBlock, similarity: float) -> dict[int, dict[int, tuple]]:
    """Per text of a block, its best match with each item found: similarity, first word, words."""
    matches: dict[int, dict[int, tuple]] = {}
    if not len(index.ids) or not len(block.word_starts):
        return matches
    words = block.word_hashes(folded=True)
    first, hashes = shingles(block, words)
    hits = first[index.holds(hashes)]
    if not len(hits):
        return matches
    reach = int(index.lengths[-1])
    texts = block.text_of_word[hits]
    apart = np.flatnonzero((np.diff(hits) > reach) | (np.diff(texts) > 0)) + 1
    for group in np.split(hits, apart):
        text = int(block.text_of_word[group[0]])
        begin, end = block.word_bounds[text:text + 2]
        low, high = max(begin, group[0] - reach), min(end, group[-1] + reach + SHINGLE)
        step = max(SLICE_WINDOWS // len(index.lengths), 1)
        for cut in range(low, high, step):
            starts = np.arange(cut, min(cut + step, high))
            starts, lengths = np.repeat(starts, len(index.lengths)), np.tile(index.lengths, len(starts))
            whole = lengths > end - begin
            ends = np.where(whole, end, starts + lengths)
            last = np.maximum(ends - SHINGLE, starts)
            held = np.searchsorted(group, last, "right") - np.searchsorted(group, starts)
            # at least so many are shared, as the item has no fewer shingles than the window
            enough = held * (1 + similarity) >= 2 * similarity * (last - starts + 1) - 1e-6
            inside = (ends <= high) & (~whole | (starts == begin)) & enough
            if not inside.any():
                continue
            starts, ends, lengths = starts[inside], ends[inside], lengths[inside]
            window, item = index.near(lengths, simhashes(_bits(words[cut:ends.max()]), starts - cut, ends - cut))
            best = matches.setdefault(text, {})
            for w, i in zip(window.tolist(), item.tolist()):
                known = best.get(i, (0,))[0]
                if known == 1:  # no later window is better
                    continue
                a, b = int(starts[w]), int(ends[w])
                own = hashes[np.searchsorted(first, a):np.searchsorted(first, max(b - SHINGLE, a), "right")]
                score = weighted_similarity(*index.items[i], own)
                if score >= similarity and score > known:
                    best[i] = (score, a - int(begin), b - a)
    return matches


def item_matches(text: Column | str, index: ItemIndex, similarity: float = SIMILARITY) -> Column:
    """The benchmark items that a text contains, each with its best window."""

    @F.arrow_udf(MATCH_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for block in text_blocks(texts):
            for row, matches in block_matches(index, block, similarity).items():
                found[block.first_row + row] = [
                    {"item_id": index.ids[i], "similarity": s, "start_word": a, "n_words": n}
                    for i, (s, a, n) in sorted(matches.items())]
        return pa.array(found, pa.list_(pa.struct({"item_id": pa.int64(), "similarity": pa.float64(),
                                                   "start_word": pa.int64(), "n_words": pa.int64()})))

    return find(F.lower(text))


def item_indexes(benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> list[ItemIndex]:
    """Indexes over all items, each of about ``items_per_pass``, which bounds what executors hold."""
    passes = max(1, -(-benchmark.count() // items_per_pass))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    tables = [benchmark.where(part == i).select("item_id", F.lower("text").alias("text")).toArrow() for i in range(passes)]
    return [ItemIndex(t["item_id"].to_pylist(), t["text"]) for t in tables]


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document contains the item."""
    docs = read_table(spark, data_dir, "documents")
    found = [docs.select("doc_id", F.inline(item_matches("text", index)))
             for index in item_indexes(read_table(spark, data_dir, "benchmark"))]
    return reduce(DataFrame.unionAll, found)
