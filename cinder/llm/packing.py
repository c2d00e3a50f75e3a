"""Packing documents into training sequences in their order, with cuts at natural boundaries.

The documents of a partition form one long run of tokens. A sequence is a window of that run with at
most ``length`` tokens; whatever it lacks is padding. Windows may end after a document for free, after
a sentence for a small penalty, and inside a sentence, every few tokens, for a larger one. Dynamic programming picks the cuts with the least padding plus penalties:

    cost(i) = penalty(i) + min over j, i - length <= j < i, of cost(j) + length - (i - j)

The minimum runs over a sliding window of cost(j) + j. That value grows by at least ``length`` with every
window, so many neighbouring cuts find their minimum among places that are already settled, and NumPy works
them out together.

An empty or null text still holds its end token. Equal documents are packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cinder.llm.encoding import SPACED_PIECES, text_encoder, tokenizer_path
from cinder.llm.tables import read_table

LENGTH = 2048
END_ID = 1
SENTENCE_PENALTY = 8
BREAK_PENALTY = 24
BREAK_STEP = 16
RUN_TOKENS = 1 << 20

PIECE_TYPE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long")


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The best ends of consecutive windows over the tokens 0 to places[-1].

    ``places`` are the allowed cuts in ascending order; no two neighbours, nor 0 and the first, may be
    more than ``length`` apart.
    """
    spots = np.append(0, places)
    count = len(spots)
    steps = np.append(0, penalties) + length
    earliest = np.searchsorted(spots, spots - length)  # where the longest window that ends here begins
    values = np.zeros(count, np.int64)
    origin = np.zeros(count, np.int64)
    i = 1
    while i < count:
        first = earliest[i]
        # the smallest value from each settled place on, the last place among equals
        best = np.minimum.accumulate((values[first:i] * count - np.arange(first, i))[::-1])[::-1]
        # places settled from here on have at least this value
        later = values[-best[0] % count] + length
        below = first + np.searchsorted(best, (later - 1) * count, "right")
        end = i + np.searchsorted(earliest[i:], below)
        origin[i:end] = -best[earliest[i:end] - first] % count
        values[i:end] = values[origin[i:end]] + steps[i:end]
        i = end
    cuts, i = [], len(spots) - 1
    while i:
        cuts.append(int(spots[i]))
        i = int(origin[i])
    return cuts[::-1]


def allowed_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray,
                 length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, with their penalties."""
    penalty = np.full(len(ids) + 1, BREAK_PENALTY, np.int64)
    sentence = np.flatnonzero(ends_sentence[ids]) + 1
    penalty[sentence] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    allowed = np.zeros(len(ids) + 1, bool)
    allowed[sentence] = allowed[doc_ends] = True
    places = np.flatnonzero(allowed)
    before = np.append(0, places[:-1])
    far = np.flatnonzero(places - before > 2 * BREAK_STEP)
    if len(far):
        allowed[np.concatenate([np.arange(before[i] + BREAK_STEP, places[i], BREAK_STEP) for i in far])] = True
        places = np.flatnonzero(allowed)
    return places, penalty[places]


class _Run:
    """Tokens that wait for their windows, and the documents they belong to."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int, int]] = []  # doc_id, first token within it, its tokens
        self.tokens = 0

    def add(self, doc_id: int | None, start: int, total: int, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.docs.append((doc_id, start, total))
        self.tokens += len(ids)


def pack_partition(batches: Iterator[pa.RecordBatch], tokenizer_file: str, length: int,
                   end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode a partition's (doc_id, text) rows and return one row per piece of a sequence."""
    encoder = text_encoder(tokenizer_file, SPACED_PIECES)
    vocabulary = encoder.tokenizer.get_vocab()
    ends_sentence = np.zeros(max(max(vocabulary.values(), default=0), end_id) + 1, bool)
    ends_sentence[[i for token, i in vocabulary.items() if token[-1:] in (".", "!", "?", "Ċ")]] = True
    sequence = TaskContext.get().partitionId() << 32

    def windows(run: _Run, last: bool) -> tuple[pa.RecordBatch, _Run]:
        nonlocal sequence
        ids = np.concatenate(run.ids)
        sizes = np.array([len(x) for x in run.ids])
        doc_ends = np.cumsum(sizes)
        whole = np.array([start + size == total for (_, start, total), size in zip(run.docs, sizes)])
        places, penalties = allowed_cuts(ids, doc_ends[whole], ends_sentence, length)
        cuts = choose_cuts(places, penalties, length)
        rest = _Run()
        if not last:
            cuts.pop()
        done = cuts[-1] if cuts else 0
        edges = np.unique(np.concatenate([[0], cuts, doc_ends[doc_ends <= done]])).astype(np.int64)
        owner = np.searchsorted(doc_ends, edges[:-1], "right")
        window = np.searchsorted(cuts, edges[:-1], "right")
        begins = np.append(0, cuts)[window]
        first = doc_ends - sizes
        rows = []
        for a, b, d, w, begin in zip(edges[:-1].tolist(), edges[1:].tolist(), owner.tolist(),
                                     window.tolist(), begins.tolist()):
            doc_id, start, total = run.docs[d]
            rows.append((doc_id, start + a - int(first[d]), b - a, crc32(ids[a:b]), total, sequence + w, a - begin))
        sequence += len(cuts)
        for d in range(int(np.searchsorted(doc_ends, done, "right")), len(run.docs)):
            doc_id, start, total = run.docs[d]
            skip = max(done - int(first[d]), 0)
            rest.add(doc_id, start + skip, total, run.ids[d][skip:])
        names = [x.split()[0] for x in PIECE_TYPE.split(", ")]
        columns = list(zip(*rows)) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names), rest

    run = _Run()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode([text.as_py()], end_id)[0]
            run.add(doc_id, 0, len(ids), ids)
            if run.tokens >= RUN_TOKENS:
                pieces, run = windows(run, last=False)
                yield pieces
    if run.tokens:
        yield windows(run, last=True)[0]


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH,
                   end_id: int = END_ID) -> DataFrame:
    """Pieces of documents with their place in the packed sequences; reads doc_id and text."""
    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(
        lambda batches: pack_partition(batches, tokenizer_file, length, end_id), PIECE_TYPE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
