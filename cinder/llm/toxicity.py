"""Toxicity by multiple-instance learning: sentence scores learned from document labels.

Only whole documents are labelled, but usually one sentence is to blame. Each sentence gets a
probability from its words and word beginnings, and a document is toxic unless every sentence is
clean: score = 1 - product(1 - p(sentence)), a noisy-or. The weights are fitted through that formula,
so blame settles on the sentences that explain the labels, and ``offending_sentences`` can list them.

The fit uses at most ``FIT_DOCUMENTS`` labelled documents of either class. Evidence is kept by its exact
64-bit fingerprint, so a rare harmless word never shares a weight with an offensive one.
Null and empty texts hold no sentence and score 0; without labels every text scores near 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.tables import read_table
from cinder.llm.textblock import TextBlock, first_in_text, text_blocks

FIT_DOCUMENTS = (3000, 1500)  # clean, toxic
HELD_OUT_FOLDS = 5
STEM_BYTES = (4, 5, 6)
MIN_DOCUMENTS = 5
MIN_LIFT = 10.0
_FILTER_MASK = np.uint64((1 << 20) - 1)

_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?\n")] = True


@dataclass
class SentenceModel:
    """Weights of known fingerprints, sorted by fingerprint, and the weight of any sentence."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float = -12.0

    def __post_init__(self) -> None:
        self.known = np.zeros(int(_FILTER_MASK) + 1, bool)
        self.known[self.keys & _FILTER_MASK] = True

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a known fingerprint, and its index in ``keys``."""
        at = np.flatnonzero(self.known[hashes & _FILTER_MASK])
        index = np.searchsorted(self.keys, hashes[at])
        found = index < len(self.keys)
        at, index = at[found], index[found]
        same = self.keys[index] == hashes[at]
        return at[same], index[same]


def sentences(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The block's sentences with at least one word: first word of each, and its text."""
    if not len(block.word_starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    ended = np.append(0, np.cumsum(_ENDS_SENTENCE[block.data]))[block.word_starts]
    number = ended + block.text_of_word
    first = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
    return first, block.text_of_word[first]


def evidence(block: TextBlock) -> list[np.ndarray]:
    """Per word, fingerprints of the word and of its beginnings, ignoring A-Z case."""
    starts, ends = block.word_starts, block.word_ends
    salts = np.arange(1, len(STEM_BYTES) + 1, dtype=np.uint64)
    return [block.word_hashes(folded=True)] + [
        block.span_hashes(starts, np.minimum(starts + size, ends), folded=True) + salt
        for size, salt in zip(STEM_BYTES, salts)]


def sentence_logits(model: SentenceModel, block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and log-odds of every sentence of a block."""
    first, text = sentences(block)
    logits = np.full(len(first), model.bias)
    for hashes in evidence(block) if len(first) else []:
        words, index = model.lookup(hashes)
        owner = np.searchsorted(first, words, "right") - 1
        logits += np.bincount(owner, model.weights[index], len(first))
    return first, text, logits


def tally(keys: np.ndarray, counts: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints and how often each occurred, with ``more`` occurrences added."""
    added, times = np.unique(more, return_counts=True)
    both, which = np.unique(np.concatenate([keys, added]), return_inverse=True)
    total = np.zeros(len(both), np.int64)
    np.add.at(total, which, np.concatenate([counts, times]))
    return both, total


def fit_sentences(texts: pa.Array, toxic: np.ndarray, steps: int = 200, rate: float = 0.2,
                  ridge: float = 1e-4) -> SentenceModel:
    """Fit weights by gradient steps on the document likelihood under noisy-or.

    Texts are read block by block, twice, so that only one block's fingerprints are in memory.
    """
    none = SentenceModel(np.empty(0, np.uint64), np.empty(0))
    if not toxic.any():
        return none
    seen = {label: (np.empty(0, np.uint64), np.empty(0, np.int64)) for label in (True, False)}
    for block in text_blocks(texts):
        is_toxic = toxic[block.first_row:block.first_row + block.size]
        for hashes in evidence(block):
            first, _ = first_in_text(block.text_of_word, hashes)
            for label in (True, False):
                seen[label] = tally(*seen[label], hashes[first & (is_toxic[block.text_of_word] == label)])
    (keys, counts), (other, other_counts) = seen[True], seen[False]
    keys, counts = keys[counts >= MIN_DOCUMENTS], counts[counts >= MIN_DOCUMENTS]
    index = np.minimum(np.searchsorted(other, keys), max(len(other) - 1, 0))
    elsewhere = np.where(other[index] == keys, other_counts[index], 0) if len(other) else np.zeros(len(keys))
    lift = (counts / toxic.sum()) / ((elsewhere + 0.5) / max((~toxic).sum(), 1))
    keys = keys[lift >= MIN_LIFT]
    if not len(keys):
        return none
    model = SentenceModel(keys, np.zeros(len(keys)))

    owners, known, texts_of = [], [], []
    total = 0
    for block in text_blocks(texts):
        first, text = sentences(block)
        for hashes in evidence(block) if len(first) else []:
            words, found = model.lookup(hashes)
            owners.append(np.searchsorted(first, words, "right") - 1 + total)
            known.append(found)
        texts_of.append(text + block.first_row)
        total += len(first)
    owner, key, text = map(np.concatenate, (owners, known, texts_of))
    parameters = np.append(np.full(len(keys), 0.5), -5.0)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for turn in range(1, steps + 1):
        logits = np.clip(parameters[-1] + np.bincount(owner, parameters[key], total), -30, 30)
        risk = np.maximum(np.bincount(text, np.logaddexp(0, logits), len(toxic)), 1e-12)
        pull = np.where(toxic, np.exp(-risk) / -np.expm1(-risk), -1.0) / len(toxic)
        by_sentence = pull[text] / (1 + np.exp(-logits))
        gradient = np.append(np.bincount(key, by_sentence[owner], len(keys)), by_sentence.sum())
        gradient[:-1] -= ridge * parameters[:-1] / len(keys)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        parameters += rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-9)
    return SentenceModel(keys, parameters[:-1], float(parameters[-1]))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label stays unseen while fitting."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) \
        % HELD_OUT_FOLDS == 0


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_documents: tuple[int, int] = FIT_DOCUMENTS) -> SentenceModel:
    """Fit on an id-hashed sample of labelled documents outside the held-out fold.

    Null labels and labels of missing documents are ignored; of repeated ones the highest counts.
    """
    usable = (labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id"))
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("toxic").alias("is_toxic")))
    sample = None
    for label in (0, 1):
        part = (usable.where(F.col("is_toxic") == label)
                .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_documents[label]))
        sample = part if sample is None else sample.unionAll(part)
    rows = (docs.select(F.col("doc_id").alias("labelled_id"), F.col("text").alias("labelled_text"))
            .join(F.broadcast(sample), "labelled_id").select("labelled_text", "is_toxic").toArrow())
    return fit_sentences(rows["labelled_text"], rows["is_toxic"].to_numpy() > 0)


def toxicity(text: Column | str, model: SentenceModel) -> Column:
    """The probability that at least one sentence of the text is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for block in text_blocks(texts):
            _, text, logits = sentence_logits(model, block)
            risk = np.bincount(text, np.logaddexp(0, logits), block.size)
            scores[block.first_row:block.first_row + block.size] = -np.expm1(-risk)
        return pa.array(scores)

    return score(text)


def offending_sentences(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """Each sentence whose own probability reaches the threshold: doc_id, sentence, probability."""

    @F.arrow_udf("array<struct<sentence string, probability double>>")
    def find(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for block in text_blocks(texts):
            first, text, logits = sentence_logits(model, block)
            last = np.append(first[1:], len(block.word_starts)) - 1
            for i in np.flatnonzero(logits >= np.log(threshold / (1 - threshold))):
                span = block.data[block.word_starts[first[i]]:block.word_ends[last[i]]]
                found[block.first_row + text[i]].append(
                    {"sentence": span.tobytes().decode(), "probability": 1 / (1 + np.exp(-logits[i]))})
        return pa.array(found, pa.list_(pa.struct({"sentence": pa.string(), "probability": pa.float64()})))

    return docs.select("doc_id", F.inline(find("text")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was withheld from the fit."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity("text", model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
