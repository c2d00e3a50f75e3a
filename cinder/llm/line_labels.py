"""Content and boilerplate lines: a linear-chain conditional random field over a text's lines.

Every line of a text gets one of two labels. A line's features speak for a label, and neighbouring
lines influence each other through transition weights; Viterbi decoding finds the likeliest
labelling of the whole text. A text is kept when enough of its characters lie in content lines.

The weights are fitted on at most ``FIT_DOCUMENTS`` documents marked good or bad. Which of their lines are
content is not marked, only that a good document is mostly content and a bad one mostly boilerplate. So the
fit alternates: it labels all lines as the field finds likeliest within those bounds, then fits the field to
these labels by maximum likelihood, until no label changes. A menu in a good article thus becomes boilerplate.

Null and empty texts have no words, so they fail the length rule and are not kept. Without any
marked documents the field has no evidence against a line, and only the rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.tables import read_table
from cinder.llm.textblock import TextBlock, first_in_text, text_blocks

FIT_DOCUMENTS = 3000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MIN_CONTENT_SHARE = 0.5
FIT_TURNS = 6
RIDGE = 1e-4
TRANSITION_RIDGE = 0.01

VERDICT_TYPE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, n_lines long, content_share double, "
                "base_failed boolean, kept boolean")


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SYMBOL = _flags(b"#*$%&|<>")
_UPPER = _flags(bytes(range(65, 91)))
_DIGIT = _flags(b"0123456789")
_PUNCTUATION = _flags(b".,;:!?")
_LOUD = _flags(b"!|=")
_STARTS_WORD_CHARACTER = ~_flags(bytes(range(0x80, 0xC0)) + b" \t\n\v\f\r")
N_FEATURES = 11


@dataclass
class LineField:
    """Weights of the field: per feature, and per pair of neighbouring labels (1 is content)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def neutral(cls) -> LineField:
        return cls(np.zeros(N_FEATURES), np.zeros((2, 2)))


@dataclass
class BlockLines:
    """Counts of a block's texts and the features of their lines."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    bounds: np.ndarray
    characters: np.ndarray


def describe(block: TextBlock) -> BlockLines:
    """Word, symbol and repetition counts per text, and one feature row per line."""
    data, offsets = block.data, block.offsets
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    text_of_line = np.searchsorted(breaks, offsets)  # line breaks before each text
    bounds = text_of_line + np.arange(len(offsets))
    ends = np.append(starts[1:], len(data)) - 1
    ends[bounds[1:] - 1] = offsets[1:]
    line_text = np.repeat(np.arange(block.size), np.diff(bounds))

    chars = block.count(_STARTS_WORD_CHARACTER[data], starts, ends)
    symbols = block.count(_SYMBOL[data], starts, ends)
    n_words = np.searchsorted(block.word_starts, ends) - np.searchsorted(block.word_starts, starts)

    line_first, _ = first_in_text(line_text, block.span_hashes(starts, ends))
    duplicate = ~line_first & (n_words > 0)

    words = block.word_hashes()
    first, windows = block.window_hashes(words, REPEAT_WINDOW)
    covered = np.zeros(len(words) + REPEAT_WINDOW + 1, np.int64)
    if len(first):
        _, copies = first_in_text(block.text_of_word[first], windows)
        again = first[copies > 1]
        covered[again] += 1
        covered[again + REPEAT_WINDOW] -= 1
    repeated = np.append(0, np.cumsum(np.cumsum(covered)[:len(words)] > 0))
    line_words = np.searchsorted(block.word_starts, starts), np.searchsorted(block.word_starts, ends)
    line_repeats = repeated[line_words[1]] - repeated[line_words[0]]
    same_as_next = np.append(0, np.cumsum(words[1:] == words[:-1])) if len(words) else np.zeros(1, np.int64)
    stutter = same_as_next[np.maximum(line_words[1] - 1, 0)] - same_as_next[np.minimum(
        line_words[0], len(same_as_next) - 1)]

    per_char, per_word = 1 / np.maximum(chars, 1), 1 / np.maximum(n_words, 1)
    features = np.stack([
        np.ones(len(starts)),
        np.minimum(n_words, 50) / 50,
        np.minimum(symbols * per_word, 3),
        block.count(_UPPER[data], starts, ends) * per_char,
        block.count(_DIGIT[data], starts, ends) * per_char,
        np.minimum(block.count(_PUNCTUATION[data], starts, ends) * per_word, 2),
        np.minimum(block.count(_LOUD[data], starts, ends) * per_word, 2),
        duplicate.astype(float),
        line_repeats * per_word,
        np.clip(stutter * per_word, 0, 1),
        np.minimum(chars * per_word, 20) / 20,
    ], axis=1)

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    word_sums = repeated[block.word_bounds]
    counts = {"n_words": np.diff(block.word_bounds), "word_chars": per_text(chars),
              "n_symbols": block.count(_SYMBOL[data], offsets[:-1], offsets[1:]),
              "n_dup_lines": per_text(duplicate), "n_repeat_words": np.diff(word_sums),
              "n_lines": np.diff(bounds)}
    return BlockLines(counts, features, bounds, chars)


def _by_position(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First lines of the texts with the longest first, and how many texts reach each position."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    reach = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
    return bounds[:-1][order], reach


def viterbi(field: LineField, features: np.ndarray, bounds: np.ndarray,
            push: np.ndarray | float = 0.0) -> np.ndarray:
    """The likeliest label of every line; ties go to content. ``push`` is added to what speaks for content."""
    gain = features @ field.weights + push
    first, reach = _by_position(bounds)
    came_from = np.zeros((len(gain), 2), np.int8)
    best = np.zeros((len(first), 2))
    for step, texts in enumerate(reach):
        lines = first[:texts] + step
        score = best[:texts]
        if step:
            options = score[:, :, None] + field.transitions
            choice = (options[:, 1] >= options[:, 0])
            came_from[lines] = choice
            score = np.where(choice, options[:, 1], options[:, 0])
        score = score + np.stack([np.zeros(texts), gain[lines]], axis=1)
        best[:texts] = score
    labels = np.zeros(len(gain), np.int8)
    state = np.zeros(len(first), np.int8)
    for step in range(len(reach) - 1, -1, -1):
        texts, longer = reach[step], reach[step + 1] if step + 1 < len(reach) else 0
        state[longer:texts] = best[longer:texts, 1] >= best[longer:texts, 0]
        lines = first[:texts] + step
        labels[lines] = state[:texts]
        state[:texts] = came_from[lines, state[:texts]]
    return labels


def fit_field(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
              start: LineField | None = None, steps: int = 150, rate: float = 0.1) -> LineField:
    """Maximum-likelihood weights, by gradient steps on forward-backward expectations.

    Transitions are held closer to zero than weights: a line's own features decide, and its neighbours
    settle what they leave open. The steps begin at ``start``, if given.
    """
    field = start or LineField.neutral()
    if not len(labels):
        return field
    ridge = np.repeat([RIDGE, TRANSITION_RIDGE], [N_FEATURES, 4])
    first, reach = _by_position(bounds)
    inner = np.ones(len(labels), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    after = np.flatnonzero(inner)
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (labels[after - 1], labels[after]), 1)
    parameters = np.append(field.weights, field.transitions)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for turn in range(1, steps + 1):
        weights, moves = parameters[:N_FEATURES], parameters[N_FEATURES:].reshape(2, 2)
        emit = np.stack([np.zeros(len(labels)), features @ weights], axis=1)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        for step, texts in enumerate(reach):
            lines = first[:texts] + step
            before = np.logaddexp.reduce(forward[lines - 1][:, :, None] + moves, axis=1) if step else 0
            forward[lines] = emit[lines] + before
        for step in range(len(reach) - 2, -1, -1):
            lines = first[:reach[step + 1]] + step
            later = (emit[lines + 1] + backward[lines + 1])[:, None, :] + moves
            backward[lines] = np.logaddexp.reduce(later, axis=2)
        joint = forward + backward
        total = np.logaddexp.reduce(joint, axis=1)
        content = np.exp(joint[:, 1] - total)
        pairs = np.exp(forward[after - 1][:, :, None] + moves
                       + (emit[after] + backward[after])[:, None, :] - total[after][:, None, None])
        gradient = np.concatenate([features.T @ (labels - content),
                                   (seen_pairs - pairs.sum(axis=0)).ravel()]) / len(labels)
        gradient -= ridge * parameters
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        parameters = parameters + rate * (mean / (1 - 0.9 ** turn)) / (
            np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return LineField(parameters[:N_FEATURES], parameters[N_FEATURES:].reshape(2, 2))


def bounded_labels(field: LineField, features: np.ndarray, bounds: np.ndarray, characters: np.ndarray,
                   good: np.ndarray) -> np.ndarray:
    """The likeliest labels under which good texts are mostly content and bad ones mostly boilerplate.

    Texts that break the rule are labelled again with a growing push towards their mark. The characters of a
    text's lines decide what "mostly" is; texts that no push sets right get their mark on every line.
    """
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    towards = np.where(good == 1, 1.0, -1.0)
    total = np.bincount(text, characters, len(sizes))
    push = np.zeros(len(sizes))
    for strength in (0.5, 1, 2, 4, 8, 16, 32, 64):
        labels = viterbi(field, features, bounds, push[text])
        balance = 2 * np.bincount(text, characters * labels, len(sizes)) - total
        wrong = balance * towards <= 0
        if not wrong.any():
            break
        push[wrong] = strength * towards[wrong]
    return np.where(wrong[text], good[text], labels)


def fit_marked(features: np.ndarray, bounds: np.ndarray, characters: np.ndarray, good: np.ndarray) -> LineField:
    """Fit the field to texts of which only the mark is known, 1 for good and 0 for bad."""
    labels = np.repeat(good, np.diff(bounds))
    field = fit_field(features, np.arange(len(labels) + 1), labels)  # lines on their own at first
    for _ in range(FIT_TURNS):
        found = bounded_labels(field, features, bounds, characters, good)
        if np.array_equal(found, labels):
            break
        labels = found
        field = fit_field(features, bounds, labels, field, steps=50)
    return field


def learn_field(docs: DataFrame, marks: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                good_col: str = "quality", max_documents: int = FIT_DOCUMENTS) -> LineField:
    """Fit the field on a bounded, id-hashed sample of the marked documents.

    Marks that are null or name no document are ignored.
    """
    sample = (marks.where(F.col(good_col).isNotNull())
              .groupBy(F.col(id_col).alias("marked_id")).agg(F.min(good_col).alias("good"))
              .orderBy(F.xxhash64("marked_id"), "marked_id").limit(max_documents))
    rows = (docs.select(F.col(id_col).alias("marked_id"), F.col(text_col).alias("text"))
            .join(F.broadcast(sample), "marked_id")
            .select("good", F.arrow_udf(_line_features, "binary")("text").alias("lines")).toPandas())
    lines = [np.frombuffer(x, np.float32).reshape(-1, N_FEATURES + 1) for x in rows["lines"]]
    sizes = np.array([len(x) for x in lines], np.int64)
    if not len(sizes):
        return LineField.neutral()
    table = np.concatenate(lines).astype(float)
    return fit_marked(table[:, :-1], np.append(0, np.cumsum(sizes)), table[:, -1],
                      rows["good"].to_numpy().astype(np.int64))


def _line_features(texts: pa.Array) -> pa.Array:
    """Per text, its lines' features and, in a last column, their characters."""
    found = []
    for block in map(describe, text_blocks(texts)):
        rows = np.column_stack([block.features, block.characters]).astype(np.float32)
        found += [rows[a:b].tobytes() for a, b in zip(block.bounds[:-1], block.bounds[1:])]
    return pa.array(found, pa.binary())


def line_verdicts(text: Column | str, field: LineField,
                  min_content_share: float = MIN_CONTENT_SHARE) -> Column:
    """A struct per text: its counts, its share of characters in content lines, and the verdict."""

    @F.arrow_udf(VERDICT_TYPE)
    def verdict(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts):
            lines = describe(block)
            content = viterbi(field, lines.features, lines.bounds) * lines.characters
            kept_chars = np.append(0, np.cumsum(content))[lines.bounds]
            counts = lines.counts
            share = np.diff(kept_chars) / np.maximum(counts["word_chars"], 1)
            failed = (counts["n_words"] < MIN_WORDS) | (
                100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
            parts.append(counts | {"content_share": share, "base_failed": failed,
                                   "kept": ~failed & (share >= min_content_share)})
        names = [x.split()[0] for x in VERDICT_TYPE.split(", ")]
        kinds = {"double": pa.float64(), "boolean": pa.bool_(), "long": pa.int64()}
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[n] for p in parts]) if parts else [],
                      kinds[x.split()[1]]) for n, x in zip(names, VERDICT_TYPE.split(", "))], names)

    return verdict(text)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, the share of content, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    field = learn_field(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", line_verdicts("text", field).alias("verdict")).select("doc_id", "verdict.*")
