"""Line labels and counts, on rows made up for these tests."""

import collections
import random
import re

import numpy as np
import pyarrow as pa

from cinder.llm import line_labels

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
MARKS = "doc_id long, quality int"
made = random.Random(11)
VOCABULARY = ["".join(made.choices("abcdefghié", k=made.randint(2, 9))) for _ in range(500)]


def sentence_line():
    return " ".join(made.choices(VOCABULARY, k=made.randint(8, 30))).capitalize() + "."


def menu_line():
    return " | ".join(w.capitalize() for w in made.choices(VOCABULARY, k=made.randint(3, 9)))


def mixed_text(good):
    """Lines with their true labels: mostly sentences if good, mostly menus if not."""
    lines = [(sentence_line, 1)] * (6 if good else 1) + [(menu_line, 0)] * (2 if good else 7)
    made.shuffle(lines)
    return "\n".join(make() for make, _ in lines), [label for _, label in lines]


def test_lines_are_labelled_though_only_documents_are_marked(spark):
    good = [i % 3 > 0 for i in range(300)]
    texts, truth = zip(*map(mixed_text, good))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = [(i, int(g)) for i, g in enumerate(good[:200])] + [(5, None), (9999, 1)]
    field = line_labels.learn_field(docs, spark.createDataFrame(marks, MARKS))
    right = []
    for block in line_labels.text_blocks(pa.array(texts[200:])):
        lines = line_labels.describe(block)
        found = line_labels.viterbi(field, lines.features, lines.bounds)
        right.append(found == np.concatenate(truth[200 + block.first_row:200 + block.first_row + block.size]))
    assert np.concatenate(right).mean() > 0.97
    kept = {r.doc_id: r.v for r in docs.where("doc_id >= 200")
            .select("doc_id", line_labels.line_verdicts("text", field).alias("v")).collect()}
    assert all((kept[i].content_share >= 0.5) == good[i] for i in kept)
    assert all(0 < v.content_share < 1 for v in kept.values())


def brute_counts(text):
    text = text or ""
    words, lines = WORDS.findall(text), text.split("\n")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = collections.Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    copies = sum(bool(WORDS.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(covered), failed


def test_counts_equal_a_plain_count(spark):
    part = sentence_line()
    texts = [None, "", "\n\n \t", "one", "é\x1cb\x85c  d", f"{part}\n{part} \n{part}", "a\na\r\na\n\na", "#*$%&|<> #",
             *[" ".join(made.choices(["a", "b\n", "ç", "|"], k=made.randint(1, 400))) for _ in range(40)],
             *[mixed_text(i % 2)[0] for i in range(20)], "word " * 30000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = line_labels.learn_field(docs, spark.createDataFrame([], MARKS))
    rows = docs.select("doc_id", line_labels.line_verdicts("text", field).alias("v")).select("doc_id", "v.*")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
             for r in rows.collect()}
    assert found == {i: brute_counts(text) for i, text in enumerate(texts)}
    assert rows.where("base_failed and kept").count() == 0
    assert docs.limit(0).select(line_labels.line_verdicts("text", field)).count() == 0
