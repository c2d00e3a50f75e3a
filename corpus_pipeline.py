"""Cleaning a document corpus for training, as five stages that each read what the last one wrote.

``run(spark, data_dir)`` drops toxic documents, keeps one of each group of similar ones, drops documents that
hold benchmark items, replaces personal data by pseudonyms, and packs the rest into training sequences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.components import sized, stored
from cinder.llm.decontamination import item_indexes, item_matches
from cinder.llm.encoding import tokenizer_path
from cinder.llm.packing import pack_documents
from cinder.llm.pseudonyms import pseudonyms, session_key
from cinder.llm.similarity import similar_components
from cinder.llm.tables import read_table
from cinder.llm.toxicity import learn_toxicity, toxicity
from cinder.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity("text", model) < 0.5)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each component of similar documents."""
    others = stored(similar_components(docs).where("doc_id <> component_id").select("doc_id"), "similar-others")
    return docs.join(sized(others), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    clean = [F.size(item_matches("text", index)) == 0
             for index in item_indexes(read_table(spark, data_dir, "benchmark"))]
    return docs.where(reduce(lambda a, b: a & b, clean))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal numbers, dates and addresses; n_chars follows the text."""
    changed = docs.withColumn("text", pseudonyms("text", session_key(spark))["text"])
    return changed.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's result is stored as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
