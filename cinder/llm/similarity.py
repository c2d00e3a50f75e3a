"""Similar documents by an exact Jaccard join over a matrix of shingles and document groups.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at least 75 %.
All such links are found, and no pair is formed inside a group of copies:

1. Documents with equal sets are one class; its smallest doc_id stands for all.
2. Min-hashes bring similar classes together. Each is compared with the one of its bucket that meets most
   others, usually the original of the copies. The links found join them into groups.
3. The matrix holds which shingles occur in which group, by set size and place of the shingle. If two sets are
   75 % alike, the rarest quarter of either holds a shingle of the other, so those shingles suffice. The first
   one that two sets have in common bounds their overlap; only members of cells whose bound is high enough for
   their two sizes are paired, so copies edited a little too much to link cost nothing.
4. Pairs must pass a bound on their difference, read from short parity bitmaps. What is left is compared
   shingle by shingle.

"Rarest" means an order that all documents share: shingles frequent in the corpus come last. Any order gives
the same links; this one keeps passages that many documents quote from making candidates.
A document with one to four words is a single shingle; null texts and those without words link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.llm.components import connected_components, sized, stored
from cinder.llm.decontamination import shingles
from cinder.llm.tables import read_table
from cinder.llm.textblock import mix, text_blocks

PERCENT = 75
MIN_HASHES = 8
EQUAL_HASHES = 2
FREQUENT_SHINGLES = 1 << 18
SEEN_TOGETHER = 3
CELL = ["shingle", "group_id", "n_shingles", "bound"]

_SALTS = mix(np.arange(7, 7 + MIN_HASHES, dtype=np.uint64)) | np.uint64(1)
SET_TYPE = ("n_shingles long, set_low long, set_high long, min_hashes array<long>, "
            "rare array<long>, parity binary")


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in text_blocks(texts):
        first, hashes = shingles(block, block.word_hashes(folded=True))
        bounds = np.searchsorted(first, block.word_bounds)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(hashes[a:b])


def frequent_shingles(docs: DataFrame, limit: int = FREQUENT_SHINGLES) -> np.ndarray:
    """Up to ``limit`` shingles found in the most documents, the most frequent last.

    Each batch of documents reports what several of them share, so a rare shingle costs nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = np.concatenate([np.empty(0, np.uint64), *shingle_sets(batch.column(0))])
            keys, counts = np.unique(members, return_counts=True)
            often = counts >= SEEN_TOGETHER
            yield pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(counts[often])],
                                             ["shingle", "documents"])

    top = (docs.select("text").mapInArrow(count, "shingle long, documents long")
           .groupBy("shingle").agg(F.sum("documents").alias("documents"))
           .orderBy(F.desc("documents"), "shingle").limit(limit).toArrow())
    return top["shingle"].to_numpy().view(np.uint64)[::-1]


def rare_length(size: int) -> int:
    """How many of the rarest shingles a set must share at least one of with any similar set."""
    return size - -(-PERCENT * size // 100) + 1 if size else 0


def parity(members: np.ndarray) -> bytes:
    """A bitmap with about a bit per member: each member flips the bit its hash names."""
    bits = max(256, 1 << (len(members) - 1).bit_length()) if len(members) else 256
    odd = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many members are in only one of two sets, going by their parity bitmaps."""
    left, right = (np.frombuffer(x, np.uint64) for x in (a, b))
    if len(left) > len(right):
        left, right = right, left
    folded = np.bitwise_xor.reduce(right.reshape(-1, len(left)), axis=0)
    return int(np.bitwise_count(left ^ folded).sum())


def set_summaries(text: Column | str, frequent: np.ndarray) -> Column:
    """Per text: size and key of its shingle set, min-hashes, rarest shingles and parity bitmap."""
    keys = np.sort(frequent)
    rank = np.argsort(frequent)  # place of each sorted key in the order of frequency
    known = np.zeros(1 << 20, bool)
    known[keys & np.uint64((1 << 20) - 1)] = True

    def summary(members: np.ndarray) -> tuple:
        order = np.zeros(len(members), np.int64)
        maybe = np.flatnonzero(known[members & np.uint64((1 << 20) - 1)])
        if len(maybe):
            at = np.minimum(np.searchsorted(keys, members[maybe]), len(keys) - 1)
            same = keys[at] == members[maybe]
            order[maybe[same]] = rank[at[same]] + 1
        rare = members[np.argsort(order, kind="stable")[:rare_length(len(members))]]
        lows = [int((members * s ^ s).min()) for s in _SALTS] if len(members) else []
        return (len(members), int(mix(members).sum(dtype=np.uint64)), int(mix(members + _SALTS[0]).sum(dtype=np.uint64)),
                lows, rare, parity(members))

    @F.arrow_udf(SET_TYPE)
    def summarize(texts: pa.Array) -> pa.Array:
        rows = [summary(members) for members in shingle_sets(texts)]
        sizes, low, high, lows, rare, bitmaps = zip(*rows) if rows else [[]] * 6

        def lists(parts: tuple, values: np.ndarray) -> pa.Array:
            offsets = np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))

        flat = np.array([x for part in lows for x in part], np.uint64)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(np.array(low, np.uint64).view(np.int64)),
             pa.array(np.array(high, np.uint64).view(np.int64)), lists(lows, flat),
             lists(rare, np.concatenate([np.empty(0, np.uint64), *rare])), pa.array(bitmaps, pa.binary())],
            [x.split()[0] for x in SET_TYPE.split(", ")])

    return summarize(text)


def verified_links(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar: first by their bitmaps, then shingle by shingle."""
    @F.arrow_udf("boolean")
    def may_link(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([(100 + PERCENT) * least_difference(x.as_py(), y.as_py()) <= (100 - PERCENT) * n
                         for x, y, n in zip(a, b, sizes.to_pylist())], pa.bool_())

    @F.arrow_udf("boolean")
    def link(a: pa.Array, b: pa.Array) -> pa.Array:
        similar = []
        for x, y in zip(shingle_sets(a), shingle_sets(b)):
            shared = len(np.intersect1d(x, y, assume_unique=True))
            similar.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
        return pa.array(similar, pa.bool_())

    def sided(table: DataFrame, side: str, *columns: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])

    bounded = (pairs.join(sided(classes, "a", "n_shingles", "parity"), "a")
               .join(sided(classes, "b", "n_shingles", "parity"), "b")
               .where(f"100 * least(n_shingles_a, n_shingles_b) >= {PERCENT} * greatest(n_shingles_a, n_shingles_b)")
               .where(may_link("parity_a", "parity_b", F.col("n_shingles_a") + F.col("n_shingles_b")))
               .select("a", "b"))
    bounded = stored(bounded, "similar-candidates")
    named = bounded.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(docs.join(sized(named), "doc_id", "left_semi"), "similar-texts")
    return (bounded.join(sided(texts, "a", "text"), "a").join(sided(texts, "b", "text"), "b")
            .where(link("text_a", "text_b")).select("a", "b"))


def shingle_rows(members: DataFrame) -> DataFrame:
    """The rare shingles of documents: doc_id, shingle, group_id, n_shingles, bound.

    ``bound`` is the most shingles that a document can share with one that first meets it in this shingle.
    """
    return members.select("doc_id", "group_id", "n_shingles", F.posexplode("rare").alias("place", "shingle")).select(
        "doc_id", *CELL[:-1], (F.col("n_shingles") - F.col("place")).alias("bound"))


def shingle_matrix(alone: DataFrame, linked: DataFrame) -> DataFrame:
    """The cells of rare shingles that another group has too. Linked documents with equal cells make one row."""
    matrix = shingle_rows(alone).select(*CELL).unionAll(shingle_rows(linked).select(*CELL).distinct())
    same = Window.partitionBy("shingle")
    return stored(matrix.withColumn("low", F.min("group_id").over(same))
                  .withColumn("high", F.max("group_id").over(same))
                  .where("low < high").select(*CELL), "shingle-matrix")


def candidate_pairs(matrix: DataFrame, linked: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes from different groups that may share enough shingles; a is not the larger.

    The smaller set must meet the other early, so only the first of its rare shingles are looked up.
    """
    small, large = (matrix.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in CELL[1:]]) for side in "ab")
    met = small.where(f"(100 + {PERCENT}) * bound_a >= 2 * {PERCENT} * n_shingles_a").join(large, "shingle").where(
        "group_id_a <> group_id_b AND (n_shingles_a < n_shingles_b"
        " OR n_shingles_a = n_shingles_b AND group_id_a < group_id_b)"
        f" AND (100 + {PERCENT}) * least(bound_a, bound_b) >= {PERCENT} * (n_shingles_a + n_shingles_b)")
    rows = shingle_rows(linked)
    for side in "ab":
        members = rows.select(F.col("doc_id").alias(side), "shingle", *[F.col(c).alias(f"{c}_{side}") for c in CELL[1:]])
        met = met.join(members, members.columns[1:], "left")
    return met.select(*[F.coalesce(side, f"group_id_{side}").alias(side) for side in "ab"]).distinct()


def similar_components(docs: DataFrame) -> DataFrame:
    """Per document: n_shingles, and the smallest doc_id it is linked with over any number of links."""
    docs = docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    sets = stored(docs.select("doc_id", set_summaries("text", frequent_shingles(docs)).alias("s"))
                   .select("doc_id", "s.*"), "shingle-sets")
    key = ["n_shingles", "set_low", "set_high"]
    firsts = sets.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    copies = stored(sets.join(firsts, key).where("doc_id <> class_id").select("doc_id"), "equal-sets")
    classes = sets.where("n_shingles > 0").join(sized(copies), "doc_id", "left_anti")

    buckets = classes.select("doc_id", F.posexplode("min_hashes").alias("turn", "low"))
    shared = buckets.join(buckets.groupBy("turn", "low").agg(F.count("*").alias("members")).where("members > 1"),
                          ["turn", "low"])
    central = shared.groupBy("doc_id").agg(F.sum("members").alias("met"))
    leaders = (shared.join(central, "doc_id").groupBy("turn", "low")
               .agg(F.max(F.struct("met", (-F.col("doc_id")).alias("doc"))).alias("first"))
               .select("turn", "low", (-F.col("first.doc")).alias("b")))
    near = (buckets.join(leaders, ["turn", "low"]).where("doc_id <> b")
            .groupBy(F.col("doc_id").alias("a"), "b").agg(F.count("*").alias("equal"))
            .where(f"equal >= {EQUAL_HASHES}").select("a", "b"))
    links = stored(verified_links(near, classes, docs), "similar-links")
    groups = stored(connected_components(links), "similar-groups")

    others = groups.select("id").unionAll(copies)
    members = sets.select("doc_id", "n_shingles", "rare").where("n_shingles > 0")
    alone = members.join(sized(others.withColumnRenamed("id", "doc_id")), "doc_id", "left_anti").withColumn(
        "group_id", F.col("doc_id"))
    linked = stored(members.join(sized(groups.toDF("doc_id", "group_id")), "doc_id"), "linked-sets")
    pairs = candidate_pairs(shingle_matrix(alone, linked), linked)
    more = stored(verified_links(pairs, classes, docs), "similar-links")

    joined = connected_components(links.unionAll(more)).withColumnRenamed("id", "class_id")
    return (sets.join(firsts.join(joined, "class_id", "left"), key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "class_id", "doc_id").alias("component_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of similar documents that each document belongs to."""
    return similar_components(read_table(spark, data_dir, "documents"))
