"""Benchmark items found inside documents, however long those are.

A document that holds most of an item's shingles holds one of its few smallest
hashes.  Those form the item's MinHash signature, as long as its size class needs
for none to be missed.  Documents that meet a signature are compared with the
item's whole shingle set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.shingle_columns import PERCENT, WORDS, shingle_rows, signature_size, with_shingles
from tidelog.llm.tables import landed, read, small_side


def contained_items(docs: DataFrame, items: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds ``percent`` or more of the shingles.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``n_shingles`` (of the item), ``n_shared`` and ``containment``, one row per
    distinct document and item.  Items without words match nothing; items of
    fewer than ``words`` words match only documents that consist of them.  Rows
    with a null id are compared like others, and repeated rows count once.
    """
    return _contained(docs, items, words, percent).drop("key").distinct()


def _contained(docs: DataFrame, items: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs of ``contained_items`` with ``key``, the hash of the document's id and text."""
    sized = with_shingles(items.select("item_id", "text").distinct(), "text", words).drop("text").where(F.size("shingles") > 0)
    # Items of one size class get signatures of one length, that of the largest size in the class.
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    items = landed(sized.withColumn("signature", F.slice(F.sort_array("shingles"), 1, signature_size(largest, percent))), "items")
    signatures = landed(items.select(F.explode("signature").alias("hash")).distinct(), "signatures")

    runs = shingle_rows(docs.select("text", F.xxhash64("doc_id", "text").alias("key")), "text", words, "hash")
    met = runs.join(small_side(signatures), "hash").distinct()
    owners = items.select("item_id", F.explode("signature").alias("hash"))
    candidates = landed(met.join(owners, "hash").select("key", "item_id").distinct(), "candidates")

    suspects = landed(candidates.select("key").distinct(), "suspects")
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key")).join(small_side(suspects), "key").distinct()
    pairs = with_shingles(texts, "text", words, "doc_shingles").join(candidates, "key")
    whole = items.select(F.col("item_id").alias("item"), "shingles")
    return (
        pairs.join(small_side(whole, F.size("shingles")), F.col("item_id").eqNullSafe(F.col("item")))
        .select(
            "key",
            "doc_id",
            "item_id",
            F.size("shingles").cast("long").alias("n_shingles"),
            F.size(F.array_intersect("shingles", "doc_shingles")).cast("long").alias("n_shared"),
        )
        .where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
    )


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay.

    Documents that share an id, or have none, are judged each by its own text.
    """
    leaked = small_side(landed(_contained(docs, items, WORDS, PERCENT).select("key").distinct(), "leaked"))
    return docs.join(leaked, F.xxhash64(docs["doc_id"], docs["text"]) == leaked["key"], "left_anti")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item it holds."""
    return contained_items(read(spark, base, "documents"), read(spark, base, "benchmark"))
