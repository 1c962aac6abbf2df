"""Repeated and nearly repeated lines removed from all documents but the first that has them.

Lines are sets of word shingles.  Similar lines share several of their first
shingles in any common order, so a line with few shingles there that others have
too is left out.  Of the others, the rarest such shingles list the lines to
compare.  Lines of a list are compared in blocks, and only the lines that have an
earlier match leave a comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.shingle_columns import PERCENT, WORDS, plain_lines, shared_size, signature_size, with_shingles
from tidelog.llm.tables import landed, read, small_side

#: Lines of one list that are compared with each other at a time.
BLOCK = 256
#: Of the other groups that hold a line, so many are remembered, to compare no two lines in each group they share.
_KNOWN_GROUPS = 32
#: 64-bit words of the bit map that stands for a line before its shingles are compared; a power of two.
_BIT_WORDS = 4


def without_repeated_lines(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Remove every line that matches an earlier one with Jaccard ``percent`` or more of its ``words``-word shingles.

    Lines are ordered by ``doc_id`` (null first), then by their place in the text;
    all lines of all documents count, removed ones included.  A line of fewer
    words is one shingle, and lines without words stay as they are.  All columns
    stay and ``n_lines``, ``n_removed`` are added (columns of these names are
    replaced).  A null text has no lines.  Rows repeated as a whole count as one
    document and come out alike.
    """
    marked = docs.drop("n_lines", "n_removed").withColumn("_doc", F.xxhash64("doc_id", "text"))
    lines = landed(_first_shingles(marked, words, percent), "lines")
    place = F.struct("doc_id", "_doc", "line_no")
    groups = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("times"))
    near = landed(later_matches(marked, lines, words, percent), "later-matches")
    repeated = groups.join(near.withColumn("near", F.lit(True)), "line", "left").where("times > 1 or near")
    repeated = landed(repeated.select("line", "near", "first"), "repeated-lines")
    gone = (
        lines.select("line", "doc_id", "_doc", "line_no")
        .join(small_side(repeated), "line")
        .where(F.col("near") | ~F.struct("doc_id", "_doc", "line_no").eqNullSafe(F.col("first")))
        .groupBy("_doc")
        .agg(F.collect_set("line_no").alias("_gone"))
    )
    split = F.split("text", "\n")
    numbered = F.transform(split, lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    kept = F.filter(numbered, lambda s: ~F.array_contains("_gone", s["i"]))
    return (
        marked.join(small_side(landed(gone, "gone-lines")), "_doc", "left")
        .withColumn("n_lines", F.coalesce(F.size(split), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda s: s["line"]), "\n")))
        .drop("_doc", "_gone")
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with its place."""
    return docs.select("doc_id", "_doc", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))


def _first_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every line with words: its place, a key equal for equal lines, and the first of its shingles' hashes.

    Of these, ``needed`` are sure to be among those of any similar line.
    """
    # A filter on the shingles themselves would have Spark work them out twice.
    sets = with_shingles(_lines(docs.withColumn("text", plain_lines("text"))).where(F.trim("text") != ""), "text", words, plain=True)
    size = F.size("shingles")
    # So does using them several times, unless they pass through a one-row generator.
    return sets.select("doc_id", "_doc", "line_no", F.inline(F.array(F.struct("shingles")))).select(
        "doc_id",
        "_doc",
        "line_no",
        F.xxhash64("shingles").alias("line"),
        shared_size(F.ceil(size * percent / 100), percent).alias("needed"),
        F.slice(F.sort_array("shingles"), 1, signature_size(size, percent) + shared_size(size, percent) - 1).alias("first"),
    )


def later_matches(docs: DataFrame, lines: DataFrame, words: int, percent: int) -> DataFrame:
    """Keys of the distinct lines that have an earlier similar line."""
    groups = landed(_line_groups(landed(shared_shingles(lines), "line-lists")), "line-groups")
    wanted = landed(groups.select("line").distinct(), "listed-lines")
    firsts = lines.join(small_side(wanted), "line").groupBy("line").agg(F.min(F.struct("doc_id", "_doc", "line_no")).alias("first"))
    firsts = landed(firsts.select("line", "first", "first._doc", "first.line_no"), "first-places")
    texts = _lines(docs).drop("doc_id").join(small_side(firsts), ["_doc", "line_no"])
    sets = landed(with_shingles(texts, "text", words).drop("_doc", "line_no", "text").dropDuplicates(["line"]), "listed-shingles")
    member = F.struct("first", "line", F.size("shingles").alias("n"), "shingles", "known", *(f"bits{k}" for k in range(_BIT_WORDS)))
    compared = _with_known_groups(groups).join(_with_bits(sets), "line").groupBy("group").agg(F.sort_array(F.collect_list(member)).alias("members"))
    later = F.filter("members", lambda b, i: F.exists(F.slice("members", 1, i), lambda a: _matches(a, b, percent)))
    return compared.select(F.explode(F.transform(later, lambda m: m["line"])).alias("line")).distinct()


def shared_shingles(lines: DataFrame) -> DataFrame:
    """``(line, rank)``: few shingles per distinct line, of which any two similar lines have one in common.

    Only shingles that other lines have too count.  A line that has fewer of them
    than a similar one would share is out; the others keep their rarest.
    """
    listed, own = Window.partitionBy("rank"), Window.partitionBy("line")
    shared = (
        lines.select("line", "needed", F.explode("first").alias("rank"))
        .withColumn("others", F.min("line").over(listed) != F.max("line").over(listed))
        .withColumn("times", F.count("*").over(listed))
        .where("others")
        .select("line", "needed", "rank", "times")
        .distinct()
    )
    return (
        shared.withColumn("place", F.row_number().over(own.orderBy("times", "rank")))
        .withColumn("spare", F.count("*").over(own) - F.col("needed"))
        .where("place <= spare + 1")
        .select("line", "rank")
    )


def _with_known_groups(groups: DataFrame) -> DataFrame:
    """Add to each line of a group ``known``, the last smaller groups that hold it too.

    Lines that share one of these are compared there, so every pair is still compared in the first group it shares.
    """
    smaller = Window.partitionBy("line").orderBy("group").rowsBetween(-_KNOWN_GROUPS, -1)
    return groups.withColumn("known", F.collect_list("group").over(smaller))


def _with_bits(sets: DataFrame) -> DataFrame:
    """Add a bit map of each set's shingles: two sets differ in at least as many shingles as bits."""

    def bits(word: int) -> Column:
        own = F.filter("shingles", lambda s: F.shiftright(s, 6).bitwiseAND(F.lit(_BIT_WORDS - 1)) == word)
        one = F.lit(1).cast("long")
        return F.aggregate(own, F.lit(0).cast("long"), lambda all_, s: all_.bitwiseOR(F.call_function("shiftleft", one, s.bitwiseAND(F.lit(63)).cast("int"))))

    return sets.withColumns({f"bits{k}": bits(k) for k in range(_BIT_WORDS)})


def _line_groups(index: DataFrame) -> DataFrame:
    """``(group, line)``: the lines to compare with each other, from lists of lines that share a shingle.

    A long list is cut into blocks, and any two blocks form a group.  Lists of the
    same lines, as similar lines have several of, are one group.
    """
    blocks = F.ceil(F.count("*").over(Window.partitionBy("rank")) / BLOCK).cast("int")
    placed = index.withColumn("blocks", blocks).withColumn("own", F.pmod("line", "blocks").cast("int"))
    return (
        placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("rank", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
        .where(F.size("lines") > 1)
        .groupBy(F.xxhash64("lines").alias("group"))
        .agg(F.first("lines").alias("lines"))
        .select("group", F.explode("lines").alias("line"))
    )


def _matches(a: Column, b: Column, percent: int) -> Column:
    """Whether two lines of a group are similar enough, and in no smaller group that both know.

    Bounds from lengths and bit maps spare most comparisons.
    """
    total = a["n"] + b["n"]
    fits = F.least(a["n"], b["n"]) * 100 >= F.greatest(a["n"], b["n"]) * percent
    differing = [F.bit_count(a[f"bits{k}"].bitwiseXOR(b[f"bits{k}"])) for k in range(_BIT_WORDS)]
    # One word of the bit maps tells most unrelated lines apart.
    close = [d * (100 + percent) <= total * (100 - percent) for d in (differing[0], sum(differing[1:], differing[0]))]
    shared = F.size(F.array_intersect(a["shingles"], b["shingles"]))
    new = ~F.arrays_overlap(a["known"], b["known"])
    return F.when(close[0] & fits & close[1] & new, shared * (100 + percent) >= total * percent).otherwise(F.lit(False))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents without their repeated lines; those left without any word go.

    All columns stay as they are, but ``n_chars`` follows the text.  Null texts,
    and texts that had no words, stay; rows repeated as a whole come out alike.
    """
    own = {name: f"own {name}" for name in ("n_lines", "n_removed")}
    cleaned = without_repeated_lines(docs.withColumnsRenamed(own)).where(F.col("text").rlike(r"[^\x20\x09-\x0D]") | (F.col("n_removed") == 0))
    cleaned = cleaned.drop(*own).withColumnsRenamed({new: name for name, new in own.items()})
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines an earlier document or line already has."""
    cleaned = without_repeated_lines(read(spark, base, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")
