"""Documents joined by the Jaccard similarity of their word n-grams.

The join is exact.  Equal sets are one node from the start.  Each set's n-grams
are ordered from rare to common, and two sets similar enough share several of the
first ones, so a set with few of those in common with others is left alone.  The
other sets are put in one order by hash, where similar ones must have the same few
n-grams in a row.  Sets that do, directly or through others, form a
*neighbourhood*; all links lie inside neighbourhoods, which are then joined in
full, large ones block against block.  No step emits the pairs of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm import spans
from tidelog.llm.components import connected_components
from tidelog.llm.similar_sets import linked
from tidelog.llm.tables import landed, read, small_side

WORDS = 5
PERCENT = 80

#: Counters of the frequency sketch; its size does not depend on the corpus.
SKETCH_BITS = 20
_BLOCK = 1 << 16
#: So many n-grams in a row are the same in similar sets, if these have at least ``SHORT`` n-grams.
IN_A_ROW = 3
SHORT = 20
#: A neighbourhood of more bytes than this is split into blocks that are joined two at a time.
BLOCK_BYTES = 32 << 20
#: So is one of more sets than this.
BLOCK_SETS = 100_000


def ngram_components(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are linked by Jaccard ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that a chain of links reaches.  A text with fewer words
    has its whole word sequence as one shingle.  Documents without words (null or
    blank text) have no shingles and are their own component.  Repeated rows
    each get a row; a null ``doc_id`` is allowed and never names a component
    that has another id.  An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    levels = frequency_levels(docs, words)
    index = landed(
        docs.withColumn("row", _row()).mapInArrow(
            _first_shingles(levels, words, percent), "doc_id long, row long, n_shingles long, node long, needed long, first array<long>"
        ),
        "first-shingles",
    )
    near = neighbourhoods(runs_in_order(docs, index, words, percent), percent)
    links = set_links(docs, index, near, words, percent)
    nodes = index.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    joined = nodes.join(connected_components(links), "node")
    smallest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    grouped = joined.join(smallest, "component").select("node", "component_id")
    alone = nodes.join(grouped, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    own = index.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    return own.join(landed(alone, "components"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def frequency_levels(docs: DataFrame, words: int) -> np.ndarray:
    """A coarse frequency level for each hash bucket of shingles, counted over all documents.

    Level 0 holds what stands out of the bucket noise by less than four standard
    deviations.  Levels only choose the order in which n-grams are indexed: any
    order gives the same links, this one gives short lists.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for _, _, texts in spans.slices(batch):
                _, value = spans.shingles(texts.lowered(), words)
                total += np.bincount(_bucket(value), minlength=len(total))
        width = np.min_scalar_type(int(total.max()))
        parts = total.astype(width).reshape(-1, _BLOCK)
        yield pa.RecordBatch.from_pydict({"block": list(range(len(parts))), "counts": [p.tobytes() for p in parts]})

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BLOCK, dtype=np.int64)
        for batch in batches:
            for part in batch.column("counts").to_pylist():
                total += np.frombuffer(part, dtype=f"u{len(part) // _BLOCK}")
        yield pa.RecordBatch.from_pydict({"block": [key[0].as_py()], "counts": [total.tobytes()]})

    schema = "block long, counts binary"
    merged = docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(merge, schema)
    total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
    for row in merged.collect():  # a fixed number of blocks
        total[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(row.counts, dtype=np.int64)
    mean = total.mean()
    return np.log2(np.maximum((total - mean) / (4 * np.sqrt(mean) + 1), 0) + 1).astype(np.uint8)


def _bucket(value: np.ndarray) -> np.ndarray:
    return (value >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _first_shingles(levels: np.ndarray, words: int, percent: int):
    """Per document: set size, a fingerprint of the set, and the n-grams to index, rare ones first.

    Of these, ``needed`` are sure to be among those of any similar set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in spans.slices(batch):
                text, value = spans.shingles(texts.lowered(), words)
                size = np.bincount(text, minlength=len(texts))
                node = fingerprints(text, value, len(texts))
                order = np.lexsort((value, levels[_bucket(value)], text))
                begin = np.cumsum(size) - size
                kept = size + (percent * size) // -100 + _shared(size, percent)
                pick = order[np.arange(len(value)) - begin[text] < kept[text]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first).cast(pa.int64()),
                        batch.column("row").slice(first, last - first),
                        pa.array(size),
                        pa.array(node.view(np.int64)),
                        pa.array(_shared(-((percent * size) // -100), percent)),
                        pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(kept)]).astype(np.int32), value[pick].view(np.int64)),
                    ],
                    names=["doc_id", "row", "n_shingles", "node", "needed", "first"],
                )

    return run


def _shared(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of their indexed n-grams similar sets share at least, by the size of the smaller one."""
    least = -((percent * size) // -100)
    return np.minimum(2 * (size - least + 1) // 5 + 1, least)


def fingerprints(text: np.ndarray, value: np.ndarray, count: int) -> np.ndarray:
    """A 64-bit fingerprint of each text's set of values; equal sets have equal ones."""
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(spans.mix(value), dtype=np.uint64)])
    ends = np.cumsum(np.bincount(text, minlength=count))
    return spans.mix(total[ends] - total[np.concatenate([[0], ends[:-1]])])


def sharing(index: DataFrame) -> DataFrame:
    """The nodes that share as many indexed n-grams with others as a similar set would."""
    listed = Window.partitionBy("gram")
    grams = index.select("node", "needed", F.explode("first").alias("gram"))
    shared = grams.withColumn("others", F.min("node").over(listed) != F.max("node").over(listed)).where("others").drop("others")
    return shared.distinct().groupBy("node").agg(F.count("*").alias("found"), F.first("needed").alias("needed")).where("found >= needed").select("node")


def runs_in_order(docs: DataFrame, index: DataFrame, words: int, percent: int) -> DataFrame:
    """``(node, n_shingles, gram)``: keys of n-grams in a row, one of which any two similar sets have in common.

    Sets are in the order of their n-grams' hashes.  What two similar sets do not
    share cuts the rest into runs, and ``IN_A_ROW`` is less than their mean length.
    As the cuts are few, such a run starts near the front.  Sets hardly longer
    than ``SHORT``, and all sets if ``percent`` is under 80, have single n-grams too.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in spans.slices(batch):
                text, value = spans.shingles(texts.lowered(), words)
                size = np.bincount(text, minlength=len(texts))
                node = fingerprints(text, value, len(texts))
                place = np.arange(len(value)) - (np.cumsum(size) - size)[text]
                size, node = size[text], node.view(np.int64)[text]
                single = place <= (100 - percent) * size // 100
                parts = [(single & (size <= SHORT * 100 // percent)) if percent >= 80 else single]
                found = [value[parts[0]]]
                if percent >= 80:
                    front = np.maximum(IN_A_ROW * (100 - percent) * size // 100, (IN_A_ROW - 1) * (100 - percent) * size // percent)
                    parts.append((size >= SHORT) & (place <= front) & (place + IN_A_ROW <= size))
                    at = np.flatnonzero(parts[1])
                    run = np.zeros(len(at), dtype=np.uint64)
                    for k in range(IN_A_ROW):
                        run = spans.mix(run + value[at + k])
                    found.append(run)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([c[p] for p in parts])) for c in (node, size)] + [pa.array(np.concatenate(found).view(np.int64))],
                    names=["node", "n_shingles", "gram"],
                )

    alike = landed(sharing(index), "sharing-sets")
    rows = landed(index.join(small_side(alike), "node").groupBy("node").agg(F.min("row").alias("row")).select("row"), "sharing-rows")
    chosen = docs.select(_row().alias("row"), "text").join(small_side(rows), "row").select("text")
    return chosen.mapInArrow(keys, "node long, n_shingles long, gram long")


def neighbourhoods(keys: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of all sets that share a key with a set of similar size."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by key, then size.  A set joins the one before it, unless that is too small.
        gram = size = head = np.zeros(0, dtype=np.int64)  # of the last row so far
        for batch in batches:
            gram, size, node = (np.concatenate([old, batch.column(c).to_numpy()]) for old, c in ((gram, "gram"), (size, "n_shingles"), (head, "node")))
            joins = np.zeros(len(gram), dtype=bool)
            joins[1:] = (gram[1:] == gram[:-1]) & (100 * size[:-1] >= percent * size[1:])
            head = node[np.maximum.accumulate(np.where(joins, 0, np.arange(len(gram))))]
            edge = np.unique(np.stack([head[joins], node[joins]]), axis=1)
            gram, size, head = gram[-1:], size[-1:], head[-1:]
            yield pa.RecordBatch.from_arrays([pa.array(edge[0]), pa.array(edge[1])], names=["a", "b"])

    lists = keys.repartition("gram").sortWithinPartitions("gram", "n_shingles")
    return connected_components(lists.mapInArrow(meet, "a long, b long"))


def set_links(docs: DataFrame, index: DataFrame, near: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``(a, b)`` that connect the sets of each neighbourhood exactly as all its links do."""

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in spans.slices(batch):
                text, value = spans.shingles(texts.lowered(), words)
                node = fingerprints(text, value, len(texts)).view(np.int64)
                ends = np.cumsum(np.bincount(text, minlength=len(texts))) * 8
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(texts), [None, pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(value)]
                )
                places = batch.column("places").slice(first, last - first)
                yield pa.RecordBatch.from_arrays([places, pa.array(node), data.cast(pa.binary())], names=["places", "node", "grams"])

    def link(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        label = linked([np.frombuffer(g, dtype=np.uint64) for g in table.column("grams").to_pylist()], percent)
        _, first, which = np.unique(label, return_index=True, return_inverse=True)
        return pa.table({"a": node[first[which]], "b": node})

    # One document stands for all with the same set, so that each set is worked out and sent once.
    chosen = index.groupBy("node").agg(F.min("row").alias("row"), F.first("n_shingles").alias("size")).join(near, "node")
    chosen = landed(chosen, "near-sets")
    total = chosen.groupBy("component").agg(_blocks().alias("whole"))
    # Sizes of similar sets are at most one level apart, so the sets of a level in a large
    # neighbourhood are joined with each other and with those of the level below.
    level = F.floor(F.log("size") / (math.log(100 / percent) * (1 + 1e-6)))
    levels = F.when(F.col("whole") > 1, F.array(_level(level, True), _level(level + 1, False))).otherwise(F.array(_level(F.lit(-1), True)))
    chosen = chosen.join(total, "component").select("component", "row", "node", "size", F.inline(levels))
    blocks = chosen.groupBy("component", "level").agg(_blocks(F.col("here")).alias("blocks"), _blocks(~F.col("here")).alias("below"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("here"), F.col("blocks")).otherwise(F.col("below"))).cast("int")
    places = chosen.join(blocks, ["component", "level"]).withColumn("own", own).withColumn("pair", F.explode(F.expr(_BLOCK_PAIRS)))
    places = places.groupBy("row").agg(F.collect_list(F.struct("component", "level", "pair.i", "pair.j")).alias("places"))
    kind = "places array<struct<component:long,level:long,i:int,j:int>>, node long, grams binary"
    placed = (
        docs.select(_row().alias("row"), "text")
        .join(small_side(landed(places, "near-rows")), "row")
        .mapInArrow(whole_sets, kind)
        .select("node", "grams", F.inline("places"))
    )
    return placed.groupBy("component", "level", "i", "j").applyInArrow(link, "a long, b long").where("a <> b")


#: The pairs of blocks that a set goes to.  Any two blocks of the level meet, and each meets all blocks of
#: the level below, which come behind them; a pair compares all its sets, so a block alone needs none of its own.
_BLOCK_PAIRS = """
CASE WHEN here AND blocks = 1 AND below = 0 THEN array(struct(0 AS i, 0 AS j))
     WHEN here THEN concat(
         transform(filter(sequence(0, blocks - 1), k -> k <> own), k -> struct(least(k, own) AS i, greatest(k, own) AS j)),
         transform(filter(sequence(0, below), k -> k < below), k -> struct(own AS i, blocks + k AS j)))
     ELSE transform(filter(sequence(0, blocks), k -> k < blocks), k -> struct(k AS i, blocks + own AS j)) END
"""


def _level(level: Column, here: bool) -> Column:
    return F.struct(level.cast("long").alias("level"), F.lit(here).alias("here"))


def _blocks(among: Column | None = None) -> Column:
    """Blocks that the sets of a group make, or those ``among`` them; none without sets."""
    size = F.col("size") if among is None else F.when(among, F.col("size"))
    return F.coalesce(F.greatest(F.ceil(F.sum(size) * 8 / BLOCK_BYTES), F.ceil(F.count(size) / BLOCK_SETS)), F.lit(0)).cast("int")


def _row() -> Column:
    """Tells documents apart by id and text."""
    return F.xxhash64("doc_id", "text")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is the smallest of their near-duplicate group; all columns stay.

    Rows that share a ``doc_id`` stay or go together, and rows with a null one stay.
    """
    copies = landed(ngram_components(docs).where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingle count and smallest linked ``doc_id``."""
    return ngram_components(read(spark, base, "documents"))
