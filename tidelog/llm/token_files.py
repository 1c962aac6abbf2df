"""Token streams in files: documents encoded, ended, packed and written in order of ``doc_id``.

A token folder holds ``segments``, Parquet files of packed ids with the documents
they belong to, and ``shards``, one row per written partition with the position of
its first id in the whole stream.  A reader finds any stretch of the stream from
the two without touching other segments.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog import session
from tidelog.llm import byte_bpe, packed_ids, spans
from tidelog.llm.tables import read
from tidelog.llm.token_counts import shipped

END = 0

_SEGMENT = pa.schema(
    [
        ("shard", pa.int32()),
        ("start", pa.int64()),
        ("doc_id", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("count", pa.int64()),
        *((name, pa.binary()) for name in packed_ids.Packed._fields[1:]),
    ]
)
_SEGMENT_SQL = ", ".join(
    ["shard int, start long, doc_id array<long>, n_tokens array<long>, count long"]
    + [f"{name} binary" for name in packed_ids.Packed._fields[1:]]
)


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END) -> None:
    """Encode all documents and write their ids, each followed by ``end_id``, to the new folder ``path``.

    Documents are laid out by ``doc_id``, null ids first; rows with equal ids
    follow each other in the order of a hash of their text.  A null or empty
    text is its end id alone.  ``docs`` may be empty.
    """
    file = shipped(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.word_encoder(SparkFiles.get(file))
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, texts in spans.slices(batch):
                ids, counts = encoder.ids(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                doc_id = batch.column("doc_id").slice(first, last - first).to_pylist()
                row = [shard, start, doc_id, (counts + 1).tolist(), *packed_ids.pack(ids)]
                yield pa.RecordBatch.from_pylist([dict(zip(_SEGMENT.names, row, strict=True))], schema=_SEGMENT)
                start += len(ids)

    text_hash = F.xxhash64("text")
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id", text_hash)
        .sortWithinPartitions("doc_id", text_hash)
    )
    ordered.mapInArrow(run, _SEGMENT_SQL).write.parquet(f"{path}/segments")
    segments = docs.sparkSession.read.schema(_SEGMENT_SQL).parquet(f"{path}/segments")
    sizes = segments.groupBy("shard").agg(F.sum("count").alias("size"))  # a row for each written partition
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start")).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: ``doc_id``, ``start`` in the whole stream, and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = packed_ids.unpack(packed_ids.Packed(*(row[name] for name in packed_ids.Packed._fields)))
                ends = np.cumsum(row["n_tokens"])
                begins = ends - row["n_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_id"], type=pa.int64()),
                        pa.array(begins + row["start"] + row["shard_start"]),
                        pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends, strict=True)], type=pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    shards = spark.read.schema("shard int, shard_start long").parquet(f"{path}/shards")
    segments = spark.read.schema(_SEGMENT_SQL).parquet(f"{path}/segments")
    # One narrow row per written partition: bounded by the number of tasks of the write.
    return segments.join(F.broadcast(shards), "shard").mapInArrow(run, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token stream of all documents, read it back, and describe each document's ids."""
    path = session.work_folder(session.prepare(spark), "tokens")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read(spark, base, "documents"), file, path)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
