"""Token counts of documents, most of them read off without encoding.

Which vocabulary entries the tokenizer encodes as that one token is worked out
once, before the scan.  A piece of text equal to such an entry counts as one
token; only the other pieces are merged, each distinct one once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tidelog.llm import byte_bpe, spans
from tidelog.llm.tables import read

LIMIT = 1024


def whole_tokens(tokenizer) -> np.ndarray:
    """Sorted hashes of the vocabulary strings that encode alone as their own single token."""
    ids = range(tokenizer.get_vocab_size())
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    whole = [t.encode() for i, t, e in zip(ids, texts, encoded, strict=True) if t and e.ids == [i]]
    ends = np.cumsum([len(w) for w in whole])
    return np.sort(spans.hashes(np.frombuffer(b"".join(whole), dtype=np.uint8), np.concatenate([[0], ends[:-1]]), ends))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = LIMIT) -> DataFrame:
    """Size of each document's whole text in UTF-8 bytes and in tokens.

    ``tokenizer_path`` is a byte-level BPE file of the ``tokenizers`` library.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  Null and empty texts have no
    tokens.  Special strings inside texts count as their special token.
    """
    file = shipped(docs.sparkSession, tokenizer_path)
    whole = whole_tokens(byte_bpe.load(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe.word_encoder(SparkFiles.get(file))
        for batch in batches:
            for first, last, texts in spans.slices(batch):
                n_tokens = _count(texts, encoder, whole)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(np.diff(texts.bounds)),
                        pa.array(n_tokens),
                        pa.array(n_tokens > limit),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def _count(texts: spans.Texts, encoder: byte_bpe.WordEncoder, whole: np.ndarray) -> np.ndarray:
    start, end, text = encoder.pieces(texts)
    key = spans.hashes(texts.data, start, end)
    one = whole[np.minimum(np.searchsorted(whole, key), len(whole) - 1)] == key
    counts = np.bincount(text[one], minlength=len(texts))
    rest = np.flatnonzero(~one)
    _, first, which = np.unique(key[rest], return_index=True, return_inverse=True)
    length = encoder.lengths(texts.data, start[rest[first]], end[rest[first]])
    return counts + np.bincount(text[rest], weights=length[which], minlength=len(texts)).astype(np.int64)


def shipped(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to all executors; returns the name under which tasks find it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def document_token_counts(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of all documents, with those over the context limit marked."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read(spark, base, "documents"), path)
