"""BPE encoding that reuses the ids of text chunks shared by many documents, and decoding.

Texts are cut where a rolling hash of the last bytes says so, which puts the
cuts of a copied passage at the same words in every document.  A chunk between
two cuts is encoded once per worker; the words at the cuts are encoded again
together with their neighbours until these come out as they do alone.

For tokenizers that drop white space, such as word-level BPE with word ends:
their words are encoded independently.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import byte_bpe, spans
from tidelog.llm.tables import read
from tidelog.llm.token_counts import shipped

#: A cut falls behind one in ``2**CUT_BITS`` positions.
CUT_BITS = 11
#: Bytes a worker spends on remembered chunks; at the limit it forgets all and encodes chunks again.
CHUNK_MEMORY = 16 << 20
#: Bytes that remembering a chunk takes beside its ids.
CHUNK_COST = 200
#: Documents decoded at a time.
DECODED_ROWS = 200


class _Words(byte_bpe.WordEncoder):
    """Words between white space, each encoded alone."""

    #: Fewer than elsewhere, as whole chunks are remembered too.
    entries = 200_000

    def __init__(self, tokenizer):
        super().__init__(tokenizer)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if suffix and "ByteLevel(" in str(tokenizer.pre_tokenizer):
            # Here too tokens have one letter for each byte, if the mark of a word's end is left out.
            tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
            self.width = np.array([len(t.removesuffix(suffix)) for t in tokens])

    def pieces(self, texts: spans.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return spans.words(texts)

    def _keep_apart(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Words that hold no white space of several bytes."""
        blank = np.concatenate([[0], np.cumsum(byte_bpe.space_bytes(data))])
        return blank[end] == blank[start]

    def _joined(self, words: list[bytes]) -> tuple[str, list[int]]:
        """The words with spaces between them, and their lengths in bytes as the tokenizer normalizes them."""
        text = b" ".join(words).decode()
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return text, [len(w) for w in normal.encode().split(b" ")]


class ChunkEncoder:
    """Encodes slices of texts chunk by chunk."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.words = _Words(tokenizer)
        self.known: dict[int, bytes] = {}
        self.held = 0

    def ids(self, texts: spans.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and the number of ids of each text."""
        start, end, text = spans.cut_words(texts, content_cuts(texts.data))
        # What lies between two cut words of one text is a chunk.
        inner = np.flatnonzero(text[1:] == text[:-1])
        chunks = self._chunks(texts.data, end[inner], start[inner + 1])
        joints = self._joints(texts, start, end, text)
        parts = [b""] * (len(joints) + len(joints))
        parts[::2] = joints
        for i, chunk in zip(inner.tolist(), chunks, strict=True):
            parts[2 * i + 1] = chunk
        size = np.array([len(p) // 4 for p in parts], dtype=np.int64)
        counts = np.bincount(np.repeat(text, 2), weights=size, minlength=len(texts)).astype(np.int64)
        return np.frombuffer(b"".join(parts), dtype="<u4"), counts

    def _chunks(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        keys = spans.hashes(data, start, end)
        fresh = [i for i in np.unique(keys, return_index=True)[1].tolist() if int(keys[i]) not in self.known]
        if self.held > CHUNK_MEMORY:
            kept = {key: self.known[key] for key in keys.tolist() if key in self.known}
            self.known, self.held = kept, sum(len(ids) + CHUNK_COST for ids in kept.values())
        if fresh:
            bounds = np.concatenate([[0], np.cumsum(end[fresh] - start[fresh])])
            ids, counts = self.words.ids(spans.Texts(np.concatenate([data[start[i] : end[i]] for i in fresh]), bounds))
            ends = np.cumsum(counts)
            for i, a, b in zip(fresh, ends - counts, ends, strict=True):
                self.known[int(keys[i])] = ids[a:b].tobytes()
            self.held += 4 * len(ids) + CHUNK_COST * len(fresh)
        return [self.known[key] for key in keys.tolist()]

    def _joints(self, texts: spans.Texts, start: np.ndarray, end: np.ndarray, text: np.ndarray) -> list[bytes]:
        """Ids of the words at the cuts, each checked against what stands around it."""
        low, high = texts.bounds[text], texts.bounds[text + 1]
        out = [b""] * len(start)
        todo, reach = np.arange(len(start)), 8
        while len(todo):
            left = spans.space_before(texts.data, np.maximum(start[todo] - reach, low[todo]), low[todo])
            right = spans.space_after(texts.data, np.minimum(end[todo] + reach, high[todo]), high[todo])
            whole, before, after = (
                self._encoded(texts.data, a, b) for a, b in ((left, right), (left, start[todo]), (end[todo], right))
            )
            again = []
            for i, w, b, a in zip(todo.tolist(), whole, before, after, strict=True):
                if w[: len(b)] == b and w[len(w) - len(a) :] == a and len(w) >= len(a) + len(b):
                    out[i] = np.array(w[len(b) : len(w) - len(a)], dtype="<u4").tobytes()
                elif reach < high[i] - low[i]:
                    again.append(i)
                else:
                    raise ValueError("the tokenizer does not encode words independently")
            todo, reach = np.array(again, dtype=np.int64), reach * 8
        return out

    def _encoded(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[list[int]]:
        parts = [data[a:b].tobytes().decode() for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        return [e.ids for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder of this worker process, kept from task to task with the chunks it knows."""
    return ChunkEncoder(byte_bpe.load(path))


def content_cuts(data: np.ndarray) -> np.ndarray:
    """Positions behind which the hash of the last eight bytes has its top bits clear."""
    if len(data) < 8:
        return np.zeros(0, dtype=np.int64)
    eight = np.ndarray((len(data) - 7,), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    return np.flatnonzero((eight[:-1] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CUT_BITS) == 0) + 8


def _encoded(batches: Iterator[pa.RecordBatch], encoder: ChunkEncoder) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, texts in spans.slices(batch):
            ids, counts = encoder.ids(texts)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, ids.view(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), lists], names=["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], tokenizer) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, DECODED_ROWS):
            part = batch.slice(at, DECODED_ROWS)
            ids = part.column("ids").flatten().to_numpy().tolist()
            ends = np.cumsum([0, *part.column("ids").value_lengths().fill_null(0).to_pylist()]).tolist()
            texts = tokenizer.decode_batch([ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, type=pa.string())], names=["doc_id", "ids", "text"])


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids)`` of each document's whole text, as the ``tokenizers`` library gives them.

    No special tokens are added, nothing is cut off or padded.  Null and empty
    texts have no ids.  One row per input row; other columns are ignored.
    """
    file = shipped(docs.sparkSession, tokenizer_path)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encoded(batches, chunk_encoder(SparkFiles.get(file)))

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``text``, the decoded ids with special tokens kept, to ``(doc_id, ids)``."""
    file = shipped(encoded.sparkSession, tokenizer_path)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(batches, chunk_encoder(SparkFiles.get(file)).tokenizer)

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids, text)`` as :func:`encode` and :func:`decode` give them, in one step with one tokenizer."""
    file = shipped(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(SparkFiles.get(file))
        return _decoded(_encoded(batches, encoder), encoder.tokenizer)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode whole texts; per document the number of ids and digests of ids and decoded text."""
    return encode_and_decode(docs, tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of all documents."""
    return encoding_digests(read(spark, base, "documents"), word_tokenizer(tokenizer_dir))


def word_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Path of the word-level BPE file in ``tokenizer_dir``, by default the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
