"""Byte-level BPE of whole texts at the cost of their distinct words.

Byte-level BPE splits a text before it merges, and never merges across a split.
A word together with one space before it is therefore encoded the same way
wherever it stands, so each distinct one is given to the tokenizer library once
and its answer is reused.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidelog.llm import spans

#: Remembered words; at the limit a worker forgets them all and asks the library again.
MEMORY_ENTRIES = 1_000_000
#: Unseen words given to the library at a time.
WORDS_AT_ONCE = 1000

# White space of more than one byte, as the library's patterns know it.
_WIDE_SPACES = "\x85\xa0                　"

_WIDE_BY_FIRST: dict[int, list[bytes]] = {}
for _space in _WIDE_SPACES:
    _WIDE_BY_FIRST.setdefault(_space.encode()[0], []).append(_space.encode())
_ASCII_SPACE = np.zeros(256, dtype=bool)
_ASCII_SPACE[list(spans.SPACES)] = True


def load(path: str) -> Tokenizer:
    """The tokenizer of a ``tokenizers`` file with truncation and padding off."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks of an executor already share its cores
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, kept from task to task with the words it knows."""
    return WordEncoder(load(path))


class WordEncoder:
    """Encodes slices of texts with a byte-level BPE tokenizer; the library sees each word once."""

    #: Remembered words of this encoder.
    entries = MEMORY_ENTRIES

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.specials = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
        # Byte-level tokens have one letter for each byte, so ids tell where in a text they end.
        self.width = None
        if tokenizer.normalizer is None and isinstance(tokenizer.pre_tokenizer, ByteLevel):
            self.width = np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())])
        self.known: dict[int, bytes] = {}

    def ids(self, texts: spans.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and the number of ids of each text."""
        start, end, text = self.pieces(texts)
        _, first, which = np.unique(spans.hashes(texts.data, start, end), return_index=True, return_inverse=True)
        encoded = self._encode(texts.data, start[first], end[first])
        length = np.array([len(e) for e in encoded], dtype=np.int64) // 4
        flat = np.frombuffer(b"".join(encoded), dtype="<u4")
        begin, size = (np.cumsum(length) - length)[which], length[which]
        offset = np.cumsum(size) - size
        at = np.repeat(begin - offset, size) + np.arange(size.sum())
        return flat[at], np.bincount(text, weights=size, minlength=len(texts)).astype(np.int64)

    def lengths(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of tokens of each of some distinct pieces."""
        return np.array([len(e) // 4 for e in self._encode(data, start, end)], dtype=np.int64)

    def _encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        keys = spans.hashes(data, start, end).tolist()
        known = self.known
        new = [i for i, key in enumerate(keys) if key not in known]
        if len(known) + len(new) > self.entries:
            known = self.known = {k: known[k] for k in keys if k in known}
        new = np.array(new, dtype=np.int64)
        joined = self._keep_apart(data, start[new], end[new]) if self.width is not None else np.zeros(len(new), dtype=bool)
        raw = data.tobytes()
        for rows, ask in ((new[joined], self._ask_together), (new[~joined], self._ask)):
            for at in range(0, len(rows), WORDS_AT_ONCE):
                some = rows[at : at + WORDS_AT_ONCE].tolist()
                words = [raw[a:b] for a, b in zip(start[some].tolist(), end[some].tolist(), strict=True)]
                known.update(zip([keys[i] for i in some], ask(words), strict=True))
        return [known[key] for key in keys]

    def _keep_apart(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Which pieces can be encoded in one text: after a space comes a new word wherever it stands."""
        return (data[start] == 0x20) & (end - start > 1) & ~space_bytes(data)[np.minimum(start + 1, len(data) - 1)]

    def _ask(self, words: list[bytes]) -> list[bytes]:
        """The library's ids of each word."""
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _ask_together(self, words: list[bytes]) -> list[bytes]:
        """The same for words that keep apart when they are put together."""
        text, lengths = self._joined(words)
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4")
        reached, ends = np.cumsum(self.width[ids]), np.cumsum(lengths)
        if len(ends) != len(words) or not len(ids) or reached[-1] != ends[-1]:
            return self._ask(words)
        last = np.searchsorted(reached, ends)
        if (reached[last] != ends).any():
            return self._ask(words)
        raw, cuts = ids.tobytes(), [0, *((last + 1) * 4).tolist()]
        return [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _joined(self, words: list[bytes]) -> tuple[str, list[int]]:
        """One text of the words, and how many bytes of tokens belong to each."""
        return b"".join(words).decode(), [len(w) for w in words]

    def pieces(self, texts: spans.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(start, end, text index)`` of spans that cover every text and are encoded independently.

        A piece is a word with the space before it, or white space that belongs
        to no word.  Special strings stand alone.
        """
        data, size = texts.data, len(texts.data)
        cuts = [texts.bounds, *(self._occurrences(texts, special) for special in self.specials)]
        blank = space_bytes(data)
        lead = (data & 0xC0) != 0x80
        begins = np.zeros(size + 1, dtype=bool)
        before = np.concatenate([[False], blank[:-1]])
        begins[:-1] = lead & (blank != before)  # edges of words and of white space
        # The last character of white space before a word joins the word if it is a space, else it stands alone.
        word = np.flatnonzero(begins[:-1] & ~blank)
        word = word[~np.isin(word, np.concatenate(cuts))] if len(word) else word
        last = np.maximum(word - 1, 0)
        while len(back := np.flatnonzero(~lead[last])):
            last[back] -= 1
        begins[last] = True
        begins[word[data[last] == 0x20]] = False
        for cut in cuts:
            begins[cut] = True
        at = np.flatnonzero(begins)
        start, end = at[:-1], at[1:]
        return start, end, spans.owner(texts, start)

    def _occurrences(self, texts: spans.Texts, special: bytes) -> np.ndarray:
        """Both ends of every occurrence of ``special`` inside one text."""
        found, data = [], texts.data.tobytes()
        at = data.find(special)
        while at >= 0:
            end = at + len(special)
            if np.searchsorted(texts.bounds, at, side="right") == np.searchsorted(texts.bounds, end, side="left"):
                found += [at, end]
                at = data.find(special, end)
            else:
                at = data.find(special, at + 1)
        return np.array(found, dtype=np.int64)


def space_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space, that of several bytes included."""
    blank = _ASCII_SPACE[data]
    for first, codes in _WIDE_BY_FIRST.items():
        begin = np.flatnonzero(data == first)
        for code in codes:
            at = begin[begin + len(code) <= len(data)]
            for k in range(1, len(code)):
                at = at[data[at + k] == code[k]]
            for k in range(len(code)):
                blank[at + k] = True
    return blank
