"""Token ids of whole texts, encoded once per distinct word.

The tokenizer drops white space and never merges across it, so the ids of a
text are the ids of its white-space separated words in order.  Natural text
repeats its words, which makes a word table several times faster than encoding
every text; the ids are the same.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words kept in a worker's table before it is started afresh (about 200 bytes each).
TABLE_WORDS = 600_000

# Letters that no Unicode normalisation changes, with an optional final stop or comma.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
# str.split() also cuts at these, which the tokenizer does not take as white space.
_SEPARATOR_CONTROLS = re.compile(r"[\x1c-\x1f]")
_ASCII_SPACE = re.compile(r"[ \t\n\r\f\v]+")


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, token_id in vocabulary.items():
            self._ends_word[token_id] = token.endswith("</w>")
        self._table: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._table) > TABLE_WORDS:
            self._table = {}
        split = [
            [w for w in _ASCII_SPACE.split(text) if w] if _SEPARATOR_CONTROLS.search(text) else text.split()
            for text in texts
        ]
        self._learn(set().union(*split).difference(self._table))
        look_up = self._table.__getitem__
        return [b"".join(map(look_up, words)) for words in split]

    def _learn(self, words: set[str]) -> None:
        parts = {w: m.groups() for w in words if (m := _PLAIN_WORD.fullmatch(w))}
        self._learn_plain(sorted({letters for letters, _ in parts.values()}.difference(self._table)))
        for stop in ".,":
            self._table[stop] = self._ids(stop)
        self._table[""] = b""
        for word, (letters, stop) in parts.items():
            self._table[word] = self._table[letters] + self._table[stop]
        for word in words - parts.keys():
            self._table[word] = self._ids(word)

    def _learn_plain(self, words: list[str]) -> None:
        """Words of letters only: encode them together and cut after each word-final token."""
        if not words:
            return
        encoding = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(encoding.ids, dtype="<u4")
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(words):  # a vocabulary without word ends
            self._table.update((word, self._ids(word)) for word in words)
            return
        blob, start = ids.tobytes(), 0
        for word, end in zip(words, (ends * 4).tolist()):
            self._table[word] = blob[start:end]
            start = end

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, so its word table serves all its tasks."""
    return WordEncoder(tokenizer_json)
