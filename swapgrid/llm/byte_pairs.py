"""Byte-level BPE by dynamic programming over the prefixes of a text.

BPE encodes a prefix of a text to tokens of which the last is unique, and what
stands before that token is the encoding of the shorter prefix.  So one token
per prefix says everything: the encoding is read off backwards, more bytes can
be appended without looking at the earlier ones again, and after an edit only
the prefixes near it are worked out anew.

A token can be the last of a prefix if it ends there and may stand after the
last token of the prefix before it.  Two tokens may stand side by side if
merging their joined bytes gives back these two.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from swapgrid.llm.batches import text_blocks

#: Pieces of a text that are encoded separately: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A blank that does not begin a piece, as white space or nothing follows.
_OTHER_BLANK = re.compile(r" (?!\S)")
#: Pairs of tokens that a worker remembers before it starts afresh (about 150 bytes each).
REMEMBERED_PAIRS = 500_000
#: Memory for the pieces that a worker remembers.
REMEMBERED_BYTES = 180_000_000


class Vocabulary:
    """Tokens and their merge ranks, from the lines of a rank file: base64 of the bytes, rank."""

    def __init__(self, rank_lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        #: Pairs (before, token) seen so far, and whether they may stand side by side; see `fits`.
        self.fitting: dict[tuple[int, int], bool] = {}
        # finds the tokens that end at each byte, which it takes as characters
        self._endings = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._endings.add_word(token.decode("latin-1"), (len(token), rank))
        self._endings.make_automaton()

    def merged(self, data: bytes) -> list[int]:
        """Tokens of a short byte string by merging the pair of lowest rank, the first of equals, until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == len(self.ranks):
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def fits(self, before: int, token: int) -> bool:
        """Whether `token` may stand after `before`, or at the beginning if that is -1."""
        if len(self.fitting) > REMEMBERED_PAIRS:
            self.fitting.clear()
        pair = [token] if before < 0 else [before, token]
        fits = self.fitting[before, token] = self.merged(b"".join(map(self.token_bytes.__getitem__, pair))) == pair
        return fits

    def tokens_ending(self, data: str, start: int) -> Iterator[tuple[int, tuple[int, int]]]:
        """(last position, (length, token)) of every token within data[start:]."""
        return self._endings.iter(data, start)


class PrefixTable:
    """The last token of every prefix of a byte string that grows or is edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self._data = ""
        self._last = [-1]
        self.replace(0, 0, data)

    def append(self, data: bytes) -> None:
        self.replace(len(self._data), len(self._data), data)

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put `data` in the place of the bytes from `start` to `end`; returns how many prefixes were worked out."""
        old, shift = self._last, len(data) - (end - start)
        edited = start + len(data)
        self._data = self._data[:start] + data.decode("latin-1") + self._data[end:]
        last = self._last = old[: start + 1] + [-1] * (len(self._data) - start)
        longest, fits, known = self._vocabulary.longest, self._vocabulary.fits, self._vocabulary.fitting.get
        agreeing, solved = 0, start
        for position, (length, token) in self._vocabulary.tokens_ending(self._data, max(0, start + 1 - longest)):
            prefix = position + 1
            if prefix <= solved:
                continue
            before = last[prefix - length]
            fitting = known((before, token))
            if fitting is False or fitting is None and not fits(before, token):
                continue
            last[prefix], solved = token, prefix
            if prefix > edited:
                # a prefix depends on no more than the `longest` ones before it
                agreeing = agreeing + 1 if old[prefix - shift] == token else 0
                if agreeing == longest:
                    last[prefix + 1 :] = old[prefix - shift + 1 :]
                    break
        return solved - start

    def ids(self) -> list[int]:
        """Token ids of the whole byte string."""
        found, prefix = [], len(self._data)
        last, token_bytes = self._last, self._vocabulary.token_bytes
        while prefix:
            token = last[prefix]
            found.append(token)
            prefix -= len(token_bytes[token])
        found.reverse()
        return found


class TextEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    A blank before a visible character begins a piece, whatever stands before
    it.  So most texts are cut at blanks, and only new words go through the
    split pattern.
    """

    def __init__(self, rank_lines: bytes):
        self.vocabulary = Vocabulary(rank_lines)
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        self._plain: dict[str, bytes] = {}
        #: Ids of a blank and the text that is the key.
        self._after_blank: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        if self._known_bytes > REMEMBERED_BYTES:
            self._forget()
        cut = [(text, []) if _OTHER_BLANK.search(text) else (words[0], words[1:]) for text in texts for words in [text.split(" ")]]
        new_words = set().union(*(words for _, words in cut)).difference(self._after_blank)
        of_word = {word: self._pieces(f" {word}") for word in new_words}
        of_start = [self._pieces(start) for start, _ in cut]
        self._learn(set().union(*of_word.values(), *of_start))
        for word, pieces in of_word.items():
            if len(pieces) > 1:
                self._remember(f" {word}", b"".join(map(self._ids, pieces)))
        after_blank = self._after_blank.__getitem__
        return [b"".join((*map(self._ids, pieces), *map(after_blank, words))) for pieces, (_, words) in zip(of_start, cut)]

    def _ids(self, piece: str) -> bytes | None:
        return self._after_blank.get(piece[1:]) if piece[0] == " " else self._plain.get(piece)

    def _remember(self, piece: str, ids: bytes) -> None:
        if piece[0] == " ":
            self._after_blank[piece[1:]] = ids
        else:
            self._plain[piece] = ids
        self._known_bytes += len(piece) + len(ids) + 150

    def _learn(self, pieces: set[str]) -> None:
        table, before, whole = PrefixTable(self.vocabulary), b"", self.vocabulary.ranks.get
        for piece in sorted(piece for piece in pieces if self._ids(piece) is None):
            data = piece.encode()
            token = whole(data)
            if token is not None:
                ids = (token,)
            else:  # the table still holds the prefixes that this piece shares with the one before
                shared = 0
                for a, b in zip(before, data):
                    if a != b:
                        break
                    shared += 1
                table.replace(shared, len(before), data[shared:])
                ids, before = table.ids(), data
            self._remember(piece, struct.pack(f"<{len(ids)}I", *ids))


@lru_cache(maxsize=2)
def text_encoder(rank_lines: bytes) -> TextEncoder:
    """One encoder per worker process, so what it remembers serves all its tasks."""
    return TextEncoder(rank_lines)


def _encode(batches: Iterator[pa.RecordBatch], rank_lines: bytes) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(rank_lines)
    for block in text_blocks(batches, "text"):
        ids = encoder.encode([text or "" for text in block.column("text").to_pylist()])
        yield pa.record_batch([block.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], rank_lines: bytes) -> Iterator[pa.RecordBatch]:
    token_bytes = text_encoder(rank_lines).vocabulary.token_bytes
    table = pa.array([token_bytes.get(token, b"") for token in range(max(token_bytes) + 1)], pa.binary())
    for block in text_blocks(batches, "ids"):
        ids = [ids or b"" for ids in block.column("ids").to_pylist()]
        # the bytes of all tokens stand one after the other, and so do those of the documents
        _, token_ends, data = table.take(pa.array(np.frombuffer(b"".join(ids), "<u4"))).buffers()
        ends = np.frombuffer(token_ends, "<i4")[np.cumsum([0, *(len(i) // 4 for i in ids)])]
        decoded = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), data])
        yield pa.record_batch([*block.columns, decoded], names=["doc_id", "ids", "decoded"])


def encode_documents(documents: DataFrame, rank_lines: bytes) -> DataFrame:
    """Token ids of every document.

    `documents` has doc_id and text; other columns are ignored.  `rank_lines` is
    the content of a rank file.  Returns a row per document, in place: doc_id and
    ids (binary: little-endian unsigned 32-bit numbers).  A null or empty text
    has no ids; strings that name special tokens are ordinary text; repeated
    rows are encoded as often as they occur; an empty table gives no rows.
    """
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        partial(_encode, rank_lines=rank_lines), f"doc_id {doc_type}, ids binary"
    )


def decode_documents(encoded: DataFrame, rank_lines: bytes) -> DataFrame:
    """The bytes that token ids stand for: `encoded` as `encode_documents` returns it, with the column decoded."""
    doc_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, rank_lines=rank_lines), f"doc_id {doc_type}, ids binary, decoded binary"
    )
