"""Token ids against the plain library, alignment and spelling variants against brute force."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from conftest import document
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from swapgrid.llm import alignment, spelling
from swapgrid.llm.alignment import align_tokenizers
from swapgrid.llm.byte_pairs import SPLIT_PATTERN, PrefixTable, Vocabulary, decode_documents, encode_documents
from swapgrid.llm.spelling import spelling_variants, word_counts


@pytest.fixture(scope="module")
def rank_lines():
    return (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def piece_model():
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def plain(rank_lines):
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=Vocabulary(rank_lines).ranks, special_tokens={})


@pytest.fixture(scope="module")
def mixed_documents(spark, odd_documents):
    texts = ["<|endoftext|> it's 12½ ▁ ﬁ́", "漢字かな😀\r\n\t  tail ", "<s> a\x00b </s>", " \x1c\x85 antidisestablishment ", "étude"]
    more = [document(20 + i, text) for i, text in enumerate(texts)]
    return odd_documents.unionByName(spark.createDataFrame(more, odd_documents.schema))


def test_ids_equal_the_plain_encoding_and_decode_to_the_text(mixed_documents, no_documents, rank_lines, plain):
    texts = sorted((row["text"] or "") for row in mixed_documents.collect())
    rows = sorted(decode_documents(encode_documents(mixed_documents, rank_lines), rank_lines).collect(), key=lambda row: row["decoded"])
    assert [bytes(row["decoded"]) for row in rows] == sorted(text.encode() for text in texts)
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode_ordinary(bytes(row["decoded"]).decode())
    assert encode_documents(no_documents, rank_lines).count() == 0


def test_prefixes_after_appends_and_edits(rank_lines):
    vocabulary, rng = Vocabulary(rank_lines), np.random.default_rng(7)
    data = bytes(rng.choice(list(b"theingatio nrsd"), 4000).tolist())
    table = PrefixTable(vocabulary)
    for start in range(0, 4000, 37):
        table.append(data[start : start + 37])
    assert table.ids() == PrefixTable(vocabulary, data).ids() == vocabulary.merged(data)
    for _ in range(50):
        start, length = int(rng.integers(0, len(data))), int(rng.integers(0, 9))
        new = bytes(rng.choice(list(b"theing "), int(rng.integers(0, 9))).tolist())
        worked_out = table.replace(start, min(len(data), start + length), new)
        data = data[:start] + new + data[start + length :]
        assert table.ids() == PrefixTable(vocabulary, data).ids()
        assert worked_out <= len(new) + 3 * vocabulary.longest


def brute_alignment(texts, plain, pieces):
    """Row of each text, by comparing the byte ranges of all its tokens."""
    token_b = lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    links, rows = [], []
    for text in texts:
        sides = [[(i, plain.decode_single_token_bytes(i)) for i in plain.encode_ordinary(" " + text)], [(i, token_b(i)) for i in pieces.encode(text)]]
        if not text or any(b"".join(token for _, token in side) != f" {text}".encode() for side in sides):
            links.append([]), rows.append((0, 0, 0, 0, ""))
            continue
        ranges = []
        for side in sides:
            ends = np.cumsum([len(token) for _, token in side]).tolist()
            ranges.append([(i, end - len(token), end) for (i, token), end in zip(side, ends)])
        a, b = ranges
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        inside = lambda side, start, end: ",".join(str(i) for i, s, e in side if start <= s and e <= end)
        groups = ";".join(f"{inside(a, s, e)}|{inside(b, s, e)}" for s, e in zip([0, *cuts], cuts))
        rows.append((len(a), len(b), len(cuts), len(links[-1]), hashlib.sha256(groups.encode()).hexdigest()))
    total = Counter(pair for found in links for pair in set(found))
    highest = {}
    for (a, _), count in total.items():
        highest[a] = max(highest.get(a, 0), count)
    return Counter(
        (*row[:4], sum(total[pair] == highest[pair[0]] for pair in found), sum(total[pair] for pair in found), row[4]) for row, found in zip(rows, links)
    )


@pytest.mark.parametrize("run_links,fan_in,broadcast_bytes", [(alignment.RUN_LINKS, 64, alignment.BROADCAST_BYTES), (1, 2, 0)])
def test_alignment_equals_brute_force(mixed_documents, no_documents, rank_lines, piece_model, plain, monkeypatch, run_links, fan_in, broadcast_bytes):
    for name, value in (("FAN_IN", fan_in), ("BROADCAST_BYTES", broadcast_bytes)):
        monkeypatch.setattr(alignment, name, value)
    documents = mixed_documents.where("length(text) < 20000 or text is null").repartition(5)
    texts = [row["text"] or "" for row in documents.collect()]
    want = brute_alignment(texts, plain, SentencePieceProcessor(model_proto=piece_model))
    got = align_tokenizers(documents, rank_lines, piece_model, run_links=run_links).drop("doc_id")
    assert Counter(map(tuple, got.collect())) == want
    assert align_tokenizers(no_documents, rank_lines, piece_model).count() == 0


def brute_variants(counts):
    near = {word: set() for word in counts}
    for a in counts:
        for b in counts:
            shorter, longer = sorted((a, b), key=len)
            replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
            if replaced or (len(longer) == len(shorter) + 1 and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))):
                near[a].add(b)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 40])
def test_variants_equal_brute_force(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = np.random.default_rng(3)
    letters = list("aenrstéÿß")
    words = {"".join(rng.choice(letters, rng.integers(6, 9))) for _ in range(250)}
    for word in sorted(words)[:150]:  # slips, and slips of slips
        for _ in range(3):
            at = int(rng.integers(0, len(word)))
            word = word[:at] + str(rng.choice(["", "x", "ae", word[at]])) + word[at + 1 :]
            words.add(word)
    counts = {word: int(5 ** rng.integers(1, 7)) for word in words}
    counts["z" * 3000], counts["z" * 3001] = 5, 500
    got = spelling_variants(spark.createDataFrame([*counts.items(), (None, 9)], "word string, n int")).collect()
    assert set(map(tuple, got)) == brute_variants(counts) and len(got) == len(counts)


def test_words_of_odd_documents(spark, odd_documents, no_documents):
    counts = {row["word"]: row["n"] for row in word_counts(odd_documents, 4, 5).collect()}
    assert counts["wave"] == 60_000 and counts["that"] == 5 * 4 and "the" not in counts
    odd = spark.createDataFrame([("ÉtéX×漢abcd_ABCDŸabcd",)], "text string")
    assert {tuple(row) for row in word_counts(odd, 1, 1).collect()} == {("Étéx×", 1), ("abcd", 3)}
    assert spelling_variants(word_counts(no_documents)).count() == 0
