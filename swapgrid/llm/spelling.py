"""Words grouped with the spelling they are a slip of.

A slip changes, drops or adds one letter, so the letter counts of a word and of
its slip differ by one letter gained and one lost at most.  Words of one length
are kept in a k-d tree over their letter counts; a search for words of that
length, or one letter shorter, enters only boxes within that reach, and compares
the order of letters where the counts fit.

Lengths with many words are cut into cells by the upper levels of such a tree.
A cell is searched by one task, with the words of all other cells that reach
into it, so no task holds more than a cell and its surroundings.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.llm.batches import text_blocks

#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Words of one length that a cell should hold, and most cells of one length.
CELL_WORDS, MOST_CELLS = 20_000, 4096
#: Words per cell that lay out the cells.
CELL_SAMPLE = 32
#: Words in a leaf of a cell's own tree.
LEAF_WORDS = 256
#: Bytes of letters that are compared at a time.
COMPARED_BYTES = 1 << 25

LETTERS = 32
# Lower-case letters from single-byte Latin text; anything else becomes a blank.
_LOWERED = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
# Letters are counted in 32 places: a to z, and six that the accented ones share.
_PLACES = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)])


def words_of(text: str) -> list[bytes]:
    """Runs of Latin letters, A to Z in lower case, as single-byte text."""
    return text.encode("latin-1", "replace").translate(_LOWERED).split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array([word.decode("latin-1") for word in counts], pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for block in text_blocks(batches, "text"):
        for text in block.column("text").to_pylist():
            counts.update(words_of(text or ""))
        if len(counts) > COUNTED_WORDS:
            yield counted()
            counts.clear()
    yield counted()


def word_counts(documents: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Words of at least `least_letters` letters that the texts hold at least `least_count` times.

    A word is a run of the letters A to Z and U+00C0 to U+00FF; only A to Z are
    taken in lower case.  Null texts have no words.  Returns word and n.
    """
    counted = documents.select("text").mapInArrow(_count, "word string, n bigint")
    return counted.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


@dataclass
class Box:
    """Bounds of letter counts; a leaf has the rows of its words, any other box two halves."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray | None = None
    halves: tuple[Box, ...] = ()
    number: int = 0


def grow_tree(counts: np.ndarray, leaf_words: int, bounded: bool) -> Box:
    """k-d tree over letter counts, cut at the median of the letter that varies most.

    Boxes end where their words do if `bounded`; otherwise they also take in
    whatever other words lie on their side of each cut.
    """
    leaves = 0

    def grow(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Box:
        nonlocal leaves
        part = counts[rows]
        if bounded and len(rows):
            low, high = part.min(0), part.max(0)
        if len(rows) > leaf_words and (part != part[0]).any():
            letter = part.var(0).argmax()
            values = np.sort(part[:, letter])
            cut = min(values[(len(values) - 1) // 2], values[values < values[-1]][-1])
            below, above = high.copy(), low.copy()
            below[letter], above[letter] = cut, cut + 1
            left = part[:, letter] <= cut
            return Box(low, high, None, (grow(rows[left], low, below), grow(rows[~left], above, high)))
        leaves += 1
        return Box(low, high, rows, (), leaves - 1)

    everything = np.zeros(LETTERS, np.int64), np.full(LETTERS, np.iinfo(np.int64).max)
    return grow(np.arange(len(counts)), *everything)


def within_reach(box: Box, counts: np.ndarray, rows: np.ndarray, lost: int) -> Iterator[tuple[Box, np.ndarray]]:
    """Leaves that hold words with at most one letter more and `lost` letters fewer than those of `rows`."""
    asked = counts[rows]
    rows = rows[(np.maximum(box.low - asked, 0).sum(1) <= 1) & (np.maximum(asked - box.high, 0).sum(1) <= lost)]
    if not rows.size:
        return
    if not box.halves:
        yield box, rows
    for half in box.halves:
        yield from within_reach(half, counts, rows, lost)


def letters_of(words: list[str]) -> np.ndarray:
    """Words of one length as rows of single-byte letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    places = _PLACES[letters] + LETTERS * np.arange(len(letters))[:, None]
    return np.bincount(places.ravel(), minlength=LETTERS * len(letters)).reshape(-1, LETTERS)


def _one_edit(asked: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which rows differ by one replaced letter or, if `held` is a letter longer, by one added."""
    if asked.shape[1] == held.shape[1]:
        return (asked != held).sum(1) == 1
    length = asked.shape[1]
    same = lambda differs: np.where(differs.any(1), differs.argmax(1), length)
    return same(asked != held[:, :-1]) + same((asked != held[:, 1:])[:, ::-1]) >= length


def near_words(held: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs (asked, held) that are one edit apart; `held` are as long as `asked` or a letter longer."""
    held_counts, asked_counts = letter_counts(held), letter_counts(asked)
    longer = held.shape[1] - asked.shape[1]
    # words whose counts differ by one letter gained and one lost are at a squared distance of 2
    exact = np.float32 if held.shape[1] < 2000 else np.float64
    a, b = asked_counts.astype(exact), held_counts.astype(exact)
    a_square, b_square = (a * a).sum(1), (b * b).sum(1)
    found = [np.zeros((2, 0), np.int64)]
    at_once = max(1, COMPARED_BYTES // held.shape[1])
    for leaf, rows in within_reach(grow_tree(held_counts, LEAF_WORDS, bounded=True), asked_counts, np.arange(len(asked)), 1 - longer):
        distance = a_square[rows, None] + b_square[leaf.rows] - 2 * (a[rows] @ b[leaf.rows].T)
        of_asked, of_held = np.nonzero(distance <= 2 - longer)
        of_asked, of_held = rows[of_asked], leaf.rows[of_held]
        for start in range(0, len(of_asked), at_once):
            i, j = of_asked[start : start + at_once], of_held[start : start + at_once]
            fits = _one_edit(asked[i], held[j])
            found.append(np.stack([i[fits], j[fits]]))
    return tuple(np.concatenate(found, axis=1))


def _to_cells(batches: Iterator[pa.RecordBatch], cells: dict[int, Box]) -> Iterator[pa.RecordBatch]:
    """Each word in its own cell, and as a question in every cell that may hold a word near it."""
    for batch in batches:
        words, counts = batch.column("word").to_pylist(), batch.column("n")
        lengths = np.array(list(map(len, words)))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            vectors = letter_counts(letters_of([words[row] for row in rows]))
            everyone = np.arange(len(rows))
            sent = []
            for held_length, asks in ((length, False), (length, True), (length + 1, True)):
                if tree := cells.get(int(held_length)):
                    reached = within_reach(tree, vectors, everyone, int(held_length == length)) if asks else _own_cells(tree, vectors, everyone)
                    sent += [(held_length, leaf.number, asks, found) for leaf, found in reached]
                else:
                    sent.append((held_length, 0, asks, everyone))
            for held_length, cell, asks, found in sent:
                taken = pa.array(rows[found])
                same = lambda value: np.full(len(found), value)
                yield pa.record_batch(
                    [same(held_length), same(cell), pa.array(same(asks)), batch.column("word").take(taken), counts.take(taken)],
                    names=["length", "cell", "asks", "word", "n"],
                )


def _own_cells(box: Box, counts: np.ndarray, rows: np.ndarray) -> Iterator[tuple[Box, np.ndarray]]:
    """The one cell that each row lies in."""
    rows = rows[((counts[rows] >= box.low) & (counts[rows] <= box.high)).all(1)]
    if not box.halves:
        yield box, rows
    for half in box.halves:
        yield from _own_cells(half, counts, rows)


def _search_cell(table: pa.Table) -> pa.Table:
    """Pairs of near words (word, near, near_n) between a cell's own words and those that ask."""
    words, counts, asks = table.column("word").to_pylist(), table.column("n").to_numpy(), table.column("asks").to_numpy(zero_copy_only=False)
    length, lengths = table.column("length")[0].as_py(), np.array(list(map(len, words)))
    own = np.flatnonzero(~asks)
    pairs = [np.zeros((2, 0), np.int64)]
    for asking in (length, length - 1):
        rows = np.flatnonzero(asks & (lengths == asking))
        if len(own) and len(rows):
            asked, held = near_words(letters_of([words[i] for i in own]), letters_of([words[i] for i in rows]))
            pairs.append(np.stack([rows[asked], own[held]]))
            if asking < length:  # words of one length find each other; these are found from one side only
                pairs.append(pairs[-1][::-1])
    word, near = np.concatenate(pairs, axis=1)
    text = table.column("word")
    return pa.table([text.take(pa.array(word)), text.take(pa.array(near)), pa.array(counts[near])], names=["word", "near", "near_n"])


def near_word_pairs(words: DataFrame) -> DataFrame:
    """All pairs of words that are one inserted, deleted or replaced letter apart, both ways.

    `words` has distinct words of Latin letters and their counts n.  Returns
    word, near and near_n.
    """
    lengths = words.groupBy(F.length("word").alias("length")).count().where(F.col("count") > CELL_WORDS).collect()
    cells = {row["length"]: min(MOST_CELLS, math.ceil(row["count"] / CELL_WORDS)) for row in lengths}
    trees = {}
    if cells:
        every = F.create_map(*[F.lit(v) for row in lengths for v in (row["length"], max(1, row["count"] // (CELL_SAMPLE * cells[row["length"]])))])
        sample = words.where(F.pmod(F.xxhash64("word"), every[F.length("word")]) == 0)
        by_length = {}
        for (word,) in sample.select("word").collect():
            by_length.setdefault(len(word), []).append(word)
        trees = {length: grow_tree(letter_counts(letters_of(sorted(some))), CELL_SAMPLE, bounded=False) for length, some in by_length.items()}
    return (
        words.select("word", "n")
        .mapInArrow(partial(_to_cells, cells=trees), "length bigint, cell bigint, asks boolean, word string, n bigint")
        .groupBy("length", "cell")
        .applyInArrow(_search_cell, "word string, near string, near_n bigint")
    )


def _last_forms(forms: DataFrame, longest_chain: int) -> DataFrame:
    """Follow (word, form) to the last form; each round doubles the steps taken."""
    for _ in range(math.ceil(math.log2(max(longest_chain, 1)))):
        onward = forms.select(F.col("word").alias("form"), F.col("form").alias("next"))
        forms = forms.join(onward, "form", "left").select("word", F.coalesce("next", "form").alias("form")).checkpoint()
    return forms


def spelling_variants(words: DataFrame, least_ratio: int = 5) -> DataFrame:
    """The usual form of every word.

    `words` has distinct words of Latin letters and how often each occurs, as
    `word_counts` returns them; other columns are ignored, and so are null words.

    Two words are near if one letter is inserted, deleted or replaced.  A word's
    form is the most frequent word near it, the first in code-point order of
    equals, if that occurs at least `least_ratio` times as often (2 or more).
    Returns word; form, null without one; root, the last form on the way from
    word over its forms, or the word itself; n; n_near, the number of near words;
    and form_n.  No words give no rows.  Needs a checkpoint folder shared by the
    cluster.
    """
    words = words.where("word is not null").select("word", F.col("n").cast("bigint").alias("n")).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_word_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.when(-F.col("best.order") >= least_ratio * F.col("n"), F.col("best"))
    judged = (
        words.join(near, "word", "left")
        .withColumn("usual", usual)
        .select("word", F.col("usual.form").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("usual.order")).alias("form_n"))
        .checkpoint()
    )
    least, most = words.agg(F.min("n"), F.max("n")).first()
    # every step to a form multiplies the count
    longest_chain = math.floor(math.log(most / least, least_ratio)) + 1 if most else 0
    roots = _last_forms(judged.where("form is not null").select("word", "form"), longest_chain)
    return judged.join(roots.withColumnRenamed("form", "last"), "word", "left").select(
        "word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", "form_n"
    )
