"""Document quality rules, with a distribution check against language references.

Length and repetition rules reject junk outright.  For the rest, the shares of
character classes and of common words are compared with those of the text's
language in the corpus by Jensen-Shannon distance; a text far from it is no
prose.  Everything is a column expression: one pass learns from all texts, and a
filter needs one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.llm.expressions import WHITE_SPACE, count_matching, let, words_between

LEAST_WORDS = 50
#: Largest share of words, in per cent, inside word triples that occur more than once.
MOST_REPEATED = 50
SYMBOLS = "[#*$%&|<>]"
CHARACTER_CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{N}")
#: Those, white space and the rest.
CLASSES = len(CHARACTER_CLASSES) + 2
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What can be a common word: letters and their marks only, between white space.
LETTER_WORDS = r"(?<![^\x20\x09-\x0D])[\p{L}\p{M}]++(?![^\x20\x09-\x0D])"
#: Common words in a language's reference.
COMMON_WORDS = 10
#: Texts a language needs for a reference; the mean of fewer says little about the next one.
LEAST_TEXTS = 20
#: Texts with less than this many characters have too coarse a distribution to judge.
LEAST_CHARACTERS = 200
#: Jensen-Shannon distances (0 to 1) to the language above which a text is rejected.
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.26, 0.28

#: Character-class shares, common words, and shares of those words and the rest.
Reference = tuple[list[float], list[str], list[float]]


def _repeated_words(words: Column) -> Column:
    """Words inside triples of words that occur twice or more.

    Triples are compared by 64-bit hash.  Unless all differ, they are sorted with
    their positions, so equal ones are neighbours; overlapping triples count a
    word once.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    placed = lambda own: F.sort_array(F.transform(own, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(repeated: Column) -> Column:
        gaps = F.zip_with(repeated, F.slice(repeated, 2, F.greatest(F.size(repeated), F.lit(1))), lambda a, b: F.least(b - a, F.lit(3)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + F.coalesce(gap, F.lit(3)))

    def repeated_starts(ordered: Column) -> Column:
        same = lambda i, j: F.get(ordered, i)["h"] == F.get(ordered, j)["h"]
        again = F.filter(ordered, lambda t, k: F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False)))
        return F.sort_array(F.transform(again, lambda t: t["i"]))

    counted = lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), 0).otherwise(let(placed(own), lambda t: let(repeated_starts(t), covered)))
    return F.when(F.size(words) < 4, 0).otherwise(let(hashes, counted))


def _rule_counts(text: Column, words: Column) -> Column:
    """Struct of the counts that the length and repetition rules use."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        count_matching(text, SYMBOLS).cast("bigint").alias("n_symbols"),
        let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(words).cast("bigint").alias("n_repeat_words"),
    )


def fails_rules(counts: Column) -> Column:
    return (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])


def _class_shares(text: Column, words: Column) -> Column:
    """Shares of the character classes, of white space and of the rest."""
    white_space = F.length(text) - F.length(F.array_join(words, ""))

    def counts(left: Column, classes: tuple[str, ...], found: list[Column]) -> Column:
        """Take one class after another out of the text, so that later ones search a short rest."""
        if not classes:
            return F.array(*found, white_space, F.length(text))
        without = F.regexp_replace(left, f"{classes[0]}++", "")
        return let(without, lambda rest: counts(rest, classes[1:], [*found, F.length(left) - F.length(rest)]))

    return _shares(_with_rest(counts(text, CHARACTER_CLASSES, [])))


def _word_shares(words: Column, common: Column) -> Column:
    """Shares of each common word and of the rest."""
    counts = let(
        F.filter(words, lambda w: F.array_contains(common, w)),
        lambda own: F.transform(common, lambda c: F.size(F.filter(own, lambda w: w == c))),
    )
    return _shares(_with_rest(F.concat(counts, F.array(F.size(words)))))


def _with_rest(counts: Column) -> Column:
    """Counts whose last entry is the total: make that what the others leave."""
    return let(
        counts,
        lambda own: F.transform(
            own, lambda n, i: F.when(i < F.size(own) - 1, n).otherwise(2 * n - F.aggregate(own, F.lit(0), lambda a, b: a + b)).cast("double")
        ),
    )


def _shares(counts: Column) -> Column:
    total = F.greatest(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b), F.lit(1.0))
    return let(total, lambda all_of: F.transform(counts, lambda n: n / all_of))


def divergence(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: 0 for equal ones, 1 for disjoint ones."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    parts = F.zip_with(left, right, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)) / 2)


def _by_language(values: dict[str, Column]) -> Column:
    return F.create_map(*[column for lang, value in values.items() for column in (F.lit(lang), value)])


def reference_texts(documents: DataFrame) -> DataFrame:
    """Every different text of each language, as what a reference needs of it.

    Returns lang, n_words, classes (shares of the character classes) and words
    (those that can be common, in order of the alphabet); all but lang are null for
    texts of fewer than `LEAST_WORDS`.  Copies of a text count once, so no text can
    take a language over.  They meet by hash, and the rest of a text stays behind.
    """
    text = F.col("text")
    own = lambda words: F.when(
        F.size(words) >= LEAST_WORDS,
        F.struct(
            F.size(words).alias("n_words"),
            _class_shares(text, words).alias("classes"),
            # equal words side by side take little room
            F.array_join(F.sort_array(F.regexp_extract_all(text, F.lit(LETTER_WORDS), F.lit(0))), " ").alias("words"),
        ),
    )
    labelled = documents.where("lang is not null and text is not null").select(
        "lang", F.xxhash64("text").alias("hash"), let(words_between(text, WHITE_SPACE), own).alias("own")
    )
    return labelled.groupBy("lang", "hash").agg(F.any_value("own").alias("own")).select("lang", "own.*")


def language_references(documents: DataFrame) -> dict[str, Reference]:
    """Common words and mean shares of the texts of each language in `documents`.

    They are the words with the largest mean share over all `reference_texts`.
    Every text of enough words counts the same, so that a few long ones do not
    shape their language.  Languages of fewer than `LEAST_TEXTS` such texts have
    no reference.  A few rows for each language reach the driver.
    """
    measures = [f" {name}" for name in (*range(CLASSES), "texts")]  # no word has a blank
    texts = reference_texts(documents).where("n_words is not null").select(
        "lang", "n_words", F.concat("classes", F.array(F.lit(1.0))).alias("measured"), words_between(F.col("words"), " ").alias("words")
    )
    parts = texts.select("lang", "n_words", "measured", F.size("words").alias("n"), F.posexplode(F.concat("words", F.lit(measures))).alias("at", "part"))
    totals = parts.groupBy("lang", "part").agg(F.sum(F.coalesce(F.get("measured", F.col("at") - F.col("n")), 1 / F.col("n_words"))).alias("total"))
    # sums differ in their last digits with the order of rows
    largest = Window.partitionBy("lang", F.col("part").startswith(" ")).orderBy(F.round("total", 6).desc(), "part")
    rows = totals.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= max(COMMON_WORDS, len(measures))).collect()
    references = {}
    for lang in sorted({row["lang"] for row in rows}):
        own = sorted((row for row in rows if row["lang"] == lang), key=lambda row: row["rank"])
        found = {row["part"]: row["total"] for row in own}
        *classes, texts_used = (found.pop(name, 0.0) for name in measures)
        common = [*found][:COMMON_WORDS]
        if texts_used >= LEAST_TEXTS and common:
            shares = [found[word] / texts_used for word in common]
            references[lang] = [total / texts_used for total in classes], common, [*shares, max(0.0, 1 - sum(shares))]
    return references


def _is_prose(text: Column, lang: Column, words: Column, references: dict[str, Reference]) -> Column:
    """Whether the text's distributions are near those of its language, or of any where `lang` is null.

    Short texts and those of a language without a reference are given the benefit.
    """
    if not references:
        return F.lit(True)
    known = _by_language({name: F.struct(F.lit(c).alias("c"), F.lit(common).alias("common"), F.lit(w).alias("w")) for name, (c, common, w) in references.items()})
    own = F.try_element_at(known, lang)
    against = F.when(lang.isNull(), F.map_values(known)).when(own.isNotNull(), F.array(own))

    def near(classes: Column) -> Column:
        return F.exists(
            against,
            lambda one: (divergence(classes, one["c"]) <= MOST_CHARACTER_DISTANCE) & (divergence(_word_shares(words, one["common"]), one["w"]) <= MOST_WORD_DISTANCE),
        )

    return F.when(F.length(text) < LEAST_CHARACTERS, True).otherwise(F.coalesce(let(_class_shares(text, words), near), F.lit(True)))


def verdict(text: Column, lang: Column, references: dict[str, Reference]) -> Column:
    """Struct of the rule counts, base_failed and kept; a null text counts as empty."""

    def judge(text: Column, words: Column, counts: Column) -> Column:
        kept = F.when(fails_rules(counts), False).otherwise(_is_prose(text, lang, words, references))
        return F.struct(*[counts[name].alias(name) for name in COUNTS], fails_rules(counts).alias("base_failed"), kept.alias("kept"))

    return let(
        F.coalesce(text, F.lit("")),
        lambda text: let(
            words_between(text, WHITE_SPACE), lambda words: let(_rule_counts(text, words), lambda counts: judge(text, words, counts))
        ),
    )


def judge_documents(documents: DataFrame) -> DataFrame:
    """Counts and verdict for every document.

    `documents` has doc_id, text and lang; other columns are ignored.  Returns
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too short or too repetitive) and kept.  A null text counts as
    empty and fails.  An empty table gives no rows.
    """
    judged = documents.select("doc_id", F.explode(F.array(verdict(F.col("text"), F.col("lang"), language_references(documents)))).alias("verdict"))
    return judged.select("doc_id", "verdict.*")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, that `judge_documents` keeps."""
    return documents.where(verdict(F.col("text"), F.col("lang"), language_references(documents))["kept"])
