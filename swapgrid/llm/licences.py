"""Licence notices in documents, by diagonal voting.

Every rolling group of words of a text is joined with the places where the same
words stand in known licence notices.  A copied notice makes many such pairs
with the same offset between text and notice: a diagonal.  Neighbouring
diagonals are merged, so a word added or left out does not split a notice.

A merged diagonal is then verified: its span of the text has to hold enough of
the notice, and exactly the notice's telling words, which are version numbers and
those that set related licences apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.llm.expressions import LOWER, UPPER, let, words_between

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: Phrases that name a licence outright, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: (label, notice) of the standard notices of common licences.
NOTICES = (
    ("agpl-3.0", "licensed under the gnu affero general public license version 3"),
    ("agpl-3.0", "under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "licensed under cc by 4 0"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-nc-4.0", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc-sa-4.0", "licensed under cc by nc sa 4 0"),
    ("cc-by-nc-sa-4.0", "licensed under a creative commons attribution noncommercial sharealike 4 0 international license"),
    ("cc-by-nd-4.0", "licensed under cc by nd 4 0"),
    ("cc-by-nd-4.0", "licensed under a creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-sa-3.0", "licensed under a creative commons attribution sharealike 3 0 unported license"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl-2.0", "licensed under the gnu general public license version 2"),
    ("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1"),
    ("lgpl-2.1", "under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license"),
    ("lgpl-3.0", "licensed under the gnu lesser general public license version 3"),
    ("lgpl-3.0", "under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "licensed under the mozilla public license version 2 0"),
)
#: Words that tell related licences apart, beside single digits.
TELLING = ("affero", "lesser", "library", "nc", "nd", "noncommercial", "noderivatives", "noderivs", "sa", "sharealike")
#: Tasks that the documents with one text are spread over where they meet its spans.
SLICES = 16
#: Words hashed together, and how far apart diagonals may be to be merged.
GROUP, SLACK = 3, 3
#: Share of a notice's word groups that has to be found.
LEAST_COVERED = 0.75


def _words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return words_between(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS)


def _groups(words: Column) -> Column:
    """Hash of each rolling group of words."""
    one = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(GROUP)])
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - GROUP), one)
    return F.when(F.size(words) >= GROUP, hashes)


def _phrase_facts(words: Column) -> Column:
    """Places and labels of the naming phrases."""
    pattern = f"(?<= )(?:{'|'.join(PHRASES)})(?= )"
    blanks = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    label = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])

    def facts(joined: Column) -> Column:
        phrases, around = F.regexp_extract_all(joined, F.lit(pattern), F.lit(0)), F.split(joined, pattern)
        last = lambda array: F.element_at(array, -1)
        return let(
            F.struct(phrases.alias("phrases"), around.alias("around")),
            lambda own: F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                F.size(own["phrases"]).cast("bigint").alias("n_base"),
                F.when(F.size(own["phrases"]) > 0, blanks(own["around"][0]) - 1).cast("bigint").alias("first_word"),
                F.when(F.size(own["phrases"]) > 0, F.size(words) - blanks(last(own["around"])) - blanks(last(own["phrases"]))).cast("bigint").alias("last_word"),
                F.array_distinct(F.transform(own["phrases"], lambda phrase: label[phrase])).alias("base_labels"),
            ),
        )

    return let(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), facts)


def _telling(words: Column) -> Column:
    """Places and values of the telling words."""
    tells = lambda i: F.get(words, i).isin(*TELLING, *map(str, range(10)))
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), tells)
    return F.when(F.size(words) > 0, F.transform(places, lambda i: F.named_struct(F.lit("at"), i, F.lit("word"), F.get(words, i))))


def _text_key(text: Column) -> Column:
    """What votes of one text have in common, and those of different texts don't."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def notice_spans(documents: DataFrame) -> DataFrame:
    """Spans of texts that a notice's diagonals cover well enough.

    One row for each text, notice and span: key of the text, label, telling words
    of the notice, first_word, last_word and covered (0 to 1).
    """
    spark = documents.sparkSession
    fixed = [F.struct(F.lit(n).alias("notice"), F.lit(label).alias("label"), F.split(F.lit(text), " ").alias("words")) for n, (label, text) in enumerate(NOTICES)]
    notices = spark.range(1).select(F.inline(F.array(*fixed)))
    telling = let(_telling(F.col("words")), lambda own: own["word"]).alias("telling")
    places = notices.select("notice", "label", telling, (F.size("words") - GROUP + 1).alias("groups"), F.posexplode(_groups(F.col("words"))).alias("at", "hash"))
    rolled = documents.select(_text_key(F.col("text")).alias("key"), let(_words(F.col("text")), _groups).alias("hashes"))
    diagonal = Window.partitionBy("key", "notice").orderBy("diagonal")
    of_notice = ["key", "notice", "label", "telling", "groups"]
    votes = (
        rolled.select("key", F.posexplode("hashes").alias("word", "hash"))
        .join(F.broadcast(places), "hash")  # a few hundred rows, fixed by NOTICES
        .groupBy(*of_notice, (F.col("word") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("at"), F.min("word").alias("first_word"), F.max("word").alias("last_word"))
    )
    merged = votes.withColumn("starts", (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(diagonal) > SLACK).cast("int"))
    return (
        merged.withColumn("span", F.sum("starts").over(diagonal))
        .groupBy(*of_notice, "span")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("found"),
            F.min("first_word").alias("first_word"),
            (F.max("last_word") + GROUP - 1).alias("last_word"),
        )
        .select("key", "label", "telling", "first_word", "last_word", (F.col("found") / F.col("groups")).alias("covered"))
        .where(F.col("covered") >= LEAST_COVERED)
    )


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licences named or quoted in every document.

    `documents` has doc_id and text; other columns are ignored.  Returns
    doc_id, n_words, n_base (places of a naming phrase), first_word and
    last_word (smallest and largest start of one, or null), base_labels, labels
    (with those of quoted notices; both sorted and comma-joined) and score (how
    much of the best notice was found).  A null text counts as empty.  Results
    depend on the text alone, so repeated rows and those without a doc_id have
    theirs too.  An empty table gives no rows.
    """
    both = let(_words(F.col("text")), lambda words: F.struct(_phrase_facts(words).alias("facts"), _telling(words).alias("telling")))
    key = [_text_key(F.col("text")).alias("key"), F.pmod(F.spark_partition_id(), F.lit(SLICES)).alias("slice")]
    facts = documents.select("doc_id", *key, F.explode(F.array(both)).alias("own")).select("doc_id", "key", "slice", "own.facts.*", "own.telling")
    span = F.struct("label", F.col("telling").alias("expected"), "first_word", "last_word", "covered")
    spans = notice_spans(documents).groupBy("key").agg(F.collect_list(span).alias("spans"))
    spans = spans.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    between = lambda found: F.filter("telling", lambda one: one["at"].between(found["first_word"], found["last_word"]))
    verified = F.filter("spans", lambda found: F.transform(between(found), lambda one: one["word"]) == found["expected"])
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    quoted = F.coalesce("quoted", F.array().cast(spans.schema["spans"].dataType))
    return facts.join(spans, ["key", "slice"], "left").withColumn("quoted", verified).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        joined(F.col("base_labels")).alias("base_labels"),
        joined(F.array_union("base_labels", quoted["label"])).alias("labels"),
        F.coalesce(F.array_max(quoted["covered"]), F.lit(0.0)).alias("score"),
    )
