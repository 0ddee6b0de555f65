"""Support tickets by how well their description fits a search text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEARCH_TEXT = "no charged packs in the morning"
NO_WORD = r"[^\p{L}\p{M}\p{Nd}]+"
#: Usual BM25 weights: how soon repeats of a word stop to matter, and how much long texts are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def ticket_search(tickets: DataFrame, search_text: str = SEARCH_TEXT) -> DataFrame:
    """Tickets with any word of the search text, scored by Okapi BM25.

    Words are runs of letters, marks and digits in any case.  A ticket's words are
    counted where the ticket is; only the number of tickets with each search word,
    their total and their words come together, in one row.
    """
    words_of = lambda text: F.array_remove(F.split(F.lower(text), NO_WORD), "")
    asked = tickets.sparkSession.range(1).select(F.array_distinct(words_of(F.lit(search_text)))).first()[0]
    times = lambda asked_word: F.size(F.filter("words", lambda word: word == asked_word))
    counts = tickets.select("ticket_id", words_of(F.col("description")).alias("words")).where(F.size("words") > 0).select(
        "ticket_id", F.size("words").alias("length"),
        F.array(*map(times, asked)).alias("found"),
    )
    if not asked:
        return counts.where("false").select("ticket_id", F.lit(0).cast("bigint").alias("matched_words"), F.lit(0.0).alias("score"))
    having = [F.count_if(F.col("found")[i] > 0) for i in range(len(asked))]
    total, mean_length, *tickets_with = counts.agg(F.count("*"), F.avg("length"), *having).first()
    share = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length or 1.0))
    weights = [F.log(F.lit(1 + (total - n + 0.5) / (n + 0.5))) for n in tickets_with]
    found = [F.col("found")[i] for i in range(len(asked))]
    return counts.select(
        "ticket_id",
        sum((n > 0).cast("bigint") for n in found).alias("matched_words"),
        sum(weight * (SATURATION + 1) * n / (n + share) for weight, n in zip(weights, found)).alias("score"),
    ).where("matched_words > 0")


def ticket_search_sql(search_text: str = SEARCH_TEXT) -> str:
    words = ", ".join(f"('{word}')" for word in sorted(set(re.findall(r"\w+", search_text.lower()))))
    return f"""
WITH said AS (
    SELECT ticket_id, unnest(regexp_extract_all(lower(description), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS word FROM support_tickets
),
lengths AS (SELECT ticket_id, count(*) AS w FROM said GROUP BY 1),
hits AS (SELECT ticket_id, word, count(*) AS t FROM said WHERE word IN (SELECT * FROM (VALUES {words})) GROUP BY 1, 2),
spread AS (SELECT word, count(*) AS n FROM hits GROUP BY 1)
SELECT ticket_id, count(*) AS matched_words,
       sum(ln(1 + (c.total - n + 0.5) / (n + 0.5)) * 2.2 * t / (t + 1.2 * (0.25 + 0.75 * w / c.mean)))::DOUBLE AS score
FROM hits JOIN spread USING (word) JOIN lengths USING (ticket_id), (SELECT count(*)::DOUBLE AS total, avg(w) AS mean FROM lengths) c
GROUP BY 1
"""


TICKET_SEARCH_SQL = ticket_search_sql()
