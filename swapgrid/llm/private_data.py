"""Personal data in texts: fixed formats, and identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
format.  They also serve as seeds: the words that stand before them form
patterns, a pattern is trusted if it holds many known tokens and few plain
quantities, and trusted patterns make further tokens known.  A few rounds over
this pattern-instance graph find identifiers of unseen formats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid.llm.expressions import let

KINDS = ("email", "ip", "card", "phone")
#: Kind of what only its context gives away.
CONTEXTUAL = "identifier"
# Possessive repeats keep long runs linear.  An address can begin only where its first
# run of characters begins or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A token with a digit or an at sign; anything else is an ordinary word.  Up to eight
#: groups of digits with single blanks between them are one token.
TOKEN = r"(?<![^\x20\x09-\x0D])(?:[+(]?+[0-9][0-9()-]*+\x20(?=\(?+[0-9][0-9()-]*+[.,;:!?]*+(?![^\x20\x09-\x0D]))){0,7}+[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
#: Characters that usually hold the two words before a token; more are read where they don't.
USUAL_CONTEXT = 60
#: Words of a pattern that stand for an earlier token and for the beginning of the text.
EARLIER_TOKEN, BEGINNING = "#", "^"
#: Amounts, years, ordinals, times and dates: what an identifier is not.
QUANTITY = (
    r"^[^\p{L}0-9@]*+(?:[0-9]{1,4}(?:[.,:][0-9]{1,3})?|[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{2,4})"
    r"(?:st|nd|rd|th|s|am|pm)?[^\p{L}0-9@]*+$"
)
#: Different known tokens a pattern needs, their least share of those and its quantities, and rounds of scoring.
LEAST_SUPPORT, LEAST_CONFIDENCE, ROUNDS = 5, 0.8, 3
#: Array entries combined in one go; running totals of longer arrays are made block by block.
BLOCK = 256
#: Characters of the parts that a text is cut into, so that passages far into it are read without counting from its beginning.
PART = 1024


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each entry combined with all before it, beginning with 0: running totals or running maxima."""
    none = F.array().cast("array<int>")
    latest = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))
    within = lambda own: F.when(F.size(own) > 0, F.aggregate(own, none, lambda done, n: F.concat(done, F.array(combine(latest(done), n))))).otherwise(none)
    cut = lambda own: F.transform(F.sequence(F.lit(0), F.size(own), F.lit(BLOCK)), lambda i: within(F.slice(own, i + 1, BLOCK)))

    def joined(blocks: Column) -> Column:
        ends = within(F.transform(blocks, latest))
        return let(ends, lambda ends: F.flatten(F.transform(blocks, lambda block, k: F.transform(block, lambda n: combine(F.coalesce(F.get(ends, k - 1), F.lit(0)), n)))))

    return let(let(numbers, cut), joined)


def find_all(text: Column, pattern: str) -> Column:
    """Array of (start, end, value, before) for each match; positions count code points."""

    def placed(own: Column) -> Column:
        steps = F.zip_with(own["between"], own["values"], lambda gap, value: F.length(gap) + F.coalesce(F.length(value), F.lit(0)))
        return let(
            _running(steps, lambda total, n: total + n),
            lambda ends: F.transform(
                own["values"],
                lambda value, i: F.struct(
                    (F.get(ends, i) - F.length(value)).alias("start"), F.get(ends, i).alias("end"), value.alias("value"), F.get(own["between"], i).alias("before")
                ),
            ),
        )

    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("between"))
    return let(both, placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]++", "")


def _passes_luhn(digits: Column) -> Column:
    def worth(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(F.transform(places, worth), F.lit(0), lambda total, n: total + n) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(
        F.split(value, r"\."), lambda part: let(F.regexp_replace(part, "^0+(?=.)", ""), lambda own: (F.length(own) <= 3) & (F.right(own, F.lit(3)).cast("int") <= 255))
    ),
    "card": lambda value: let(_digits(value), lambda own: F.when(F.length(own).between(13, 19), _passes_luhn(own)).otherwise(False)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def format_spans(text: Column) -> Column:
    """Array of (kind, start, end) of all personal data in a known format, by kind and start."""

    def of_kind(kind: str) -> Column:
        hits = F.filter(find_all(text, PATTERNS[kind]), lambda hit: CHECKS[kind](hit["value"]))
        return F.transform(hits, lambda hit: F.struct(F.lit(kind).alias("kind"), hit["start"].alias("start"), hit["end"].alias("end")))

    return F.concat(*map(of_kind, KINDS))


def _overlapped(hits: Column, spans: Column) -> Column:
    """For each hit, in order, whether any span overlaps it.  Hits don't overlap each other."""
    # a span overlaps a hit if it begins before the hit's end and reaches beyond its start
    entry = lambda at, is_span, start, reach: F.struct(at.alias("at"), F.lit(is_span).alias("is_span"), start.alias("start"), reach.alias("reach"))
    entries = F.sort_array(F.concat(
        F.transform(hits, lambda hit: entry(hit["end"], False, hit["start"], F.lit(0))),
        F.transform(spans, lambda span: entry(span["start"], True, span["start"], span["end"])),
    ))

    def compared(entries: Column) -> Column:
        reach = _running(entries["reach"], F.greatest)
        met = let(reach, lambda reach: F.transform(entries, lambda e, i: F.struct(e["is_span"], (F.get(reach, i) > e["start"]).alias("met"))))
        return F.filter(met, lambda e: ~e["is_span"])["met"]

    return let(entries, compared)


def _last_words(gap: Column) -> Column:
    """An end of the text between two tokens that holds its last two words."""
    end = F.right(gap, F.lit(USUAL_CONTEXT))
    return F.when(end.rlike(r"\s\S++\s++\S++\s*+$"), end).otherwise(gap)


def _tokens(text: Column, spans: Column) -> Column:
    """Identifier-like tokens with the two words before them, and whether a known format overlaps them."""

    def token(own: Column, hit: Column, i: Column) -> Column:
        earlier = [F.coalesce(F.concat(F.get(own["gaps"], i - k), F.lit(EARLIER_TOKEN)), F.lit(f"{BEGINNING} ")) for k in (2, 1)]
        context = F.regexp_extract(F.lower(F.concat(*earlier, F.get(own["gaps"], i))), r"(?<!\S)(\S++\s++\S++)\s++$", 1)
        return F.struct(
            hit["start"].alias("start"), hit["end"].alias("end"), F.get(own["known"], i).alias("known"),
            F.regexp_replace(context, r"\s+", " ").alias("pattern"), F.lower(F.regexp_replace(hit["value"], "[.,;:!?)]+$", "")).alias("instance"),
        )

    with_gaps = lambda hits: F.struct(hits.alias("hits"), F.transform(hits["before"], _last_words).alias("gaps"), _overlapped(hits, spans).alias("known"))
    return let(find_all(text, TOKEN), lambda hits: let(with_gaps(hits), lambda own: F.transform(own["hits"], lambda hit, i: token(own, hit, i))))


def _is_quantity(instance: Column) -> Column:
    return instance.rlike(QUANTITY)


def trusted_patterns(tokens: DataFrame) -> DataFrame:
    """Patterns that stand before known identifiers and hardly before quantities.

    `tokens` has pattern, instance and known.  Each round scores the patterns
    by the known instances they hold against their quantities, and takes over
    the other instances of trusted ones.  Tokens of unseen formats count neither
    for nor against a pattern.
    """
    edges = tokens.groupBy("pattern", "instance").agg(F.max("known").alias("known"))
    against = F.sum((~F.col("known") & _is_quantity(F.col("instance"))).cast("int"))
    for last in [False] * (ROUNDS - 1) + [True]:
        support = F.sum(F.col("known").cast("int"))
        trusted = (
            edges.groupBy("pattern").agg(support.alias("support"), against.alias("against"))
            .where((F.col("support") >= LEAST_SUPPORT) & (F.col("support") >= LEAST_CONFIDENCE * (F.col("support") + F.col("against"))))
            .select("pattern")
        )
        if last:
            return trusted
        found = edges.where(~_is_quantity(F.col("instance"))).join(trusted, "pattern").select("instance").distinct().withColumn("found", F.lit(True))
        edges = edges.join(found, "instance", "left").select("pattern", "instance", (F.col("known") | F.col("found").isNotNull()).alias("known")).checkpoint()


def _may_hold(text: Column) -> Column:
    return F.coalesce(text.rlike("[0-9@]"), F.lit(False))


def private_spans(documents: DataFrame) -> DataFrame:
    """Personal data of each document that may hold any: doc_id, text_hash, base and added spans.

    Spans are (kind, start, end).  Documents without a digit or an at sign are
    left out.  Rows are told apart by doc_id and text.
    """
    text = F.col("text")
    found = (
        documents.where(_may_hold(text))
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.array(let(format_spans(text), lambda s: F.struct(s.alias("base"), _tokens(text, s).alias("tokens"))))).alias("own"))
        .dropDuplicates(["doc_id", "text_hash"])
        .select("doc_id", "text_hash", "own.*")
        .checkpoint()
    )
    tokens = found.select("doc_id", "text_hash", F.inline("tokens"))
    span = F.struct(F.lit(CONTEXTUAL).alias("kind"), "start", "end")
    trusted = tokens.where(~F.col("known") & ~_is_quantity(F.col("instance"))).join(trusted_patterns(tokens), "pattern")
    added = trusted.groupBy(F.col("doc_id").alias("doc"), F.col("text_hash").alias("hash")).agg(F.sort_array(F.collect_list(span)).alias("added"))
    same = F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("text_hash") == F.col("hash"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.join(added, same, "left").select("doc_id", "text_hash", "base", F.coalesce("added", none).alias("added"))


def _with_spans(documents: DataFrame, name: str) -> DataFrame:
    """The documents that may hold personal data, with their spans in a struct column of that name."""
    spans = private_spans(documents).select(F.struct("doc_id", "text_hash", "base", "added").alias(name))
    same = F.col(name)["doc_id"].eqNullSafe(documents["doc_id"]) & (F.col(name)["text_hash"] == F.xxhash64(documents["text"]))
    return documents.where(_may_hold(F.col("text"))).join(spans, same)


def find_private_data(documents: DataFrame) -> DataFrame:
    """Personal data in every document.

    `documents` has doc_id and text; other columns are ignored.  Returns
    doc_id, base (spans in known formats) and added (spans that only their
    context gives away), each an array of (kind, start, end) in code points
    with the end exclusive.  Null and empty texts have none.  Needs a
    checkpoint folder shared by the cluster.
    """
    documents = documents.select("doc_id", "text")
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    clean = documents.where(~_may_hold(F.col("text"))).select("doc_id", none.alias("base"), none.alias("added"))
    return clean.unionByName(_with_spans(documents, "private").select(documents["doc_id"], "private.base", "private.added"))


def _passage(parts: Column, start: Column, end: Column) -> Column:
    """Characters from start to before end of a text cut into parts of PART characters."""
    cut = lambda i: F.substring(F.get(parts, i), F.greatest(start - i * PART, F.lit(0)) + 1, F.least(end - i * PART, F.lit(PART)) - F.greatest(start - i * PART, F.lit(0)))
    first, last = (F.floor(at / PART).cast("int") for at in (start, end - 1))
    return F.when(end > start, F.array_join(F.transform(F.sequence(first, last), cut), "")).otherwise("")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def filled(own: Column) -> Column:
        done = lambda i: F.coalesce(F.get(own["reach"], i - 1), F.lit(0))
        piece = lambda s, i: F.when(s["start"] >= done(i), F.concat(_passage(own["parts"], done(i), s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        rest = _passage(own["parts"], done(F.size(own["spans"])), F.length(text))
        return F.concat(F.array_join(F.transform(own["spans"], piece), ""), rest)

    reach = lambda spans: _running(F.transform(spans, lambda s: -s["back"]), F.greatest)
    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
    return let(ordered, lambda spans: let(F.struct(spans.alias("spans"), reach(spans).alias("reach"), parts.alias("parts")), filled))


def redact_private_data(documents: DataFrame) -> DataFrame:
    """The documents, all rows and columns kept, with personal data replaced by its kind in brackets."""
    name = "spans" + "_" * max(map(len, documents.columns))  # longer than any column's
    hit = _with_spans(documents, name)
    text = redacted(documents["text"], F.concat(F.col(name)["base"], F.col(name)["added"]))
    cleaned = hit.select(*[text.alias("text") if c == "text" else documents[c] for c in documents.columns])
    return documents.where(~_may_hold(F.col("text"))).unionByName(cleaned)
