"""Classifiers, rules and searches over small documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from conftest import PROSE, document
from pyspark.sql import functions as F

from swapgrid.llm.decontamination import benchmark_matches, nearest_end, without_benchmark
from swapgrid.llm.fixity import audit_replicas
from swapgrid.llm.languages import predict_languages
from swapgrid.llm.licences import scan_licences
from swapgrid.llm.private_data import find_private_data, redact_private_data
from swapgrid.llm.quality import COUNTS, divergence, judge_documents, keep_good_documents, language_references, reference_texts
from swapgrid.llm.reputation import judge_urls
from swapgrid.llm.toxicity import grade_toxicity


def test_languages(spark, odd_documents, no_documents):
    words = {"en": "the and of storm harbour light with", "de": "der und die sturm hafen licht mit", "fr": "le et les orage port lueur avec"}
    pick = random.Random(2)
    rows = [document(n, " ".join(pick.choices(words[lang].split(), k=12)), lang) for n in range(100, 400) for lang in [list(words)[n % 3]]]
    rows.append(document(50, "½ ² 12 _ Ⅷ"))  # numbers only
    documents = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))
    found = predict_languages(documents, F.col("doc_id") % 4 == 2).collect()
    assert len(found) == documents.count()
    tested = [row for row in found if (row["doc_id"] or 0) >= 100 and row["held_out"]]
    assert all(row["lang_pred"] == list(words)[row["doc_id"] % 3] for row in tested)
    assert {row["lang_pred"] for row in found if row["doc_id"] in (3, 4, 5, 50)} == {"und"}
    assert all(0 <= row["score"] <= 1 for row in found)
    assert predict_languages(no_documents, F.lit(False)).count() == 0


def test_toxicity(spark, odd_documents, no_documents):
    # made-up insults, to learn from a few labelled documents
    pick, calm = random.Random(3), PROSE.lower().replace(".", "").split()
    rows = [document(n, " ".join(pick.choices(calm, k=40) + pick.choices(["grunk", "zorble"], k=3) * (n % 2))) for n in range(100, 300)]
    documents = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))
    labels = spark.range(100, 250).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    found = {row["doc_id"]: row for row in grade_toxicity(documents, labels).collect()}
    assert all(found[n]["toxic"] == bool(n % 2) for n in range(250, 300))
    assert found[251]["expected_severity"] > 0.5 > found[250]["expected_severity"]
    assert not found[3]["toxic"] and not found[8]["toxic"]
    assert grade_toxicity(no_documents, labels).count() == 0
    assert not grade_toxicity(documents, labels.where("toxic = 0")).where("toxic").count()


def test_edit_distance_of_the_nearest_part():
    pick = random.Random(4)
    for _ in range(100):
        item, text = ("".join(pick.choices("abc", k=pick.randint(1, n))) for n in (9, 20))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            before, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (a != b)))
        assert nearest_end(item, text)[0] == min(row)


def test_benchmark_items_are_found_with_edits(spark, odd_documents):
    item = PROSE[:150]
    edited = item[:40] + "X" + item[42:90] + "yz" + item[90:]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (None, "x" * 50), (4, "short")], "item_id bigint, text string")
    documents = spark.createDataFrame([document(20, "before " * 50 + edited), document(21, "before " * 50 + item[:60])], odd_documents.schema)
    documents = documents.unionByName(odd_documents)
    found = {(row["doc_id"], row["item_id"]) for row in benchmark_matches(documents, benchmark).collect()}
    assert found == {(d, 1) for d in (1, 2, 7, 20, None)}
    clean = without_benchmark(documents, benchmark)
    assert clean.columns == documents.columns
    assert {row["doc_id"] for row in clean.collect()} == {3, 4, 5, 6, 8, 9, 10, 21, None}
    assert without_benchmark(documents, benchmark.limit(0)).count() == documents.count()


def test_short_and_nameless_items_are_found(spark, odd_documents):
    benchmark = spark.createDataFrame([(1, "Name 3 seas?"), (2, "哪座灯塔最高?"), (None, "ebb or flood"), (3, " "), (4, "art")], "item_id bigint, text string")
    texts = {30: "q: name  3 SEAS? ok", 31: "他问哪座灯塔最高?没人知道", 32: "was it ebb or flood", 33: "ebb or floods, rename 3 seas?", 34: "state of the art"}
    documents = spark.createDataFrame([document(n, text) for n, text in texts.items()], odd_documents.schema)
    found = {(row["doc_id"], row["item_id"], row["edits"]) for row in benchmark_matches(documents, benchmark).collect()}
    assert found == {(30, 1, 0), (31, 2, 0), (32, None, 0), (34, 4, 0)}
    assert [row["doc_id"] for row in without_benchmark(documents, benchmark).collect()] == [33]


def test_quality_counts(odd_documents, no_documents):
    want = {}
    for row in odd_documents.where("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        triples = list(zip(words, words[1:], words[2:]))
        seen = {}
        for i, triple in enumerate(triples):
            seen.setdefault(triple, []).append(i)
        covered = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(3)}
        lines = [line for line in (row["text"] or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = sum((row["text"] or "").count(symbol) for symbol in "#*$%&|<>")
        want[row["doc_id"]] = len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)
    judged = judge_documents(odd_documents).where("doc_id is not null").collect()
    assert {row["doc_id"]: tuple(row[name] for name in COUNTS) for row in judged} == want
    kept = {row["doc_id"] for row in judged if row["kept"]}
    assert kept == {1, 2, 7}
    assert {row["doc_id"] for row in keep_good_documents(odd_documents).collect()} == {1, 2, 7, None}
    assert judge_documents(no_documents).count() == keep_good_documents(no_documents).count() == 0


def made_up_texts(first, lang, common, share):
    """Thirty texts of a made-up language: its common words with that share, among words that occur once."""
    pick = random.Random(first)
    other = lambda: "".join(pick.choices("bdgklmnprstvaeiou", k=8))
    return [document(n, " ".join(pick.choice(common) if pick.random() < share else other() for _ in range(200)), lang) for n in range(first, first + 30)]


def test_quality_references_cover_every_language(spark, odd_documents):
    rows = made_up_texts(100, "en", ["the", "of", "and", "to"], 0.4) + made_up_texts(200, "xx", ["zu", "ka", "lomi", "ɣe"], 0.4)
    rows += made_up_texts(300, "yy", ["none"], 0)[:3]  # too few for a reference
    kept = {row["doc_id"] for row in keep_good_documents(spark.createDataFrame(rows, odd_documents.schema)).collect()}
    assert kept == {*range(100, 130), *range(200, 230), *range(300, 303)}


def test_references_are_fitted_on_different_texts(spark, odd_documents):
    copies = spark.createDataFrame([document(None, PROSE)] * 300 + [document(n, f"text {n}", "xx") for n in range(300)], odd_documents.schema)
    chosen = reference_texts(copies).groupBy("lang").count().collect()
    assert {row["lang"]: row["count"] for row in chosen} == {"en": 1, "xx": 300}


def test_reference_texts_hold_only_what_can_be_common(spark, odd_documents):
    # made up: words with signs, digits, marks and letters beyond 16 bits
    text = "zo 1a a1 x-y (ka) ka\tZo\x0bzo ɣe\u0301 \U0001f600ka ka\U0001f600 \U00010400\U00010428 ka\u0085 . " + "9 " * 50
    rows = reference_texts(spark.createDataFrame([document(n, text) for n in range(3)], odd_documents.schema)).collect()
    assert [(row["n_words"], row["words"]) for row in rows] == [(64, "Zo ka zo zo ɣe\u0301 \U00010400\U00010428")]
    assert "text" not in rows[0]


def test_references_are_means_over_all_texts(spark, odd_documents):
    # made up: in the last of 5,000 texts only, one word fills the text
    fill = lambda n: "rare " * 60 if n == 4999 else f"mu {'zo ' * (n % 3)}" + " ".join(f"{n}x{i}" for i in range(60))
    texts = [fill(n) for n in range(5000)]
    classes, common, shares = language_references(spark.createDataFrame([document(n, text, "xx") for n, text in enumerate(texts)] * 2, odd_documents.schema))["xx"]
    mean = lambda word: sum(text.split().count(word) / len(text.split()) for text in texts) / len(texts)
    assert common == ["mu", "zo", "rare"] and shares == pytest.approx([*map(mean, common), 1 - sum(map(mean, common))])
    assert classes[2] == pytest.approx(sum(sum(c.isdigit() for c in text) / len(text) for text in texts) / len(texts))


def test_distance_of_distributions(spark):
    pick = np.random.default_rng(6)
    rows = [(pick.dirichlet(np.ones(4)).tolist(), pick.dirichlet(np.ones(4)).tolist()) for _ in range(20)] + [([1.0, 0.0], [0.0, 1.0]), ([0.5, 0.5], [0.5, 0.5])]
    for p, q, found in spark.createDataFrame(rows, "p array<double>, q array<double>").select("p", "q", divergence(F.col("p"), F.col("q"))).collect():
        entropy = lambda shares: -sum(x * np.log2(x) for x in shares if x)
        want = entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
        assert abs(found - max(want, 0) ** 0.5) < 1e-6


def test_quality_compares_a_text_with_its_own_language(spark, odd_documents):
    rows = made_up_texts(100, "en", ["the", "of", "and", "to"], 0.4) + made_up_texts(200, "xx", ["zu", "ka", "lomi", "ɣe"], 0.05)
    # made up: no common word at all, so as near to xx as its own texts are
    rows += [(n, row[1], lang, *row[3:]) for n, lang in ((300, "en"), (301, None)) for row in made_up_texts(n, lang, ["none"], 0)[:1]]
    kept = {row["doc_id"] for row in keep_good_documents(spark.createDataFrame(rows, odd_documents.schema)).collect()}
    assert kept == {*range(100, 130), *range(200, 230), 301}


def test_licences(spark, odd_documents, no_documents):
    rows = [document(30, "MIT License\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
            document(31, "cc by cc-by"), document(32, "permit license")]
    found = {row["doc_id"]: row for row in scan_licences(odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))).collect()}
    assert (found[30]["n_base"], found[30]["base_labels"], found[30]["labels"]) == (1, "mit", "mit")
    assert (found[31]["n_base"], found[31]["first_word"], found[31]["last_word"]) == (2, 0, 2)
    assert (found[32]["n_base"], found[32]["first_word"], found[3]["n_words"]) == (0, None, 0)
    assert scan_licences(no_documents).count() == 0


def test_licence_notices_are_verified(spark, odd_documents):
    texts = {
        "Licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
        "It is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "licensed under CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
        "licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "licensed under CC BY 4.0": "cc-by,cc-by-4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
        "Licensed under the GNU Lesser General Public License version 2.1": "lgpl-2.1",
        "licensed under the GNU Affero General Public License version 3": "agpl-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the following conditions are met": "bsd",
        "licensed under the terms of the house": "",
    }
    rows = [document(n, f"Notes of 3 parts. {text} See page 9.") for n, text in enumerate([*texts, *texts])]
    rows += [document(None, row[1]) for row in rows] * 2
    found = scan_licences(spark.createDataFrame(rows, odd_documents.schema)).collect()
    assert sorted((row["doc_id"] or 0, row["labels"]) for row in found) == sorted((row[0] or 0, label) for row, label in zip(rows, [*texts.values()] * 6))


def test_private_data(spark, odd_documents, no_documents):
    # made-up contact details; member numbers have no known format, but follow the same words as the addresses
    rows = [document(n, f"please write to contact {'ann%d@mail.example' % n if n % 3 else 'member-%d' % n} today") for n in range(100, 130)]
    documents = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))
    found = {row["doc_id"]: row for row in find_private_data(documents).collect()}
    assert found[100]["base"][0]["kind"] == "email" and not found[100]["added"]
    assert all(not found[n]["base"] and [(s["kind"], s["start"]) for s in found[n]["added"]] == [("identifier", 24)] for n in range(102, 130, 3))
    assert [(s["kind"], s["start"]) for s in found[10]["base"]] == [("email", 20_001)]
    assert find_private_data(no_documents).count() == 0
    redacted = redact_private_data(documents)
    assert redacted.columns == documents.columns and redacted.count() == documents.count()
    assert redacted.where("doc_id = 100").first()["text"] == "please write to contact [EMAIL] today"


def test_private_data_after_other_tokens(spark, odd_documents):
    # made-up contact details: identifiers after others, written with blanks, and at the beginning of a text
    rows = [document(n, f"ann{n}@mail.example or bob{n}@mail.example") for n in range(100, 110)]
    rows += [document(200, "eve@mail.example or B-456"), document(201, "eve@mail.example or 123 45 6789 today"), document(202, "C-789 is mine")]
    found = {row["doc_id"]: row["added"] for row in find_private_data(spark.createDataFrame(rows, odd_documents.schema)).collect()}
    assert {n: [(s["start"], s["end"]) for s in found[n]] for n in (200, 201, 202)} == {200: [(20, 25)], 201: [(20, 31)], 202: [(0, 5)]}


def plain_spans(text):
    """Personal data in known formats by plain regular expressions."""
    digits = lambda value: re.sub("[^0-9]", "", value)
    luhn = lambda own: sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(own))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value: all(int(part) <= 255 for part in value.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda value: 13 <= len(digits(value)) <= 19 and luhn(digits(value))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
    }
    return [(kind, hit.start(), hit.end()) for kind, (pattern, passes) in kinds.items() for hit in re.finditer(pattern, text) if passes(hit[0])]


def test_private_data_equals_plain_expressions(spark):
    # made-up contact details, whole and broken, run together at random
    pick = random.Random(5)
    parts = ["ann@mail.example", "a@b", "@", "..x@y-z.example.", "10.0.0.255", "1.2.3.256", "007.1.1.1", ".9", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "5500000000000004", "+49 (30) 123-4567", "+1", "+44 20 7946 0958", " ", " ", "-", "é😀", "12", "\n", "word"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 25))) for _ in range(400)]
    texts.append(" 😀 ".join(parts * 300))  # more spans than are combined in one go
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row["doc_id"]: row for row in find_private_data(documents).collect()}
    for n, text in enumerate(texts):
        assert [tuple(span) for span in found[n]["base"]] == plain_spans(text)
    for row in redact_private_data(documents).collect():
        own, want, at = found[row["doc_id"]], "", 0
        for start, end, kind in sorted(((s["start"], s["end"], s["kind"]) for s in own["base"] + own["added"]), key=lambda s: (s[0], -s[1], s[2])):
            if start >= at:
                want += f"{texts[row['doc_id']][at:start]}[{kind.upper()}]"
            at = max(at, end)
        assert row["text"] == want + texts[row["doc_id"]][at:]


def test_private_data_after_long_words(spark):
    # made-up addresses and a member number, all after a word longer than most contexts
    rows = [(n, f"see {'x' * 100} of {'ann%d@mail.example' % n if n else 'member-7'}") for n in range(9)]
    found = {row["doc_id"]: row["added"] for row in find_private_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [(s["start"], s["end"]) for s in found[0]] == [(108, 116)]


def test_url_verdicts(spark):
    rows = [(n, f"https://Bad.example.net/{n}?x", True) for n in range(60)] + [(n, f"http://good.example.net/{n}", False) for n in range(60, 160)]
    rows += [(200, None, None), (201, "nothing", None), (202, "http://a.example.org/es/x#y", None), (203, "http://example.org", True), (204, "http://xexample.org/es/", None)]
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/")]
    found = {row["page_id"]: row for row in judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, bad boolean"), rules, F.col("bad")).collect()}
    assert (found[0]["host"], found[0]["path"], found[0]["verdict"]) == ("bad.example.net", "/0", "block")
    assert found[60]["verdict"] == "allow"
    assert (found[200]["host"], found[201]["path"], found[203]["rule"]) == ("", "", None)
    assert (found[202]["rule"], found[202]["verdict"], found[204]["rule"]) == ("example.org/es/", "block", "org/")


def test_archive_audit(spark):
    schema = "archive string, offset bigint, payload binary, record_id bigint"
    rows = [(f"a{n % 3}", n * 50_000, b"record %d" % n, n) for n in range(300)] + [(None, None, None, 900)]
    damaged = [row for row in rows if row[3] != 17]
    damaged[40] = (*damaged[40][:2], b"bit rot", damaged[40][3])
    damaged.append(("a0", 7, b"stray", 800))
    damaged.append(("a0", None, b"without a place", 801))
    found = audit_replicas(spark.createDataFrame(rows * 2, schema), spark.createDataFrame(damaged, schema)).collect()
    assert {(row["record_id"], row["fault"]) for row in found} == {(17, "missing"), (damaged[40][3], "changed"), (800, "added"), (801, "added")}
    assert {row["offset"] for row in found if row["record_id"] in (800, 801)} == {7, -1}
    assert audit_replicas(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).count() == 0
