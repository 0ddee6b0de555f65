"""Near duplicates against brute force; packing against an exact round trip."""

from __future__ import annotations

import zlib

import numpy as np
from conftest import PROSE, document
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swapgrid.llm.components import component_roots
from swapgrid.llm.packing import pack_documents, plan_sequences
from swapgrid.llm.simhash import fingerprint_links, near_duplicates, one_of_each_group, text_fingerprint


def brute_groups(values, radius):
    """Smallest value reachable by steps of at most `radius` bits."""
    group = {value: value for value in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_links_connect_the_same_groups_as_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12)
    values = {int(c) for c in centres}
    for centre in centres:  # chains of small steps around each centre
        for _ in range(12):
            centre = int(centre) ^ sum(1 << int(b) for b in set(rng.integers(0, 63, 3)))
            values.add(centre)
    want = brute_groups(sorted(values), 4)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 4)
    roots = {row["a"]: row["b"] for row in component_roots(links).collect()}
    assert {v: roots.get(v, v) for v in values} == want


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    words = PROSE.lower().split()
    shingles = [(" ".join(words[i : i + 4]),) for i in range(len(words) - 3)]
    hashes = [row[0] % (1 << 64) for row in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert text_fingerprint(PROSE, 4) == want


def test_near_duplicates_of_odd_documents(odd_documents, no_documents):
    rows = [(row["doc_id"], row["component_id"]) for row in near_duplicates(odd_documents).collect()]
    assert len(rows) == odd_documents.count()
    assert {2: 1, 7: 1, 4: 3, 5: 3, 6: 6}.items() <= dict(r for r in rows if r[0]).items()
    assert near_duplicates(no_documents).count() == 0
    kept = one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {1, 3, 6}.issubset(ids := {row["doc_id"] for row in kept.collect()}) and not ids & {2, 4, 5, 7}


def test_one_row_of_each_group_stays(spark, odd_documents):
    nameless = "a lantern without a name hangs over the door of the inn and nobody knows who lit it first"
    rows = [document(30, nameless), document(30, PROSE), document(30, PROSE), *[document(None, "only nameless rows say this about the gulls on the pier")] * 3]
    kept = one_of_each_group(spark.createDataFrame(rows, odd_documents.schema).unionByName(odd_documents)).collect()
    texts = [row["text"] for row in kept]
    assert texts.count(PROSE) == texts.count(nameless) == texts.count(rows[-1][1]) == 1
    assert [row["doc_id"] for row in kept if row["text"] == PROSE] == [1] and len(texts) == len(set(texts))


def test_plan_is_best_fit_decreasing():
    lengths = np.random.default_rng(1).integers(1, 60, 400)
    open_rooms = []  # one by one: the tightest sequence that still has room
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in open_rooms if room >= length]
        room = min(fitting) if fitting else 100
        if fitting:
            open_rooms.remove(room)
        open_rooms.append(room - length)
    values, counts = np.unique(lengths, return_counts=True)
    plan = plan_sequences(dict(zip(values.tolist(), counts.tolist())), 100)
    assert plan[:, 2].max() < len(open_rooms)
    assert {int(n) for n in plan[:, 0]} == set(lengths.tolist())


def test_packing_round_trip(spark, odd_documents, no_documents, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    odd = spark.createDataFrame([document(11, "it's  ½² a\x1cb... Über,ALLES. İx ﬁ é, x's"), document(12, "A, b. c.d")], odd_documents.schema)
    documents = odd_documents.unionByName(odd).where("doc_id is not null and doc_id <> 7")
    texts = {row["doc_id"]: row["text"] or "" for row in documents.collect()}
    ids = {d: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 2], "<u4") for d, t in texts.items()}
    pieces = pack_documents(documents, tokenizer_json, window=64).collect()
    for p in pieces:
        assert zlib.crc32(ids[p["doc_id"]][p["start"] : p["start"] + p["length"]].tobytes()) == p["ids_crc32"]
    assert sum(p["length"] for p in pieces) == sum(map(len, ids.values()))
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert sequences.get(p["sequence_id"], 0) == p["offset"]
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 64
    assert pack_documents(odd_documents, tokenizer_json).count() >= odd_documents.count()
    assert pack_documents(no_documents, tokenizer_json).count() == 0
