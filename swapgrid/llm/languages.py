"""Language identification with a string kernel.

Two texts are alike by the share of byte n-grams (one to three bytes) that both
contain: a blended-spectrum presence kernel.  One-versus-rest kernel ridge
regression is trained on a bounded sample of labelled texts, with a few of them
as Nystroem landmarks.  The kernel is linear in the n-gram presences, so
landmarks and regression weights fold into one matrix, and a batch of texts is
scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that the n-grams are hashed to; a sampled text is sent to the driver as so many bits.
FEATURES = 1 << 16
#: Labelled texts trained on, over all languages.
SAMPLE = 2400
LANDMARKS = 300
RIDGE = 0.1
#: How sharply a lead in the regression values turns into a score near 1.
SHARPNESS = 4.0
UNKNOWN = "und"
#: Bytes of a text looked at together, and texts scored together.
BLOCK_BYTES, BLOCK_TEXTS = 1 << 20, 64


def ngram_presence(text: str) -> np.ndarray:
    """Which n-gram buckets occur in the lower-cased text."""
    data, present = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8), np.zeros(FEATURES, dtype=np.uint8)
    for start in range(0, len(data), BLOCK_BYTES):
        one = data[start : start + BLOCK_BYTES + 2].astype(np.uint32)
        two = one[:-1] * np.uint32(257) + one[1:] + np.uint32(256)
        three = (two[:-1] * np.uint32(2654435761) + one[2:] * np.uint32(40503)) >> np.uint32(16)
        for codes in (one, two % np.uint32(FEATURES), three):
            present[codes] = 1
    return present


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [np.packbits(ngram_presence(text.as_py())).tobytes() for text in batch.column("text")]
        yield pa.record_batch([batch.column("lang"), pa.array(bits, pa.binary())], names=["lang", "bits"])


def _normalised(bits: list[bytes]) -> np.ndarray:
    present = np.unpackbits(np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1), axis=1).astype(np.float32)
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and one column of n-gram weights for each.

    Trains on about `SAMPLE` rows of `labelled` (doc_id, text, lang), shared
    evenly among the languages and chosen by a hash of doc_id and text.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], np.zeros((FEATURES, 0), dtype=np.float32)
    languages, share = sorted(counts), SAMPLE / len(counts)
    rate = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, share / counts[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.element_at(rate, F.col("lang")) * (1 << 30))
    rows = sorted(chosen.select("text", "lang").mapInArrow(_sampled, "lang string, bits binary").collect())
    if not rows:
        return [], np.zeros((FEATURES, 0), dtype=np.float32)
    order = np.random.default_rng(0).permutation(len(rows))
    landmarks = _normalised([rows[i]["bits"] for i in order[:LANDMARKS]])
    kernel = np.vstack([_normalised([r["bits"] for r in rows[i : i + 100]]) @ landmarks.T for i in range(0, len(rows), 100)])
    target = np.where(np.array([r["lang"] for r in rows])[:, None] == np.array(languages), 1.0, -1.0)
    kernel, among = kernel.astype(np.float64), (landmarks @ landmarks.T).astype(np.float64)
    system = kernel.T @ kernel + RIDGE * (among + 1e-3 * np.eye(len(among)))
    weights = np.linalg.solve(system, kernel.T @ target)
    return languages, (landmarks.T @ weights.astype(np.float32)).astype(np.float32)


def _scored(batches: Iterator[pa.RecordBatch], languages: list[str], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, held_out, texts = batch.columns
        found, score = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
        for start in range(0, len(batch) if languages else 0, BLOCK_TEXTS):
            block = [(i, t) for i, t in enumerate(texts[start : start + BLOCK_TEXTS].to_pylist(), start) if t and any(map(str.isalpha, t))]
            if block:
                rows = [i for i, _ in block]
                present = np.stack([ngram_presence(text) for _, text in block]).astype(np.float32)
                values = SHARPNESS * (present @ weights) / np.sqrt(present.sum(axis=1, keepdims=True))
                best = values.argmax(axis=1)
                found[rows] = np.array(languages, dtype=object)[best]
                score[rows] = 1 / np.exp(values - values.max(axis=1, keepdims=True)).sum(axis=1)
        yield pa.record_batch([doc_ids, held_out, pa.array(found, pa.string()), pa.array(score)], names=["doc_id", "held_out", "lang_pred", "score"])


def predict_languages(documents: DataFrame, held_out: Column) -> DataFrame:
    """Language of every text, learnt from the labelled rows that are not held out.

    `documents` has doc_id, text and lang; other columns are ignored.  lang is
    used for training only.  Returns doc_id, held_out, lang_pred and score (0
    to 1) for every row.  A text that is null or has no letter is `und` with
    score 0; so is every text when no labelled row is there to learn from.
    """
    rows = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text", "lang")
    languages, weights = train(rows.where("not held_out"))
    return rows.select("doc_id", "held_out", "text").mapInArrow(
        partial(_scored, languages=languages, weights=weights),
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double",
    )
