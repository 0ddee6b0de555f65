"""Severity of toxic language by cumulative-link ordinal regression.

One weight per word is shared by all severity grades; ordered thresholds on the
weighted sum separate one grade from the next.  The words are those that tell
the grades apart in a bounded sample of labelled documents, together with word
beginnings, which carry over to inflected and compound forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents trained on, over all grades.
SAMPLE = 8000
#: Characters of a word's beginning that are a feature of their own.
STEM = 5
#: Features need to occur in so many sampled documents; the most telling ones are kept.
LEAST_DOCUMENTS, FEATURES = 5, 2000
#: How much more often toxic documents have a feature, as log odds and as log-likelihood ratio.
LEAST_LOG_ODDS, LEAST_LEAD = 2.0, 12.0
#: Features a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
STEPS, RATE, DECAY = 1200, 1.0, 1e-4

_WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    """Distinct lower-case words, and beginnings of longer words with a final `*`."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {word[:STEM] + "*" for word in words if len(word) >= STEM}


def _words_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each feature in this task's rows, toxic ones and all."""
    every, toxic = Counter(), Counter()
    for batch in batches:
        for text, is_toxic in zip(*(column.to_pylist() for column in batch.columns)):
            features = text_features(text)
            every.update(features)
            if is_toxic:
                toxic.update(features)
        if len(every) > COUNTED_WORDS:
            yield _count_rows(every, toxic)
            every, toxic = Counter(), Counter()
    yield _count_rows(every, toxic)


def _count_rows(every: Counter, toxic: Counter) -> pa.RecordBatch:
    counts = [pa.array(list(every.values()), pa.int64()), pa.array([toxic[f] for f in every], pa.int64())]
    return pa.record_batch([pa.array(list(every), pa.string()), *counts], names=["feature", "documents", "toxic"])


def telling_features(sample: DataFrame) -> list[str]:
    """Features whose share of toxic documents is clearly above that of the others."""
    totals = sample.agg(F.count("*"), F.sum(F.col("toxic").cast("int"))).first()
    if not totals[1] or totals[0] == totals[1]:
        return []
    counts = (
        sample.select("text", "toxic")
        .mapInArrow(_words_by_class, "feature string, documents bigint, toxic bigint")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic"))
        .where(F.col("documents") >= LEAST_DOCUMENTS)
    )
    share, toxic, other = totals[1] / totals[0], F.col("toxic"), F.col("documents") - F.col("toxic")
    odds = F.log((toxic + 0.5) / (other + 0.5)) - F.log(F.lit(share / (1 - share)))
    surprise = toxic * F.log(toxic / F.col("documents") / share) + F.when(other > 0, other * F.log(other / F.col("documents") / (1 - share))).otherwise(0)
    best = counts.where((toxic > 0) & (odds >= LEAST_LOG_ODDS)).select("feature", surprise.alias("lead")).where(F.col("lead") >= LEAST_LEAD)
    return [row["feature"] for row in best.orderBy(F.desc("lead"), "feature").limit(FEATURES).collect()]


def _presence(batches: Iterator[pa.RecordBatch], features: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [np.packbits([f in own for f in features]).tobytes() for own in map(text_features, batch.column(0).to_pylist())]
        yield pa.record_batch([batch.column(1), pa.array(bits, pa.binary())], names=["toxic", "bits"])


def fit_grades(presence: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights w and rising thresholds t of P(grade > k) = sigmoid(w x - t[k]), by gradient descent."""
    levels = int(grades.max())
    above = (grades[:, None] > np.arange(levels)).astype(np.float32)
    # neighbouring thresholds bound a grade; every document pulls at the two around its own
    weights, first, gaps = np.zeros(presence.shape[1], dtype=np.float32), 0.0, np.full(levels - 1, 0.5)
    for _ in range(STEPS):
        thresholds = first + np.r_[0.0, np.cumsum(np.exp(gaps))]
        score = presence @ weights
        sure = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))
        lower, upper = np.c_[np.ones(len(score)), sure], np.c_[sure, np.zeros(len(score))]
        at = np.arange(len(score))
        own = np.maximum(lower[at, grades] - upper[at, grades], 1e-6)
        slope = np.c_[np.zeros(len(score)), sure * (1 - sure), np.zeros(len(score))]
        pull = (slope[at, grades] - slope[at, grades + 1]) / own  # d log-likelihood / d score
        by_threshold = np.array(
            [np.mean(np.where(grades == k, slope[:, k + 1], 0) / own - np.where(grades == k + 1, slope[:, k + 1], 0) / own) for k in range(levels)]
        )
        weights += RATE * ((pull.astype(np.float32) @ presence) / len(score) - DECAY * weights)
        first += RATE * by_threshold.sum()
        gaps += RATE * np.exp(gaps) * by_threshold[::-1].cumsum()[::-1][1:]
    return weights, first + np.r_[0.0, np.cumsum(np.exp(gaps))]


def severity_grades(toxic: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Grade 0 for documents that are not toxic, 1 to 3 by the number of telling features for others."""
    cuts = np.quantile(evidence[toxic], [1 / 3, 2 / 3])
    return np.where(toxic, 1 + (evidence[:, None] > cuts).sum(axis=1), 0)


def labelled_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of about `SAMPLE` labelled documents, half of them toxic if there are enough.

    The documents are chosen among the labels, so only a table of bounded size
    meets the texts, which stay where they are.
    """
    labels = labels.where("toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic")).distinct()
    counts = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    rate = F.when(F.col("toxic"), SAMPLE / 2 / counts.get(True, 1)).otherwise(SAMPLE / 2 / counts.get(False, 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < rate * (1 << 30))
    return documents.where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()


def train(sample: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Features, their weights and the thresholds, from labelled texts (text, toxic)."""
    features = telling_features(sample)
    if not features:
        return [], np.zeros(0), np.zeros(1)
    rows = sorted(sample.mapInArrow(partial(_presence, features=features), "toxic boolean, bits binary").collect())
    packed = np.frombuffer(b"".join(row["bits"] for row in rows), np.uint8).reshape(len(rows), -1)
    presence = np.unpackbits(packed, axis=1, count=len(features)).astype(np.float32)
    toxic = np.array([row["toxic"] for row in rows])
    weights, thresholds = fit_grades(presence, severity_grades(toxic, presence.sum(axis=1)))
    return features, weights, thresholds


def _graded(batches: Iterator[pa.RecordBatch], weights: dict[str, float], thresholds: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = np.array([sum(weights[f] for f in sorted(text_features(t) & weights.keys())) for t in batch.column(1).to_pylist()])
        sure = 1 / (1 + np.exp(np.clip(thresholds - score.reshape(-1, 1), -30, 30)))
        severity = sure.sum(axis=1) if weights else np.zeros(len(batch))
        grade, toxic = (sure >= 0.5).sum(axis=1), sure[:, 0] >= 0.5
        if not weights:
            grade, toxic = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=bool)
        yield pa.record_batch(
            [batch.column(0), pa.array(severity), pa.array(grade), pa.array(toxic)],
            names=["doc_id", "expected_severity", "severity", "toxic"],
        )


def grade_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Severity of toxic language in every text.

    `documents` has doc_id and text, `labels` doc_id and toxic (0 or 1); other
    columns are ignored.  Returns doc_id, expected_severity (0 to 3), severity
    (most severe grade that is more likely reached than not) and toxic
    (severity of 1 or more) for every document.  Null and empty texts, and all
    texts when the labels do not hold both classes, have severity 0.  Needs a
    checkpoint folder shared by the cluster.
    """
    documents = documents.select("doc_id", "text")
    features, weights, thresholds = train(labelled_sample(documents, labels))
    return documents.mapInArrow(
        partial(_graded, weights=dict(zip(features, weights.tolist())), thresholds=thresholds),
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, expected_severity double, severity bigint, toxic boolean",
    )
