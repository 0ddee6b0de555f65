"""Jobs of `(spark, source_dir)`: read a corpus table, apply one operator with
production parameters, return its whole result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapgrid.llm.alignment import align_tokenizers
from swapgrid.llm.byte_pairs import decode_documents, encode_documents
from swapgrid.llm.decontamination import benchmark_matches
from swapgrid.llm.languages import predict_languages
from swapgrid.llm.licences import scan_licences
from swapgrid.llm.packing import pack_documents
from swapgrid.llm.private_data import KINDS, find_private_data
from swapgrid.llm.quality import judge_documents
from swapgrid.llm.reputation import judge_urls
from swapgrid.llm.simhash import near_duplicates
from swapgrid.llm.toxicity import grade_toxicity

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
#: Host rules of the crawl: verdict, host and beginning of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Symbols repeated as in pages that were filled by a machine.
JUNK = r"[*#$%]{3}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file in `folder` (default: TOKENIZER_DIR)."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def word_tokenizer(folder: str | None = None) -> str:
    """Content of the word tokenizer's file in `folder` (default: TOKENIZER_DIR)."""
    return tokenizer_file(WORD_TOKENIZER, folder).decode()


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece."""
    return pack_documents(read_table(spark, source_dir, "documents"), word_tokenizer())


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    groups = near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=4, radius=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return predict_languages(read_table(spark, source_dir, "documents"), held_out)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    return grade_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance."""
    return benchmark_matches(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return judge_documents(read_table(spark, source_dir, "documents"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licences(read_table(spark, source_dir, "documents"))


def document_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans as text, and a digest of those in known formats."""
    found = find_private_data(read_table(spark, source_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("bigint")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.concat("base", "added")).alias("spans")
    )


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's URL; pages with a body are labelled by whether it is full of symbol runs."""
    return judge_urls(read_table(spark, source_dir, "pages"), URL_RULES, F.col("html").rlike(JUNK))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    ranks = tokenizer_file(BYTE_RANKS)
    decoded = decode_documents(encode_documents(read_table(spark, source_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def aligned_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the byte-level and the sentence-piece tokenizer line up on every document."""
    return align_tokenizers(read_table(spark, source_dir, "documents"), tokenizer_file(BYTE_RANKS), tokenizer_file(PIECE_MODEL))
