"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the one before it left, and writes its own
as Parquet before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapgrid.llm.decontamination import without_benchmark
from swapgrid.llm.jobs import read_table, word_tokenizer
from swapgrid.llm.packing import pack_documents
from swapgrid.llm.private_data import redact_private_data
from swapgrid.llm.quality import keep_good_documents
from swapgrid.llm.simhash import one_of_each_group
from swapgrid.sources.sinks import remove_written


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or no prose."""
    return keep_good_documents(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs, shingle_words=4, radius=4)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def private_data_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_private_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of at most 4096 tokens."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("personal data", private_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    What each stage leaves is written to a new folder below the session's
    checkpoint folder, which all executors share, and deleted once the next stage
    is written.  The result reads what the last one wrote.
    """
    checkpoints = spark.sparkContext.getCheckpointDir()
    if not checkpoints:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = f"{checkpoints}/corpus-{spark.sql('select uuid()').first()[0]}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage{number}")
        docs = spark.read.parquet(f"{folder}/stage{number}")
        if number > 1:
            remove_written(spark, f"{folder}/stage{number - 1}")
    return docs
