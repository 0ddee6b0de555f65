"""The corpus pipeline and each of its stages over small and odd documents."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
import pytest
from conftest import PROSE, document

ITEM = "which of the seven lanterns burns longest when the tide is low and the wind comes from the east of the island"


def varied_text(n):
    """Prose in an order of its own, so that texts are no copies of each other."""
    words = PROSE.split()
    random.Random(n).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def source(spark):
    folder = tempfile.mkdtemp(prefix="corpus-source-")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1], ids=[name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_bear_odd_documents(spark, odd_documents, no_documents, source, name, stage):
    left = stage(spark, odd_documents, source)
    assert left.schema.simpleString() == odd_documents.schema.simpleString()
    assert 1 in {row["doc_id"] for row in left.select("doc_id").collect()}
    assert stage(spark, no_documents, source).count() == 0


def test_pipeline_packs_what_the_stages_keep(spark, odd_documents, source):
    # made up: documents 100 to 109 differ, 110 copies 100, 111 holds a benchmark item, 112 an address
    rows = [document(n, varied_text(n)) for n in range(100, 110)]
    rows += [document(110, varied_text(100)), document(111, f"{varied_text(111)} {ITEM}"), document(112, f"{varied_text(112)} ann@mail.example")]
    odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema)).write.parquet(f"{source}/documents.parquet")
    packed = corpus_pipeline.run(spark, source).collect()
    assert {row["doc_id"] for row in packed if (row["doc_id"] or 0) >= 100} == {*range(100, 110), 112}
    assert {row["doc_id"] for row in packed if (row["doc_id"] or 100) < 100} == {1}
    assert max(row["offset"] + row["length"] for row in packed) <= 4096
