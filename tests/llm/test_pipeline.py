"""Each stage of the corpus pipeline on odd rows, and a whole run."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tillroll.session import stored_copy

# Made up for the test.
ROWS = [
    (1, "Write to ann@example.org today please, and tell us more about it.", "en", "web"),
    (1, "Write to ann@example.org today please, and tell us more about it.", "en", "web"),
    (None, "Another text of some words, which nobody has written before.", None, None),
    (3, None, "en", "web"),
    (4, "", "en", None),
    (5, "word " * 50_000, "de", "books"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return stored_copy(rows.selectExpr("*", "length(text) AS n_chars", "'x' AS row_key"), "pipeline-test")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_on_odd_rows(spark, docs, tiny_dir, name, stage):
    found = stage(spark, docs, tiny_dir)
    assert name == "encode as pieces" or found.columns == docs.columns
    assert 0 < found.count() <= 3 * len(ROWS)
    assert stage(spark, docs.limit(0), tiny_dir).count() == 0


def test_one_of_each_group_of_copies_stays(spark, docs, tiny_dir):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tiny_dir).collect()
    assert len(kept) == 4  # of the repeated rows one, and of those without a word one
    assert sum(r.doc_id == 1 for r in kept) == 1


def test_whole_run(spark, tiny_dir):
    found = corpus_pipeline.run(spark, tiny_dir)
    assert found.where("NOT restored").count() == 0 and found.count() > 100
