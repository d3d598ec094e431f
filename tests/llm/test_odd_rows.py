"""Every text operator on empty tables, nulls, blanks, long texts, repeats and extra columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.llm import (
    cross_polytope,
    graph_dedup,
    main_text,
    piece_tokenizer,
    privacy,
    quality_ranking,
    simhash,
    source_mix,
    suffix_tree,
    url_filter,
)

# Made up for the test: an address, a blank text, repeated rows and a very long text.
ROWS = [
    (1, "Write to ann@example.org today please", "a", "x"),
    (1, "Write to ann@example.org today please", "a", "x"),
    (2, None, None, None),
    (None, "", "a", "x"),
    (4, " \t\n", "b", "x"),
    (5, "word " * 50_000, "b", "x"),
]
# Names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, size string, fp string, row_key string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, None, None) for r in ROWS], SCHEMA)


def ranked(df):
    labels = df.select("doc_id", F.lit(1).alias("quality"))
    return quality_ranking.rank_documents(df, quality_ranking.learn_ranking(df, labels))


@pytest.fixture(scope="module")
def tokenizer():
    return piece_tokenizer.PieceTokenizer.from_file(piece_tokenizer.default_vocabulary())


@pytest.fixture(scope="module")
def operators(tokenizer):
    return {
        "scores": lambda df: suffix_tree.score_texts(df, F.col("doc_id") != 4),
        "quality": ranked,
        "simhash": simhash.near_duplicates,
        "privacy": privacy.find_personal_data,
        "cleaning": privacy.remove_personal_data,
        "mix": source_mix.mix_documents,
        "pieces": lambda df: piece_tokenizer.encode_documents(df, tokenizer),
    }


NAMES = ["scores", "quality", "simhash", "privacy", "cleaning", "mix", "pieces"]


@pytest.mark.parametrize("name", NAMES)
def test_keeps_every_odd_row(docs, operators, name):
    assert operators[name](docs).count() == len(ROWS)


@pytest.mark.parametrize("name", NAMES)
def test_empty_table(docs, operators, name):
    assert operators[name](docs.limit(0)).count() == 0


def test_cleaned_rows_keep_their_columns(docs):
    cleaned = privacy.remove_personal_data(docs)
    assert cleaned.columns == docs.columns
    texts = {r.text for r in cleaned.where("doc_id = 1").collect()}
    assert texts == {"Write to [email] today please"}
    assert cleaned.where("text is null").count() == 1


def test_pages_and_urls(spark):
    rows = [(1, None, None), (1, None, None), (None, "no scheme", ""), (3, "http://a.com", "<p>x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for table, expected in ((pages, 4), (pages.limit(0), 0)):
        assert main_text.extract_pages(table).count() == expected
        assert url_filter.judge_urls(table).count() == expected


def test_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [2.0, 0.0], 1),
        (2, [2.0, 0.0], 1),
        (3, [1.0, 0.01], None),
        (4, None, 1),
        (5, [0.0, 0.0], 1),
        (6, [nan, 1.0], 1),
        (7, [inf, 1.0], 1),
        (8, [None, 1.0], 1),
        (9, [], 1),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in graph_dedup.near_duplicate_vectors(vectors).collect()}
    assert sorted(found) == list(range(1, 10))
    assert {i for i, r in found.items() if r.n_links} == {1, 2}
    assert found[1].n_links == 2 and found[2].component_id == 1
    near = cross_polytope.nearest_neighbours(vectors, F.col("vec_id") < 6, tables=2, probes=4)
    got = {}
    for r in near.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {1: [2, 3], 2: [1, 3], 3: [2, 1]}
    for table in (vectors.limit(0),):
        assert graph_dedup.near_duplicate_vectors(table).count() == 0
        assert cross_polytope.nearest_neighbours(table, F.lit(True)).count() == 0
