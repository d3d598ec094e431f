"""Similar members against a comparison of every pair."""

from __future__ import annotations

import os

import pytest

from tests.compare import duckdb_result
from tillroll.plans import similar


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pairs_are_exact_and_nearly_complete(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = similar.similar_members_from_tables(spark, data_dir).collect()
    wanted = {tuple(r[:3]): r[3] for r in duckdb_result(similar.SIMILAR_MEMBERS_SQL, data_dir).itertuples(index=False)}
    assert len({(r.customer_a, r.customer_b) for r in found}) == len(found)
    for r in found:
        assert wanted[tuple(r[:3])] == pytest.approx(r.similarity)
    assert wanted and len(found) >= 0.95 * len(wanted)


def test_equal_small_and_empty_members(spark):
    """Made-up members: three alike, one with half of their products and more, one too small."""
    bought = {"c": "abcdef", "a": "abcdef", "b": "fedcbaa", "d": "abcdefghijkl", "e": "abcd", "f": "uvwxyz"}
    rows = [(m, p) for m, products in bought.items() for p in products] + [("a", None)]
    purchases = spark.createDataFrame(rows, "customer_id string, product_id string")
    found = {(r.customer_a, r.customer_b): (r.shared_products, r.similarity) for r in similar.similar_members(purchases).collect()}
    alike = {("a", "b"): (6, 1.0), ("a", "c"): (6, 1.0), ("b", "c"): (6, 1.0)}
    half = {("a", "d"): (6, 0.5), ("b", "d"): (6, 0.5), ("c", "d"): (6, 0.5)}
    assert found in (alike, alike | half)
    assert similar.similar_members(purchases.limit(0)).count() == 0
