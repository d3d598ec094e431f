"""Sharding on a hash ring, whitening and spelling variants against plain calculations."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.llm import hash_ring, spelling_variants, whitening

# --- hash ring ---------------------------------------------------------------------


def shards_of(df, **options):
    return {r.doc_id: (r.shard, r.slot) for r in hash_ring.assign_shards(df, **options).collect()}


def test_shards_are_even_and_slots_have_no_gaps(spark):
    docs = spark.range(1003).withColumnRenamed("id", "doc_id")
    found = shards_of(docs, shards=7)
    slots = defaultdict(list)
    for shard, slot in found.values():
        slots[shard].append(slot)
    assert sorted(map(len, slots.values())) == [143] * 5 + [144] * 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards_of(docs.repartition(5), shards=7) == found


def test_few_rows_move_when_a_shard_is_added(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    for slack, most in ((0.0, 0.2), (0.1, 0.09)):
        before, after = (shards_of(docs, shards=n, slack=slack) for n in (24, 25))
        loads = Counter(shard for shard, _ in before.values())
        assert max(loads.values()) <= (1 + slack) * 20_000 / 24 + 1
        assert sum(before[i][0] != after[i][0] for i in before) < most * len(before)


def test_overflow_goes_to_the_next_shard_with_room():
    """Walks along the ring row by row."""
    random_ = np.random.default_rng(3)
    counts = random_.integers(0, 4, 1 << 16) * (random_.random(1 << 16) < 0.02)
    nodes, room = hash_ring.ring_nodes(5, 8), hash_ring.capacities(int(counts.sum()), 5)
    dealt = hash_ring.deal_ring(counts, nodes, room)
    ends = [*dealt["start"][1:], counts.sum()]
    got = np.repeat(dealt["shard"], np.array(ends) - dealt["start"]).to_numpy()
    own = [next((i for i, (p, _) in enumerate(nodes) if p >= place), 0) for place in np.repeat(np.arange(1 << 16), counts)]
    left, expected, rest = list(room), {}, []
    for row, node in enumerate(own):
        if left[nodes[node][1]]:
            left[nodes[node][1]] -= 1
            expected[row] = nodes[node][1]
        else:
            rest.append((row, node))
    for row, node in rest:
        while not left[nodes[node % len(nodes)][1]]:
            node += 1
        left[nodes[node % len(nodes)][1]] -= 1
        expected[row] = nodes[node % len(nodes)][1]
    assert got.tolist() == [expected[i] for i in range(len(own))]


def test_shards_of_odd_rows(spark):
    """Nulls, one id on most rows, and columns with the names that the operator uses."""
    rows = [(None, "x", 9)] * 5 + [(1, None, 9)] * 90 + [(i, "y", 9) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, hash string, shard int").withColumn("position", F.lit("p"))
    found = hash_ring.assign_shards(docs, shards=4)
    assert found.columns == ["doc_id", "hash", "position", "shard", "slot"]
    assert [r["count"] for r in found.groupBy("shard").count().collect()] == [25] * 4
    assert hash_ring.assign_shards(docs.limit(0), shards=4).count() == 0


# --- whitening ---------------------------------------------------------------------


@pytest.mark.parametrize("size, rank", [(1, 1), (2, 2), (7, 7), (24, 24), (24, 9)])
def test_components_against_numpy(size, rank):
    random_ = np.random.default_rng(size + rank)
    half = random_.normal(size=(size, rank)) * np.logspace(0, -4, rank)
    matrix = half @ half.T
    values, vectors = whitening.principal_components(matrix)
    assert len(values) == rank
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:rank], rel=1e-6)
    assert np.abs(vectors.T @ vectors - np.eye(rank)).max() < 1e-12
    assert np.abs((vectors * values) @ vectors.T - matrix).max() < 1e-13 * values[0]


def test_whitened_vectors_far_from_zero(spark):
    random_ = np.random.default_rng(4)
    points = (random_.normal(size=(700, 6)) @ random_.normal(size=(6, 6)) * 50).astype(int) + 10**9
    points[:, 5] = points[:, 0] + points[:, 1]  # spans five dimensions only
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, v array<long>")
    fitted = whitening.fit_whitening(vectors, "v")
    whitened = whitening.whiten(vectors, fitted, "v")
    found = np.array([r.whitened for r in whitened.orderBy("vec_id").collect()])
    assert found.shape == (700, 5)
    assert np.abs(found.T @ found / 700 - np.eye(5)).max() < 1e-11
    assert whitening.identity_error(whitened) < 1e-11
    exact = np.cov((points - 10**9).T, bias=True)
    assert fitted.trace == pytest.approx(np.trace(exact), rel=1e-12)
    assert fitted.values == pytest.approx(np.linalg.eigvalsh(exact)[::-1][:5], rel=1e-9)


def test_vectors_that_cannot_be_whitened(spark):
    nan = float("nan")
    rows = [(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "a"), (2, None, "b"), (3, [nan, 1.0], "c"), (4, [None, 1.0], "d")]
    rows += [(5, [], "e"), (6, [1.0], "f"), (7, [3.0, 2.0], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string")
    usable = whitening.finite_vectors(vectors, "embedding")
    assert sorted(r.vec_id for r in usable.collect()) == [1, 1, 7]
    for table, width in ((usable, 1), (usable.where("vec_id = 1"), 0), (usable.limit(0), 0)):
        whitened = whitening.whiten(table, whitening.fit_whitening(table, "embedding"), "embedding")
        assert {len(r.whitened) for r in whitened.collect()} <= {width}
        assert whitening.identity_error(whitened) < 1e-9


# --- spelling ----------------------------------------------------------------------


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_share_an_outline_and_few_others_do():
    """Made-up words, some very long or of one letter only, against all their variants."""
    random.seed(5)
    made = ["".join(random.choices("abcd", k=random.randint(5, 12))) for _ in range(300)]
    words = sorted({*made, "aaaaa", "a" * 40, "ab" * 15, "abcd" * 9})
    edits = {}
    for word in words:
        at, letter = random.randrange(len(word)), random.choice("abcd")
        edits[word] = [word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + "x" + word[at + 1 :], word + "x", "x" + word]
    everything = sorted({*words, *(v for found in edits.values() for v in found)})
    counts = Counter(g for w in everything for g in set(spelling_variants.grams(w)))
    rank = {g: i for i, g in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}
    prefix = {w: spelling_variants.prefix_of(w, rank) for w in everything}
    own = {w: spelling_variants.outlines(w, p) for w, p in prefix.items()}
    sought = {w: spelling_variants.variant_outlines(w, spelling_variants.pivots_of(p)) for w, p in prefix.items()}
    for word, found in edits.items():
        for variant in found:
            first, second = sorted([word, variant], key=lambda w: prefix[w][-1][0])
            assert sought[first] & own[second], (word, variant)
    assert max(map(len, sought.values())) <= 15
    random.seed(6)
    apart = ["".join(random.choices("abcdefghijklmnop", k=9)) for _ in range(300)]
    rank = {a + b: i for i, (a, b) in enumerate(itertools.product("abcdefghijklmnop", repeat=2))}
    prefix = {w: spelling_variants.prefix_of(w, rank) for w in apart}
    own = {w: spelling_variants.outlines(w, p) for w, p in prefix.items()}
    assert not any(
        spelling_variants.variant_outlines(a, spelling_variants.pivots_of(prefix[a])) & own[b]
        for a, b in itertools.permutations(apart, 2)
    )


@given(st.text("ab", min_size=4, max_size=9))
@settings(max_examples=200, deadline=None)
def test_pivots_are_the_cheapest_that_do_not_overlap(word):
    prefix = spelling_variants.prefix_of(word, {"aa": 3, "ab": 1, "ba": 0, "bb": 2})
    found = spelling_variants.pivots_of(prefix)
    cost = lambda pair: pair[0][0] + pair[1][0]
    pairs = [(a, b) for a in prefix for b in prefix if abs(a[1] - b[1]) > 1]
    assert tuple(found) in pairs and cost(found) == min(map(cost, pairs))


def test_variants_against_all_pairs(spark):
    """Made-up words of few letters, so that many are near and many grams repeat."""
    random.seed(8)
    texts = [" ".join("".join(random.choice("abé") for _ in range(random.randint(4, 8))) for _ in range(60)) for _ in range(90)]
    texts += ["Straße straße STRASSE strasse strasse strasse", "Äpfel äpfel äpfel äpfel", None, "", "12345 ?!"]
    found = {r.word: r for r in spelling_variants.variants_in(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    lower = str.maketrans("STRAE", "strae")
    counts = Counter(w.translate(lower) for t in texts if t for w in t.split() if w[0].isalpha())
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert {w: r.n for w, r in found.items()} == words
    forms = {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_edit_apart(word, other))
        assert found[word].n_near == len(near)
        wins = near and -near[0][0] >= 2 * n
        assert (found[word].form, found[word].form_n) == ((near[0][1], -near[0][0]) if wins else (None, None))
        forms[word] = found[word].form
    assert sum(f is not None for f in forms.values()) > 20
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_chains_of_forms_and_empty_tables(spark):
    chain = ["abcdefgh"[:i] + "z" * (12 - i) for i in range(8)]
    words = spark.createDataFrame([(w, 2**i * 5) for i, w in enumerate(chain)], "word string, n long")
    found = spelling_variants.group_variants(words).collect()
    assert {r.root for r in found} == {chain[-1]} and sum(r.form is None for r in found) == 1
    assert spelling_variants.group_variants(words.limit(0)).count() == 0
    assert spelling_variants.variants_in(spark.createDataFrame([(None,)], "text string")).count() == 0
