"""The operators against brute force, exact round trips and held-out rows."""

from __future__ import annotations

import itertools
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.llm import (
    common,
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
from tillroll.llm.components import connected_components


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(101, 100), (100, 100), (102, 101)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 1 for i in range(2, 41)} | {101: 100, 102: 100}
    assert {r.node: r.component for r in found} == expected


def test_near_codewords_share_a_key_at_one_bit():
    values = np.random.default_rng(1).integers(0, 1 << 23, 500)
    own = simhash.near_codewords(values)
    for bit in range(23):
        other = simhash.near_codewords(values ^ (1 << bit))
        shared = (own[:, :, None] == other[:, None, :]) & (own[:, :, None] >= 0)
        assert shared.any(axis=(1, 2)).all()


def test_fingerprints_link_at_two_bits(spark):
    """Every pair of flipped bits is found, and no third."""
    base = 0x0123456789ABCDEF
    pairs = [(a, b) for a in range(64) for b in range(a, 64)]
    values = np.array([base] + [base ^ (1 << a) ^ (1 << b if b > a else 0) for a, b in pairs], np.uint64)
    frame = next(iter(simhash._search_keys(iter([_frame(values)]))), None)
    keys = {}
    for part in simhash._search_keys(iter([_frame(values)])):
        for key, fp in zip(part["key"], part["fp"]):
            keys.setdefault(fp, set()).add(key)
    own = keys[np.int64(base)]
    assert frame is not None and all(own & other for other in keys.values())
    label = simhash.link_bucket(np.array([base, base ^ 7, base ^ 3], np.uint64), 2)
    assert label.tolist() == [0, 0, 0]
    assert simhash.link_bucket(np.array([base, base ^ 7], np.uint64), 2).tolist() == [0, 1]


def _frame(values):
    import pandas as pd

    return pd.DataFrame({"fp": values.view(np.int64)})


def test_text_scores_match_counts_and_beat_the_root(spark):
    random.seed(5)
    line = lambda: " ".join(random.choice(["the cat sat", "a dog ran", "one fish swam"]) for _ in range(20))
    rows = [(i, line() + f" rare{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = suffix_tree.score_texts(docs, F.col("doc_id") % 10 != 0).collect()
    counts = Counter(w for i, t in rows if i % 10 for w in [*t.lower().split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    text = dict(rows)
    for r in scored:
        tokens = [*text[r.doc_id].split(), "\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert r.base_score == pytest.approx(base)
        assert r.n_known == sum(counts[w] > 0 for w in tokens) and r.train_tokens == total
        assert r.score > r.base_score + 10


def test_tree_probabilities_sum_to_one(spark):
    """In every kept state the words' probabilities add up to the root's total."""
    random.seed(2)
    text = [random.choice("abc") if random.random() < 0.4 else "abc"[i % 3] for i in range(3000)]
    hashes = dict(zip("abc", common.word_hashes([b"a", b"b", b"c"])))
    count = Counter(text)
    total = len(text) * 1.25  # a fifth of the mass is left for words outside the tree
    texts = spark.createDataFrame([(" ".join(text),)], "text string")
    counts = spark.createDataFrame([(int(hashes[w].view(np.int64)), n) for w, n in count.items()], "word long, n long")
    tree = suffix_tree.learn_tree(texts, counts, len(text), total, min_divergence=5.0).collect()
    gain = {(r.key, r.is_state): r.gain for r in tree}
    assert len(gain) == len(tree) and sum(is_state for _, is_state in gain) > 3

    def key(gram):
        found = np.array([hashes[gram[0]]])
        for word in gram[1:]:
            found = suffix_tree.followed_by(found, np.array([hashes[word]]))
        return int(found.view(np.int64)[0])

    root = {w: (n + 0.1) / total for w, n in count.items()}
    for context in itertools.product("abc", repeat=4):
        ends = [context[i:] for i in range(4)]
        left = sum(gain.get((key(c), True), 0) for c in ends)
        mass = (1 - sum(root.values())) * 10**left
        for word, share in root.items():
            mass += share * 10 ** (left + sum(gain.get((key((*c, word)), False), 0) for c in ends))
        assert mass == pytest.approx(1, abs=1e-6)


def test_packed_numbers_come_back():
    keys = np.sort(np.array([0, 1, 1, 2**40, 2**63, 2**64 - 1], np.uint64))
    assert (suffix_tree.unpack_rising(suffix_tree.pack_rising(keys)) == keys).all()
    counts = np.array([1, 70000, 2**31 - 1], np.int32)
    assert (suffix_tree.unpack(suffix_tree.pack(counts), np.int32) == counts).all()


def test_sorted_keys_keep_their_notes():
    random_keys = np.random.default_rng(3).integers(0, 2**64, 5000, np.uint64)
    keys = np.concatenate([random_keys, random_keys[:100], np.array([0, 2**64 - 1], np.uint64)])
    notes = np.arange(len(keys), dtype=np.uint64) % np.uint64(1024)
    found = suffix_tree.sort_with([keys[:9], keys[9:]], [notes[:9], notes[9:]], 10)
    order = np.lexsort((notes, keys))
    assert (found[0] == keys[order]).all() and (found[1] == notes[order]).all()


def test_words_are_counted_in_bounded_memory():
    """Long texts don't make a task hold more words at once, and all their words count."""
    text = " ".join(map(str, range(200_000)))
    batch = pa.RecordBatch.from_pydict({"text": [text] * 60})
    seen = 0
    tracemalloc.start()
    for counted in suffix_tree._gather(None, range(1, 2), 8)(iter([batch])):
        seen += sum(int((suffix_tree.unpack(s, np.int64) >> 8).sum()) for s in counted["seen"].to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == 60 * 200_001
    assert peak < 200e6


def test_text_scores_use_rare_and_long_contexts(spark):
    """A context counts however small its share of the corpus is, and a word can depend on
    the third word before it."""
    random.seed(9)
    word = lambda: random.choice("pqrstuvw")
    rows = [f"{first} mid dle {last} {word()} {word()}" for first, last in [("one", "uno"), ("two", "due")] * 100]
    rows += ["one mid dle uno", "one mid dle due"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    scores = []
    for share in (1e-9, 0.05, 0.9):
        scored = suffix_tree.score_texts(docs, F.col("doc_id") < 200, min_share=share)
        scores.append([r.score for r in scored.orderBy("doc_id").collect()])
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])
    assert scores[0][200] > scores[0][201] + 1


def test_ranking_separates_held_out_texts():
    random.seed(3)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(random.randint(2, 9)))
    good = [" ".join(word() for _ in range(30)) + "." for _ in range(200)]
    bad = [" ".join(word().upper() + "!!" for _ in range(30)) for _ in range(40)]
    rows = np.stack([quality_ranking.features(t) for t in good + bad])
    label = np.arange(240) < 200
    train = np.arange(240) % 2 == 0
    ranking = quality_ranking.fit_ranking(rows[train], label[train])
    assert ((ranking.score(rows[~train]) >= 0.5) == label[~train]).mean() > 0.97


@given(st.text(max_size=60))
@settings(max_examples=200, deadline=None)
def test_pieces_restore_any_text(text):
    text = text.encode("utf-8", "ignore").decode()
    assert TOKENIZER.decode(TOKENIZER.encode(text).tolist()) == text


TOKENIZER = piece_tokenizer.PieceTokenizer(
    [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    + [(p, s, 1) for p, s in [("▁", -4.0), ("a", -3.0), ("b", -3.0), ("ab", -5.5), ("▁a", -5.0), ("bab", -7.0)]]
)


@given(st.text("ab ", max_size=9))
@settings(max_examples=200, deadline=None)
def test_best_path_is_the_best_of_all(text):
    text = text.replace(" ", "▁")
    scores = {p: s for p, s, kind in TOKENIZER.pieces if kind == 1}

    def best(rest):
        return max((s + best(rest[len(p) :]) for p, s in scores.items() if rest.startswith(p)), default=0.0 if not rest else -1e9)

    assert TOKENIZER.best_path(text)[0] == pytest.approx(best(text))


def test_mix_reaches_targets(spark):
    random.seed(4)
    rows = [(i, "w " * random.randint(1, 90), random.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_documents(docs)
    found = mixed.groupBy("document.source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")
    )
    found = {r.source: r for r in found.collect()}
    assert all(abs(r.taken - r.target) <= 0.01 * r.target for r in found.values())
    assert sum(r.target for r in found.values()) == pytest.approx(1.5 * sum(r["size"] for r in found.values()))
    assert found[None].target == 2 * found[None]["size"]  # clamped
    assert source_mix.repeat_documents(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


# Made-up personal data in the published test formats.
@pytest.mark.parametrize(
    "text, expected",
    [
        ("a@b@c.org, x@y.", [(0, 2, 9)]),
        ("at 10.0.0.256 or 10.0.0.25", [(1, 17, 26)]),
        ("4111 1111-1111 1111", [(2, 0, 19)]),
        ("4111 1111 1111 1112", []),
        ("call +1 (555) 010-9999 now", [(3, 5, 22)]),
        ("é a.b@c-d.example.com.", [(0, 2, 21)]),
    ],
)
def test_patterns(text, expected):
    assert privacy.pattern_spans(text) == expected


def test_revealing_terms(spark):
    """A nickname that always stands by one address is removed everywhere; copies of one
    text prove nothing."""
    random.seed(6)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(5))
    some = lambda: " ".join(word() for _ in range(8))
    rows = [f"{some()} foxy fox@example.org {some()}" for _ in range(30)]  # made up
    rows += ["owl only stands near owl@example.org in many copies of one text"] * 30
    rows += [f"{some()} foxy {some()}"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    cleaned = [r.text for r in privacy.remove_personal_data(docs).orderBy("doc_id").collect()]
    assert all("foxy" not in t and "fox@" not in t for t in cleaned)
    assert cleaned[30].startswith("owl only stands near [email] in many")
    assert "[term]" in cleaned[-1]


def test_terms_that_reveal_from_afar(spark):
    """A name in the same contact line of different texts, far from the address, is removed;
    so is one seen in four texts. Near copies prove nothing. All made up."""
    random.seed(11)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(6))
    some = lambda n: " ".join(word() for _ in range(n))
    rows = [f"{some(30)}. Ask Zorblax at the front desk or write to zed@example.org today. {some(30)}" for _ in range(4)]
    rows += [f"{some(9)} ask at the front desk or write to us today" for _ in range(9)]
    copied = some(200)
    rows += [f"{copied} {word()}. Ask Quimby at the front desk or write to quin@example.org today." for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    cleaned = [r.text for r in privacy.remove_personal_data(docs).orderBy("doc_id").collect()]
    assert all("Ask [term] at the front desk or write to [email] today." in t for t in cleaned[:4])
    assert all("Ask Quimby at the front desk" in t for t in cleaned[13:])


def test_main_text_without_article_element():
    page = """<body><ul class=menu><li><a href=/>Home</a></ul><div id="c"><h2>A &amp; b</h2>
    <p>One sentence, and   another one.<p>More text here, with <b>bold</b> words.</div>
    <div class="comments"><p>I like this long comment, really, I do.</p></div>
    <div><a href=x>Next</a> <a href=y>Last</a></div><script>var t = "</p>";</script></body>"""
    expected = "A & b\nOne sentence, and another one.\nMore text here, with bold words."
    assert main_text.main_text(page) == expected


@pytest.mark.parametrize(
    "page",
    [
        "<body class='has-sidebar'>{}</body>",
        "<body><article class='post comments-open'>{}</article></body>",
        "<body><main id=header-less role=main class='no header'>{}</main></body>",
        "<body><div class='with sidebar'><div class='page header-fixed'>{}</div></div></body>",
    ],
)
def test_main_text_in_elements_named_like_furniture(page):
    story = "<p>One sentence, and another one.</p><p>More text here, with words.</p>"
    aside = "<div class=sidebar><p>Read this, too.</p></div>"
    assert main_text.main_text(page.format(story + aside)) == "One sentence, and another one.\nMore text here, with words."


def test_main_text_keeps_short_parts_of_a_long_story():
    """Sections, table cells, a headline beside the body, and short articles beside long ones."""
    long = "A long sentence, with many words in it, goes on and on. " * 40
    menu = "<div><a href=a>Home page</a> <a href=b>All the news</a></div>"
    story = f"""<div class=post><h1>Title</h1><div>By Ann</div><div class=body><section><p>{long}</p></section>
    <section><h2>Short</h2><p>Just this.</p></section><table><tr><td>Cell<td><a href=c>Two</a></table></div></div>"""
    expected = ["Title", "By Ann", long.strip(), "Short", "Just this.", "Cell", "Two"]
    assert main_text.main_text(f"<body>{menu}{story}{menu}</body>").split("\n") == expected
    articles = f"<article><p>{long}</article><article><p>Brief news.</article><article><a href=d>More</a></article>"
    assert main_text.main_text(f"<body>{menu}{articles}").split("\n") == [long.strip(), "Brief news."]


def test_main_text_of_deeply_nested_tags():
    """A made-up page whose tags are never closed."""
    html = "<div>" * 50_000 + "Some words, and more of them." + "<p>Another line." * 3
    assert main_text.main_text(html).startswith("Some words, and more of them.\nAnother line.")


def test_blocked_urls_are_recognised_without_their_own_label(spark):
    """Made-up urls: long ones with numbers are blocked, by a rule that only some fit. Without
    a link between text and label, the trees must not do better than chance."""
    rng = random.Random(4)
    rules = [("bad.org", "/", "block"), ("good.org", "/", "allow")]
    kinds = [(f"http://w{i}.{'bad' if i % 2 else 'good'}.org/", i % 2) for i in range(1500)]
    told = [u + (f"a/{rng.randrange(10**9)}/{rng.randrange(10**9)}" if bad else "news") for u, bad in kinds]
    mixed = [f"http://w{rng.randrange(1000, 9999)}.{rng.choice(['abcd', 'dcba'])}.org/" for _ in range(1500)]
    noise = [("abcd.org", "/", "block"), ("dcba.org", "/", "allow")]
    accuracy = []
    for urls, used in [(told, rules), (mixed, noise)]:
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
        accuracy.append(url_filter.held_out_accuracy(url_filter.judge_urls(pages, rules=used)))
    assert accuracy[0] > 0.95 and 0.3 < accuracy[1] < 0.7


def test_url_rules(spark):
    rows = ["HTTP://WWW.Example.com/en/1", "http://a.example.com/en/1?x", "https://b.com", "x://b.com/"]
    rows += ["http://notexample.net/es/", "http://a.org/"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    found = [tuple(r) for r in url_filter.judge_urls(pages).orderBy("page_id").select("rule", "verdict").collect()]
    assert found[:2] == [("www.example.com/en/", "allow"), ("example.com/en/", "block")]
    assert found[2][0] is None and found[3:5] == [("com/", "allow"), ("net/es/", "block")]
    assert found[5][0] is None


def test_neighbours_against_full_scan(spark):
    random_ = np.random.default_rng(7)
    points = random_.normal(size=(1500, 24))
    rows = [(i, p.tolist()) for i, p in enumerate(points / np.linalg.norm(points, axis=1, keepdims=True))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = cross_polytope.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=10, block_rows=40)
    points = np.array([np.float32(r[1]) for r in rows]).astype(float)
    hits, got = 0, found.toPandas()
    for query, rows_ in got.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -9
        assert len(rows_) == 10
        hits += len(set(np.argsort(-scores)[:10]) & set(rows_["vec_id"]))
    assert hits / len(got) > 0.9 and got["query_id"].nunique() == 30


def test_neighbours_of_often_repeated_rows(spark):
    """Copies of one row take one place among the results."""
    rows = [(i, [1.0, i / 1000]) for i in range(12)] + [(1, [1.0, 0.001])] * 30
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = cross_polytope.nearest_neighbours(vectors, F.col("vec_id") == 0, k=10)
    assert len({r.vec_id for r in found.collect()}) == 10


def test_neighbours_in_a_small_table(spark):
    """Fewer than ``k`` candidates are all returned, the opposite vector too."""
    axes = np.eye(12)
    rows = [(i, v.tolist()) for i, v in enumerate([*axes[:5], *-axes[:5]])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = cross_polytope.nearest_neighbours(vectors, F.col("vec_id") < 2, probes=3).collect()
    assert sorted((r.query_id, r.vec_id) for r in found) == [(q, i) for q in (0, 1) for i in range(10) if i != q]


def test_vector_links_against_full_scan(spark):
    """Groups of near copies, dealt over several shards."""
    random_ = np.random.default_rng(8)
    centres = random_.normal(size=(300, 16))
    points = np.repeat(centres, 5, axis=0) + random_.normal(size=(1500, 16)) * 0.25
    vectors = spark.createDataFrame(
        [(i, p.tolist(), i % 2) for i, p in enumerate(points)], "vec_id long, embedding array<float>, label int"
    )
    found = graph_dedup.near_duplicate_vectors(vectors, shard_rows=300)
    found = {r.vec_id: r for r in found.collect()}
    unit = np.float32(points).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    same = np.arange(1500)[:, None] % 2 == np.arange(1500) % 2
    near = (unit @ unit.T >= 0.93) & same
    label = np.arange(1500)
    for _ in range(30):
        label = np.where(near, label, 9999).min(axis=1)
    assert [found[i].n_links for i in range(1500)] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(1500)] == label.tolist()


def test_missed_links_are_noticed_where_duplicates_are_rare(monkeypatch):
    """A search that finds only one of two near copies is widened, for guests too."""
    import pandas as pd

    search = graph_dedup.SmallWorldGraph.search

    def narrow(self, query, beam):
        ids, score = search(self, query, beam)
        if beam <= graph_dedup.BEAM:
            score = np.where(np.argsort(np.argsort(-score, axis=1), axis=1) < 2, score, -2)
        return ids, score

    monkeypatch.setattr(graph_dedup.SmallWorldGraph, "search", narrow)
    points = np.random.default_rng(12).normal(size=(3000, 32))
    points[1000:1002] = points[1002] + 0.001
    frame = pd.DataFrame({"id": np.arange(3000), "vector": list(points), "label": 1, "size": 1, "shard": 0, "guest": False})
    links = graph_dedup.finish([frame], 0.93)[2].groupby("id")["n_links"].sum()
    assert links[links > 0].to_dict() == {1000: 2, 1001: 2, 1002: 2}
    guest = pd.DataFrame({"id": [5000], "vector": [points[1000]], "label": 1, "size": 1, "shard": 0, "guest": True})
    found = pd.concat(graph_dedup._count_links(0.93)(iter([frame, guest])))
    assert found[found["id"] == 5000]["n_links"].sum() == 3


STORY = "<h1>Title</h1><p>One sentence, and another one.</p><p>More text here, with words.</p>"
STORY_TEXT = "Title\nOne sentence, and another one.\nMore text here, with words."


@pytest.mark.parametrize(
    "page",
    [
        "<body><form action=x><article>{}</article></form></body>",
        "<body><form><div>{}</div><input name=a></form></body>",
        "<body><article title='the hidden cost'>{}</article></body>",
        "<body><article data-note=hidden>{}</article><div hidden>Not shown, at all.</div></body>",
        "<body><header>Our site</header><article><header>{}</header></article></body>",
        "<body><article>{}</article><div class=comments>" + "<p>I like it, really, I do, a lot.</p>" * 30 + "</div></body>",
        "<body><article>{}<section id=comments>" + "<p>I like it, really, I do, a lot.</p>" * 30 + "</section></article></body>",
        "<body><main><a href=x>Skip this</a></main><div>{}</div></body>",
    ],
)
def test_ratings_decide_on_main_text(page):
    """Forms around a page, attribute values, headlines in a header, and long comments."""
    assert main_text.main_text(page.format(STORY)) == STORY_TEXT


def test_pieces_of_the_default_vocabulary(spark, tiny_dir):
    """Nearly every piece can be produced, and texts need hardly more than by merging pairs."""
    from sentencepiece import SentencePieceProcessor

    path = piece_tokenizer.default_vocabulary()
    tokenizer, merging = piece_tokenizer.PieceTokenizer.from_file(path), SentencePieceProcessor(model_file=path)
    longer = [p for p, _, kind in tokenizer.pieces if kind == 1 and len(p) > 1]
    assert sum(len(tokenizer.best_path(p)[1]) == 4 for p in longer) >= 0.95 * len(longer)
    texts = [r.text for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect() if r.text]
    found = [tokenizer.encode(t).tolist() for t in texts]
    assert sum(map(len, found)) <= 1.02 * sum(map(len, merging.encode(texts)))
    assert [tokenizer.decode(f) for f in found] == texts


PATTERNS = {  # as plain expressions: the matches, and which of them count
    0: (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
    1: (r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)", lambda m: all(part.strip("0") == "" or len(part.lstrip("0")) < 4 and int(part.lstrip("0")) < 256 for part in m.split("."))),
    2: (r"[0-9](?:[\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    3: (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def digits(text):
    return [int(c) for c in text if c in "0123456789"]


def luhn(found):
    return sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(found))) % 10 == 0


# Made-up texts out of parts that such data is made of.
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "-", " ", "+", "(", ")", "0", "255", "256", "4111", "1111", "10.0.0.1", "é", "%"]), max_size=25))
@settings(max_examples=1000, deadline=None)
def test_patterns_against_plain_expressions(parts):
    import re

    text = "".join(parts)
    found = [(kind, *m.span()) for kind, (p, counts) in PATTERNS.items() for m in re.finditer(p, text) if counts(m[0])]
    assert privacy.pattern_spans(text) == found


def test_long_runs_of_digits():
    """Leading zeros have no end in an address part; made up."""
    for text in ("1.1.1." + "0" * 5000, "1.1.1." + "0" * 5000 + "255"):
        assert privacy.pattern_spans(text) == [(1, 0, len(text))]
    assert privacy.pattern_spans("1.1.1." + "9" * 5000) == []


def test_many_revealing_terms_are_joined(spark):
    """Terms that are too many to send to every task give the same results. Made up."""
    random.seed(6)
    word = lambda: "".join(random.choice("abcdefgh") for _ in range(5))
    rows = [(i, f"{word()} {word()} foxy fox@example.org {word()} {word()} (foxy)") for i in range(30)]
    docs = spark.createDataFrame([*rows, (99, None), (99, "")], "doc_id long, text string")
    for operator in (privacy.find_personal_data, privacy.remove_personal_data):
        one, other = (operator(docs, shared_terms=n).orderBy("doc_id", "text" if "text" in operator(docs, shared_terms=n).columns else "doc_id").collect() for n in (1000, 0))
        assert one == other and "term" in str(one) or len(one[0].spans) == 3
