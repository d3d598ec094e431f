"""Group words with their spelling variants: words that differ by one edit.

Words are compared by pairs of neighbouring letters (grams), rare ones first. One edit
leaves at least one of any two grams that do not overlap as it is. So each word is
represented by its two cheapest such grams, its pivots, chosen by dynamic programming
among its rarest grams, its prefix. If two words are one edit apart, a pivot of the word
whose prefix ends earlier in the order of rarity is in the prefix of the other, moved
by one place at most. The edit lies before or behind that gram, within a stretch of a few
letters. The pairs that share all letters outside such a stretch, their outline, are then
compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored_copy

MIN_LENGTH = 5  # letters; shorter words have too many neighbours that mean something else
MIN_COUNT = 3
DOMINANCE = 2  # a word's standard form is this many times as common
_WORD = re.compile("[a-zÀ-ÿ]+")
_PREFIX = 3  # grams: one edit touches two of them at most
_STRETCH = 3  # letters that an outline leaves out; more in words of 16 letters and more


def letters(text: str | None) -> list[str]:
    """The words of a text: runs of Latin letters, with A-Z in lower case."""
    return _WORD.findall(text.encode("utf-8", "replace").lower().decode()) if text else []


def count_words(docs: DataFrame, text_column: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; null texts have none."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = Counter(chain.from_iterable(map(letters, frame["text"])))
            kept = [item for item in seen.items() if len(item[0]) >= min_length]
            if kept:
                yield pd.DataFrame(kept, columns=["word", "n"])

    found = docs.select(F.col(text_column).alias("text")).mapInPandas(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


# --- pivots ------------------------------------------------------------------------


def grams(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def prefix_of(word: str, rank: dict[str, int]) -> list[tuple[int, int]]:
    """(rank, place) of a word's rarest grams, with all places of the last one."""
    found = sorted((rank[g], i) for i, g in enumerate(grams(word)))
    return [f for f in found if f[0] <= found[min(_PREFIX, len(found)) - 1][0]]


def pivots_of(prefix: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The two grams of least total rank that do not overlap.

    Goes through the places in order. For each gram the best partner is the least of those
    that end before it, which is kept from place to place.
    """
    by_place = sorted((place, rank) for rank, place in prefix)
    best, partner, waiting = None, None, 0
    for place, rank in by_place:
        while by_place[waiting][0] <= place - 2:
            other = by_place[waiting][::-1]
            partner = min(partner or other, other)
            waiting += 1
        if partner and (best is None or partner[0] + rank < best[0][0] + best[1][0]):
            best = (partner, (rank, place))
    return list(best)


@lru_cache(4096)
def _before(place: int, size: int) -> list[tuple[int, int]]:
    """The stretches of a word of ``size`` letters before a place, the last one cut off there."""
    width = max(_STRETCH, size // 4)
    return [(begin, min(begin + width, place)) for begin in range(0, place, width)]


@lru_cache(4096)
def _from(place: int, size: int) -> list[tuple[int, int]]:
    """The whole stretches of a word of ``size`` letters from the one at a place on."""
    width = max(_STRETCH, size // 4)
    return [(begin, min(begin + width, size)) for begin in range(place - place % width, size, width)]


def outlines(word: str, prefix: list[tuple[int, int]]) -> set[int]:
    """The word's outlines, each without a stretch before or behind a gram of the prefix.

    Only their checksums are kept, as the words that share one are compared anyway.
    """
    size = len(word)
    left_out = {s for _, place in prefix for s in _before(place, size) + _from(place + 2, size)}
    return {crc32(f"{word[:begin]}*{word[end:]}".encode()) for begin, end in left_out}


def variant_outlines(word: str, pivots: list[tuple[int, int]]) -> set[int]:
    """Outlines of which every variant with the word's pivots in its prefix has one.

    An edit before the second pivot leaves that one as it is, and any other edit the first
    one. Stretches are those of the variant, which can be a letter longer or shorter.
    """
    second = max(place for _, place in pivots)
    found = set()
    for more in (-1, 0, 1):
        size = len(word) + more
        for begin, end in _before(second + more, size) + _from(second, size):
            found.add(crc32(f"{word[:begin]}*{word[end - more:]}".encode()))
    return found


def _sign(rank: dict[str, int]):
    """A row for each outline of a word, and one for each that a variant of it can have."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for word, n in zip(frame["word"], frame["n"]):
                prefix = prefix_of(word, rank)
                last = prefix[-1][0]
                out += [(word, n, last, False, o) for o in outlines(word, prefix)]
                out += [(word, n, last, True, o) for o in variant_outlines(word, pivots_of(prefix))]
            if out:
                yield pd.DataFrame(out, columns=["word", "n", "last", "pivot", "outline"])

    return sign


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, in both
    orders: ``word``, ``n``, ``other`` and ``other_n``.

    ``words`` has distinct words (``word``, at least 4 letters as ``letters`` finds them) and
    their counts (``n``). There are at most 90 such letters, and so at most 8,100 grams,
    whose numbers every task gets.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    found = words.select(F.explode(F.array_distinct(pairs)).alias("gram")).groupBy("gram").count()
    rank = {r["gram"]: i for i, r in enumerate(found.orderBy("count", "gram").collect())}
    schema = "word string, n long, last int, pivot boolean, outline long"
    signed = stored_copy(words.select("word", "n").mapInPandas(_sign(rank), schema), "word-outlines")
    prefixes = signed.where(~F.col("pivot")).select(
        F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"), "outline"
    )
    near = (
        signed.where("pivot")
        .join(prefixes, "outline")
        .where((F.col("last") <= F.col("other_last")) & (F.levenshtein("word", "other", 1) == 1))
        .select(F.explode(F.array(_pair("word", "other"), _pair("other", "word"))).alias("pair"))
    )
    return near.select("pair.*").distinct()


def _pair(word: str, other: str) -> Column:
    count = {"word": "n", "other": "other_n"}
    columns = {"word": word, "n": count[word], "other": other, "other_n": count[other]}
    return F.struct(*[F.col(c).alias(name) for name, c in columns.items()])


# --- the operator ------------------------------------------------------------------


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each round doubles the steps, and
    counts double with each step, so that a few rounds always suffice."""
    roots = stored_copy(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored_copy(
            roots.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "forms",
        )
        if not roots.where("moved").head(1):
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(words: DataFrame, dominance: float = DOMINANCE) -> DataFrame:
    """The standard form of each word of ``words`` (distinct ``word``, ``n``).

    Adds ``form``, the most common word one edit away (of equals the first in code-point
    order) if it is ``dominance`` times as common, else null; ``root``, the last word of the
    chain of forms; ``n_near``, the number of words one edit away; and ``form_n``.
    """
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best")
    )
    found = words.select("word", "n").join(near, "word", "left")
    wins = -F.col("best.n") >= dominance * F.col("n")
    found = found.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(wins, F.col("best.other")).alias("form"),
        F.when(wins, -F.col("best.n")).alias("form_n"),
    )
    found = stored_copy(found, "word-forms")
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def variants_in(docs: DataFrame, text_column: str = "text", min_count: int = MIN_COUNT) -> DataFrame:
    """``group_variants`` of the words that occur ``min_count`` times in the texts.

    Null and empty texts have no words; repeated rows all count.
    """
    words = count_words(docs, text_column).where(F.col("n") >= min_count)
    return group_variants(stored_copy(words, "words"))
