"""Find and remove personal data: patterns, and terms that give a person away.

E-mail addresses, IP addresses, payment card and phone numbers are found by pattern.
Other terms can reveal the same entities: a nickname that always stands beside one
address identifies it even where the address is gone. How strongly a term reveals an
entity is estimated from the corpus, as the share of the term's occurrences that lie
near the entity. Terms above a disclosure threshold are removed wherever they occur.

Near the entity is its whole sentence, up to the next entity on either side.

Copies of a text are no evidence: the entity and the term must have been seen
together in several independent texts, measured as two to the power of the entropy
of the texts' fingerprints, which near copies mostly share.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import free_name, with_row_key, word_hashes, words
from tillroll.session import stored_copy
from tillroll.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
WINDOW = 3  # words on each side of an entity that can reveal it from another sentence
MIN_CONTEXTS = 3.0
MIN_DISCLOSURE = 0.5
SHARED_TERMS = 1_000_000  # 8 bytes each
_FILTER_BITS = 20
_KNOWN_WORDS = 200_000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_EDGE = ".,;:!?()[]{}<>\"'*#$%&|"
_SPANS = "array<struct<kind:int,start:int,end:int>>"


def passes_luhn(digits: str) -> bool:
    """The check-sum rule of payment card numbers."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The matches of the e-mail pattern, searched for around each @ only."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            end = match.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(kind, start, end) of personal data found by pattern, sorted.

    Matches of one kind never overlap; one that fails its check (parts of an IP
    address up to 255, 16 to 19 card digits with a right check digit, 8 to 15 phone
    digits) is dropped whole.
    """
    if not text:
        return []
    found = [(0, a, b) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        parts = (part.lstrip("0") for part in match[0].split("."))
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= sum(map(str.isdecimal, match[0])) <= 15:
                found.append((3, *match.span()))
    return found


def _term(word: str) -> int | None:
    """Hash of a word without its outer punctuation; None when no letter is left."""
    word = word.strip(_EDGE).lower()
    if len(word) < 2 or word.isdecimal() or "@" in word:
        return None
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) >> 1


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def _fingerprint(text: str) -> int:
    """The least hash of three words in a row: near copies mostly share it, and texts that
    have only a passage in common mostly do not."""
    one = word_hashes(words(text))
    if len(one) > 2:
        one = (one[:-2] * np.uint64(3) ^ one[1:-1]) * np.uint64(0x9E3779B97F4A7C15) ^ one[2:]
        one = (one ^ (one >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return int(one.min()) >> 1


def _mentions(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(entity, term, context) for each term near an entity; the context is the text's
    fingerprint. A term belongs to the nearest entity on each side, so that long lists
    of entities give no more pairs than twice their words."""
    found = list(_WORD.finditer(text))
    starts = [m.start() for m in found]
    context = _fingerprint(text)

    def ends_sentence(i: int) -> bool:
        blank_line = i + 1 < len(found) and text.count("\n", found[i].end(), starts[i + 1]) > 1
        return blank_line or found[i][0].rstrip("\"')]}").endswith((".", "!", "?"))

    spans = sorted(spans, key=lambda span: span[1:])
    places = [(bisect_left(starts, start + 1) - 1, bisect_left(starts, end)) for _, start, end in spans]
    for at, ((kind, start, end), (first, last)) in enumerate(zip(spans, places)):
        before = places[at - 1][1] if at else 0
        after = places[at + 1][0] if at + 1 < len(places) else len(found)
        left, right = first, last
        while left > before and not ends_sentence(left - 1):
            left -= 1
        while right < after and not ends_sentence(right - 1):
            right += 1
        left, right = min(left, max(0, first - WINDOW)), max(right, min(last + WINDOW, len(found)))
        entity = _hash(f"{kind}:{text[start:end].lower()}")
        for term in {_term(found[i][0]) for i in (*range(left, first), *range(last, right))} - {None}:
            yield entity, term, context


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What stands near the entities that patterns find."""
    for frame in frames:
        found = ((t, pattern_spans(t)) for t in frame["text"])
        near = [m for text, spans in found if spans for m in _mentions(text, spans)]
        if near:
            yield pd.DataFrame(near, columns=["entity", "term", "context"])


def _terms_in_filter(terms: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds at least the given terms."""
    mask = (1 << _FILTER_BITS) - 1
    slots = terms.select(F.col("term").bitwiseAND(F.lit(mask)).alias("slot")).distinct()
    bitmap = np.zeros(mask + 1, bool)
    bitmap[slots.toArrow()["slot"].to_numpy()] = True
    return bitmap


class TermFinder:
    """Finds the words of a text whose terms are in a sorted array, or may be in a bitmap."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.known: dict[str, int | None] = {}

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "known": {}}

    def _holds(self, term: int) -> bool:
        if self.terms.dtype == bool:
            return self.terms[term & (len(self.terms) - 1)]
        at = np.searchsorted(self.terms, term)
        return at < len(self.terms) and self.terms[at] == term

    def term_of(self, word: str) -> int | None:
        """The word's term if it is wanted; words are remembered, as most come often."""
        if word not in self.known:
            if len(self.known) > _KNOWN_WORDS:
                self.known.clear()
            term = _term(word)
            self.known[word] = term if term is not None and self._holds(term) else None
        return self.known[word]

    def find(self, text: str | None) -> list[tuple[int, int, int]]:
        """(term, start, end) of each wanted word, without its outer punctuation."""
        if not text or not len(self.terms):
            return []
        wanted = {w: t for w in set(_WORD.findall(text)) if (t := self.term_of(w)) is not None}
        found = []
        for match in _WORD.finditer(text) if wanted else ():
            if match[0] in wanted:
                word = match[0].lstrip(_EDGE)
                found.append((wanted[match[0]], match.end() - len(word), match.end() - len(word) + len(word.rstrip(_EDGE))))
        return found


def _count_terms(bitmap: np.ndarray):
    """Corpus counts of the terms that pass the bitmap."""
    mask = len(bitmap) - 1

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: Counter = Counter()
            for text in frame["text"]:
                seen.update(_WORD.findall(text or ""))
            total: Counter = Counter()
            for word, n in seen.items():
                term = _term(word)
                if term is not None and bitmap[term & mask]:
                    total[term] += n
            yield pd.DataFrame({"term": list(total.keys()), "n": list(total.values())}, dtype="int64")

    return count


def _locate_terms(finder: TermFinder):
    """Where the terms that the finder knows stand, with the id."""

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = [(key, *f) for key, text in zip(frame["id"], frame["text"]) for f in finder.find(text)]
            yield pd.DataFrame(out, columns=["id", "term", "start", "end"])

    return locate


def revealing_terms(
    rows: DataFrame, min_contexts: float = MIN_CONTEXTS, min_disclosure: float = MIN_DISCLOSURE
) -> DataFrame:
    """Terms (``term``, hashed) of which at least ``min_disclosure`` of all occurrences
    lie near one entity, in at least ``min_contexts`` independent texts (column ``text``)."""
    mentions = rows.select("text").mapInPandas(_scan, "entity long, term long, context long")
    seen = mentions.groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
    pairs = seen.groupBy("entity", "term").agg(
        F.sum("n").alias("near"), F.sum(F.expr("n * log2(n)")).alias("weighted")
    )
    pairs = pairs.where(F.log2("near") - F.expr("weighted / near") >= float(np.log2(min_contexts)) - 1e-9)
    pairs = stored_copy(pairs, "term-candidates")
    bitmap = _terms_in_filter(pairs)
    if not bitmap.any():
        return pairs.select("term")
    corpus = rows.select("text").mapInPandas(_count_terms(bitmap), "term long, n long")
    corpus = corpus.groupBy("term").agg(F.sum("n").alias("n"))
    terms = pairs.join(corpus, "term").where(F.col("near") >= min_disclosure * F.col("n"))
    return stored_copy(terms.select("term").distinct(), "revealing-terms")


def _shared_finder(terms: DataFrame, most: int) -> TermFinder | None:
    """A finder of exactly these terms for every task, if there are ``most`` at most."""
    found = terms.limit(most + 1).toArrow()["term"].to_numpy()
    return TermFinder(np.sort(found)) if len(found) <= most else None


def spans_of(text: str | None, finder: TermFinder) -> list[dict]:
    """All spans of a text, those of terms last."""
    found = pattern_spans(text) + [(KINDS.index("term"), *f[1:]) for f in finder.find(text)]
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in found]


def find_personal_data(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shared_terms: int = SHARED_TERMS,
    **thresholds,
) -> DataFrame:
    """``id_column`` and ``spans`` per row: kind (an index into ``KINDS``), start and end
    in code points, sorted.

    Null and empty texts have no spans. Up to ``shared_terms`` revealing terms are sent to
    every task; more are joined with the words of the texts by id. Rows that repeat an
    id with different texts then also get the revealing terms of each other, so give
    such rows an id of their own.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = _spans(rows, revealing_terms(rows, **thresholds), shared_terms)
    return found.withColumnRenamed("id", id_column)


def _spans(rows: DataFrame, terms: DataFrame, shared_terms: int) -> DataFrame:
    kind = rows.schema["id"].dataType.simpleString()
    finder = _shared_finder(terms, shared_terms)
    known = finder or TermFinder(np.zeros(0, np.int64))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "spans": [spans_of(t, known) for t in frame["text"]]})

    found = rows.mapInPandas(find, f"id {kind}, spans {_SPANS}")
    if finder:
        return found
    more = (
        rows.mapInPandas(_locate_terms(TermFinder(_terms_in_filter(terms))), f"id {kind}, term long, start int, end int")
        .join(terms, "term", "left_semi")
        .groupBy("id")
        .agg(F.collect_set(F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end")).alias("more"))
    )
    spans = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", F.array_sort("more")))
    return found.join(more, "id", "left").select("id", spans.alias("spans"))


def redact(text: str | None, spans: list | None) -> str | None:
    """Put the kind in brackets in place of each span; overlapping spans become one."""
    if not text or spans is None or not len(spans):
        return text
    out, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def remove_personal_data(
    docs: DataFrame, text_column: str = "text", shared_terms: int = SHARED_TERMS, **thresholds
) -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``[email]``.

    All rows and columns stay, repeated rows too; null texts stay null. Texts are redacted as
    they are read. Only where more than ``shared_terms`` terms are revealing are they joined
    with their spans.
    """
    terms = revealing_terms(docs.select(F.col(text_column).alias("text")), **thresholds)
    finder = _shared_finder(terms, shared_terms)
    if finder:

        @F.pandas_udf("string")
        def clean(texts: pd.Series) -> pd.Series:
            return pd.Series([redact(t, spans_of(t, finder)) for t in texts], dtype=object)

        return docs.withColumn(text_column, clean(F.col(text_column)))

    key, spans = free_name(docs, "row_key"), free_name(docs, "personal_spans")
    keyed = with_row_key(docs, key)
    found = _spans(keyed.select(F.col(key).alias("id"), F.col(text_column).alias("text")), terms, shared_terms)
    found = stored_copy(found.where(F.size("spans") > 0).toDF(key, spans), "spans")

    @F.pandas_udf("string")
    def clean_with(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([redact(t, s) for t, s in zip(texts, spans)], dtype=object)

    return (
        keyed.join(found, key, "left")
        .withColumn(text_column, clean_with(F.col(text_column), F.col(spans)))
        .select(*docs.columns)
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the pattern matches, and
    all spans as kind:start:end."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def joined(spans):
        one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
        return F.concat_ws(",", F.transform(spans, one))

    def number_of(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number_of(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    base = F.filter("spans", lambda s: s["kind"] < 4)
    digest = F.sha2(joined(base).cast("binary"), 256)
    return found.select(
        "doc_id", *counts, digest.alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
