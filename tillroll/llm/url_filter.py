"""Allow or block urls: by rules where one fits, else by boosted trees.

The trees see only the url's text: length, depth, share of digits, entropy, number of
parameters, and how often other labelled urls with the same host suffix are blocked. They
learn from the urls that a rule decides, but for a tenth that is held out to measure them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import stored_copy
from tillroll.sources.tables import read_table

# (host, path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
TRAINING_ROWS = 100_000
FOLDS = 10  # urls of the first one are held out
FEATURES = (
    "url_length",
    "host_length",
    "host_depth",
    "path_depth",
    "digit_ratio",
    "hyphens",
    "entropy",
    "parameters",
    "suffix_blocked",
    "suffix_seen",
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` or url."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER)
    return host, F.regexp_extract(url, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, else null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    fits = [
        F.when(
            ((host == name) | host.endswith(f".{name}")) & path.startswith(start),
            F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1]))
    ]
    return F.coalesce(*fits)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text).cast("double")
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    characters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    bits = F.aggregate(characters, F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c)))
    return F.when(size > 0, bits).otherwise(0.0)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    size = F.length(url).cast("double")
    return {
        "url_length": size,
        "host_length": F.length(host).cast("double"),
        "host_depth": _count(host, r"\."),
        "path_depth": _count(path, r"/[^/]"),
        "digit_ratio": _count(url, "[0-9]") / F.greatest(size, F.lit(1.0)),
        "hyphens": _count(host, "-"),
        "entropy": _entropy(url),
        "parameters": _count(url, r"[?&][^=&#]+="),
    }


def _suffix_statistics(rows: DataFrame) -> DataFrame:
    """``rows`` with the share of blocked urls among the labelled ones of their suffix, and how
    many these are. A row that is learned from counts without its own fold, so that neither its
    label nor a copy's is among its features."""
    known = [F.when((F.col("fold") == i) & ~F.col("held_out"), F.col("blocked")) for i in range(FOLDS)]
    suffixes = rows.groupBy("suffix").agg(
        F.array(*[F.count(k) for k in known]).alias("seen"),
        F.array(*[F.coalesce(F.sum(k), F.lit(0.0)) for k in known]).alias("n_blocked"),
    )
    rows = rows.join(stored_copy(suffixes, "url-suffixes"), "suffix")
    own = F.when(F.col("blocked").isNotNull(), F.col("fold")).otherwise(-1)

    def others(counts: str) -> Column:
        kept = F.filter(counts, lambda n, fold: fold != own)
        return F.aggregate(kept, F.lit(0.0), lambda total, n: total + n)

    return rows.withColumns(
        {
            "suffix_blocked": (others("n_blocked") + 1) / (others("seen") + 2),
            "suffix_seen": F.log10(others("seen") + 1),
        }
    )


def judge_urls(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    rules: Sequence[tuple[str, str, str]] = RULES,
    max_rows: int = TRAINING_ROWS,
    trees: int = 12,
) -> DataFrame:
    """``id_column``, ``host``, ``path``, ``rule``, ``verdict``, ``block_score`` and ``held_out``
    (its rule was not learned from) per row.

    Urls that no rule fits have a null ``rule`` and the trees' verdict; ``block_score`` is
    their probability of being blocked. Null and malformed urls have an empty host and
    are judged by the trees as well. The trees learn from at most ``max_rows`` of
    the urls with a rule, chosen by a hash. Where the rules give only one verdict, or
    fit no url, there is nothing to learn: the other urls get that verdict, or allow.
    """
    rows = pages.select(
        F.col(id_column).alias("id"), F.coalesce(url_column, F.lit("")).alias("url")
    )
    host, path = host_and_path(F.col("url"))
    rows = rows.withColumn("host", host).withColumn("path", path)
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumns(lexical_features(F.col("url"), F.col("host"), F.col("path")))
    rows = rows.withColumn("suffix", F.substring_index("host", ".", -1))
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(FOLDS)).cast("int"))
    rows = rows.withColumn("held_out", F.col("fold") == 0)
    rows = stored_copy(rows.withColumn("blocked", (F.col("fit.verdict") == "block").cast("double")), "urls")
    rows = _suffix_statistics(rows)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    labelled = rows.where("blocked is not null and not held_out").select("blocked", "features", "url")
    labelled = labelled.orderBy(F.xxhash64("url"), "url").limit(max_rows).drop("url")
    labelled = stored_copy(labelled, "labelled-urls")
    kinds = [r[0] for r in labelled.select("blocked").distinct().collect()]
    if len(kinds) == 2:
        learner = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=4, seed=42)
        rows = learner.fit(labelled).transform(rows)
        score = vector_to_array("probability")[1]
    else:
        score = F.lit(kinds[0] if kinds else 0.0)
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return rows.withColumn("block_score", score).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", learned).alias("verdict"),
        "block_score",
        "held_out",
    )


def held_out_accuracy(judged: DataFrame) -> float | None:
    """How often the trees agree with the rule of urls that they did not learn from; null
    without any."""
    judged = judged.where("held_out AND rule IS NOT NULL")
    return judged.agg(F.avg(((F.col("block_score") >= 0.5) == (F.col("verdict") == "block")).cast("double"))).first()[0]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the url of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
