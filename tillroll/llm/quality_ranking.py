"""Rank documents by quality with a Bradley-Terry model.

Documents labelled good are preferred to those labelled bad. Each preference is a
pair, and the model learns weights so that the logistic loss on the difference of
the pair's features is small. A document's score is its weighted feature sum. The
cut between good and bad is the quantile of the labelled scores at the share of bad
labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import id_remainder
from tillroll.sources.tables import read_table

TRAINING_ROWS = 20_000
PAIRS_PER_ROW = 8
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_MARKS = "!#$%&*+/<=>@\\^_`|~.,;:?-\"'()[]{}"


def features(text: str | None) -> np.ndarray:
    """Surface features of a text, all between about 0 and 3; zeros for an empty one."""
    raw = text.encode("utf-8", "surrogatepass") if text else b""
    found = raw.split()
    out = np.zeros(12 + len(_MARKS))
    if not found:
        return out
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, n = len(raw), len(found)
    letters = max(1, counts[_LETTERS].sum())
    solid = max(1, size - counts[_SPACES].sum())
    lines = raw.split(b"\n")
    out[0] = 1.0
    out[1] = math.log10(n) / 2
    out[2] = counts[65:91].sum() / letters
    out[3] = counts[48:58].sum() / solid
    out[4] = (solid - counts[_LETTERS].sum() - counts[48:58].sum()) / solid
    out[5] = solid / n / 10
    out[6] = len(set(found)) / n
    out[7] = len(set(lines)) / len(lines)
    out[8] = math.log10(1 + size / len(lines)) / 2
    share = counts[counts > 0] / size
    out[9] = -(share * np.log2(share)).sum() / 5
    out[10] = counts[128:].sum() / letters
    out[11] = sum(map(bytes.isupper, found)) / n
    marks = counts[list(_MARKS.encode())] / n
    out[12:] = np.minimum(np.sqrt(marks), 3)
    return out


@dataclass
class Ranking:
    """Weights, the score at the quantile cut, and the scores' spread."""

    weights: np.ndarray
    cut: float
    spread: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 at the cut."""
        return 1 / (1 + np.exp(-np.clip((rows @ self.weights - self.cut) / self.spread, -30, 30)))


def fit_ranking(rows: np.ndarray, good: np.ndarray, seed: int = 42) -> Ranking:
    """Learn from preference pairs by Newton's method, with a small ridge.

    With only one label there are no pairs: all scores are then 1 or 0 alike, or 0.5
    without any label.
    """
    width = rows.shape[1] if rows.ndim == 2 else 0
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        lean = 0.0 if not len(good) else (-30.0 if len(better) else 30.0)
        return Ranking(np.zeros(width), lean, 1.0)
    random = np.random.default_rng(seed)
    n = PAIRS_PER_ROW * len(rows)
    pairs = rows[random.choice(better, n)] - rows[random.choice(worse, n)]
    weights = np.zeros(width)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(pairs @ weights, -30, 30)))
        slope = pairs.T @ (1 - chance) / n - 1e-3 * weights
        bend = (pairs * (chance * (1 - chance))[:, None]).T @ pairs / n
        step = np.linalg.solve(bend + 1e-3 * np.eye(width), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    scores = rows @ weights
    share = len(worse) / len(rows)
    low, high = np.quantile(scores, [max(0, share - 0.005), min(1, share + 0.005)])
    return Ranking(weights, (low + high) / 2, max(scores.std() / 4, 1e-6))


def learn_ranking(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_rows: int = TRAINING_ROWS,
) -> Ranking:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``id_column`` and a label of 1 (good) or 0; null labels are left out.
    Only the documents' features reach the driver, about 350 bytes each. The sample is sent to
    the documents, so no text is shuffled. Documents that repeat a labelled id all count.
    """
    sample = (
        labels.select(id_column, F.col(label_column).cast("int").alias("_label"))
        .where("_label is not null")
        .orderBy(F.xxhash64(F.col(id_column).cast("string")), id_column)
        .limit(max_rows)
    )

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame(
                {"label": frame["label"], "x": [features(t) for t in frame["text"]]}
            )

    found = (
        docs.select(id_column, F.col(text_column).alias("text"))
        .join(F.broadcast(sample), id_column)
        .select("text", F.col("_label").alias("label"))
        .mapInPandas(measure, "label int, x array<double>")
        .toPandas()
    )
    rows = np.stack(found["x"]) if len(found) else np.zeros((0, len(features(None))))
    # The order of collected rows may change between runs; the fit must not.
    order = np.lexsort(rows.T) if len(rows) else []
    return fit_ranking(rows[order], found["label"].to_numpy()[order] == 1)


def rank_documents(
    docs: DataFrame, ranking: Ranking, text_column: str = "text", score_column: str = "score"
) -> DataFrame:
    """``docs`` with a quality score from 0 to 1; good documents have 0.5 or more.

    Null and blank texts get the score of a text without features. A column of
    ``docs`` named like the score is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = [features(t) for t in texts]
        return pd.Series(ranking.score(np.stack(rows)) if rows else np.zeros(0))

    return docs.withColumn(score_column, score(F.col(text_column)))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality labels, without the third of the ids that is held out."""
    return read_table(spark, data_dir, "labels").where(id_remainder("doc_id", 3) != 1)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = read_table(spark, data_dir, "documents")
    ranking = learn_ranking(docs, training_labels(spark, data_dir))
    return rank_documents(docs, ranking).select(
        "doc_id",
        (id_remainder("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
