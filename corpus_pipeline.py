"""Turn raw documents into a training corpus, one stored stage after another.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and returns
documents with the same columns; the last returns them as pieces. ``run`` writes each
stage's result as Parquet in the shared checkpoint folder and reads it for the next.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import piece_tokenizer, privacy, quality_ranking, simhash, source_mix
from tillroll.llm.common import free_name, with_row_key
from tillroll.session import stored_copy, temporary_copy
from tillroll.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking puts below its cut."""
    labels = quality_ranking.training_labels(spark, data_dir)
    ranking = quality_ranking.learn_ranking(docs, labels)
    score = free_name(docs, "quality_score")
    ranked = quality_ranking.rank_documents(docs, ranking, score_column=score)
    return ranked.where(F.col(score) >= 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows are told apart by their place in the stored documents, so repeated or null ids do
    no harm. Documents without a word are near duplicates of each other.
    """
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    groups = simhash.near_duplicates(keyed, id_column=key)
    dropped = groups.where(F.col(key) != F.col("component_id")).select(key)
    dropped = stored_copy(dropped, "dropped-duplicates")
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts; every document stays."""
    return privacy.remove_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return source_mix.repeat_documents(source_mix.mix_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus as pieces of the default vocabulary."""
    path = piece_tokenizer.default_vocabulary()
    return piece_tokenizer.encode_documents(docs, piece_tokenizer.PieceTokenizer.from_file(path))


STAGES = [
    ("keep good documents", keep_good),
    ("drop near duplicates", drop_near_duplicates),
    ("remove personal data", remove_personal_data),
    ("mix sources", mix_sources),
    ("encode as pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each stage's copy goes once the next one
    is stored."""
    docs = read_table(spark, data_dir, "documents")
    with ExitStack() as held:
        for name, stage in STAGES[:-1]:
            copy = ExitStack()
            docs = copy.enter_context(temporary_copy(stage(spark, docs, data_dir), name.replace(" ", "-")))
            held.close()
            held.push(copy)
        name, stage = STAGES[-1]
        return stored_copy(stage(spark, docs, data_dir), name.replace(" ", "-"))
