"""Prepare a folder's documents for language-model training, stage by stage.

Every stage takes the documents its predecessor kept and returns those that stay,
with the same columns; the last one adds their tokens.  Stages are written to the
shared folder one after another, so a lost executor costs one stage at most.

Columns beyond doc_id and text pass through, whatever their names; those that the last
stage adds replace columns of the same name.  A null text has no letters, so the first
stage drops it.  No documents give no rows.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.bpe import read_ranks, round_trip
from paysift.llm.components import written
from paysift.llm.decontamination import drop_contaminated
from paysift.llm.langid import drop_unidentified, learn_dictionaries
from paysift.llm.linededup import drop_common_lines
from paysift.llm.neardup import drop_near_duplicates
from paysift.llm.queries import RANKS
from paysift.sources.tables import read_table

log = logging.getLogger(__name__)


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; dictionaries are learned from the documents' own lang column.

    If no document names its language there is nothing to learn from, and all stay.
    """
    dictionaries = learn_dictionaries(docs)
    if not dictionaries:
        log.warning("no document names its language: none is dropped for it")
        return docs
    return drop_unidentified(docs, dictionaries)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that at least ten of them share; n_chars, where there is one, follows the text.

    A document of such lines only stays, with an empty text.  Null texts stay null.
    """
    kept = drop_common_lines(docs, min_documents=10, min_chars=1)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))
    return kept.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates; texts without words are classes of their own."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no passage of a benchmark item; null texts contain none."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with n_tokens, token_ids and whether the ids decode to the very text; null texts have no tokens."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return round_trip(docs, ranks).withColumn("decodes", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).drop("decoded")


STAGES = [
    ("language identification", identified),
    ("line deduplication", without_common_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("tokenisation", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
