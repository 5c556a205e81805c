"""The operators applied to a folder of Parquet tables: documents, benchmark, labels, pages and embeddings.

Each function takes (spark, tables_dir) and returns one row per document or page
with its decision, or per vector and component; texts appear as lengths and SHA-256 digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.bpe import read_ranks, round_trip
from paysift.llm.decontamination import mark_contamination
from paysift.llm.exactdedup import exact_duplicates
from paysift.llm.langid import identify_languages, learn_dictionaries
from paysift.llm.linededup import drop_common_lines
from paysift.llm.neardup import near_duplicates
from paysift.llm.ngramjoin import similar_texts
from paysift.llm.passages import drop_repeated_passages
from paysift.llm.pii import BASE, find_personal_data
from paysift.llm.urlfilter import judge_urls
from paysift.llm.whitening import whiten
from paysift.sources.tables import read_table

#: Host, path prefix and verdict of the URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
RANKS = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text", *more)


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def held_out(id_column: Column) -> Column:
    """True for the third of all ids that no model learns from."""
    return F.crc32(id_column.cast("string").cast("binary")) % 3 == 1


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = _documents(spark, tables_dir, "lang")
    dictionaries = learn_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(_documents(spark, tables_dir))


def common_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that at least ten documents share."""
    kept = drop_common_lines(_documents(spark, tables_dir), min_documents=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules)


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and the bytes they decode to, as digests."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    return round_trip(_documents(spark, tables_dir), ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document."""
    marked = mark_contamination(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of fifty words that an earlier document has too."""
    kept = drop_repeated_passages(_documents(spark, tables_dir), length=50)
    return kept.select("doc_id", "n_words", "n_removed", _digest(F.col("text")).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and which document of each class stays."""
    return near_duplicates(_documents(spark, tables_dir))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of each checked kind, and all spans as kind:start:end."""
    found = find_personal_data(_documents(spark, tables_dir))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in BASE], F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, with entries in steps of a 64th."""
    white = whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), components=16, scale=64, offset=1_000_000)
    return white.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of three-word shingles of every document, and the group that it forms with documents sharing 90% of them."""
    return similar_texts(_documents(spark, tables_dir), length=3, min_percent=90)
