"""Lines that many documents share, such as menus, banners and licence texts, are removed."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.components import written

_BLANKS = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """The keys of a text's lines: ASCII white space stripped at both ends, A-Z lower-cased."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(folded, "\n", -1), lambda line: F.btrim(line, F.lit(_BLANKS)))


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line whose key has at least min_chars characters and occurs in at least min_documents documents.

    Returns the input's columns with the remaining lines joined by a newline in
    the text column, and the new columns n_lines (before dropping) and n_dropped;
    an input column of either name is replaced.  Each row is a document, repeated
    rows included.  A null or empty text is one empty line; null stays null.
    """
    keys = line_keys(F.col(text_col))
    shared = (
        docs.select(F.explode(F.array_distinct(F.filter(keys, lambda k: F.char_length(k) >= min_chars))).alias("key"))
        .groupBy(_digest(F.col("key")).alias("digest"))
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") >= min_documents)
        .select("digest", F.lit(True).alias("shared"))
    )
    shared = written(shared, "shared-lines")
    # Rows are told apart by id and text; equal rows have equal flags.
    row = [F.col(id_col).alias("__row_id"), F.xxhash64(text_col).alias("__row_hash")]
    flags = (
        docs.select(*row, F.posexplode(keys).alias("position", "key"))
        .select("__row_id", "__row_hash", "position", _digest(F.col("key")).alias("digest"), (F.char_length("key") >= min_chars).alias("counts"))
        .join(shared, "digest", "left")
        .groupBy("__row_id", "__row_hash")
        .agg(F.sort_array(F.collect_set(F.struct("position", (F.col("counts") & F.col("shared").isNotNull()).alias("drop")))).alias("__flags"))
        .where(F.exists("__flags", lambda f: f["drop"]))
    )
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*names, *row).alias("d").join(
        flags.alias("f"), F.col("d.__row_id").eqNullSafe(F.col("f.__row_id")) & (F.col("d.__row_hash") == F.col("f.__row_hash")), "left"
    )
    lines = F.split(F.coalesce(F.col(f"d.{text_col}"), F.lit("")), "\n", -1)
    kept = F.transform(
        F.filter(F.arrays_zip(lines.alias("line"), F.col("f.__flags").alias("flag")), lambda x: ~x["flag"]["drop"]), lambda x: x["line"]
    )
    text = F.when(F.col("f.__flags").isNull(), F.col(f"d.{text_col}")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *[text.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in names],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("f.__flags", lambda f: f["drop"])), F.lit(0)).cast("long").alias("n_dropped"),
    )
