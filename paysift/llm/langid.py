"""Language identification by compression.

Each language has a dictionary of raw text.  A document belongs to the language
whose dictionary lets zstandard encode it in the fewest bytes; when the runner-up
needs hardly more, the document is rejected.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.arrowmap import add_text_columns, keep_texts

#: Training text per language: at most so many pieces of so many characters.
PIECES = 256
PIECE_CHARS = 256
#: Texts are compressed in blocks of this size, so that the dictionary counts as much at the end of a text as at its start.
BLOCK_BYTES = 1024
LEVEL = 5
MIN_MARGIN = 0.01
UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The text's words in lower case, with everything but letters read as one space."""
    return _NOT_LETTERS.sub(" ", (text or "").lower()).strip()


def learn_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", pieces: int = PIECES) -> tuple[tuple[str, bytes], ...]:
    """One dictionary per non-null language, the language with the most documents first.

    The sample is bounded: texts are spread over ``pieces`` buckets per language by
    hash, and each bucket gives one piece of PIECE_CHARS characters from a position
    that the hash picks too.  It does not depend on the data's layout.
    """
    hashed = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("h"), F.col(text_col).alias("text")
    )
    start = F.pmod(F.shiftright("h", 20), F.greatest(F.length("text") - PIECE_CHARS, F.lit(0)) + 1) + 1
    sample = (
        hashed.select("lang", "h", F.pmod("h", F.lit(pieces)).alias("bucket"), F.substring("text", start.cast("int"), F.lit(PIECE_CHARS)).alias("piece"))
        .groupBy("lang", "bucket")
        .agg(F.min_by("piece", "h").alias("piece"), F.count(F.lit(1)).alias("n"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "piece"))).alias("pieces"), F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "lang")
    )
    return tuple((r.lang, "\n".join(letters(p.piece) for p in r.pieces).encode()) for r in sample.collect())


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    out = []
    for _, content in dictionaries:
        table = zstandard.ZstdCompressionDict(content or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, dict_size=len(content), source_size=BLOCK_BYTES, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        table.precompute_compress(compression_params=settings)
        out.append(zstandard.ZstdCompressor(dict_data=table, compression_params=settings))
    return out


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """Language and margin: the share of bytes saved against the second best dictionary."""
    data = letters(text).encode()
    if not any(map(str.isalpha, text or "")) or not data or not dictionaries:
        return UNKNOWN, 0.0
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = [sum(len(c.compress(b)) for b in blocks) for c in _compressors(dictionaries)]
    best = min(range(len(sizes)), key=sizes.__getitem__)
    second = min((s for i, s in enumerate(sizes) if i != best), default=len(data) + sizes[best])
    return dictionaries[best][0], (second - sizes[best]) / second


def identify_languages(docs: DataFrame, dictionaries: tuple[tuple[str, bytes], ...], text_col: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add lang_pred, score and accepted to every document; whole texts are read.

    lang_pred is a learned language, or 'und' for a null text or one without
    letters.  score is the margin between the two best languages, from 0 to 1.
    accepted is false below min_margin and for 'und'.  On a tie the language with
    more training documents is named, and the document is not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def predict(texts: pa.Array) -> list[pa.Array]:
        found = [classify(t.as_py(), shared.value) for t in texts]
        return [
            pa.array([lang for lang, _ in found], type=pa.string()),
            pa.array([margin for _, margin in found], type=pa.float64()),
            pa.array([lang != UNKNOWN and margin >= min_margin for lang, margin in found], type=pa.bool_()),
        ]

    return add_text_columns(docs, text_col, "lang_pred string, score double, accepted boolean", predict)


def drop_unidentified(docs: DataFrame, dictionaries: tuple[tuple[str, bytes], ...], text_col: str = "text", min_margin: float = MIN_MARGIN) -> DataFrame:
    """The documents, with their columns, whose language is identified by at least min_margin."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def sure(texts: pa.Array) -> pa.Array:
        found = (classify(t.as_py(), shared.value) for t in texts)
        return pa.array([lang != UNKNOWN and margin >= min_margin for lang, margin in found], type=pa.bool_())

    return keep_texts(docs, text_col, sure)
