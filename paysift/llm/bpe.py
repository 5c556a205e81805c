"""Byte-level BPE encoding of whole texts, and decoding back to the same bytes.

A long text is cut into overlapping chunks that are pre-tokenised on their own.
From any position where two chunks both begin a pre-token they agree on all that
follows, so each pair of neighbours is stitched at such a position inside their
overlap and the stretches between the stitches are encoded separately: memory is
bounded by the chunk, and the ids equal those of the whole text.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from paysift.llm.arrowmap import add_text_columns

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
_LOOKAHEAD = 3  # a contraction may need this many characters to be recognised


def read_ranks(path: str) -> bytes:
    """The content of a rank file: lines of a base64 token and its id."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def _starts(text: str, begin: int, end: int, pattern) -> set[int]:
    """Where pre-tokens end in text[begin:end], read on its own, as far as the cut at the end cannot matter."""
    limit = len(text) if end >= len(text) else end - _LOOKAHEAD
    return {begin} | {m.end() + begin for m in pattern.finditer(text[begin:end]) if m.end() + begin <= limit}


def stitches(text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS, pattern: str = SPLIT_PATTERN) -> list[int]:
    """Positions at which the text can be cut without changing its tokens, about one a chunk; 0 and the end included.

    A stitch lies between a letter or digit and white space, so neither side's
    pre-tokens depend on characters beyond it.  An overlap without one is doubled.
    """
    cuts, compiled = [0], regex.compile(pattern)
    for begin in range(chunk, len(text), chunk):
        if begin < cuts[-1]:
            continue
        reach = overlap
        while True:
            end = min(len(text), begin + reach)
            both = _starts(text, cuts[-1], end, compiled) & _starts(text, begin, end, compiled)
            both = [p for p in both if begin < p < len(text) and text[p - 1].isalnum() and text[p] in " \n"]
            if both or end == len(text):
                break
            reach *= 2
        if not both:  # none up to the end of the text
            break
        cuts.append(min(both))
    return [*cuts, len(text)]


def encode_text(text: str, bpe: tiktoken.Encoding, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit integers."""
    if len(text) <= chunk:
        return np.asarray(bpe.encode_ordinary(text), dtype="<u4").tobytes()
    cuts = stitches(text, chunk, overlap)
    return b"".join(np.asarray(bpe.encode_ordinary(text[a:b]), dtype="<u4").tobytes() for a, b in zip(cuts, cuts[1:]))


def _encode(texts: pa.Array, bpe: tiktoken.Encoding, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[pa.Array]:
    ids = [encode_text(t.as_py() or "", bpe, chunk, overlap) for t in texts]
    return [pa.array([len(x) // 4 for x in ids], type=pa.int64()), pa.array(ids, type=pa.binary())]


def _decode(ids: pa.Array, bpe: tiktoken.Encoding) -> pa.Array:
    return pa.array([bpe.decode_bytes(np.frombuffer(x.as_py() or b"", dtype="<u4").tolist()) for x in ids], type=pa.binary())


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text", chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Add n_tokens and token_ids (packed little-endian unsigned 32-bit integers) to every document.

    No special tokens are recognised: their spellings are ordinary text.  A null
    or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    columns = "n_tokens long, token_ids binary"
    return add_text_columns(docs, text_col, columns, lambda texts: _encode(texts, encoding(shared.value), chunk, overlap))


def decode_ids(encoded: DataFrame, ranks: bytes, ids_col: str = "token_ids") -> DataFrame:
    """Add decoded: the concatenated bytes of each row's tokens.  Null ids decode to no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    return add_text_columns(encoded, ids_col, "decoded binary", lambda ids: [_decode(ids, encoding(shared.value))])


def round_trip(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """Encode and decode in one pass over the texts: adds n_tokens, token_ids and decoded."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def both(texts: pa.Array) -> list[pa.Array]:
        bpe = encoding(shared.value)
        count, ids = _encode(texts, bpe)
        return [count, ids, _decode(ids, bpe)]

    return add_text_columns(docs, text_col, "n_tokens long, token_ids binary, decoded binary", both)
