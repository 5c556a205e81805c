"""Codes in place of ids, for data that leaves the house."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters of a code: 128 bits, so that different ids keep different codes.
CODE_CHARS = 32


def id_code(secret: bytes, kind: str, value: int) -> str:
    """The code of an id: a keyed hash, so that only who has the secret can compute it."""
    return hmac.new(secret, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()[:CODE_CHARS]


def pseudonymize(rows: DataFrame, secret: str, ids: dict[str, str]) -> DataFrame:
    """Replace each id column named in ``ids`` by a column ``<kind>_code``; NULL stays NULL.

    ``ids`` maps a column to the kind of its ids, and equal numbers of different kinds
    get different codes.  The codes are made in Python tasks: as part of an SQL
    expression the secret would appear in query plans, and so in event logs.
    """
    if not secret:
        raise ValueError("a secret is needed: without one anybody can compute the codes")
    key = secret.encode()

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = []
            for name, column in zip(batch.schema.names, batch.columns):
                if name in ids:
                    column = column.dictionary_encode()
                    codes = pa.array([id_code(key, ids[name], value) for value in column.dictionary.to_pylist()], pa.string())
                    column = codes.take(column.indices)
                columns.append(column)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [f"{ids[c]}_code" if c in ids else c for c in rows.columns]
    types = ["string" if f.name in ids else f.dataType.simpleString() for f in rows.schema.fields]
    return rows.mapInArrow(replace, ", ".join(f"`{n}` {t}" for n, t in zip(names, types)))
