"""Columns and filters computed from whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_text_columns(docs: DataFrame, text_col: str, columns: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Append columns (a DDL string) that ``compute`` derives from the texts of a batch.

    Input columns with the name of an added one are replaced.  Nulls reach
    ``compute`` as nulls.  There is no shuffle; rows keep their partition.
    """
    added = StructType.fromDDL(columns)
    taken = {f.name.lower() for f in added}
    names = [c for c in docs.columns if c.lower() not in taken]
    position = names.index(text_col) if text_col in names else len(names)
    replaced = [F.col(text_col).alias("_text")] if text_col not in names else []
    source = docs.select(*[F.col(f"`{c}`") for c in names], *replaced)
    schema = StructType([docs.schema[c] for c in names] + added.fields)

    def run(batches):
        for batch in batches:
            fresh = compute(batch.column(position))
            kept = [batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*kept, *fresh], names=[*names, *added.names])

    return source.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, text_col: str, keep: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """The rows, with their columns unchanged, for whose text ``keep`` gives true."""
    position = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            yield batch.filter(keep(batch.column(position)))

    return docs.mapInArrow(run, docs.schema)
