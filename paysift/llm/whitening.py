"""Whitening of embeddings by shifted Cholesky QR.

Entries are read as fixed-point numbers, so counts, sums and centring are exact in
any order of summation.  Gram matrices of the centred rows are summed on the cluster;
each gives a triangular factor, and the rows are divided by it until they are
orthonormal.  The product of the factors is the R of the centred rows' QR
decomposition, and its singular value decomposition gives the components.  Only
matrices of the vectors' own width reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.components import written

COMPONENTS = 16
#: Cholesky passes; a matrix of full rank needs two or three, a deficient one never gets orthonormal.
MAX_PASSES = 5
#: Components whose singular value is below this share of the largest are noise.
RANK_TOLERANCE = 1e-7
#: Numbers of a batch that are worked on at once.
BLOCK_NUMBERS = 1 << 20
_LIMIT = 2.0**62


def fixed_point(vectors: DataFrame, id_col: str, vector_col: str, scale: int, offset: int) -> DataFrame:
    """Rows (id, x) with x = floor(scale * entry) + offset, for vectors of the usual width without null or non-finite entries."""
    entry = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), entry.alias("v")).where(
        F.forall("v", lambda c: c.isNotNull() & (F.abs(c) * scale < _LIMIT)) & (F.size("v") > 0)
    )
    rows = rows.select("id", F.transform("v", lambda c: F.floor(c * scale) + offset).alias("x"))
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("x") == (usual["width"] if usual else 0))


def _blocks(column: pa.Array, width: int):
    """The rows of an array column as matrices of limited size."""
    flat = column.flatten().to_numpy().reshape(-1, width)
    step = max(1, BLOCK_NUMBERS // width)
    for start in range(0, len(flat), step):
        yield flat[start : start + step]


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exactly: as Python integers where 64 bits are too few."""
    if n * max(1, int(np.abs(x).max(initial=0))) < 2**62:
        return n * x - np.array(sums, dtype=np.int64)
    return n * x.astype(object) - np.array(sums, dtype=object)


def _column_sums(fit: DataFrame, width: int) -> tuple[int, list[int]]:
    def partial(batches):
        count, sums = 0, [0] * width
        for batch in batches:
            for x in _blocks(batch.column(0), width):
                count += len(x)
                small = len(x) * int(np.abs(x).max()) < 2**62
                sums = [a + int(b) for a, b in zip(sums, (x if small else x.astype(object)).sum(axis=0))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(-1, width), pa.int32()), pa.array([str(v) for v in (count, *sums)])], names=["place", "part"]
        )

    total = F.sum(F.col("part").cast("decimal(38,0)")).alias("total")
    found = {r["place"]: int(r["total"]) for r in fit.mapInArrow(partial, "place int, part string").groupBy("place").agg(total).collect()}
    return found.get(-1, 0), [found.get(i, 0) for i in range(width)]


def _gram(fit: DataFrame, width: int, columns: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The product of the prepared rows with themselves, summed over all rows."""
    rows, cols = np.triu_indices(columns)

    def partial(batches):
        total = np.zeros((columns, columns))
        for batch in batches:
            for x in _blocks(batch.column(0), width):
                q = prepare(x)
                total += q.T @ q
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(cols), pa.array(total[rows, cols])], names=["i", "j", "part"])

    summed = fit.mapInArrow(partial, "i bigint, j bigint, part double").groupBy("i", "j").agg(F.sum("part").alias("total"))
    found = summed.toArrow()  # in one job; an iterator would start one for every partition
    i, j, total = (found[name].to_numpy() for name in ("i", "j", "total"))
    out = np.zeros((columns, columns))
    out[i, j] = out[j, i] = total
    return out


def divide_triangular(x: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """x times the inverse of an upper triangular matrix, column by column."""
    out = np.empty_like(x)
    for j in range(len(upper)):
        out[:, j] = (x[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def _factor(gram: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """Upper triangular R with R'R = gram, with a small multiple of the identity added if asked for or needed."""
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    width = len(gram)
    shift = 11 * width * (rows + width + 1) * np.finfo(float).eps / 2 * max(np.linalg.norm(gram, 2), np.finfo(float).tiny)
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def triangular_factor(fit: DataFrame, width: int, n: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """R of the QR decomposition of the centred rows."""
    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        q = centre(x)
        for r in factors:
            q = divide_triangular(q, r)
        return q

    whole = np.eye(width)
    for done in range(MAX_PASSES):
        gram = _gram(fit, width, width, orthogonal)
        if np.abs(gram - np.eye(width)).max() < 1e-13 * width or not gram.any():
            break
        factors.append(_factor(gram, n, shifted=done == 0))
        whole = factors[-1] @ whole
    return whole if factors else np.zeros((width, width))


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, scale: int = 1 << 20, offset: int = 0
) -> DataFrame:
    """Whitened coordinates: id, component, n, deviation, whitened, explained, identity_error.

    One row per usable vector and component; components are numbered from 1 by falling
    variance, and there are at most as many as the vectors' rank.  Covariances are over
    the distinct fixed-point vectors, n of them.  ``deviation`` is the exact sum of the
    squares of n * x - sums, ``whitened`` the centred vector on the component in standard
    deviations, ``explained`` the component's share of all variance, ``identity_error``
    how far the whitened covariance is from the identity at most.

    Left out are null and empty vectors, those with null or non-finite entries or entries
    beyond 64 bits as fixed-point numbers, and those whose width is not the usual one
    (of equally common widths, the largest).  Repeated ids stay separate rows.  An empty
    table, or one with a single distinct vector, gives no rows.  Other columns are ignored.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    points = fixed_point(vectors, id_col, vector_col, scale, offset)
    fit = written(points.select("x").distinct(), "vectors")
    some = fit.first()
    if some is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    width = len(some["x"])
    n, sums = _column_sums(fit, width)

    def centre(x: np.ndarray) -> np.ndarray:
        return _deviations(x, n, sums).astype(np.float64) / n

    _, spread, turned = np.linalg.svd(triangular_factor(fit, width, n, centre))
    rank = int((spread > spread[0] * RANK_TOLERANCE).sum()) if spread[0] > 0 else 0
    kept = min(components, rank)
    explained = (spread**2 / max((spread**2).sum(), np.finfo(float).tiny))[:kept]
    project = turned[:kept].T / spread[:kept] * np.sqrt(n)
    error = float(np.abs(_gram(fit, width, kept, lambda x: centre(x) @ project) / n - np.eye(kept)).max()) if kept else 0.0

    def run(batches):
        for batch in batches:
            start = 0
            for x in _blocks(batch.column(1), width):
                away = _deviations(x, n, sums)
                small = away.dtype != object and int(np.abs(away).max()) ** 2 * width < 2**63
                squares = ((away if small else away.astype(object)) ** 2).sum(axis=1)
                rows = np.repeat(np.arange(len(x)), kept)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(start + rows)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(rows), n)), pa.array([int(v) for v in squares], pa.decimal128(38, 0)).take(pa.array(rows)),
                        pa.array((away.astype(np.float64) / n @ project).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error)),
                    ],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )
                start += len(x)

    return points.mapInArrow(run, schema).withColumnRenamed("id", id_col)
