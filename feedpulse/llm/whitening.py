"""Whitening of vectors: their leading principal components, each scaled to variance one.

Spark sums up the covariance in two passes (sums first, then products of centred vectors), so
only a matrix as wide as a vector reaches the driver. There, spectrum slicing finds the leading
eigenpairs: how many pivots of ``LDLᵀ = V − σI`` are positive tells how many eigenvalues lie above
σ. Bisecting on that count isolates one eigenvalue after another, Rayleigh quotient iteration
closes in on it, and counts just beside the result certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PIVOT = (1 + 17**0.5) / 8  # below this share of the largest entry, a 2 × 2 pivot is taken


class UncertainSpectrum(ArithmeticError):
    """An eigenvalue's number could not be certified."""


def count_above(v: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``v`` are greater than ``shift``.

    By Sylvester's law of inertia these are the positive eigenvalues of D in LDLᵀ. Pivots are the
    largest entries left, on the diagonal or as a block of two.
    """
    a = v - shift * np.eye(len(v))
    above = 0
    while len(a):
        diagonal = np.abs(np.diagonal(a))
        i = int(np.argmax(diagonal))
        r, c = divmod(int(np.argmax(np.abs(a))), len(a))
        if a[r, c] == 0:
            break
        if diagonal[i] >= _PIVOT * abs(a[r, c]):
            above += int(a[i, i] > 0)
            taken = [i]
        else:
            above += 1  # such a block has one eigenvalue on each side of zero
            taken = [r, c]
        rest = np.delete(np.arange(len(a)), taken)
        side = a[np.ix_(rest, taken)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(taken, taken)], side.T)
        a = (a + a.T) / 2
    return above


def _closest(v: np.ndarray, lo: float, hi: float, found: np.ndarray, seed: int, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of ``lo … hi``, orthogonal to the vectors ``found``."""

    def clean(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - found.T @ (found @ x)
        return x / np.linalg.norm(x)

    def step(x: np.ndarray, at: float) -> np.ndarray:
        for nudge in (0.0, 1e-16, 1e-15, 1e-14):
            try:
                y = np.linalg.solve(v - (at + nudge * scale) * np.eye(len(v)), x)
            except np.linalg.LinAlgError:
                continue
            if np.isfinite(y).all():
                return clean(y / np.abs(y).max())
        return x

    x = clean(np.random.default_rng(seed).standard_normal(len(v)))
    for _ in range(3):
        x = step(x, (lo + hi) / 2)
    for _ in range(12):
        value = float(x @ v @ x)
        if np.linalg.norm(v @ x - value * x) <= 4e-16 * len(v) ** 0.5 * scale:
            break
        x = step(x, value)
    return float(x @ v @ x), x


def leading_eigenpairs(v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest eigenvalues of a covariance, falling, with unit eigenvectors as rows.

    Directions whose variance is zero within rounding are left out. Equal eigenvalues get
    orthogonal vectors. Raises ``UncertainSpectrum`` if the counts contradict a result.
    """
    scale = float(np.abs(v).sum(axis=1).max(initial=0.0))
    close = 1e-13 * len(v) * scale
    values, vectors = [], np.empty((0, len(v)))
    known = {scale + close: 0, close: count_above(v, close) if scale > 0 else 0}  # shift → count above
    for number in range(1, min(k, known[close]) + 1):
        while True:
            lo = max(s for s, above in known.items() if above >= number)
            hi = min(s for s, above in known.items() if above < number)
            alone = known[lo] == number and known[hi] == number - 1
            if alone or hi - lo <= close:
                value, vector = _closest(v, lo, hi, vectors, number, scale)
                if lo < value <= hi or hi - lo <= close and lo - close <= value <= hi + close:
                    break
            if hi - lo <= close:
                raise UncertainSpectrum(f"no eigenvector found between {lo} and {hi}")
            middle = (lo + hi) / 2
            known[middle] = count_above(v, middle)
        below, above = (known.setdefault(s, count_above(v, s)) for s in (value - close, value + close))
        if not above < number <= below:
            raise UncertainSpectrum(f"eigenvalue {value} is not number {number}: {below} lie above its lower border, {above} above its upper")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors: their sums and mean, and the components (rows) by falling variance."""

    n: int
    sums: list
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def complete(vector: str) -> Column:
    """Whether a vector has entries, and all of them are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _moments(vectors: DataFrame, column: str, centre: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, mean and covariance of the vectors less ``centre``. Each task sends one matrix."""
    width = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            if len(batch):
                y = np.column_stack([np.ones(len(batch)), _matrix(batch.column(0)) - centre])
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(width + 1), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["row", "sums"])

    parts = vectors.select(column).mapInArrow(run, "row int, sums array<double>")
    cells = parts.select("row", F.posexplode("sums").alias("place", "x")).groupBy("row", "place").agg(F.sum("x").alias("x")).toPandas()
    total = np.zeros((width + 1, width + 1))
    total[cells.row, cells.place] = cells.x
    n = int(total[0, 0])
    mean = total[0, 1:] / max(n, 1)
    return n, mean, total[1:, 1:] / max(n, 1) - np.outer(mean, mean)


def fit(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Fit on every complete vector of the commonest length (of several, the greatest).

    Sums of whole numbers are exact. Without such vectors, or if all are equal, there are no components.
    """
    whole = isinstance(vectors.schema[column].dataType.elementType, T.IntegralType)
    usable = vectors.where(complete(column)).select(F.col(column).cast("array<long>" if whole else "array<double>").alias("v"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for width in np.unique(lengths).tolist():
                rows = _matrix(batch.column(0).filter(pa.array(lengths == width)))
                n, sums = found.get(width, (0, 0))
                found[width] = [n + len(rows), sums + rows.sum(axis=0)]
        rows = [{"width": w, "n": n, "sums": sums.tolist()} for w, (n, sums) in found.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("width", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64() if whole else pa.float64()))]))

    parts = usable.mapInArrow(add, f"width int, n long, sums array<{'long' if whole else 'double'}>")
    totals = parts.select("width", "n", F.posexplode("sums").alias("place", "x")).groupBy("width", "place").agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
    best = totals.groupBy("width").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "x"))).alias("sums")).orderBy(F.desc("n"), F.desc("width")).first()
    if best is None:
        return Whitening(0, [], np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    sums = [s.x for s in best.sums]
    mean = np.array([s / best.n for s in sums])
    centre = np.rint(mean) if whole else mean  # whole numbers stay whole, so their products add up exactly
    n, rest, covariance = _moments(usable.where(F.size("v") == best.width), "v", centre)
    variances, found = leading_eigenpairs(covariance, components)
    return Whitening(n, sums, mean, found, variances, float(np.trace(covariance)))


def whiten(vectors: DataFrame, column: str, fitted: Whitening, into: str = "whitened") -> DataFrame:
    """Add the whitened vector to each row (replacing a column of that name).

    Rows without a complete vector of the fitted length are dropped.
    """
    kept = vectors.where(complete(column) & (F.size(column) == len(fitted.mean))).drop(*([into] if into != column else []))
    kept = kept.withColumn("_v", F.col(column).cast("array<double>")).drop(*([column] if into == column else []))
    scaled = fitted.components.T / np.sqrt(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = (_matrix(batch.column(batch.num_columns - 1)) - fitted.mean) @ scaled if len(batch) else np.empty((0, 1))
            flat = pa.array(out.reshape(-1))
            offsets = pa.array(np.arange(len(batch) + 1) * scaled.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(offsets, flat)], [*batch.schema.names[:-1], into])

    schema = T.StructType([*kept.schema.fields[:-1], T.StructField(into, T.ArrayType(T.DoubleType()))])
    return kept.mapInArrow(run, schema)


def whitened_components(vectors: DataFrame, key: str, column: str, components: int) -> DataFrame:
    """One row for each vector and component, with what tells how good the whitening is.

    ``deviation``: the sum over dimensions of (n · x − S)², exact for whole numbers, where S is the
    dimension's sum. ``explained``: the component's share of all variance. ``identity_error``: how
    far the covariance of all whitened vectors is from the identity, at most. No component, no rows.
    """
    fitted = fit(vectors, column, components)
    white = whiten(vectors.select(key, column), column, fitted, "_white")
    k = len(fitted.variances)
    error = float(np.abs(_moments(white, "_white", np.zeros(k))[2] - np.eye(k)).max(initial=0.0)) if k else 0.0
    kind = "long" if all(isinstance(s, int) for s in fitted.sums) else "double"
    sums = F.array(*map(F.lit, fitted.sums)).cast(f"array<{kind}>")
    apart = F.zip_with(F.col(column).cast(f"array<{kind}>"), sums, lambda x, s: (x * F.lit(fitted.n).cast(kind) - s))
    shares = F.array(*map(F.lit, (fitted.variances / fitted.total_variance).tolist())).cast("array<double>") if k else F.array().cast("array<double>")
    rows = white.withColumn("_deviation", F.aggregate(apart, F.lit(0).cast(kind), lambda total, x: total + x * x))
    return rows.select(key, "_deviation", F.posexplode("_white").alias("_place", "whitened")).select(
        key,
        (F.col("_place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        F.col("_deviation").alias("deviation"),
        "whitened",
        F.get(shares, F.col("_place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
