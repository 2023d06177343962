"""Whitens embeddings along the principal components of their exact covariance.

Entries become integers, so that sums over any number of vectors are exact. The
scatter matrix is an integer matrix, and so is its characteristic polynomial: Spark
tasks find it modulo many primes, each by a reduction to Hessenberg form, and the
remainders are put together. Its largest roots, all real, are enclosed by counting
sign changes, and inverse iteration in 60 digits gives their null spaces.

Everything that leaves the tasks has the size of the matrix, whatever the number of
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
#: An entry c becomes floor(SCALE * c). Any constant added to all entries would change no result.
SCALE = 1024
#: Entries count as this at most, so that exact sums fit into 38 digits.
LARGEST = 1 << 50
DIGITS = 60
#: Bits behind the point of the bounds of roots, and leading bits to which these agree.
_ROOT_BITS = 48
_ROOT_PRECISION = 72
#: Values that a block of vectors holds in a task.
_BLOCK_VALUES = 1 << 20


@dataclass(frozen=True)
class Scatter:
    """Exact sums over ``n`` vectors of integers: of each dimension, and n * sum(x x') - sum(x) sum(x)'."""

    n: int
    sums: list[int]
    matrix: list[list[int]]


@dataclass(frozen=True)
class Whitener:
    """Components as columns of ``axes``, already divided by the root of their variance."""

    scatter: Scatter
    axes: np.ndarray
    explained: np.ndarray


def usable(vectors: DataFrame) -> DataFrame:
    """The vectors that take part: not null, and all entries finite."""
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")), F.lit(False)))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("embedding").isNotNull() & finite)


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids, and the integers that stand for the entries."""
    rows = max(1, _BLOCK_VALUES // max(1, dimensions))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            entries = part.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, dimensions)
            with np.errstate(over="ignore"):
                whole = np.floor(np.clip(entries * SCALE, -LARGEST, LARGEST)).astype(np.int64)
            yield part.column("vec_id"), whole


def _products(values: np.ndarray) -> np.ndarray:
    """values' values without rounding; as Python numbers, if machine numbers could overflow."""
    largest = int(np.abs(values).max(initial=0))
    if largest**2 * max(1, len(values)) < 1 << 53:
        exact = values.astype(np.float64)
        return (exact.T @ exact).astype(np.int64)
    return values.T.astype(object) @ values.astype(object)


def measure_scatter(vectors: DataFrame, dimensions: int) -> Scatter:
    """Sums up ``embedding`` over all rows; each task sends one row for each place of the matrix."""
    upper = np.triu_indices(dimensions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + dimensions + len(upper[0]), object)
        for _, whole in _blocks(batches, dimensions):
            total += np.concatenate([[len(whole)], whole.sum(axis=0).astype(object), _products(whole)[upper].astype(object)])
        if total[0]:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0))], ["place", "value"])

    rows = vectors.mapInArrow(run, "place int, value decimal(38,0)").groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    if not rows.num_rows:
        return Scatter(0, [], [])
    n, *rest = (int(x) for x in rows["value"].to_pylist())
    sums, products = rest[:dimensions], rest[dimensions:]
    matrix = [[0] * dimensions for _ in range(dimensions)]
    for i, j, value in zip(*upper, products):
        matrix[i][j] = matrix[j][i] = n * value - sums[i] * sums[j]
    return Scatter(n, sums, matrix)


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2**31, lowest power first."""
    h = matrix % p
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        i = k + below[0]
        if i != k:
            h[[k, i]] = h[[i, k]]
            h[:, [k, i]] = h[:, [i, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(axis=1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - h[k, k] * found[k]) % p
        chain = 1
        for i in range(k - 1, -1, -1):
            chain = chain * int(h[i + 1, i]) % p
            if not chain:
                break
            found[k + 1] = (found[k + 1] - int(h[i, k]) * chain % p * found[i]) % p
    return found[size]


def _primes(bits: int) -> list[int]:
    """Primes below 2**31 with a product of more than ``bits`` bits, largest first."""
    found, at, total = [], (1 << 31) - 1, 0
    while total <= bits:
        if all(pow(a, at - 1, at) == 1 for a in (2, 3, 5, 7)) and all(at % q for q in range(3, isqrt(at) + 1, 2)):
            found.append(at)
            total += at.bit_length() - 1
        at -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), lowest power first, for a symmetric integer matrix without negative roots."""
    size = len(matrix)
    # No coefficient exceeds that of (x + trace / size) ** size.
    bits = size * ((sum(matrix[i][i] for i in range(size)) // size + 1).bit_length() + 1) + 2
    primes = _primes(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.array(matrix, object)
        for batch in batches:
            chosen = [primes[i] for i in batch.column("id").to_pylist()]
            rests = [polynomial_modulo((exact % p).astype(np.int64), p).tolist() for p in chosen]
            yield pa.RecordBatch.from_arrays([pa.array(chosen, pa.int64()), pa.array(rests, pa.list_(pa.int64()))], ["prime", "rests"])

    tasks = min(len(primes), 4 * spark.sparkContext.defaultParallelism)
    found = spark.range(0, len(primes), 1, tasks).mapInArrow(run, "prime long, rests array<long>").toArrow()
    whole = prod(primes)
    out = [0] * (size + 1)
    for p, rests in zip(found["prime"].to_pylist(), found["rests"].to_pylist()):
        part = whole // p
        weight = part * pow(part, -1, p)
        out = [a + weight * b for a, b in zip(out, rests)]
    return [x - whole if (x := a % whole) > whole // 2 else x for a in out]


def roots_above(polynomial: list[int], at: int) -> int:
    """Number of roots above ``at``, each as often as it occurs; all roots must be real. Moves them by ``at`` and counts sign changes."""
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += at * moved[j + 1]
    signs = [x > 0 for x in moved if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The largest positive roots, falling, repeated ones each time."""
    degree = len(polynomial) - 1
    scaled = [c << _ROOT_BITS * (degree - i) for i, c in enumerate(polynomial)]
    top = 1 << (max(-polynomial[-2], 1) << _ROOT_BITS).bit_length()
    counts: dict[int, int] = {}

    def above(at: int) -> int:
        if at not in counts:
            counts[at] = roots_above(scaled, at)
        return counts[at]

    roots = []
    for k in range(1, min(count, above(0)) + 1):
        # Start from what earlier roots have shown.
        low = max((x for x, n in counts.items() if n >= k), default=0)
        high = min((x for x, n in counts.items() if n < k), default=top)
        while high - low > max(1, high >> _ROOT_PRECISION):
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) >= k else (low, middle)
        roots.append(Fraction(high, 1 << _ROOT_BITS))
    return roots


def null_vectors(matrix: list[list[int]], roots: list[Fraction]) -> np.ndarray:
    """A unit vector for each root, all at right angles, as columns. Solves the moved equations again and again."""
    size = len(matrix)
    found: list[list[Decimal]] = []
    with localcontext() as context:
        context.prec = DIGITS
        rows = [[Decimal(x) for x in row] for row in matrix]
        for k, root in enumerate(roots):
            # Slightly beside the root, so that the equations can be solved.
            moved = Decimal(root.numerator) / Decimal(root.denominator) * (1 + Decimal(10) ** -(DIGITS // 2))
            solve = _solver([[x - moved if i == j else x for j, x in enumerate(row)] for i, row in enumerate(rows)])
            vector = [Decimal((i * 7919 + k * 104729) % 1009 + 1) for i in range(size)]
            for _ in range(6):
                vector = solve(vector)
                for _ in range(2):
                    for other in found:
                        along = sum(a * b for a, b in zip(vector, other))
                        vector = [a - along * b for a, b in zip(vector, other)]
                    length = sum(a * a for a in vector).sqrt()
                    vector = [a / length for a in vector]
            found.append(vector)
    return np.array([[float(x) for x in vector] for vector in found]).reshape(len(found), size).T


def _solver(rows: list[list[Decimal]]):
    """Splits a matrix into triangles once; returns a function that solves it for a right-hand side."""
    size = len(rows)
    order = list(range(size))
    for k in range(size):
        best = max(range(k, size), key=lambda i: abs(rows[i][k]))
        rows[k], rows[best], order[k], order[best] = rows[best], rows[k], order[best], order[k]
        top = rows[k]
        if not top[k]:
            top[k] = Decimal(10) ** -DIGITS
        for i in range(k + 1, size):
            row = rows[i]
            if row[k]:
                factor = row[k] / top[k]
                rows[i] = [*row[:k], factor, *(a - factor * b for a, b in zip(row[k + 1 :], top[k + 1 :]))]

    def solve(right: list[Decimal]) -> list[Decimal]:
        out = [right[i] for i in order]
        for i in range(size):
            out[i] -= sum(a * b for a, b in zip(rows[i][:i], out))
        for i in range(size - 1, -1, -1):
            out[i] = (out[i] - sum(a * b for a, b in zip(rows[i][i + 1 :], out[i + 1 :]))) / rows[i][i]
        return out

    return solve


def learn_whitener(vectors: DataFrame, dimensions: int, components: int = COMPONENTS) -> Whitener:
    """Components of the largest variance; none for directions without any. ``vectors`` are the rows of :func:`usable`."""
    scatter = measure_scatter(vectors, dimensions)
    spread = sum(scatter.matrix[i][i] for i in range(len(scatter.matrix)))
    if not spread:
        return Whitener(scatter, np.zeros((dimensions, 0)), np.zeros(0))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter.matrix), components)
    # The matrix is n * n times the covariance.
    deviations = np.array([float(root) ** 0.5 / scatter.n for root in roots])
    return Whitener(scatter, null_vectors(scatter.matrix, roots) / deviations, np.array([float(root / spread) for root in roots]))


def _whitened(whole: np.ndarray, whitener: Whitener) -> np.ndarray:
    n, sums = whitener.scatter.n, whitener.scatter.sums
    middle = [x // n for x in sums]
    rest = np.array([float(Fraction(x - n * m, n)) for x, m in zip(sums, middle)])
    return ((whole - np.array(middle, np.int64)).astype(np.float64) - rest) @ whitener.axes


def _deviations(whole: np.ndarray, scatter: Scatter) -> list[int | None]:
    """Squared distance from the mean times n * n, exactly; null beyond 64 bits."""
    largest = scatter.n * int(np.abs(whole).max(initial=0)) + max((abs(x) for x in scatter.sums), default=0)
    kind = np.int64 if largest**2 * max(1, whole.shape[1]) < 1 << 63 else object
    apart = whole.astype(kind) * scatter.n - np.array(scatter.sums, kind)
    return [x if x < 1 << 63 else None for x in (apart * apart).sum(axis=1).tolist()]


def identity_error(vectors: DataFrame, whitener: Whitener) -> float | None:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    dimensions, size = whitener.axes.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for _, whole in _blocks(batches, dimensions):
            white = _whitened(whole, whitener)
            total += np.vstack([white.sum(axis=0), white.T @ white])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    if not size:
        return None
    sums = vectors.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")["value"].to_numpy()
    mean, *products = sums.reshape(size + 1, size) / whitener.scatter.n
    return float(np.abs(np.array(products) - np.outer(mean, mean) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector along the components of largest variance, each with variance 1.

    Reads ``vec_id`` and ``embedding``. Returns for each vector and component ``vec_id``,
    ``component`` (from 1, largest variance first), ``n`` (vectors that take part),
    ``deviation`` (squared distance from the mean times n * n, exact; null beyond 64 bits),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (what the
    whitened covariance lacks of the identity).

    Vectors that are null or hold null or non-finite entries take no part, nor do those
    of another length than most have (the longer, if two are equally frequent). Repeated
    rows count each. Directions without variance are no components, so fewer vectors than
    dimensions give fewer of them; equal vectors give no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = usable(vectors)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = lengths["length"] if lengths else 0
    if not dimensions:
        return vectors.sparkSession.createDataFrame([], schema)
    vectors = vectors.where(F.size("embedding") == dimensions)
    whitener = learn_whitener(vectors, dimensions, components)
    error, size = identity_error(vectors, whitener), len(whitener.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, whole in _blocks(batches, dimensions):
            rows = len(ids)
            each = np.repeat(np.arange(rows), size)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * size, whitener.scatter.n)),
                    pa.array(_deviations(whole, whitener.scatter), pa.int64()).take(pa.array(each)),
                    pa.array(_whitened(whole, whitener).ravel()),
                    pa.array(np.tile(whitener.explained, rows)),
                    pa.array(np.full(rows * size, error, np.float64)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(run, schema)
