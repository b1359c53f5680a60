"""Whitening of embeddings by exact principal components.

Vectors are rounded to integers, so their sums and products add up exactly, in any order and on any
number of machines.  The scatter matrix is one aggregation; its characteristic polynomial is
computed modulo one prime per row of a table, in parallel, and everything that follows needs only
the matrix, whose size depends on the length of a vector and not on their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edittally.llm.spectrum import join_remainders, largest_roots, null_vectors, polynomial_modulo, primes, primes_needed
from edittally.session import Scratch, share_library

#: Steps per unit to which components are rounded down.
STEPS = 64
#: Bits of the digits that products are made of: sums over a block of rows stay exact in doubles.
_DIGIT, _ROWS = 20, 4096


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learnt from ``n`` distinct vectors."""

    n: int
    #: Per number of a vector, the sum over all distinct vectors, in steps.
    sums: tuple[int, ...]
    #: One component per row, in units of whitened values per step.
    components: np.ndarray
    #: The share of the variance that lies along each component.
    explained: tuple[float, ...]
    #: The largest difference between the covariance of the whitened vectors and the identity.
    identity_error: float

    def apply(self, steps: DataFrame) -> DataFrame:
        """``steps`` (see :func:`rounded`) with ``whitened`` and ``deviation`` in place of ``steps``.

        ``whitened`` has one value per component.  ``deviation`` (decimal) is the exact sum of the
        squares of ``n * step - sum`` over all numbers of the vector.
        """
        carried = [c for c in steps.columns if c != "steps"]
        schema = steps.select(*carried).schema.add("whitened", T.ArrayType(T.DoubleType())).add("deviation", T.StringType())
        n, sums, components = self.n, self.sums, self.components

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                moved = _from_mean(_matrix(batch.column("steps"), len(sums)), n, sums)
                whitened = (moved / n).astype(float) @ components.T
                deviation = [str(total) for total in (moved.astype(object) ** 2).sum(axis=1)] if _is_large(moved) else (moved**2).sum(axis=1).astype(str)
                ends = np.arange(0, whitened.size + 1, max(1, len(components)), dtype=np.int32)[: batch.num_rows + 1]
                columns = [*map(batch.column, carried), pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())), pa.array(deviation, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*carried, "whitened", "deviation"])

        if not len(components):
            return steps.select(*carried, F.array().cast("array<double>").alias("whitened"), F.lit(0).cast("decimal(38,0)").alias("deviation"))
        done = steps.mapInArrow(whiten, schema)
        return done.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def rounded(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``steps`` in place of ``column``: each number as ``floor(64 * number)``.

    Rows are left out if the vector is null or holds a number that is null, not finite or beyond
    what 64 bits hold after rounding.
    """
    carried = [c for c in vectors.columns if c not in (column, "steps")]
    numbers = vectors.select(*carried, F.col(column).cast("array<double>").alias("steps"))
    sound = F.forall("steps", lambda x: F.coalesce(F.abs(x) < float(1 << 56), F.lit(False)))
    return numbers.where(sound).withColumn("steps", F.transform("steps", lambda x: F.floor(x * STEPS)))


def fit_whitening(steps: DataFrame, most: int = 16) -> tuple[Whitening, int | None]:
    """The whitening by the ``most`` largest principal components of the distinct vectors in ``steps``.

    Returns it with the length of the vectors it is for: the most frequent one, the shorter of
    equally frequent ones, and None without vectors.  Components along which nothing varies are
    left out, so there can be fewer; equal eigenvalues share any orthonormal basis.
    """
    spark = steps.sparkSession
    share_library(spark)
    scratch = Scratch(spark, "whitening")
    distinct = scratch.save("distinct", steps.select("steps").distinct())
    length = distinct.groupBy(F.size("steps").alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "d").first()
    if length is None or not length.d:
        return Whitening(0, (), np.zeros((0, 0)), (), 0.0), length and length.d
    d, n = length
    distinct = distinct.where(F.size("steps") == d)
    sums, products = _scatter(distinct, d)
    matrix = n * products - np.outer(sums, sums)
    trace = int(np.trace(matrix))
    roots = list(largest_roots(_polynomial(spark, matrix), most))
    found = [null_vectors(matrix, *root, len(list(equal))) for root, equal in groupby(roots)]
    values = [root / (1 << scale) for root, scale in roots]
    # The matrix is n * n times the covariance.
    components = np.vstack(found) * n / np.sqrt(values)[:, None] if roots else np.zeros((0, d))
    explained = tuple(value / trace for value in values)
    model = Whitening(n, tuple(sums), components, explained, 0.0)
    return Whitening(n, tuple(sums), components, explained, _identity_error(model.apply(distinct), len(components))), d


def _matrix(vectors: pa.Array, d: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def _is_large(moved: np.ndarray) -> bool:
    return moved.dtype == object or float(np.abs(moved).max(initial=0)) ** 2 * moved.shape[1] >= 2.0**62


def _from_mean(steps: np.ndarray, n: int, sums: tuple[int, ...]) -> np.ndarray:
    """``n * steps - sums`` exactly; as Python integers where 64 bits may not hold them."""
    if n * (int(np.abs(steps).max(initial=0)) + 1) + max(map(abs, sums)) < 1 << 62:
        return n * steps - np.array(sums, np.int64)
    return n * steps.astype(object) - np.array(sums, object)


def _scatter(distinct: DataFrame, d: int) -> tuple[np.ndarray, np.ndarray]:
    """The sums of all numbers and of all products of two, as exact integers."""
    upper = np.triu_indices(d)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(d, object), np.zeros((d, d), object)
        for batch in batches:
            rows = _matrix(batch.column("steps"), d)
            for i in range(0, len(rows), _ROWS):
                digits = _digits(rows[i : i + _ROWS])
                for a, first in enumerate(digits):
                    sums += first.sum(axis=0).astype(np.int64).astype(object) << _DIGIT * a
                    for b, second in enumerate(digits):
                        products += (first.T @ second).astype(np.int64).astype(object) << _DIGIT * (a + b)
        values = [str(v) for v in (*sums, *products[upper])]
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(values)), "value": values})

    parts = distinct.mapInArrow(add, "place long, value string")
    total = parts.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    values = np.array([int(row.value) for row in total.orderBy("place").collect()], object)
    products = np.zeros((d, d), object)
    products[upper] = values[d:]
    return values[:d], np.where(np.tri(d, k=-1, dtype=bool), products.T, products)


def _digits(rows: np.ndarray) -> list[np.ndarray]:
    """Rows of integers as doubles of few bits each, lowest first; most rows need one digit only."""
    out, half = [], 1 << _DIGIT - 1
    while np.abs(rows).max(initial=0) > half:
        low = (rows + half & (1 << _DIGIT) - 1) - half
        out.append(low.astype(float))
        rows = rows - low >> _DIGIT
    return [*out, rows.astype(float)]


def _polynomial(spark, matrix: np.ndarray) -> list[int]:
    """The exact characteristic polynomial, each task taking some of the primes."""
    moduli = primes(primes_needed(matrix))
    shared = spark.sparkContext.broadcast(matrix)  # as large as a vector is long, squared

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("prime").to_pylist()
            for i in range(0, len(own), 16):
                found = polynomial_modulo(shared.value, own[i : i + 16])
                yield pa.RecordBatch.from_pydict({"prime": own[i : i + 16], "remainders": found.tolist()})

    table = spark.createDataFrame([(p,) for p in moduli], "prime long").repartition(-(-len(moduli) // 16))
    rows = table.mapInArrow(reduce, "prime long, remainders array<long>").collect()
    return join_remainders(np.array([row.remainders for row in rows]), [row.prime for row in rows])


def _identity_error(whitened: DataFrame, k: int) -> float:
    """The largest entry of the covariance of ``whitened`` minus the identity."""
    if not k:
        return 0.0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k + 1))
        for batch in batches:
            rows = batch.column("whitened").flatten().to_numpy().reshape(-1, k)
            total += np.hstack([rows.T @ rows, rows.sum(axis=0)[:, None]])
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    parts = whitened.select("whitened").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    rows = whitened.count()
    total = np.array([row.value for row in parts.orderBy("place").collect()]).reshape(k, k + 1) / rows
    return float(np.abs(total[:, :k] - np.outer(total[:, k], total[:, k]) - np.eye(k)).max())


def whitened_components(vectors: DataFrame, most: int = 16) -> DataFrame:
    """One row for each vector and component: the whitened embeddings in long form.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Returns ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (long: see
    :meth:`Whitening.apply`), ``whitened``, ``explained`` and ``identity_error``.  Vectors that
    :func:`rounded` leaves out have no rows, nor have vectors of another length than the most
    frequent one.  Rows that repeat a vector count once in the fit and are all returned.
    """
    steps = rounded(vectors.select("vec_id", "embedding"))
    model, d = fit_whitening(steps, most)
    done = model.apply(steps.where(F.size("steps") == (d or 0)))
    rows = done.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained: Column = F.get(F.array(*map(F.lit, model.explained)).cast("array<double>"), F.col("place"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
