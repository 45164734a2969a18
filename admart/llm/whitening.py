"""Whitening of embeddings with an exact covariance, counted from bit planes.

Entries become whole numbers.  One binary digit of one dimension, over many
rows, is a plane of bits packed into 64-bit words.  The bits that two planes
share, weighted by the values of both digits, add up to the sum of products of
two dimensions, so the covariance is exact before it is first rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.session import stored

# Rows whose planes are compared at once.
BLOCK_ROWS = 8192
# An entry must fit into a long after scaling.
MAX_ENTRY = float(1 << 62)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * entry)`` of each entry; NULL if the vector or an entry is NULL, not finite or too large for a long."""
    scaled = lambda c: c.cast("double") * scale
    usable = F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(scaled(c)) < MAX_ENTRY, F.lit(False))), F.lit(False))
    return F.when(usable, F.transform(vector, lambda c: F.floor(scaled(c)).cast("long")))


def bit_planes(rows: np.ndarray, digits: int) -> np.ndarray:
    """``(digits, columns, words)``: each binary digit of each column, 64 rows in a word."""
    padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), dtype=np.uint64)
    padded[: len(rows)] = rows
    each = [np.packbits(((padded >> np.uint64(d)) & np.uint64(1)).astype(np.uint8), axis=0).T for d in range(digits)]
    return np.ascontiguousarray(np.stack(each)).view(np.uint64)


def add_products(rows: np.ndarray, digits: int, shared: np.ndarray) -> None:
    """Add to ``shared[i + j, a, b]`` the rows that have digit i of column a and digit j of column b."""
    planes = bit_planes(rows, digits)
    for i in range(digits):
        for a in range(rows.shape[1]):
            shared[i : i + digits, a] += np.bitwise_count(planes & planes[i, a]).sum(axis=2, dtype=np.int64)


def _sums_of_products(vectors: DataFrame, low: int, digits: int, dims: int) -> dict[tuple[int, int], int]:
    """Exact sums over all rows of the products of two columns; column ``dims`` holds ones, so it gives plain sums.

    Entries count from ``low``.  The driver gets one number for each pair of
    dimensions, however many rows there are.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = np.zeros((2 * digits - 1, dims + 1, dims + 1), dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                rows = np.stack(batch["x"].iloc[start : start + BLOCK_ROWS]) - low
                add_products(np.column_stack([rows, np.ones(len(rows), dtype=np.int64)]).astype(np.uint64), digits, shared)
        pairs = list(combinations_with_replacement(range(dims + 1), 2))
        totals = [Decimal(sum(int(n) << k for k, n in enumerate(shared[:, a, b]))) for a, b in pairs]
        yield pd.DataFrame({"a": [a for a, _ in pairs], "b": [b for _, b in pairs], "total": totals})

    summed = vectors.select("x").mapInPandas(count, "a int, b int, total decimal(38,0)").groupBy("a", "b").agg(F.sum("total").alias("total"))
    return {(r.a, r.b): int(r.total) for r in summed.collect()}


@dataclass(frozen=True)
class Whitening:
    """Principal components of whole-number vectors, by falling variance."""

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float
    # Whether squares of entries less their mean, n-fold, may exceed a long.
    wide: bool

    def spreads(self, components: int) -> list[float | None]:
        """Standard deviation along each of the first components; None where the vectors do not vary."""
        least = len(self.sums) * np.finfo(float).eps * max(self.variances[0], 0.0)
        return [float(np.sqrt(v)) if v > least else None for v in self.variances[:components]]

    def project(self, x: Column, components: int) -> Column:
        """``struct(deviation, along)``: the squared n-fold distance from the mean, exact, and the place on each component."""
        n, sums, wide, axes = self.n, self.sums, self.wide, self.axes[:, :components]

        @F.pandas_udf("deviation decimal(38,0), along array<double>")
        def projected(vectors: pd.Series) -> pd.DataFrame:
            if vectors.empty:
                return pd.DataFrame({"deviation": [], "along": []})
            rows = np.stack(vectors).astype(object if wide else np.int64)
            apart = rows * n - np.array(sums, dtype=rows.dtype)
            along = (apart / n).astype(float) @ axes
            return pd.DataFrame({"deviation": [Decimal(int(d)) for d in (apart * apart).sum(axis=1)], "along": list(along)})

        return projected(x)


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Principal components of the rows' vectors ``x``, all of one length; None without rows."""
    span = vectors.agg(F.min(F.array_min("x")), F.max(F.array_max("x")), F.max(F.size("x"))).first()
    if span[0] is None:
        return None
    low, high, dims = span
    total = _sums_of_products(vectors, low, max(1, (high - low).bit_length()), dims)
    n, sums = total[dims, dims], [total[a, dims] for a in range(dims)]
    covariance = np.empty((dims, dims))
    for a, b in combinations_with_replacement(range(dims), 2):
        covariance[a, b] = covariance[b, a] = (n * total[a, b] - sums[a] * sums[b]) / (n * n)
    variances, axes = np.linalg.eigh(covariance)
    wide = dims * (n * (high - low)) ** 2 >= 1 << 63 or n * max(abs(low), abs(high)) >= 1 << 63
    return Whitening(n, [s + n * low for s in sums], variances[::-1], axes[:, ::-1], float(np.trace(covariance)), wide)


def identity_error(vectors: DataFrame, model: Whitening, components: int) -> float:
    """Largest difference between the covariance of the whitened vectors ``x`` and the identity."""
    spreads = model.spreads(components)
    own = [i for i, s in enumerate(spreads) if s]
    if not own:
        return 0.0
    placed = vectors.select(model.project(F.col("x"), components)["along"].alias("p"))
    white = placed.select(*[(F.col("p")[i] / spreads[i]).alias(f"c{i}") for i in own])
    pairs = list(combinations_with_replacement(own, 2))
    found = white.agg(*[F.covar_pop(f"c{a}", f"c{b}") for a, b in pairs]).first()
    return max(abs(v - (a == b)) for v, (a, b) in zip(found, pairs))


RESULTS = ["component", "n", "deviation", "whitened", "explained", "identity_error"]


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """One row per vector and component, with the vector's whitened coordinate.

    Components come from the distinct vectors, after scaling to whole numbers,
    so copies do not pull them.  ``deviation`` is the squared distance from the
    mean times n squared, exact; ``explained`` the component's share of the variance.

    Rows are left out whose vector is NULL, empty, or of another length than
    most, or has an entry that is NULL, not finite or too large.  Repeated rows
    stay.  Where the vectors do not vary, ``whitened`` is NULL.  An empty table
    gives no rows, and columns named like a result are replaced.
    """
    own = [F.col(f"`{c}`") for c in rows.columns if c not in (vector, *RESULTS)]
    scaled = rows.select(F.struct(*own, F.lit(0).alias("_")).alias("own"), whole_numbers(F.col(vector), scale).alias("x")).filter(F.size("x") > 0)
    length = scaled.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    usable = scaled.filter(F.size("x") == (length.dims if length else 0))
    distinct = stored(usable.select("x").distinct(), "vectors")
    model = fit_whitening(distinct)
    if model is None:
        model = Whitening(0, [0], np.zeros(1), np.ones((1, 1)), 0.0, False)
    components = min(components, len(model.sums))
    spreads, explained = model.spreads(components), [float(v) / model.total_variance if model.total_variance else 0.0 for v in model.variances[:components]]
    error = identity_error(distinct, model, components)
    placed = usable.select("own", model.project(F.col("x"), components).alias("p"))
    at = F.col("at")
    return placed.select("own", "p.deviation", F.posexplode("p.along").alias("at", "along")).select(
        *[F.col(f"own.`{c}`") for c in rows.columns if c not in (vector, *RESULTS)],
        (at + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        (F.col("along") / F.get(F.array(*[F.lit(s).cast("double") for s in spreads]), at)).alias("whitened"),
        F.get(F.array(*map(F.lit, explained)), at).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
