"""Whitens vectors: rotates them to their main components and scales each to variance one.

Sums and centred products of all vectors are added up in the cluster; only their
covariance, one row per dimension, reaches the driver for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spectrum import largest_eigenpairs


def is_usable(vector: Column) -> Column:
    """True for a vector that is neither NULL nor holds NULL, NaN or infinite entries."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def add_up(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of a matrix that ``products`` makes of each batch of them.

    Tasks add up their own rows, then each row of the result is added up over the tasks.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + products(np.stack(batch.iloc[:, 0].to_numpy()).astype(np.float64))
        if np.ndim(total):
            yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch["row"], batch["sums"], strict=True):
                totals[row] = totals.get(row, 0) + sums
        if totals:
            yield pd.DataFrame({"row": list(totals), "sums": list(totals.values())})

    schema = "row int, sums array<double>"
    rows = vectors.mapInPandas(partial, schema).repartition("row").mapInPandas(merge, schema).collect()
    return np.array([r.sums for r in sorted(rows, key=lambda r: r.row)])


@dataclass(frozen=True)
class Whitening:
    """Fitted sums over ``n`` vectors and their components, by falling variance.

    ``variances`` are eigenvalues of the covariance, ``axes`` the unit eigenvectors as
    rows, and ``explained`` the shares of the whole variance.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(1, self.n)) @ (self.axes / np.sqrt(self.variances)[:, None]).T

    def transform(self, vector: Column) -> Column:
        """Whitened coordinates, one per component; NULL for vectors that the fit had to leave out."""

        def whiten(vectors: pd.Series) -> pd.Series:
            out = pd.Series([None] * len(vectors), dtype=object)
            known = np.flatnonzero(vectors.notna())
            if len(known):
                out.iloc[known] = list(self.apply(np.stack(vectors.iloc[known].to_numpy()).astype(np.float64)))
            return out

        fits = is_usable(vector) & (F.size(vector) == len(self.sums))
        return F.pandas_udf(whiten, "array<double>")(F.when(fits, vector.cast("array<double>")))

    def identity_error(self, vectors: DataFrame) -> float:
        """Largest difference between the covariance of the whitened vectors and the identity, over all of them."""
        if not len(self.axes):
            return 0.0

        def moments(x: np.ndarray) -> np.ndarray:
            y = np.hstack([self.apply(x), np.ones((len(x), 1))])
            return y.T @ y

        total = add_up(of_length(vectors, len(self.sums)), moments) / self.n
        mean = total[-1, :-1]
        return float(np.abs(total[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())


def of_length(vectors: DataFrame, size: int) -> DataFrame:
    vector = F.col(f"`{vectors.columns[0]}`")
    return vectors.where(is_usable(vector) & (F.size(vector) == size)).select(vector.cast("array<double>"))


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """Fit on every usable vector in the first column of ``vectors``; repeated rows count each time.

    Vectors of another length than the most common one (of two, the longer) are left
    out.  There are fewer components when the vectors vary in fewer directions, and none
    for one vector or an empty table.  Sums of whole numbers are exact up to 2**53.
    """
    vector = F.col(f"`{vectors.columns[0]}`")
    common = vectors.where(is_usable(vector)).groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None or common["size"] == 0:
        return Whitening(0 if common is None else common["count"], np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    n, rows = common["count"], of_length(vectors, common["size"])
    sums = add_up(rows, lambda x: x.sum(axis=0, keepdims=True))[0]
    mean = sums / n
    covariance = add_up(rows, lambda x: (x - mean).T @ (x - mean)) / n
    variances, axes = largest_eigenpairs((covariance + covariance.T) / 2, components)
    return Whitening(n, sums, variances, axes, variances / max(np.trace(covariance), np.finfo(float).tiny))
