"""Extract the first principal component of daily returns.

The standardized returns matrix has one row per symbol (unbounded) and one column per day. It stays
on the executors; only matrices with one row per day are exchanged with the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from quotelake.analytics.vectors import as_matrix, standardize_returns
from quotelake.scaling.calendar import collect_distinct_periods
from quotelake.workspace import materialize, create_small_df

# Approximate cell limit for matrices exchanged with the driver: a full basis for 1,024 days.
MAX_BASIS_CELLS = 2**20

_LOADING_SCHEMA = {
    "symbol": "string",
    "days": "bigint",
    "loading": "double",
    "explained_share": "double",
}
_MIN_DIRECTIONS = 4
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 200


def leading_return_factor(
    returns: DataFrame, min_days: int = 30, max_basis_cells: int = MAX_BASIS_CELLS
) -> DataFrame:
    """Return the first principal component's ``loading`` per symbol and explained variance ratio.

    The loadings have unit norm and a positive sum. Missing returns are imputed with the mean.
    """
    vectors = materialize(standardize_returns(returns, min_days))
    calendar = np.array(
        collect_distinct_periods(vectors.select(explode("days").alias("day")), "day")
    )
    if not len(calendar):
        return create_small_df(returns.sparkSession, [], _LOADING_SCHEMA)

    eigenvalue, eigenvector = _compute_leading_eigenpair(
        vectors, calendar, max_basis_cells
    )
    weights = eigenvector / np.sqrt(eigenvalue)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_days = pc.list_value_length(batch["days"]).cast("int64")
            loading = as_matrix(batch, calendar, 0.0) @ weights
            yield pa.record_batch(
                {"symbol": batch["symbol"], "days": num_days, "loading": loading}
            )

    projected = vectors.mapInArrow(
        compute_loadings, "symbol string, days bigint, loading double"
    )
    loadings = materialize(projected)
    # The squares of n z-scores sum to n - 1.
    loading_sum, sum_of_squares = loadings.agg(
        F.sum("loading"), F.sum(col("days") - 1)
    ).first()
    return loadings.withColumns(
        {
            "loading": col("loading") * (-1 if loading_sum < 0 else 1),
            "explained_share": lit(eigenvalue / sum_of_squares),
        }
    )


def _compute_leading_eigenpair(
    vectors: DataFrame, calendar: np.ndarray, max_cells: int
) -> tuple[float, np.ndarray]:
    """Compute the largest eigenvalue of A'A and its eigenvector by subspace iteration.

    If the basis can span the whole calendar, the first iteration is exact.
    """
    num_days = len(calendar)
    subspace_dim = min(num_days, max(_MIN_DIRECTIONS, max_cells // num_days))
    product = np.random.default_rng(0).standard_normal((num_days, subspace_dim))
    for _ in range(_MAX_ITERATIONS):
        basis, _ = np.linalg.qr(product)
        product = _multiply_gram_matrix(vectors, calendar, basis)
        ritz_values, ritz_coeffs = np.linalg.eigh(basis.T @ product)
        eigenvalue = float(ritz_values[-1])
        eigenvector = basis @ ritz_coeffs[:, -1]
        if (
            np.linalg.norm(product @ ritz_coeffs[:, -1] - eigenvalue * eigenvector)
            <= _TOLERANCE * eigenvalue
        ):
            return eigenvalue, eigenvector
    raise ArithmeticError(
        f"the leading factor did not converge in {_MAX_ITERATIONS} passes"
    )


def _multiply_gram_matrix(
    vectors: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute A'A times ``basis`` by aggregating per-partition partial sums."""

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros_like(basis)
        for batch in batches:
            matrix = as_matrix(batch, calendar, 0.0)
            partial_sum += matrix.T @ (matrix @ basis)
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "share": partial_sum.ravel()}
        )

    partial_sums = vectors.mapInArrow(compute_partial_sum, "cell bigint, share double")
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("share").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    return cells["total"].to_numpy().reshape(basis.shape)
