"""Find symbols with highly correlated returns.

Correlation is computed over each pair's common days, so no per-symbol signature can safely prune
a pair. The search is exact instead: each sector is split into blocks, and a task screens a pair
of blocks with one matrix product. Exact correlations are computed only for the candidate pairs,
and only qualifying pairs are emitted as rows. A larger sector increases the number of tasks, not
their size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quotelake.analytics.vectors import (
    get_distinct_days,
    as_matrix,
    standardize_returns,
)
from quotelake.operators.selection import get_symbol_sectors
from quotelake.scaling.components import connected_components
from quotelake.scaling.keyed import join_lookup
from quotelake.workspace import materialize

BLOCK_SYMBOLS = 2_048

_PAIR_SCHEMA = "symbol_a string, symbol_b string, sector string, common_days bigint, correlation double"

# Per-day tolerance in favour of keeping a candidate pair, well above any rounding error.
_SCREEN_TOLERANCE = 1e-6

# Maximum matrix cells (candidate pairs times days) per batch of exact correlations.
_MAX_CELLS_PER_BATCH = 2**21


def find_correlated_pairs(
    returns: DataFrame,
    scope: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = 30,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return same-sector pairs that reach ``min_correlation`` over enough common days."""
    if min_correlation <= 0:
        raise ValueError("min_correlation must be positive")
    sectors = get_symbol_sectors(scope).filter(isnotnull("sector"))
    vectors = materialize(
        standardize_returns(returns, min_days).join(sectors, "symbol")
    )

    block_counts = vectors.groupBy("sector").agg(
        ceil(count("*") / block_symbols).alias("blocks")
    )
    block_pairs = (
        join_lookup(vectors, block_counts, ["sector"])
        .withColumn("block", pmod(xxhash64("symbol"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("blocks", "partner")
    )

    def correlate_blocks(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sector, low_block, high_block = group_key
        table = pa.Table.from_batches(list(batches))
        left, right = (
            table.filter(pc.equal(table["block"], block))
            for block in (low_block, high_block)
        )
        calendar = get_distinct_days(table)
        x, y = (as_matrix(side, calendar, np.nan) for side in (left, right))

        left_idx, right_idx = _find_candidate_pairs(x, y, min_correlation, min_days)
        if low_block == high_block:
            left_idx, right_idx = (
                left_idx[left_idx < right_idx],
                right_idx[left_idx < right_idx],
            )
        batch_size = max(1, _MAX_CELLS_PER_BATCH // len(calendar))
        for start in range(0, len(left_idx), batch_size):
            i = left_idx[start : start + batch_size]
            j = right_idx[start : start + batch_size]
            common_days, correlation = _compute_correlations(x[i], y[j])
            is_correlated = correlation >= min_correlation
            symbols = [
                left["symbol"].take(i[is_correlated]),
                right["symbol"].take(j[is_correlated]),
            ]
            pairs = {
                "symbol_a": pc.min_element_wise(*symbols),
                "symbol_b": pc.max_element_wise(*symbols),
                "sector": pa.repeat(sector, is_correlated.sum()),
                "common_days": common_days[is_correlated],
                "correlation": correlation[is_correlated],
            }
            yield from pa.table(pairs).to_batches()

    return block_pairs.groupBy("sector", "low", "high").applyInArrow(
        correlate_blocks, _PAIR_SCHEMA
    )


class _OverlapStats:
    """Each row's sum and norm over the days it shares with each row of another matrix.

    These depend only on the other row's schedule (the days on which it traded), which is the
    same for most symbols. ``sums`` are divided by the square root of the day count, and
    ``lengths`` are mean-centred L2 norms. Both are NaN where there are too few common days.
    """

    def __init__(self, matrix: np.ndarray, other: np.ndarray, min_days: int) -> None:
        traded = ~np.isnan(matrix)
        other_traded = ~np.isnan(other)
        _, unique_idx, inverse_idx = np.unique(
            np.packbits(other_traded, axis=1),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        schedules = other_traded[unique_idx].T.astype(float)
        common_days = traded @ schedules

        self.values = np.nan_to_num(matrix)
        self.schedule_of = inverse_idx.ravel()
        self.sums = (
            self.values
            @ schedules
            / np.sqrt(np.where(common_days >= min_days, common_days, np.nan))
        )
        self.lengths = np.sqrt(np.maximum(self.values**2 @ schedules - self.sums**2, 0))

        # Bounds over all schedules. The two sides' weights cancel when their norms are multiplied.
        weights = np.sqrt(traded.sum(axis=1, keepdims=True) / schedules.sum(axis=0))
        self.least_length = np.fmin.reduce(
            self.lengths * weights, axis=1, initial=np.nan
        )
        self.greatest_sum = np.fmax.reduce(np.abs(self.sums), axis=1, initial=np.nan)


def _find_candidate_pairs(
    x: np.ndarray, y: np.ndarray, threshold: float, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in ``x`` and ``y`` of candidate pairs. NaN marks a missing day.

    A pair qualifies if its dot product is at least the product of its sums plus ``threshold``
    times the product of its norms. One matrix product tests this against each row's bounds;
    the few remaining pairs are then tested against their exact sums and norms.
    """
    x_stats = _OverlapStats(x, y, min_days)
    y_stats = _OverlapStats(y, x, min_days)
    tolerance = _SCREEN_TOLERANCE * x.shape[1]

    x_bounds = np.column_stack([x_stats.greatest_sum, threshold * x_stats.least_length])
    y_bounds = np.column_stack([y_stats.greatest_sum, -y_stats.least_length])
    margins = (
        np.hstack([x_stats.values, x_bounds]) @ np.hstack([y_stats.values, y_bounds]).T
    )
    i, j = np.nonzero(margins >= -tolerance)

    dot_products = margins[i, j] - (x_bounds[i] * y_bounds[j]).sum(axis=1)
    x_idx = (i, x_stats.schedule_of[j])
    y_idx = (j, y_stats.schedule_of[i])
    cutoffs = (
        x_stats.sums[x_idx] * y_stats.sums[y_idx]
        + threshold * x_stats.lengths[x_idx] * y_stats.lengths[y_idx]
    )
    is_candidate = dot_products + tolerance >= cutoffs
    return i[is_candidate], j[is_candidate]


def _compute_correlations(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise common day counts and correlations (NaN if either overlap is constant)."""
    common_mask = ~(np.isnan(x) | np.isnan(y))

    def normalize(values: np.ndarray) -> np.ndarray:
        reduce_kwargs = {"axis": 1, "where": common_mask, "keepdims": True}
        has_variance = values.max(initial=-np.inf, **reduce_kwargs) > values.min(
            initial=np.inf, **reduce_kwargs
        )
        centred = np.where(common_mask, values - values.mean(**reduce_kwargs), 0)
        return centred / np.where(
            has_variance, np.linalg.norm(centred, axis=1, keepdims=True), np.nan
        )

    return common_mask.sum(axis=1), np.clip(
        (normalize(x) * normalize(y)).sum(axis=1), -1, 1
    )


def find_comovement_groups(pairs: DataFrame) -> DataFrame:
    """Group paired symbols into connected components, each identified by its smallest symbol."""
    edges = materialize(pairs.select("symbol_a", "symbol_b"))
    components = connected_components(edges, "symbol_a", "symbol_b").toDF(
        "symbol", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    degrees = (
        edges.select(explode(array("symbol_a", "symbol_b")).alias("symbol"))
        .groupBy("symbol")
        .agg(count("*").alias("links"))
    )
    return join_lookup(components, group_sizes, ["group_id"]).join(degrees, "symbol")
