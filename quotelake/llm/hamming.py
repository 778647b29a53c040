"""Link 64-bit values within a given Hamming distance, using the generalised pigeonhole principle.

Split the bits into partitions and give each a threshold of at least -1. If the sum of
``threshold + 1`` over all partitions exceeds the distance, two values within that distance are
within the threshold in at least one partition (Qin et al., "GPH: Similarity Search in Hamming
Space", 2018). Any such allocation finds every neighbour, so each value uses its lowest-cost one.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.hamming_cells import BITS, assign_bounded_cells
from quotelake.workspace import broadcast_if_small

_BLOCK_BITS = 16
# Cost of shuffling one probe, relative to verifying one candidate.
_PROBE_COST = 16
_LARGE_CELL_THRESHOLD = 200
_PAIRS_PER_BATCH = 2**18


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions in blocks of up to 16, with the value distribution of each block.

    ``shares[b][e, v]`` is the fraction of values whose block ``b`` is at distance ``e`` from ``v``.
    """

    blocks: Sequence[np.ndarray]
    shares: Sequence[np.ndarray]

    @property
    def bits(self) -> list[int]:
        """The single-bit mask for each position in the partition."""
        return [1 << int(position) for block in self.blocks for position in block]

    def flips(self, threshold: int) -> np.ndarray:
        """Return every XOR mask that flips at most ``threshold`` of the partition's bits."""
        masks = (
            sum(bits)
            for n in range(threshold + 1)
            for bits in combinations(self.bits, n)
        )
        return np.fromiter(masks, np.uint64)

    def costs(self, values: np.ndarray, num_values: int) -> np.ndarray:
        """Estimate candidate count plus probe cost, indexed by threshold (from -1) and value."""
        num_distances = len(self.shares[0])
        candidate_counts = np.eye(num_distances, 1) * num_values
        for block, shares in zip(self.blocks, self.shares):
            value_shares = shares[:, _extract_bits(values, block)]
            candidate_counts = np.array(
                [
                    (candidate_counts[: e + 1] * value_shares[e::-1]).sum(0)
                    for e in range(num_distances)
                ]
            )
        probe_counts = np.array(
            [[comb(len(self.bits), e)] for e in range(num_distances)]
        )
        return np.vstack(
            [
                np.zeros(len(values)),
                (candidate_counts + _PROBE_COST * probe_counts).cumsum(axis=0),
            ]
        )


def find_hamming_edges(
    values_df: DataFrame,
    distance: int,
    num_partitions: int | None = None,
    tile: int = 2_048,
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``distance``.

    ``values_df`` has a ``value`` column of distinct longs and is scanned several times. Each task
    emits only a spanning forest of the pairs it verified. A bucket with more than ``tile`` values
    or probes is split on its remaining bits, or tiled. ``num_partitions`` is the number of bit
    partitions; it affects only performance, and by default is chosen from the number of values.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}, not {distance}")
    values_df = values_df.select("value")
    num_values = values_df.count()
    num_partitions = num_partitions or choose_partition_count(num_values, distance)
    partitions = plan_partitions(values_df, num_values, distance, num_partitions)
    entries_df = values_df.mapInArrow(
        lambda batches: _generate_index_entries(batches, partitions, num_values),
        "bucket long, probe boolean, value long",
    )
    cells_df = (
        assign_bounded_cells(entries_df, distance, tile)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    edges_df = cells_df.mapInArrow(
        lambda batches: _verify_candidates(batches, distance), "one long, other long"
    )
    return broadcast_if_small(edges_df)


def choose_partition_count(num_values: int, distance: int) -> int:
    """Return the lowest-cost number of bit partitions; more values need longer keys and more probes."""

    def estimate_cost(num_partitions: int) -> float:
        budgets = [
            len(chunk) for chunk in np.array_split(range(distance + 1), num_partitions)
        ]
        num_probes = sum(
            comb(BITS // num_partitions, e) for budget in budgets for e in range(budget)
        )
        return num_probes * (_PROBE_COST + num_values / 2 ** (BITS // num_partitions))

    return min(range(1, distance + 2), key=estimate_cost)


def plan_partitions(
    values_df: DataFrame, num_values: int, distance: int, num_partitions: int
) -> list[BitPartition]:
    """Partition the bits and compute block distributions from two fixed-size aggregates of all values."""

    def count_cooccurrences(batch: np.ndarray) -> np.ndarray:
        bits = ((batch[:, None] >> np.arange(BITS, dtype=np.uint64)) & 1).astype(
            np.float64
        )
        return (bits.T @ bits).astype(np.int64)

    joint_probs = _aggregate_counts(values_df, count_cooccurrences, (BITS, BITS)) / max(
        num_values, 1
    )
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-12
    groups = group_correlated_bits(
        np.abs(covariance / np.outer(stddev, stddev)), num_partitions
    )

    blocks_by_partition = [
        np.array_split(group, -(-len(group) // _BLOCK_BITS)) for group in groups
    ]
    all_blocks = [block for blocks in blocks_by_partition for block in blocks]

    def compute_histograms(batch: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(_extract_bits(batch, b), minlength=2**_BLOCK_BITS)
                for b in all_blocks
            ]
        )

    shares = iter(
        _aggregate_counts(
            values_df, compute_histograms, (len(all_blocks), 2**_BLOCK_BITS)
        )
        / max(num_values, 1)
    )
    return [
        BitPartition(
            blocks,
            [
                _sum_shares_by_distance(next(shares), len(block), distance)
                for block in blocks
            ],
        )
        for blocks in blocks_by_partition
    ]


def group_correlated_bits(correlation: np.ndarray, num_groups: int) -> list[np.ndarray]:
    """Build ``num_groups`` evenly sized groups, greedily adding the most correlated bit to each.

    Correlated bits skew a partition's distribution, so a value can skip the partitions in which
    its key is frequent.
    """
    correlation = correlation - np.diag(correlation.diagonal())
    unassigned, groups = list(range(BITS)), []
    for chunk in np.array_split(range(BITS), num_groups):
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < len(chunk):
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the lowest-cost thresholds that find every neighbour, indexed by partition and value.

    ``costs[p, u, v]`` is the cost of threshold ``u - 1`` in partition ``p`` for value ``v``.
    Dynamic programming distributes a total budget equal to the maximum ``u`` across the partitions.
    """
    num_partitions, num_thresholds, num_values = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    budgets = np.empty((num_partitions, num_values), np.int64)
    budgets[0] = num_thresholds - 1
    for partition in range(num_partitions - 1, 0, -1):
        budgets[partition] = backpointers[partition - 1][
            budgets[0], np.arange(num_values)
        ]
        budgets[0] -= budgets[partition]
    return budgets - 1


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _extract_bits(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Extract each value's bits at ``positions`` and pack them into an integer."""
    packed = sum(
        ((values >> int(position)) & 1) << n for n, position in enumerate(positions)
    )
    return packed.astype(np.int64)


def _aggregate_counts(
    values_df: DataFrame, count_fn: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of values and sum the resulting count arrays."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            counts += count_fn(_to_uint64(batch["value"]))
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "n": counts.ravel()[nonzero_idx]})

    partial_counts_df = values_df.mapInArrow(count_partition, "cell long, n long")
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _sum_shares_by_distance(
    shares: np.ndarray, num_bits: int, distance: int
) -> np.ndarray:
    """For each distance and bit pattern, sum the shares of the patterns at exactly that distance."""
    table = np.zeros((distance + 1, 2**num_bits), np.float32)
    table[0] = shares[: 2**num_bits]
    for bit in range(num_bits):
        table[1:] += table[:-1, np.arange(2**num_bits) ^ (1 << bit)]
    return table


def _generate_index_entries(
    batches: Iterator[pa.RecordBatch],
    partitions: Sequence[BitPartition],
    num_values: int,
) -> Iterator[pa.RecordBatch]:
    """Emit an index entry per value and bit partition, plus a probe entry for each key to look up."""

    def build_entries(
        buckets: np.ndarray, values: np.ndarray, probe: bool
    ) -> pa.RecordBatch:
        columns = [
            buckets.view(np.int64),
            np.full(len(values), probe),
            values.view(np.int64),
        ]
        return pa.record_batch(columns, ["bucket", "probe", "value"])

    for batch in batches:
        values = _to_uint64(batch["value"])
        allocation = allocate_thresholds(
            np.array([partition.costs(values, num_values) for partition in partitions])
        )
        for partition, thresholds in zip(partitions, allocation):
            mask = np.uint64(sum(partition.bits))
            yield build_entries(values & mask, values, probe=False)
            for threshold in np.unique(thresholds[thresholds >= 0]):
                flip_masks = partition.flips(threshold)
                probe_values = values[thresholds == threshold]
                for chunk in np.array_split(
                    probe_values, 1 + len(probe_values) * len(flip_masks) // 2**18
                ):
                    buckets = ((chunk & mask)[:, None] ^ flip_masks).ravel()
                    yield build_entries(
                        buckets, chunk.repeat(len(flip_masks)), probe=True
                    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs within each cell, buffering a batch's last cell until it is complete."""
    buffered = None
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        cells = rows["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        buffered = rows.slice(last_cell_start)
        yield _spanning_forest(rows.slice(0, last_cell_start), distance)
    if buffered is not None:
        yield _spanning_forest(buffered, distance)


def _spanning_forest(rows: pa.RecordBatch, distance: int) -> pa.RecordBatch:
    cells = rows["cell"].to_numpy()
    is_probe = rows["probe"].to_numpy(zero_copy_only=False)
    values, nodes = np.unique(_to_uint64(rows["value"]), return_inverse=True)

    roots = np.arange(len(values))
    for src, dst in _iter_candidate_pairs(cells, is_probe, nodes):
        is_match = np.bitwise_count(values[src] ^ values[dst]) <= distance
        match_idx = np.unravel_index(np.flatnonzero(is_match), is_match.shape)
        roots = _union_components(
            roots,
            *(endpoints[match_idx] for endpoints in np.broadcast_arrays(src, dst)),
        )

    signed_values = values.view(np.int64)
    has_parent = roots != np.arange(len(values))
    return pa.record_batch(
        {"one": signed_values[has_parent], "other": signed_values[roots[has_parent]]}
    )


def _iter_candidate_pairs(
    cells: np.ndarray, is_probe: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe and indexed nodes that share a cell, as broadcastable NumPy arrays."""
    probe_nodes = nodes[is_probe]
    indexed_nodes = nodes[~is_probe]
    starts = np.searchsorted(cells[~is_probe], cells[is_probe], "left")
    counts = np.searchsorted(cells[~is_probe], cells[is_probe], "right") - starts

    # Batch small cells together and enumerate their pairs explicitly.
    small_idx = np.flatnonzero(counts < _LARGE_CELL_THRESHOLD)
    for chunk in np.array_split(
        small_idx, 1 + len(small_idx) * _LARGE_CELL_THRESHOLD // _PAIRS_PER_BATCH
    ):
        n = counts[chunk]
        candidates = np.arange(n.sum()) + (starts[chunk] - n.cumsum() + n).repeat(n)
        yield probe_nodes[chunk].repeat(n), indexed_nodes[candidates]

    # For large cells, broadcasting a column of probes against a row of values is much faster per pair.
    large_idx = np.flatnonzero(counts >= _LARGE_CELL_THRESHOLD)
    for cell_probes in np.split(
        large_idx, np.unique(starts[large_idx], return_index=True)[1]
    )[1:]:
        candidates = indexed_nodes[starts[cell_probes[0]] :][: counts[cell_probes[0]]]
        for chunk in np.array_split(
            cell_probes, 1 + len(cell_probes) * len(candidates) // _PAIRS_PER_BATCH
        ):
            yield probe_nodes[chunk, None], candidates


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union each ``src``-``dst`` pair and return the smallest node in each node's component."""
    while (roots[src] != roots[dst]).any():
        root_pairs = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
