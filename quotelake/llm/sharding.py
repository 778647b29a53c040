"""Size-balanced sharding that co-locates linked documents using balanced label propagation.

See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    crc32,
    floor,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from quotelake.llm.rows import unwrap_rows, to_utf8_bytes, wrap_rows
from quotelake.scaling.keyed import join_lookup
from quotelake.scaling.running import running_sum, with_running_aggregates
from quotelake.workspace import broadcast_if_small, materialize, create_small_df

RECORD_OVERHEAD = 16

# Running totals are split into buckets so that each task processes only a small part of a shard.
_NUM_BUCKETS = 4_096
_GAIN_BINS = 10


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, stored ``size``, ``text_crc32`` and ``text_hash``.

    Null texts are treated as empty.
    """
    text_bytes = to_utf8_bytes("text")
    return docs.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )


def link_exact_duplicates(sizes: DataFrame) -> DataFrame:
    """Link each duplicate ``doc_id`` to the smallest id with the same text, as ``linked_id``.

    ``sizes`` is the output of :func:`compute_document_sizes`.
    """
    join_keys = ["size", "text_crc32", "text_hash"]
    groups = sizes.groupBy(*join_keys).agg(
        F.min("doc_id").alias("linked_id"), count("*").alias("n")
    )
    duplicates = join_lookup(
        sizes, broadcast_if_small(groups.filter(col("n") > 1)), join_keys
    )
    return duplicates.select("doc_id", "linked_id").filter(
        col("doc_id") != col("linked_id")
    )


def assign_shards(
    sizes: DataFrame,
    links: DataFrame,
    num_shards: int,
    tolerance: float = 0.03,
    max_sweeps: int = 10,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` within it to rows of ``doc_id`` and ``size``.

    ``links`` holds undirected edges between ``doc_id`` and ``linked_id``. Linked documents start
    evenly distributed and move to their neighbours' shards as quotas allow. Unlinked documents then
    fill the remaining capacity. Shard sizes end within ``tolerance`` of the mean, plus or minus one
    document, so a linked group too large for one shard is split. Slots are in random order.

    Links are deduplicated; self-links and links to null or unknown ids are ignored. Linked rows
    with the same id move together. Null sizes count as 0. Pass narrow rows, without the text.
    The quota matrix has one entry per pair of shards, which scales to a few thousand shards.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    size = coalesce(col("size").cast("long"), lit(0))
    rows = wrap_rows(
        sizes, node=col("doc_id"), size=size, draw=xxhash64("doc_id", size)
    )
    rows = materialize(rows.withColumn("serial", monotonically_increasing_id()))
    total_size, mean_size = rows.agg(F.sum("size"), avg("size")).na.fill(0).first()

    nodes, edges = _build_graph(links, rows)
    nodes = _assign_to_lightest_shards(nodes, np.zeros(num_shards))
    loads = _compute_shard_loads(nodes, num_shards)

    # Unlinked documents can make up any shortfall as long as no shard exceeds the final mean.
    max_load = max(total_size / num_shards, loads.mean() * (1 + tolerance))
    min_load = (
        loads.mean() * (1 - tolerance) if max_load > total_size / num_shards else 0
    )
    for sweep in range(max_sweeps):
        proposals = _propose_moves(nodes, edges, max_load - loads, sweep)
        moves = _select_moves_within_quota(
            proposals, max_load - loads, loads - min_load
        )
        if moves is None:
            break
        moved = join_lookup(nodes, moves, ["node"], "left")
        nodes = moved.withColumn("shard", coalesce("target", "shard")).drop("target")
        nodes = broadcast_if_small(nodes)
        loads = _compute_shard_loads(nodes, num_shards)

    rows = materialize(
        join_lookup(rows, nodes.select("node", "shard"), ["node"], "left")
    )
    unassigned = rows.filter(isnull("shard"))
    # Assign small documents last to even out the imbalance left by the large ones.
    large_docs = _assign_to_lightest_shards(
        unassigned.filter(col("size") > mean_size), loads
    )
    small_docs = _assign_to_lightest_shards(
        unassigned.filter(col("size") <= mean_size),
        loads + _compute_shard_loads(large_docs, num_shards),
    )
    assigned = (
        rows.filter(isnotnull("shard")).unionByName(large_docs).unionByName(small_docs)
    )
    numbered = with_running_aggregates(
        assigned, ["shard"], _bucket_id(), ["draw", "serial"], slot=running_sum(lit(1))
    )
    return unwrap_rows(numbered, shard=col("shard"), slot=col("slot") - 1)


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` as Parquet to a new ``path``, partitioned by shard.

    ``assignments`` is the result of :func:`assign_shards` on :func:`compute_document_sizes`.
    Reading a shard's files in name order yields its documents in slot order. Null texts are
    written as empty strings.
    """
    texts = docs.select(
        "doc_id", xxhash64(to_utf8_bytes("text")), to_utf8_bytes("text").cast("string")
    )
    texts = texts.toDF("doc_id", "text_hash", "text").dropDuplicates(
        ["doc_id", "text_hash"]
    )
    (
        join_lookup(assignments, texts, ["doc_id", "text_hash"])
        .select("shard", "slot", "doc_id", "text")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def compute_move_quotas(
    demand: np.ndarray, headroom: np.ndarray, surplus: np.ndarray
) -> np.ndarray:
    """Compute how many of the requested bytes may move between each pair of shards.

    Demand in opposite directions is matched as swaps. Remaining demand is granted smallest first,
    limited by the target's ``headroom`` and the source's ``surplus``. A shard already outside its
    load bounds has its swap quotas reduced to correct the difference.
    """
    quotas = np.minimum(demand, demand.T)
    unmet_demand = demand - quotas
    inflow_scale = np.clip(1 + headroom / np.maximum(quotas.sum(axis=0), 1), 0, 1)
    outflow_scale = np.clip(1 + surplus / np.maximum(quotas.sum(axis=1), 1), 0, 1)
    quotas = quotas * np.minimum.outer(outflow_scale, inflow_scale)

    headroom = np.maximum(headroom, 0)
    surplus = np.maximum(surplus, 0)
    for source, target in sorted(
        zip(*unmet_demand.nonzero()), key=unmet_demand.__getitem__
    ):
        granted = min(unmet_demand[source, target], headroom[target], surplus[source])
        quotas[source, target] += granted
        headroom[target] -= granted
        surplus[source] -= granted
    return quotas


def _bucket_id() -> Column:
    return pmod("draw", _NUM_BUCKETS).cast("int")


def _array_literal(values: np.ndarray) -> Column:
    """Build a constant array from one JSON string, avoiding a Spark literal per element."""
    return from_json(lit(json.dumps(values.tolist())), "array<double>")


def _build_graph(links: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the linked documents and their (``node``, ``other``) edges in both directions."""
    src, dst = col("doc_id"), col("linked_id")
    endpoints = (src, dst), (dst, src)
    directions = array(
        *(struct(a.alias("node"), b.alias("other")) for a, b in endpoints)
    )
    edges = links.filter(src != dst).select(inline(directions)).distinct()
    edges = broadcast_if_small(edges)
    nodes = (
        join_lookup(rows, edges.select("node").distinct(), ["node"])
        .groupBy("node")
        .agg(F.sum("size").alias("size"), F.min("serial").alias("serial"))
    )
    return broadcast_if_small(nodes.withColumn("draw", xxhash64("node"))), edges


def _compute_shard_loads(rows: DataFrame, num_shards: int) -> np.ndarray:
    loads = np.zeros(num_shards)
    for shard, size in rows.groupBy("shard").sum("size").collect():
        loads[shard] = size
    return loads


def _assign_to_lightest_shards(rows: DataFrame, loads: np.ndarray) -> DataFrame:
    """Assign each row a random ``shard``, equalizing the lowest ``loads`` by water-filling."""
    bucket_sizes = _compute_shard_loads(
        rows.withColumn("shard", _bucket_id()), _NUM_BUCKETS
    )
    total_size = bucket_sizes.sum()
    target_load = (
        (total_size + np.sort(loads).cumsum()) / np.arange(1, len(loads) + 1)
    ).min()
    boundaries = _array_literal(np.maximum(target_load - loads, 0).cumsum()[:-1])

    # Binary search for the number of shard boundaries before the row's midpoint byte offset.
    running_size = F.sum("size").over(
        Window.partitionBy(_bucket_id()).orderBy("draw", "serial")
    )
    midpoint = (
        _array_literal(bucket_sizes.cumsum() - bucket_sizes)[_bucket_id()]
        + running_size
        - col("size") / 2
    )
    steps = lit([2**n for n in reversed(range(len(loads).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step - 1) <= col("middle"), index + step
        ).otherwise(index)

    shard = aggregate(steps, lit(0), advance)
    rows = rows.withColumn("middle", midpoint).withColumn("shard", shard)
    return broadcast_if_small(rows.drop("middle"))


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, headroom: np.ndarray, sweep: int
) -> DataFrame:
    """Return the nodes with more neighbours in a ``target`` shard than in their current shard."""
    neighbours = nodes.select(col("node").alias("other"), col("shard").alias("target"))
    neighbour_counts = (
        join_lookup(edges, neighbours, ["other"]).groupBy("node", "target").count()
    )
    is_current_shard = col("target") == col("shard")
    candidate = struct(
        "count",
        (_array_literal(headroom)[col("target")] >= col("size")).alias("fits"),
        xxhash64("node", "target", lit(sweep)).alias("luck"),
        "target",
    )
    gain = col("best.count") - col("home")
    rank = struct("best.fits", (gain / col("degree")).alias("share"), "best.luck")
    proposals = broadcast_if_small(
        neighbour_counts.join(nodes, "node")
        .groupBy(*nodes.columns)
        .agg(
            F.max(when(~is_current_shard, candidate)).alias("best"),
            F.sum(when(is_current_shard, col("count")).otherwise(0)).alias("home"),
            F.sum("count").alias("degree"),
        )
        .filter(gain > 0)
        .select(
            *nodes.columns,
            "best.target",
            gain.alias("gain"),
            rank.alias("rank"),
        )
    )

    # To prevent oscillation, discount higher-ranked neighbours that are leaving the target shard.
    outgoing = proposals.select(
        col("node").alias("other"),
        col("shard").alias("target"),
        col("rank").alias("theirs"),
    )
    proposal_edges = join_lookup(
        edges, proposals.select("node", "target", "rank"), ["node"]
    )
    conflicts = join_lookup(proposal_edges, outgoing, ["other", "target"]).filter(
        col("theirs") > col("rank")
    )
    has_net_gain = col("gain") > coalesce("count", lit(0))
    conflict_counts = broadcast_if_small(conflicts.groupBy("node").count())
    return materialize(
        proposals.join(conflict_counts, "node", "left").filter(has_net_gain)
    )


def _select_moves_within_quota(
    proposals: DataFrame, headroom: np.ndarray, surplus: np.ndarray
) -> DataFrame | None:
    """Return ``node`` and ``target`` for the best proposals within quota, or None if none fit."""
    pair_keys = ["shard", "target"]
    demand_rows = (
        proposals.groupBy(*pair_keys).agg(F.sum("size"), F.min("size")).collect()
    )
    demand = np.zeros((len(headroom), len(headroom)))
    for shard, target, size, _ in demand_rows:
        demand[shard, target] = size
    granted = compute_move_quotas(demand, headroom, surplus)
    usable_quotas = [
        (s, t, float(granted[s, t]))
        for s, t, _, min_size in demand_rows
        if granted[s, t] >= min_size
    ]
    if not usable_quotas:
        return None
    if (granted >= demand).all():
        return broadcast_if_small(proposals.select("node", "target"))

    schema = {"shard": "int", "target": "int", "quota": "double"}
    quotas = create_small_df(proposals.sparkSession, usable_quotas, schema)
    priority_bucket = (
        _bucket_id() - floor(col("rank.share") * _GAIN_BINS) * _NUM_BUCKETS
    )
    running_totals = with_running_aggregates(
        proposals,
        pair_keys,
        priority_bucket,
        ["draw", "serial"],
        end=running_sum(col("size")),
    )
    moves = join_lookup(running_totals, quotas, pair_keys).filter(
        col("end") <= col("quota")
    )
    moves = broadcast_if_small(moves.select("node", "target"))
    return None if moves.isEmpty() else moves
