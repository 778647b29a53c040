import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import explode, lit

from quotelake import workspace
from quotelake.llm import hamming, queries
from quotelake.llm.hamming_cells import assign_bounded_cells
from quotelake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from quotelake.llm.tables import read_corpus_table
from quotelake.workspace import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, get_query_plan, collect_rows, settings


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.uint64(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(values, edges):
    """Map each value to its connected component."""
    components = {value: frozenset([value]) for value in values}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_groups(values, max_distance):
    values = np.uint64(sorted(set(values)))
    pair_indices = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return find_components(values.tolist(), values[pair_indices].tolist())


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups((value for _, value in fingerprints), 3)
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups[value]
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, f"{value:016x}", min_id, len(member_ids)


def make_clustered_fingerprints():
    """Generate a dense cluster, chains, values sharing their upper 32 bits, and random values."""
    rng = random.Random(1)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    values = [
        0,
        2**64 - 1,
        *(flip_random_bits(centre, rng.randint(0, 6)) for _ in range(900)),
    ]
    values += [rng.getrandbits(32) for _ in range(400)]
    values += [rng.getrandbits(64) for _ in range(200)]
    for _ in range(900):
        values.append(flip_random_bits(rng.choice(values[900:]), rng.randint(2, 5)))
    return sorted(set(values))


def make_near_duplicate_fingerprints(count):
    """Generate fingerprints that vary in only 21 non-adjacent bits, simulating near-duplicates."""
    rng = random.Random(2)
    bit_mask = sum(1 << bit for bit in range(3, 64, 3))
    centre = rng.getrandbits(64)
    return sorted({centre ^ (rng.getrandbits(64) & bit_mask) for _ in range(count)})


def make_fingerprints_df(spark, values):
    signed = np.uint64(values).view(np.int64).tolist()
    return create_small_df(spark, zip(signed), {"value": "bigint"}).repartition(3)


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_rows(queries.find_near_duplicates(spark, sample_dir)) == sort_rows(
        expected_groups(rows)
    )


def test_edge_case_groups_match_brute_force(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()),
        "fingerprint",
        "component_id",
    )
    assert collect_rows(find_near_duplicate_groups(docs_df)) == sort_rows(
        expected_groups(make_edge_case_documents())
    )


@pytest.mark.parametrize(
    "distance, partitions", [(3, None), (3, 2), (3, 3), (4, 7), (0, None)]
)
def test_components_match_brute_force_across_partition_counts(
    spark, distance, partitions
):
    values = make_clustered_fingerprints()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        edges_df = hamming.find_hamming_edges(
            make_fingerprints_df(spark, values), distance, partitions, tile=100
        )
    edges = [(src % 2**64, dst % 2**64) for src, dst in edges_df.collect()]
    assert find_components(values, edges) == brute_force_groups(values, distance)


def test_skewed_bucket_is_split_without_losing_near_pairs(spark):
    values = np.uint64(make_near_duplicate_fingerprints(4000))
    entries_df = make_fingerprints_df(spark, values).select(
        lit(7).cast("long").alias("bucket"),
        explode(lit([True, False])).alias("probe"),
        "value",
    )
    cells = defaultdict(lambda: ([], []))
    for cell, is_probe, value in assign_bounded_cells(
        entries_df, distance=3, tile=20
    ).collect():
        cells[cell][is_probe].append(value % 2**64)

    candidate_pairs = [
        pair for indexed, probes in cells.values() for pair in product(probes, indexed)
    ]
    near_pairs = values[np.argwhere(np.bitwise_count(values[:, None] ^ values) <= 3)]
    assert set(map(tuple, near_pairs.tolist())) <= set(candidate_pairs)
    assert len(candidate_pairs) < len(values) ** 2 / 20
    assert max(len(side) for sides in cells.values() for side in sides) < 2 * 20


@pytest.mark.parametrize("tile", [4, 2048])
def test_large_cluster_components_match_brute_force(spark, tile):
    values = sorted(
        {*make_near_duplicate_fingerprints(1500), *make_clustered_fingerprints()}
    )
    edges_df = hamming.find_hamming_edges(
        make_fingerprints_df(spark, values), 3, tile=tile
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in edges_df.collect()]
    assert find_components(values, edges) == brute_force_groups(values, 3)


def test_spanning_forest_matches_brute_force_for_small_and_large_cells():
    values = np.uint64(make_near_duplicate_fingerprints(3000))
    cells = np.searchsorted(
        [1, 5, 60, 1500, 1510, 2000], np.arange(len(values)), "right"
    )
    batch = pa.record_batch(
        {
            "cell": cells.repeat(2),
            "probe": np.tile([True, False], len(values)),
            "value": values.view(np.int64).repeat(2),
        }
    )
    forest = hamming._spanning_forest(batch, 2)
    edges = [
        (edge["one"] % 2**64, edge["other"] % 2**64) for edge in forest.to_pylist()
    ]
    expected = {}
    for cell in set(cells):
        expected |= brute_force_groups(values[cells == cell].tolist(), 2)
    assert find_components(values.tolist(), edges) == expected


def test_threshold_allocation_skips_unselective_partitions(spark):
    values = sorted({random.Random(n).getrandbits(48) for n in range(3000)})
    partitions = hamming.plan_partitions(
        make_fingerprints_df(spark, values), len(values), 3, 4
    )
    costs = np.array(
        [part.costs(np.uint64(values), len(values)) for part in partitions]
    )
    thresholds = hamming.allocate_thresholds(costs)
    (constant_index,) = (
        n for n, part in enumerate(partitions) if sum(part.bits) == 0xFFFF << 48
    )
    assert (thresholds[constant_index] == -1).all() and (
        thresholds.max(axis=0) == 1
    ).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).exponential(size=(4, 5, 50)).cumsum(axis=1)
    feasible = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    for value_index, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        optimal = min(
            feasible,
            key=lambda allocation: costs[range(4), allocation, value_index].sum(),
        )
        assert tuple(thresholds + 1) == optimal


def test_correlated_bits_share_a_partition():
    cluster_ids = np.arange(64) % 4
    groups = hamming.group_correlated_bits(
        0.9 * (cluster_ids[:, None] == cluster_ids), 4
    )
    assert sorted(tuple(set(cluster_ids[group])) for group in groups) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_partition_count_decreases_with_corpus_size():
    assert [
        hamming.choose_partition_count(n, 3) for n in (10**5, 2 * 10**7, 10**10)
    ] == [4, 3, 2]


def test_deduplication_keeps_one_row_per_group(spark):
    near_duplicates = [
        (100 + n, f"{generate_text(1, 3000)} ending{n % 2}") for n in range(4)
    ]
    rows = make_edge_case_documents() + near_duplicates
    deduped_rows = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert_conflicting_columns_preserved(deduped_rows)
    ids = sort_rows((row.doc_id,) for row in deduped_rows)
    assert ids == [
        (None,),
        (-8,),
        (1,),
        (4,),
        (5,),
        (5,),
        (6,),
        (7,),
        (100,),
        (2**63 - 1,),
    ]


@pytest.mark.parametrize(
    "limit, join", [(2**20, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_deduplicates_large_group_with_hash_join_and_no_sort(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", limit)
    rows = [(n, generate_text(n * (n % 3 > 0), 30)) for n in range(300)] + [
        (None, generate_text(0, 30))
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert join in get_query_plan(deduped_df) and "Sort" not in get_query_plan(
        deduped_df
    )
    assert collect_rows(deduped_df, "doc_id") == [
        (n,) for n in range(300) if n == 0 or n % 3
    ]


def test_empty_input_returns_no_groups(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
