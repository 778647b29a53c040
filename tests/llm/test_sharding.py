import random
import zlib
from collections import defaultdict

import numpy as np

from quotelake.llm import queries
from quotelake.llm.sharding import (
    assign_shards,
    compute_document_sizes,
    link_exact_duplicates,
    compute_move_quotas,
    write_shards,
)
from quotelake.llm.tables import read_corpus_table
from quotelake.workspace import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_rows


def make_sizes_df(spark, rows):
    return create_small_df(spark, rows, {"doc_id": "bigint", "size": "bigint"})


def make_links_df(spark, rows):
    return create_small_df(spark, rows, {"doc_id": "bigint", "linked_id": "bigint"})


def loads(rows, num_shards):
    """Return the total bytes per shard, asserting that each shard's slots are contiguous."""
    for shard in range(num_shards):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    shard_bytes = np.bincount(
        [row.shard for row in rows], [row.size or 0 for row in rows], num_shards
    )
    assert len(shard_bytes) == num_shards
    return shard_bytes


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    texts = dict(
        collect_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = queries.shard_documents(spark, sample_dir).collect()
    shards_by_text = defaultdict(list)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        encoded = texts[row.doc_id].encode()
        assert (
            row[1:4] == (len(encoded) + 16, zlib.crc32(encoded), "bytes")
            and row.grown_shard is None
        )
        shards_by_text[encoded].append(row.shard)
    shard_bytes = loads(rows, 40)
    assert np.abs(shard_bytes / shard_bytes.mean() - 1).max() < 0.06
    assert (
        np.mean(
            [
                len(set(shards)) == 1
                for shards in shards_by_text.values()
                if len(shards) > 1
            ]
        )
        > 0.9
    )


def test_clustered_graph_has_low_edge_cut(spark):
    rng = random.Random(0)
    sizes = [(n, rng.randint(50, 150)) for n in range(2400)]
    links = [
        (n, n // 12 * 12 + rng.randrange(12)) for n in range(2400) for _ in range(3)
    ]
    rows = assign_shards(
        make_sizes_df(spark, sizes), make_links_df(spark, links), 4, max_sweeps=5
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert (
        np.mean(
            [shard_by_doc[src] != shard_by_doc[dst] for src, dst in links if src != dst]
        )
        < 0.15
    )
    shard_bytes = loads(rows, 4)
    assert np.abs(shard_bytes / shard_bytes.mean() - 1).max() < 0.04


def test_oversized_duplicate_group_is_split_across_shards(spark):
    sizes_df = compute_document_sizes(
        make_documents_df(spark, [(n, f"{n * (n % 3 > 0):05}") for n in range(3000)])
    )
    rows = assign_shards(sizes_df, link_exact_duplicates(sizes_df), 10).collect()
    assert np.ptp(loads(rows, 10)) <= 2 * 21
    assert np.bincount([row.shard for row in rows if row.doc_id % 3 == 0]).max() == 300
    reassigned_df = assign_shards(
        sizes_df.coalesce(1), link_exact_duplicates(sizes_df), 10
    )
    assert collect_rows(reassigned_df) == sort_rows(rows)


def test_assigns_all_rows_with_edge_case_sizes_and_links(spark):
    sizes = [
        (1, 10),
        (1, 10),
        (2, None),
        (None, 30),
        (None, 30),
        (3, 0),
        (4, 40),
        (5, 40),
    ]
    links = [(1, 2), (2, 1), (1, 1), (None, 3), (4, None), (5, 99)]
    docs_df = with_conflicting_columns(make_sizes_df(spark, sizes), "shard", "slot")
    rows = assign_shards(
        docs_df, with_conflicting_columns(make_links_df(spark, links)), 2
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert sort_rows((row.doc_id, row.size) for row in rows) == sort_rows(sizes)
    assert np.ptp(loads(rows, 2)) <= 40
    assert len({row.shard for row in rows if row.doc_id in (1, 2)}) == 1


def test_write_shards_preserves_edge_case_rows(spark, root):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    sizes_df = compute_document_sizes(docs_df)
    assigned_df = assign_shards(sizes_df, link_exact_duplicates(sizes_df), 3)
    write_shards(docs_df, assigned_df, root)
    written_df = spark.read.parquet(root)
    assignment_columns = ("doc_id", "shard", "slot")
    assert collect_rows(written_df, *assignment_columns) == collect_rows(
        assigned_df, *assignment_columns
    )
    expected = sort_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_documents()
    )
    assert collect_rows(written_df, "doc_id", "text") == expected


def test_move_quotas_respect_shard_size_bounds():
    rng = np.random.default_rng(0)
    demand, (max_growth, max_shrinkage) = (
        rng.random((6, 6)) * 100 * (1 - np.eye(6)),
        rng.random((2, 6)) * 30,
    )
    quotas = compute_move_quotas(demand, max_growth, max_shrinkage)
    growth = quotas.sum(axis=0) - quotas.sum(axis=1)
    assert (np.minimum(demand, demand.T) <= quotas).all() and (
        quotas <= demand + 1e-9
    ).all()
    assert (growth <= max_growth + 1e-9).all() and (
        -growth <= max_shrinkage + 1e-9
    ).all()


def test_empty_input_returns_no_shards(spark):
    assert (
        assign_shards(make_sizes_df(spark, []), make_links_df(spark, []), 40).collect()
        == []
    )
