import duckdb
import pytest

from quotelake.llm import queries
from quotelake.llm.decontamination import (
    WindowIndex,
    drop_contaminated,
    find_contamination,
    tokenize_words,
    remove_contaminated_spans,
)
from quotelake.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from quotelake.llm.tables import read_corpus_table
from quotelake.workspace import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_rows

QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (9, "Été, short!"),
    (11, None),
    (12, " ... "),
    (None, "nameless item"),
    (13, " ".join(generate_text(4, 70_000).split()[-15:])),
]
INJECTED_DOCS = [
    (20, "Ünï: ONE two-three four five six seven eight nine ten. Rest; Été short."),
    (21, "one two three four five six seven eight nine, but no more"),
    (22, "été short"),
    (23, "a nameless item"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_df(spark, items, {"item_id": "bigint", "text": "string"})


@pytest.fixture
def planted_dir(spark, tmp_path):
    rows = INJECTED_DOCS + [
        (100 + n, text) for n, (_, text) in enumerate(make_edge_case_documents())
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark_df(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["sample_dir", "planted_dir"])
def test_benchmark_overlap_matches_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            files = read_corpus_table(spark, data_dir, name).inputFiles()
            connection.read_parquet(
                [f.removeprefix("file:") for f in files]
            ).create_view(name)
        expected = connection.sql(BENCHMARK_OVERLAP_SQL).fetchall()
    assert collect_rows(
        queries.measure_benchmark_overlap(spark, data_dir)
    ) == sort_rows(expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("block_bytes", [2**20, 100])
def test_finds_contaminated_spans_regardless_of_block_size(spark, block_bytes):
    result_df = find_contamination(
        make_documents_df(spark, INJECTED_DOCS),
        make_benchmark_df(spark),
        10,
        block_bytes,
    )
    assert [
        (row.n_hit, row.item_ids, [row.text[start:end] for start, end in row.spans])
        for row in result_df.sort("doc_id").collect()
    ] == [
        (
            12,
            ["10", "9"],
            ["ONE two-three four five six seven eight nine ten", "Été short"],
        ),
        (0, [], []),
        (0, [], []),
        (2, [], ["nameless item"]),
    ]


def test_removes_contaminated_documents_or_spans(spark):
    docs_df = make_documents_df(spark, [*INJECTED_DOCS, (24, None)])
    assert collect_rows(drop_contaminated(docs_df, make_benchmark_df(spark))) == [
        *INJECTED_DOCS[1:3],
        (24, None),
    ]
    assert collect_rows(
        remove_contaminated_spans(docs_df, make_benchmark_df(spark))
    ) == [
        (20, "Ünï: . Rest; ."),
        *INJECTED_DOCS[1:3],
        (23, "a "),
        (24, None),
    ]


def test_hash_collision_is_not_a_match():
    index = WindowIndex.of([("1", b"some words")], 10)
    assert index.search(tokenize_words(b"Some words")) == ({0, 1}, {"1"})
    assert index._replace(texts=b"rare clash ").search([b"some", b"words"]) == (
        set(),
        set(),
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()), "n_hit", "spans"
    )
    actual = find_contamination(
        docs_df, with_conflicting_columns(make_benchmark_df(spark))
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert len(actual) == len(make_edge_case_documents())
    assert [(row.doc_id, row.n_hit) for row in actual if row.n_hit] == [(4, 15)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        collect_rows(
            drop_contaminated(
                make_documents_df(spark, INJECTED_DOCS), make_benchmark_df(spark, [])
            )
        )
        == INJECTED_DOCS
    )
