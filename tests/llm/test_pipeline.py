import pyarrow as pa
import pytest

import corpus_pipeline
from quotelake.llm.tables import CORPUS_TABLES, read_corpus_table
from quotelake.workspace import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_rows, settings

PASSAGE = generate_text(-1, 60)
QUESTION = generate_text(-2, 20)
CLEAN_DOCS = [
    (100 + n, generate_text(100 + n, 80, lang), lang)
    for n, lang in enumerate(["aa", "bb"] * 10)
]
INJECTED_DOCS = [
    (200, f"{generate_text(200, 30)}\n{PASSAGE}", "aa"),
    (201, f"{PASSAGE}\n{generate_text(201, 30)}", "aa"),
    (202, CLEAN_DOCS[0][1], "aa"),
    (203, generate_text(203, 4000), "aa"),
    (204, f"{generate_text(203, 4000)} more", "aa"),
    (205, f"{generate_text(205, 30)} {QUESTION}", "aa"),
    (206, f"{generate_text(206, 30)} {PASSAGE} {generate_text(207, 30)}", "aa"),
    # A near-duplicate with no exact passage match, because a common syllable is capitalized.
    (207, f"{generate_text(203, 4000)} more".replace("ka", "Ka"), "aa"),
]


def write_corpus(spark, data_dir, doc_rows, benchmark_items):
    tables = {
        "documents": [(*row, None, None) for row in doc_rows],
        "benchmark": benchmark_items,
    }
    for name, table_rows in tables.items():
        create_small_df(spark, table_rows, CORPUS_TABLES[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rows = (
        CLEAN_DOCS
        + INJECTED_DOCS
        + [
            (*row, None)
            for row in make_edge_case_documents()
            if row[0] not in (6, 7, -8)
        ]
    )
    data_dir = write_corpus(spark, tmp_path, rows, [(1, QUESTION)])
    docs_df = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    dropped_ids_by_stage = {}
    for name, stage in filter_stages:
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids_by_stage[name] = [doc_id for (doc_id,) in collect_rows(dropped_df)]

    assert dropped_ids_by_stage == {
        "language_id": [None, 1, 2, 3, 2**63 - 1],
        "line_dedup": [202],
        "simhash_near_dedup": [5, 207],
        "decontamination": [205],
    }
    output_rows = docs_df.collect()
    assert_conflicting_columns_preserved(output_rows)
    assert all(row.n_chars == len(row.text) for row in output_rows)
    assert [row.doc_id for row in output_rows if PASSAGE in row.text] == [200]
    assert [row.text for row in output_rows if row.doc_id == 204] == ["more"]
    first_pieces_df = pack(spark, docs_df, data_dir).filter("start = 0")
    assert collect_rows(first_pieces_df, "doc_id") == sort_rows(
        (row.doc_id,) for row in output_rows
    )


@pytest.mark.parametrize("rows", [CLEAN_DOCS, []])
def test_packs_clean_or_empty_corpus_without_dropping_documents(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert collect_rows(pieces_df, "doc_id") == [row[:1] for row in rows]


def test_stage_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    docs_df = spark.range(0, 1500, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    with settings(spark, {"spark.sql.parquet.columnarReaderBatchSize": "77"}):
        corpus_pipeline.pack(spark, docs_df, "")
        assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "77"
    assert (
        max(
            row.bytes
            for row in docs_df.mapInArrow(get_batch_sizes, "bytes long").collect()
        )
        < 5 * 2**20
    )
