import json
from collections import Counter
from datetime import date

import pytest

from quotelake import filesystem
from quotelake.errors import RunRefused
from quotelake.jobs.imports import ImportStore, load_saved_files
from quotelake.operators.observations import check_observations
from quotelake.plans import bars, lake, series
from quotelake.sources.files import read_bar_paths, read_document_paths
from tests.builders import AS_OF, make_observation, write_tables
from tests.support import SimulatedCrash, collect_rows, inject_crash

HEADER = "Date,Open,High,Low,Close,Volume"
LINE = "2026-09-22,2,3,1,2.5,70"
CSV_WITH_EXTRA_COLUMNS = (
    f"Datetime,Note,Symbol,{HEADER},Stock Splits,note,Absent\r\n"
    f'2026-09-21 10:00:00,hidden,OLD,{LINE},NaN,"say ""hi"", é"\r\n'
)
SERIES = {
    "rate": {
        "metadata": {"unheard_of": [1, "a\nb"]},
        "observations": [make_observation()] * 2,
    }
}


def test_file_loads_are_all_or_nothing(spark, tmp_path):
    contents = [
        CSV_WITH_EXTRA_COLUMNS,
        f"{HEADER}\n{LINE}\n{LINE}",
        f"{HEADER}\n{LINE}\njunk",
        HEADER,
    ]
    # The last two documents are deliberately corrupted.
    valid_body = json.dumps(SERIES)
    bodies = [valid_body, valid_body.replace("4.25", "?", 1), valid_body[:-1]]
    data_dir = write_tables(
        tmp_path,
        bar_files=[
            {
                "file_id": file_id,
                "symbol": "acme",
                "bar_interval": "5m",
                "content": content,
            }
            for file_id, content in enumerate(contents)
        ],
        series_documents=[
            {"document_id": doc_id, "as_of": AS_OF, "body": body}
            for doc_id, body in enumerate(bodies)
        ],
    )
    extras = '{"absent":null,"date":"2026-09-22","note":"say \\"hi\\", é","stock_splits":null}'
    null_fields = (None,) * 4
    assert collect_rows(lake.load_saved_files(spark, data_dir).drop("record_id")) == [
        ("bars", 0, "LOADED", "ACME", date(2026, 9, 21), 2.5, extras),
        *[("bars", 1, "LOADED", "ACME", date(2026, 9, 22), 2.5, "{}")] * 2,
        ("bars", 2, "REFUSED", *null_fields),
        ("bars", 3, "EMPTY", *null_fields),
        *[("series", 0, "LOADED", "RATE", date(2026, 9, 1), 4.25, None)] * 2,
        ("series", 1, "REFUSED", *null_fields),
        ("series", 2, "EMPTY", *null_fields),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_loaded_row_counts_match_source_files(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    bars_df = bars.import_bar_files(spark, data_dir)
    flattened_df = series.flatten_series_documents(spark, data_dir)
    observations_df = check_observations(
        flattened_df.withColumnRenamed("series_key", "series_id")
    )
    validation_rows = collect_rows(bars_df.selectExpr("'bars'", "file_id", "valid"))
    validation_rows += collect_rows(
        observations_df.selectExpr("'series'", "document_id", "violations = ''")
    )
    rejected_files = {row[:2] for row in validation_rows if not row[2]}
    loaded_df = lake.load_saved_files(spark, data_dir).filter("status = 'LOADED'")
    expected = Counter(
        row[:2] for row in validation_rows if row[:2] not in rejected_files
    )
    assert Counter(collect_rows(loaded_df, "kind", "source_id")) == expected


def test_files_are_loaded_once_after_crash_regardless_of_path(
    spark, tmp_path, root, monkeypatch
):
    contents_by_name = {
        "a [1].csv": CSV_WITH_EXTRA_COLUMNS,
        "empty.csv": "",
        "b.json": json.dumps(SERIES, indent=2),
    }
    for folder in ("first", "as_of=second"):
        (tmp_path / folder).mkdir()
        for name, text in contents_by_name.items():
            (tmp_path / folder / name).write_text(text)

    def load_folder(folder):
        *csv_paths, json_path = (
            f"{tmp_path}/{folder}/{name}" for name in contents_by_name
        )
        bar_files_df = read_bar_paths(
            spark, [(path, "ACME", "5m") for path in csv_paths]
        )
        return load_saved_files(
            bar_files_df, read_document_paths(spark, [(json_path, AS_OF)]), root
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(
            patch,
            filesystem,
            "publish_file",
            lambda _, staged_path, path: "/curated/" in path,
        )
        load_folder("first")
    statuses = collect_rows(load_folder("as_of=second"), "kind", "status")

    assert statuses == [("bars", "EMPTY"), ("bars", "LOADED"), ("series", "LOADED")]
    store = ImportStore(spark, root)
    counts = [
        store.read(name).count() for name in ("raw_bars", "prices", "observations")
    ]
    assert counts == [1, 1, 2]
    assert [json.loads(row.series) for row in store.read("raw_series").collect()] == [
        SERIES
    ]


def test_missing_file_is_rejected_instead_of_treated_as_empty(spark, root):
    with pytest.raises(RunRefused, match="absent"):
        read_bar_paths(spark, [(root, "ACME", "1d")])
