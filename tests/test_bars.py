import csv
import io
import math
import re
from datetime import date, datetime

import pytest

from quotelake.operators.bar_files import import_bar_files
from quotelake.operators.bars import check_bars, normalize_bars, standardize_bars
from quotelake.operators.fingerprints import (
    compute_content_fingerprints,
    fingerprint_responses,
)
from quotelake.plans import bars as queries
from quotelake.plans.bars_sql import IDENTICAL_RESPONSES_SQL
from quotelake.schemas import BAR_VALUES, PROVIDER_VALUES_SCHEMA
from quotelake.sources.files import read_bar_files
from quotelake.sources.tables import read_table
from quotelake.workspace import create_small_df
from tests.builders import NOON, make_bar, make_response, sha256, table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    to_naive_utc,
)

HEADER = "date,open,high,low,close,volume"
LINE = "2026-09-22,1,3,0.5,2,70"


def run_standardize_bars(spark, rows):
    return standardize_bars(table(spark, "daily_bars", rows), "1d")


def test_reports_all_violations_in_order(spark):
    cases = [
        ("", make_bar()),
        (
            "",
            make_bar(
                symbol="X" * 20, high=10.0, low=10.0, volume=-0.9, adj_close=math.nan
            ),
        ),
        ("", make_bar(adj_close=99.0, volume=2.0**63 - 1024)),
        ("BAD_SYMBOL", make_bar(symbol="X" * 20 + " ")),
        ("BAD_SYMBOL", make_bar(symbol="\xa0")),
        ("BAD_TIME", make_bar("2026-03-08 02:30:00")),
        ("BAD_TIME", make_bar("2025-11-02 01:00:00")),
        ("", make_bar("2025-11-02 01:00:00-05:00")),
        ("BAD_PRICE", make_bar(high=math.nan)),
        ("BAD_PRICE", make_bar(high=0.0)),
        ("BAD_ADJUSTED_CLOSE", make_bar(adj_close=math.inf)),
        ("BAD_VOLUME", make_bar(volume=2.0**63)),
        ("BAD_OHLC", make_bar(low=11.0)),
        (
            "BAD_SYMBOL,BAD_TIME,BAD_ADJUSTED_CLOSE,BAD_VOLUME,BAD_OHLC",
            make_bar(None, symbol="", adj_close=0.0, volume=None, high=9.0),
        ),
    ]
    checked_rows = check_bars(
        run_standardize_bars(spark, [row for _, row in cases])
    ).collect()
    assert [row.violations for row in checked_rows] == [
        violations for violations, _ in cases
    ]


def test_normalizes_record_and_assigns_event_id(spark):
    row = make_bar(
        "2026-09-22 22:00:00", symbol=" acme\t", adj_close=math.nan, volume=7.9
    )
    record = normalize_bars(run_standardize_bars(spark, [row])).first()
    assert (record.symbol, record.adjusted_close, record.volume) == ("ACME", None, 7)
    assert (record.event_time, record.trade_date) == (
        datetime(2026, 9, 23, 2),
        date(2026, 9, 22),
    )
    assert record.event_id == sha256("yfinance|ACME|1d|2026-09-23T02:00:00+00:00")


def test_standardizes_alternate_provider_schema(spark):
    schema = {
        "Symbol": "string",
        "Date": "string",
        "Datetime": "timestamp",
        "Stock Splits": "int",
    }
    schema |= dict.fromkeys(("Volume", "Close", "LOW", "High", "Open"), "int")
    raw_df = create_small_df(
        spark, [("STALE", "unused", NOON, 2, 70, 2, 1, 3, 2)], schema
    )
    record = normalize_bars(standardize_bars(raw_df, "5m", symbol="acme")).first()
    assert (record.symbol, record.event_time, record.high) == (
        "ACME",
        to_naive_utc(NOON),
        3.0,
    )
    assert (record.adjusted_close, record.stock_splits) == (None, 2)


def test_fingerprints_depend_only_on_normalized_content(spark):
    bar1 = make_bar("2026-09-21")
    bar2 = make_bar("2026-09-22")
    responses = [
        *make_response("ACME", 1, [bar1, bar2]),
        *make_response(
            " acme",
            2,
            [make_bar("2026-09-22T04:00:00Z"), bar1, make_bar("junk")],
            date(2026, 9, 24),
        ),
        *make_response("ACME", 3, [bar1, bar2, bar2, bar2]),
        *make_response("ACME", 4, [bar1, bar2 | {"adj_close": None}]),
        *make_response("ACME", 5, [bar1, bar2 | {"close": math.nextafter(10, 11)}]),
        *make_response("BOLT", 6, [bar1, bar2]),
    ]
    normalized_df = normalize_bars(run_standardize_bars(spark, responses))
    results = collect_rows(fingerprint_responses(normalized_df))
    assert [row_count for _, row_count, _, _ in results] == [2, 2, 4, 2, 2, 2]
    assert [same_as for *_, same_as in results] == [1, 1, 3, 4, 5, 6]
    assert all(
        re.fullmatch("[0-9a-f]{64}", fingerprint) for _, _, fingerprint, _ in results
    )
    assert collect_rows(fingerprint_responses(normalized_df.repartition(5))) == results


def test_fingerprints_distinguish_null_positions(spark):
    rows = [(1, 7, None, (7, None)), (2, None, 7, (7, None)), (3, 7, None, (None, 7))]
    schema = {"key": "int", "a": "int", "b": "int", "nested": "struct<a int, b int>"}
    result_df = compute_content_fingerprints(
        create_small_df(spark, rows, schema), ["key"], ["a", "b", "nested"]
    )
    assert len(set(collect_rows(result_df, "fingerprint"))) == 3


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_fingerprints_identify_duplicate_responses(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = queries.fingerprint_daily_responses(spark, data_dir).drop("fingerprint")
    assert_matches_sql(result_df, IDENTICAL_RESPONSES_SQL, data_dir)


def test_parses_each_file_using_its_own_header(spark):
    # Synthetic CSV exports, some intentionally malformed, mapped to the expected close for each line.
    files = {
        f"{HEADER}\n{LINE}": [2],
        f"\ufeff\r\n{HEADER}\r\n\r\n{LINE}\r\n{LINE},surplus\r\n": [2, 2],
        'VOLUME,"Adj Close",Close,Low,High,Open,Date\n70,NaN,"2", 0.5 ,3,1,2026-09-22': [
            2
        ],
        f"{HEADER},Close\n{LINE},2.5": [2.5],
        f"{HEADER},Datetime\njunk,1,3,0.5,2,70,2026-09-22 09:30:00\n{LINE},": [2, None],
        f'note,{HEADER}\n"two\nlines, ""quoted""",{LINE}\n"",{LINE}': [2, 2],
        f'{HEADER}\n"{LINE}\n{LINE}\n2026-09-22,1\n \n{LINE}x': [
            None,
            2,
            None,
            None,
            None,
        ],
        f'{HEADER},adj_close\n{LINE},pending\n{LINE},""\n{LINE}': [None, 2, 2],
        HEADER: [],
        "": [],
    }
    rows = [
        {"file_id": i, "symbol": "acme", "bar_interval": "1d", "content": content}
        for i, content in enumerate(files)
    ]
    rows.append(rows[0] | {"file_id": len(files), "bar_interval": "1h"})
    imported_df = import_bar_files(table(spark, "bar_files", rows))
    assert collect_rows(imported_df, "file_id", "line_no", "valid", "close") == [
        (file_id, line_no, close is not None, close)
        for file_id, closes in enumerate([*files.values(), [None]])
        for line_no, close in enumerate(closes, 1)
    ]


def test_import_matches_python_csv_reader(spark, sample_dir):
    def parse_number(field):
        try:
            return None if field in (None, "", "NaN") else float(field)
        except ValueError:
            return -1.0

    parsed_rows = []
    for file in read_table(spark, sample_dir, "bar_files").collect():
        header, *data_rows = [
            fields for fields in csv.reader(io.StringIO(file.content)) if fields
        ] or [[]]
        for line_no, fields in enumerate(data_rows, 1):
            record = dict.fromkeys(name.lower().replace(" ", "_") for name in header)
            record.update(zip(record, fields))
            time_text = record.get("datetime", record.get("date"))
            values = (parse_number(record.get(name)) for name in PROVIDER_VALUES_SCHEMA)
            parsed_rows.append(
                (
                    file.file_id,
                    line_no,
                    file.symbol,
                    file.bar_interval,
                    time_text,
                    *values,
                )
            )
    string_columns = dict.fromkeys(("symbol", "interval", "time_text"), "string")
    schema = {
        "file_id": "bigint",
        "line_no": "bigint",
        **string_columns,
        **PROVIDER_VALUES_SCHEMA,
    }
    parsed_df = create_small_df(spark, parsed_rows, schema)

    imported_df = queries.import_bar_files(spark, sample_dir)
    columns = ("file_id", "line_no", "event_id", *BAR_VALUES)
    assert imported_df.count() == len(parsed_rows)
    assert_same_rows(
        collect_rows(imported_df.filter("valid"), *columns),
        collect_rows(normalize_bars(parsed_df), *columns),
    )


def test_imports_csv_files_from_partition_directories(spark, tmp_path):
    partition_dir = tmp_path / "bar_interval=1d" / "symbol=0700"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.csv").write_text(f"{HEADER}\n{LINE}")
    (partition_dir / "b.csv").write_text(
        "Volume,Close,Low,High,Open,Date\n80,2,1,3,2,2026-09-23"
    )
    imported_df = import_bar_files(read_bar_files(spark, str(tmp_path)))
    results = collect_rows(imported_df, "symbol", "interval", "volume")
    assert results == [("0700", "1d", 70), ("0700", "1d", 80)]
