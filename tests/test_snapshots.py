import gzip
import json
import math
import re
from dataclasses import astuple, replace
from datetime import UTC, date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit

from quotelake import filesystem
from quotelake.errors import ManifestNotReadyError, RunRefused
from quotelake.jobs import intake, raw
from quotelake.jobs.audit import audit_lake
from quotelake.jobs.lake import DATASETS, Lake
from quotelake.jobs.snapshot import SnapshotSources, run_backfill, run_snapshot
from quotelake.schemas import PRICE_RECORD_SCHEMA
from quotelake.sinks.dated import DatePartitionedDataset
from quotelake.workspace import materialize
from tests.builders import (
    AS_OF,
    NOON,
    make_bar,
    minutes,
    make_observation,
    make_response,
    table,
    write_tables,
)
from tests.support import (
    SimulatedCrash,
    get_query_plan,
    collect_rows,
    settings,
    inject_crash,
    get_file_mtimes,
    to_naive_utc,
)

DAY_BEFORE = date(2026, 9, 24)
BARS = [
    make_bar("2025-09-01"),
    make_bar("2026-09-21", adj_close=math.nan),
    make_bar("2026-09-22", volume=7.5),
]
RESPONSES = [
    *make_response("ACME", 1, BARS, DAY_BEFORE),
    *make_response("acme", 2, BARS),
]
CORRECTED_RESPONSES = [
    *RESPONSES,
    *make_response("ACME", 3, [*BARS[:2], make_bar("2026-09-22", volume=8.0)]),
]

# Make Spark join and partition small test tables as it would large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_sources(spark, **overrides):
    tables = {
        "daily_bars": RESPONSES,
        "symbol_scope": [{"symbol": "ACME"}],
        "series_vintages": [make_observation(), make_observation("2026-08-01", ".")],
        "series_scope": [{"series_id": "RATE"}, {"series_id": "EMPTY"}],
        "series_catalog": [{"id": "RATE", "title": "A rate"}],
    }
    return SnapshotSources(
        **{
            name: table(spark, name, rows)
            for name, rows in (tables | overrides).items()
        }
    )


def written(outcome):
    return {name for name, write in outcome.writes.items() if write.status == "written"}


def read_raw_lines(root, provider):
    files = Path(root, f"raw/{provider}/as_of={AS_OF}").glob("part-*")
    return sorted(line for file in files for line in file.read_text().splitlines())


def test_snapshot_writes_four_datasets_then_manifest(spark, root):
    sources = make_sources(spark)
    sources = replace(
        sources, daily_bars=sources.daily_bars.withColumn("Stock Splits", lit(0))
    )
    outcome = run_snapshot(sources, root, AS_OF, NOON)

    assert written(outcome) == {*DATASETS, "audit"}
    mtimes = get_file_mtimes(root)
    assert mtimes["audit/as_of=2026-09-25/summary.json"] == max(mtimes.values())
    assert json.loads(Path(Lake(spark, root).manifest_file(AS_OF)).read_text()) == {
        "run_id": "batch-20260925",
        "as_of": "2026-09-25",
        "counts": {"market_prices": 2, "economic_observations": 2},
        "objects": {
            "market_raw": "raw/yfinance/as_of=2026-09-25",
            "fred_raw": "raw/fred/as_of=2026-09-25",
            "market_curated": "curated/market_prices/as_of=2026-09-25",
            "economic_curated": "curated/economic_observations/as_of=2026-09-25",
        },
    }

    assert read_raw_lines(root, "yfinance")[2:] == [
        '{"adj_close":null,"close":10.0,"event_time":"2026-09-21T04:00:00+00:00","high":15.0,'
        '"interval":"1d","low":5.0,"open":10.0,"provider":"yfinance","stock_splits":0,'
        '"symbol":"ACME","volume":100.0,"window":{"end":"2026-09-25","start":"2025-09-25"}}'
    ]
    assert sum('"title":"A rate"' in line for line in read_raw_lines(root, "fred")) == 1

    part_file = next(
        Path(root, "curated/market_prices/as_of=2026-09-25").glob("*.parquet")
    )
    assert pq.read_schema(part_file).names == list(PRICE_RECORD_SCHEMA)
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"
    for name in ("market_curated", "economic_curated"):
        stored_df = Lake(spark, root).dataset(name).read([AS_OF])
        assert collect_rows(stored_df, "ingested_at") == [(to_naive_utc(NOON),)] * 2


@pytest.mark.parametrize(
    "objection, changes",
    [
        ("1 symbol", {"symbol_scope": [{"symbol": "ACME"}, {"symbol": "BOLT"}]}),
        (
            "1 bad bar",
            {
                "daily_bars": make_response(
                    "ACME", 1, [*BARS, make_bar("2020-01-02", low=0.0)]
                )
            },
        ),
        (
            "1 bad observation",
            {"series_vintages": [make_observation(), make_observation(value="n/a")]},
        ),
        ("no prices", {"daily_bars": make_response("ACME", 1, BARS[:1])}),
        ("no observations", {"series_vintages": []}),
    ],
)
def test_rejected_run_writes_nothing(spark, root, objection, changes):
    with pytest.raises(RunRefused, match=objection):
        run_snapshot(make_sources(spark, **changes), root, AS_OF)
    assert not Path(root).exists()


def test_as_of_defaults_to_today(spark, root):
    with pytest.raises(RunRefused, match=str(datetime.now(UTC).date())):
        run_snapshot(make_sources(spark, daily_bars=[]), root)


def test_rejected_date_does_not_block_other_dates(spark, root):
    outcomes = run_backfill(
        make_sources(spark), root, [date(2026, 9, 23), DAY_BEFORE, AS_OF]
    )
    assert [bool(outcome.writes) for outcome in outcomes] == [False, True, True]
    assert not any("2026-09-23" in path for path in get_file_mtimes(root))
    assert collect_rows(Lake(spark, root).read_manifests(), "as_of") == [
        (DAY_BEFORE,),
        (AS_OF,),
    ]


def test_rerun_rewrites_only_changed_partitions(spark, root):
    def rerun(**overrides):
        mtimes_before = get_file_mtimes(root)
        outcomes = run_backfill(
            make_sources(spark, **overrides), root, [DAY_BEFORE, AS_OF]
        )
        changed_files = get_file_mtimes(root).items() ^ mtimes_before.items()
        changed_partitions = {str(Path(path).parent) for path, _ in changed_files}
        return [written(outcome) for outcome in outcomes], changed_partitions

    rerun()
    retried_responses = [*RESPONSES, *make_response(" Acme", 3, reversed(BARS))]
    assert rerun(daily_bars=retried_responses) == ([set(), set()], set())
    assert rerun(daily_bars=CORRECTED_RESPONSES) == (
        [set(), {"market_raw", "market_curated"}],
        {"raw/yfinance/as_of=2026-09-25", "curated/market_prices/as_of=2026-09-25"},
    )
    with_duplicate = [*RESPONSES, *make_response("ACME", 4, [*BARS, BARS[-1]])]
    written_datasets, _ = rerun(
        daily_bars=with_duplicate, series_catalog=[{"id": "RATE", "title": "Renamed"}]
    )
    assert written_datasets == [
        {"fred_raw"},
        {"fred_raw", "market_raw", "market_curated", "audit"},
    ]


def test_short_backfill_shuffles_bars_once(spark, tmp_path, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_query_plan(df, "formatted"))
        return materialize(df)

    monkeypatch.setattr(intake, "materialize", materialize_spy)
    data_dir = write_tables(
        tmp_path, daily_bars=CORRECTED_RESPONSES, symbol_scope=[{"symbol": "ACME"}]
    )
    sources = SnapshotSources.from_tables(spark, data_dir)
    with settings(spark, LARGE_DATA_CONF):
        intake.extract_prices(
            sources.daily_bars, sources.symbol_scope, [DAY_BEFORE, AS_OF]
        )

    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    price_shuffles = [columns for columns in shuffle_inputs if "close" in columns]
    assert len(price_shuffles) == 1 and "row_no" not in price_shuffles[0]


def test_long_backfill_writes_one_file_per_date(spark, root):
    dates = [AS_OF - timedelta(days) for days in range(intake.MAX_DATES_PER_TASK + 1)]
    symbols = ["ACME", "BOLT", "CORE", "DYNA"]
    responses = [
        make_bar(symbol=symbol, as_of=as_of, fetch_id=fetch_id)
        for fetch_id, (symbol, as_of) in enumerate(product(symbols, dates))
    ]
    sources = make_sources(
        spark,
        daily_bars=responses,
        symbol_scope=[{"symbol": symbol} for symbol in symbols],
    )
    with settings(spark, LARGE_DATA_CONF):
        raw.land_raw_prices(
            Lake(spark, root), sources.daily_bars, sources.symbol_scope, dates
        )
    assert len(list(Path(root).rglob("part-*"))) == len(dates)


def test_edge_case_responses_give_same_output_regardless_of_partitioning(
    spark, root, monkeypatch
):
    invalid_bars_date = date(2026, 9, 23)
    no_response_date = date(2026, 9, 22)
    responses = [
        *RESPONSES,
        *make_response("ACME", 1, BARS, DAY_BEFORE),
        make_bar(symbol=" Acme", fetch_id=2, row_no=4),
        *make_response(None, 3, BARS),
        *make_response(
            "ACME", 4, [make_bar(None), make_bar(close=None)], invalid_bars_date
        ),
    ]

    def backfill():
        dates = [no_response_date, invalid_bars_date, DAY_BEFORE, AS_OF]
        with settings(spark, LARGE_DATA_CONF):
            return run_backfill(make_sources(spark, daily_bars=responses), root, dates)

    price_counts = [astuple(outcome.prices) for outcome in backfill()]
    assert price_counts == [(1, 0, 0), (0, 2, 0), (0, 0, 4), (0, 0, 3)]
    assert collect_rows(audit_lake(Lake(spark, root)))[1::2] == [
        (DAY_BEFORE, "market_prices", 4, 4, "INTACT"),
        (AS_OF, "market_prices", 3, 3, "INTACT"),
    ]
    monkeypatch.setattr(intake, "MAX_DATES_PER_TASK", 1)
    assert not any(map(written, backfill()))


def test_rerun_completes_snapshot_after_crash_between_writes(spark, root, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(
            patch,
            DatePartitionedDataset,
            "replace",
            lambda dataset, *_: "economic" in dataset.path,
        )
        run_snapshot(make_sources(spark), root, AS_OF)
    with pytest.raises(ManifestNotReadyError, match="2026-09-25 ABSENT"):
        Lake(spark, root).verify([AS_OF])

    assert written(run_snapshot(make_sources(spark), root, AS_OF)) == {
        "economic_curated",
        "audit",
    }


def test_interrupted_write_is_not_treated_as_unchanged(spark, root, monkeypatch):
    run_snapshot(make_sources(spark), root, AS_OF)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, DatePartitionedDataset, "_overwrite_dates")
        run_snapshot(make_sources(spark, daily_bars=CORRECTED_RESPONSES), root, AS_OF)
    with pytest.raises(RunRefused, match="not written to the end"):
        raw.rebuild_prices(Lake(spark, root), [AS_OF])

    assert written(run_snapshot(make_sources(spark), root, AS_OF)) == {
        "market_raw",
        "market_curated",
    }


def test_rerun_restores_dataset_with_missing_file(spark, root):
    run_snapshot(make_sources(spark), root, AS_OF)
    next(Path(root, "curated/market_prices").rglob("part-*")).unlink()
    assert written(run_snapshot(make_sources(spark), root, AS_OF)) == {"market_curated"}


def test_storage_error_is_not_treated_as_missing_file(spark, root):
    dataset = Lake(spark, root).dataset("market_curated")
    Path(dataset.folder(AS_OF), "_fingerprint").mkdir(parents=True)
    with pytest.raises(Py4JJavaError):
        dataset.changed_partitions({AS_OF: "0" * 64})


def test_verify_reports_every_date_that_is_not_ready(spark, root):
    lake = Lake(spark, root)
    # Deliberately write one truncated manifest and one empty manifest.
    filesystem.write_text(spark, lake.manifest_file(DAY_BEFORE), '{"as_of":')
    filesystem.write_text(spark, lake.manifest_file(date(2026, 9, 23)), "")
    with pytest.raises(
        ManifestNotReadyError, match="23 UNREADABLE, .*24 UNREADABLE, .*25 ABSENT"
    ):
        lake.verify([date(2026, 9, 23), DAY_BEFORE, AS_OF])


def test_audit_detects_changes_to_sealed_files(spark, root):
    run_backfill(make_sources(spark), root, [DAY_BEFORE, AS_OF])
    lake = Lake(spark, root)
    prices = lake.dataset("market_curated")
    stored_df = materialize(prices.read([AS_OF]))
    stored_df.drop("as_of").write.mode("append").parquet(prices.folder(DAY_BEFORE))
    prices.replace(
        stored_df.withColumn("close", lit(1.0)), {AS_OF: prices.fingerprint(AS_OF)}
    )

    assert collect_rows(audit_lake(lake)) == [
        (DAY_BEFORE, "economic_observations", 2, 2, "INTACT"),
        (DAY_BEFORE, "market_prices", 2, 4, "COUNT_DIFFERS"),
        (AS_OF, "economic_observations", 2, 2, "INTACT"),
        (AS_OF, "market_prices", 2, 2, "CONTENT_DIFFERS"),
    ]


def test_rebuild_from_raw_layer_reproduces_curated_data(spark, root):
    run_snapshot(make_sources(spark), root, AS_OF, NOON)
    for rebuild in (raw.rebuild_prices, raw.rebuild_observations):
        result = rebuild(Lake(spark, root), [AS_OF], NOON + minutes(5))[AS_OF]
        assert (result.status, result.row_count) == ("unchanged", 2)


def test_rebuild_revalidates_raw_files(spark, root):
    lake = Lake(spark, root)
    sources = make_sources(spark)
    raw.land_raw_prices(lake, sources.daily_bars, sources.symbol_scope, [AS_OF])
    # Deliberately corrupt one record.
    part_file = next(Path(lake.dataset("market_raw").folder(AS_OF)).glob("part-*"))
    filesystem.write_text(
        spark,
        str(part_file),
        part_file.read_text().replace('"low":5.0', '"low":-5.0', 1),
    )
    with pytest.raises(RunRefused, match="1 bad row"):
        raw.rebuild_prices(lake, [AS_OF])
    assert not Path(root, "curated").exists()


def test_large_raw_partition_is_gzipped_and_read_transparently(spark, root):
    def make_raw_df(as_of, row_count):
        return spark.range(row_count).select(
            lit(as_of).alias("as_of"), (col("id") / 2).alias("low")
        )

    dataset = DatePartitionedDataset(spark, root, "json", {"low": "double"})
    small_df = make_raw_df(DAY_BEFORE, 3)
    large_df = make_raw_df(AS_OF, 100_001)
    dataset.write_if_changed(small_df)
    dataset.write_if_changed(small_df.union(large_df))

    compressed_parts = [
        part_file.read_bytes()
        for part_file in Path(dataset.folder(AS_OF)).glob("part-*")
    ]
    decompressed = b"".join(map(gzip.decompress, compressed_parts))
    assert len(decompressed.splitlines()) == 100_001 and 4 * sum(
        map(len, compressed_parts)
    ) < len(decompressed)
    rerun_writes = dataset.write_if_changed(dataset.read([DAY_BEFORE, AS_OF]))
    assert [write.status for write in rerun_writes.values()] == [
        "unchanged",
        "unchanged",
    ]


def test_landing_raw_series_does_not_modify_sealed_snapshot(spark, root):
    sources = make_sources(spark)
    run_snapshot(sources, root, AS_OF)
    mtimes_before = get_file_mtimes(root)
    series_tables = (
        sources.series_vintages,
        sources.series_scope,
        sources.series_catalog,
    )
    raw.land_raw_series(Lake(spark, root), *series_tables, AS_OF)
    assert written(run_snapshot(sources, root, AS_OF)) == set()
    assert get_file_mtimes(root) == mtimes_before


def test_raw_layer_preserves_undeclared_response_columns(spark, tmp_path, root):
    write_tables(tmp_path, daily_bars=make_response("ACME", 1, [make_bar()]))
    responses = pq.read_table(tmp_path / "daily_bars.parquet").append_column(
        "Stock Splits", [[2.0]]
    )
    pq.write_table(responses, tmp_path / "daily_bars.parquet")
    stored_sources = SnapshotSources.from_tables(spark, str(tmp_path))
    run_snapshot(
        replace(make_sources(spark), daily_bars=stored_sources.daily_bars), root, AS_OF
    )
    assert [
        json.loads(line)["stock_splits"] for line in read_raw_lines(root, "yfinance")
    ] == [2.0]
