import pytest

from quotelake.cli import API_KEY_VARIABLE, main
from tests.fake_providers import API_KEY

SCOPE_YAML = """
market:
  symbols:
    - {symbol: ON, sector: Tools}
    - symbol: acme
economics:
  series:
    - {series_id: RATE, description: A rate}
"""


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, checks its exit status, and returns its output."""

    def run_command(command_line, status=0):
        assert main(command_line.split()) == status
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def scope(tmp_path):
    (tmp_path / "scope.yml").write_text(SCOPE_YAML)
    return tmp_path / "scope.yml"


def test_batch_pipeline_end_to_end(run, root, scope, monkeypatch):
    client_args = "--bar-client tests.fake_providers:bars --series-client tests.fake_providers:series"
    snapshot_command = f"snapshot {client_args} --scope {scope} --output-root {root} --as-of 2026-09-25"
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    assert API_KEY_VARIABLE in run(snapshot_command, status=1)
    monkeypatch.setenv(API_KEY_VARIABLE, API_KEY)

    assert run(snapshot_command).count("written") == 5
    assert "ready (4 prices, 1 observations)" in run(
        f"verify --bucket {root} --dates 2026-09-25"
    )
    assert "ABSENT" in run(
        f"verify --bucket {root} --dates 2026-09-24 2026-09-25", status=1
    )
    assert run(f"audit --output-root {root}").count("INTACT") == 2
    assert (
        run(f"rebuild --output-root {root} --dates 2026-09-25").count("unchanged") == 2
    )


def test_partially_failed_backfill_writes_valid_dates(run, root, odd_dir):
    date_args = "--first 2026-09-24 --last 2026-09-27"
    output = run(
        f"backfill --data-dir {odd_dir} --output-root {root} {date_args}", status=1
    )
    assert "1 of 2 date(s) were refused" in output
    run(f"verify --bucket {root} --dates 2026-09-25")


def test_merges_histories_since_given_date(run, root, odd_dir):
    output = run(f"merge --data-dir {odd_dir} --output-root {root} --since 2026-09-24")
    assert output.count("holds 1 date(s)") == 2


def test_streaming_pipeline_end_to_end(run, tmp_path, root, scope):
    topic_args = f"{tmp_path}/topics --topic bars"
    source_args = f"--bar-client tests.fake_providers:bars --scope {scope}"
    assert "sent 2 messages" in run(
        f"publish {source_args} --destination {topic_args} --bars-per-symbol 1"
    )
    run(f"ingest --source {topic_args} --output-root {root} --trigger drain")

    output = run(f"inspect --output-root {root}")
    assert "2 accepted" in output and "0 quarantined" in output
    assert "accepted-market-prices" in run(f"progress --output-root {root}")
    run(f"replay --output-root {root}")
    assert "1 of 1" in run(f"compact --output-root {root}")
    view_args = f"--source {topic_args} --output-root {tmp_path}/view --scope {scope} --trigger drain"
    assert "Tools" in run(f"watch sector-turnover {view_args}")


def test_query_writes_results_to_parquet(spark, run, root, odd_dir):
    run(f"query bars.missing_symbols --data-dir {odd_dir} --output {root}")
    assert [row.symbol for row in spark.read.parquet(root).collect()] == ["DUSK"]


def test_verify_reports_date_missing_from_manifest_table(run, odd_dir):
    output = run(
        f"verify --data-dir {odd_dir} --bucket new --dates 2026-09-25", status=1
    )
    assert "new is not ready: 2026-09-25 ABSENT" in output


def test_load_files_reports_invalid_file_and_loads_valid_file(
    spark, run, tmp_path, root
):
    (tmp_path / "good.csv").write_text(
        "Date,Open,High,Low,Close,Volume\n2026-09-22,2,3,1,2,70"
    )
    (tmp_path / "bad.json").write_text("{")
    file_args = (
        f"--bars {tmp_path}/good.csv acme 1d --series {tmp_path}/bad.json 2026-09-25"
    )
    output = run(f"load-files {file_args} --output-root {root}", status=1)
    assert any("EMPTY" in line and "bad.json" in line for line in output.splitlines())
    assert (
        spark.read.parquet(f"{root}/curated/imported_prices").first().symbol == "ACME"
    )


def test_commands_handle_empty_tables(run, tmp_path, empty_dir):
    lake_args = f"--data-dir {empty_dir} --repairs {tmp_path}/repairs"
    run(f"audit-versions {lake_args}")
    run(f"restore {lake_args}")
    run(f"warehouse {lake_args} --output-root {tmp_path}/warehouse")
    (tmp_path / "accepted/market_prices").mkdir(parents=True)
    path_args = f"--output-root {tmp_path} --destination {tmp_path}"
    assert "nothing to publish" in run(
        f"republish --data-dir {empty_dir} {path_args}", status=1
    )
