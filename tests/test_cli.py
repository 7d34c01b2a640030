"""End-to-end CLI tests, from an empty directory to a dashboard, using a fake provider endpoint."""

import json
import sys

import pyarrow.parquet as pq
import pytest

from tests.spreadsheets import build_single_sheet_xlsx
from tests.tables import to_arrow_table, month, make_quote, make_example_tables
from troylake.cli import main
from troylake.queries.registry import QUERIES
from troylake.sources.starter import GOLD_SOURCES


@pytest.fixture
def run(spark, warehouse, tmp_path_factory):
    """Return a function that runs a command against a fresh warehouse and reads its output."""

    def run_command(feeds_dir, *args):
        output_path = str(tmp_path_factory.mktemp("output") / "rows")
        assert (
            main([*args, *places(feeds_dir, warehouse), "--output", output_path]) == 0
        )
        return spark.read.parquet(output_path)

    return run_command


def places(feeds_dir, warehouse):
    return [
        "--feeds",
        str(feeds_dir),
        "--warehouse",
        str(warehouse.root),
        "--name",
        warehouse.name,
    ]


def test_init_refresh_and_dashboard_end_to_end(run, tmp_path):
    feeds_dir = tmp_path / "feeds"
    provider_dir = tmp_path / "site"
    for source_index, (source_id, *_, role) in enumerate(GOLD_SOURCES):
        values = [10.0 + (n * n + source_index) % 7 for n in range(6)]
        entries = [
            {"date_text": month(n), "close_price": value, "obs_value": value}
            for n, value in enumerate(values)
        ]
        if role != "crude_oil":
            (provider_dir / source_id).parent.mkdir(parents=True, exist_ok=True)
            (provider_dir / source_id).write_text(json.dumps({"entries": entries}))

    assert [main(["init", "--feeds", str(feeds_dir)]) for _ in range(2)] == [0, 1]
    report_df = run(
        feeds_dir,
        "refresh",
        "--strict",
        "--url",
        provider_dir.as_uri() + "/{source_id}",
    )
    assert report_df.where("passed").count() == 38

    (kpis,) = run(feeds_dir, "dashboard", "kpis", "--instrument", "GC=F").collect()
    assert (kpis.latest_price, kpis.price_change_pct) == pytest.approx((10.0, -100 / 3))
    assert 0 < kpis.latest_score < 100
    assert run(feeds_dir, "dashboard", "health").where("source_id IS NULL").first()[
        1:
    ] == (9, 1, False)
    assert run(feeds_dir, "dashboard", "overview", "--start", "2020-02-02").count() == 4
    assert (
        run(feeds_dir, "dashboard", "daily_prices", "--end", "2020-02-01").count() == 2
    )
    assert run(feeds_dir, "dashboard", "supply", "--instrument", "other").count() == 0
    expected_counts = {
        "date_bounds": 1,
        "price_chart": 6,
        "drivers": 12,
        "supply": 1,
        "history": 9,
    }
    assert {
        panel: run(feeds_dir, "dashboard", panel).count() for panel in expected_counts
    } == expected_counts


def test_batch_load_and_stream_commands(run, folder_of, tmp_path):
    feeds_dir = folder_of(**make_example_tables())
    assert run(feeds_dir, "build").count() == 15
    assert run(feeds_dir, "catch-up").count() == 4
    assert run(feeds_dir, "load-lake", "--lake", str(tmp_path / "lake")).count() == 8

    (tmp_path / "mines.xlsx").write_bytes(build_single_sheet_xlsx(["a", "b"]))
    report_df = run(feeds_dir, "load-raw", "series", "--workbooks", str(tmp_path))
    assert report_df.collect() == [("workbook", "mines", "LOADED", 1, 2, None)]

    (tmp_path / "daily_quotes").mkdir()
    new_quotes = to_arrow_table(
        "daily_quotes", [make_quote("price", "2020-01-01", 3.0)]
    )
    pq.write_table(new_quotes, tmp_path / "daily_quotes" / "new.parquet")
    tiles_df = run(feeds_dir, "stream", "price_tiles", "--arrivals", str(tmp_path))
    assert tiles_df.first().latest_price == 3


def test_valuation_stream_bootstraps_from_batch_build(run, folder_of, tmp_path):
    feeds_dir = folder_of(**make_example_tables())
    run(feeds_dir, "build")
    late_quotes = [make_quote("price", "2020-02-20", 1400.0)]
    for table_name, rows in (("daily_quotes", late_quotes), ("macro_observations", [])):
        (tmp_path / table_name).mkdir()
        pq.write_table(
            to_arrow_table(table_name, rows), tmp_path / table_name / "new.parquet"
        )
    assert (
        run(feeds_dir, "stream", "valuation", "--arrivals", str(tmp_path)).count() == 3
    )
    assert (
        run(feeds_dir, "describe").where("model = 'valuation_index'").first().row_count
        == 3
    )


def test_recover_and_load_workbooks_from_manifest(
    run, folder_of, warehouse, tmp_path, capsys
):
    assert (
        run(folder_of(**make_example_tables()), "recover")
        .where("outcome = 'NO_REPLY'")
        .count()
        == 8
    )

    (tmp_path / "a.xlsx").write_bytes(build_single_sheet_xlsx(["cell"]))
    entries = [{"target_table": name, "file_path": f"{name}.xlsx"} for name in "ab"]
    (tmp_path / "manifest.json").write_text("\n".join(map(json.dumps, entries)))
    workbook_args = [
        "--workbooks",
        str(tmp_path),
        "--manifest",
        str(tmp_path / "manifest.json"),
    ]
    assert main(["load-workbooks", *places(None, warehouse)[2:], *workbook_args]) == 0
    stdout = capsys.readouterr().out
    assert "a| LOADED" in stdout and "b|MISSING" in stdout


def test_daily_task_can_run_individually(folder_of, warehouse, capsys):
    daily_args = [
        "daily",
        *places(folder_of(), warehouse),
        "--retry-seconds",
        "0",
        "--task",
    ]
    assert main([*daily_args, "ingest_quotes"]) == 0
    assert "ingest_series: not run\ningest_quotes: SUCCESS" in capsys.readouterr().out
    assert main([*daily_args, "validate"]) == 1


def test_dashboard_reports_missing_model_before_first_build(
    folder_of, warehouse, capsys
):
    assert main(["dashboard", "supply", *places(folder_of(), warehouse)]) == 1
    assert "'supply_vs_price' is missing" in capsys.readouterr().err


def test_live_refresh_requires_optional_dependencies(
    folder_of, warehouse, monkeypatch, capsys
):
    monkeypatch.setitem(sys.modules, "yfinance", None)
    assert main(["refresh", *places(folder_of(), warehouse), "--live"]) == 1
    assert "troylake[live]" in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(spark, folder_of, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert (
        main(
            [
                "query",
                "price_date_bounds",
                "--feeds",
                folder_of(**make_example_tables()),
            ]
        )
        == 0
    )
    assert "price|2020-01-02|2020-07-02" in capsys.readouterr().out
