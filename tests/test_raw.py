"""Test raw spreadsheet and text ingestion. The corrupt files and malformed values are synthetic."""

import math
import random

import pytest

from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.spreadsheets import build_sheet_xml, build_xlsx, build_single_sheet_xlsx
from tests.tables import to_date, make_response, source, make_workbook
from troylake.queries import raw
from troylake.queries.registry import plain_sql
from troylake.sources.feeds import Feeds
from troylake.sources.text import MalformedValueError, cast_to_positional_text

TWO_SHEET_XLSX = build_xlsx(
    {"First": build_sheet_xml([["one"]]), "Second": build_sheet_xml([["two"]])}
)


def test_workbook_scan_pads_ragged_rows_and_skips_bad_files(spark, folder_of):
    ragged_xlsx = build_single_sheet_xlsx([], [None, "b"], [], [*[None] * 26, 27], [""])
    folder = folder_of(
        workbooks=[
            make_workbook("ragged", ragged_xlsx),
            make_workbook("empty", build_single_sheet_xlsx([""])),
            make_workbook("missing", None),
            make_workbook("cut off", ragged_xlsx[:-40]),
            make_workbook("web page", b"<html>Please sign in</html>"),
            make_workbook("no tab", ragged_xlsx, sheet_index=3),
        ]
    )
    blank_row = [None] * 27
    grid = [blank_row, [None, "b", *blank_row[2:]], blank_row, [*blank_row[1:], "27"]]
    actual = sorted(raw.workbook_scan(spark, folder).collect())
    assert actual == [("ragged", row_no, cells) for row_no, cells in enumerate(grid, 1)]

    reasons = {
        row[0]: row.skip_reason
        for row in raw.skipped_workbooks(spark, folder).collect()
    }
    assert {name: reason.partition(" (")[0] for name, reason in reasons.items()} == {
        "missing": "Missing file",
        "cut off": "Unreadable file",
        "web page": "Unreadable file",
        "no tab": "No sheet at position 3",
    }


def test_workbook_scan_round_trips_random_grids(spark, folder_of):
    rng = random.Random(7)
    cell_values = [None, None, " a ", "<&>", "1.50", "Ünï\n\U0001d400"]
    grids = {}
    for file_no in range(40):
        width = rng.randint(1, 60)
        rows = [rng.choices(cell_values, k=width) for _ in range(rng.randint(0, 300))]
        grids[f"file {file_no}"] = [*rows, ["last"] * width]
    folder = folder_of(
        workbooks=[
            make_workbook(name, build_single_sheet_xlsx(*rows))
            for name, rows in grids.items()
        ]
    )
    expected = [
        (name, *row) for name, rows in grids.items() for row in enumerate(rows, 1)
    ]
    assert_same_rows(raw.workbook_scan(spark, folder), expected)


def test_unpivot_keeps_numeric_cells_with_valid_item_and_period(spark, folder_of):
    sheet = build_single_sheet_xlsx(
        ["Title", 2020],
        [" Item ", "2021 ", "2021-Q3", "2021-07", "2021-13", "Note"],
        [" North ", 1, " 2.5 ", "1e2", 4, 5],
        ["North", "nan", "inf", "1,2"],
        ["Total", 1, 2, 3],
        [None, 1],
        ["  ", 1],
        ["Item", 2022],
    )
    folder = folder_of(
        workbooks=[
            make_workbook("w", sheet),
            make_workbook("headless", build_single_sheet_xlsx(["a", 1])),
        ]
    )
    assert_same_rows(
        raw.sheet_unpivot(spark, folder).drop("target_table", "market_id", "topic"),
        [
            (3, 1, "North", "year", to_date("2021-01-01"), 1.0),
            (3, 2, "North", "quarter", to_date("2021-07-01"), 2.5),
            (3, 3, "North", "month", to_date("2021-07-01"), 100.0),
            (8, 1, "Item", "year", to_date("2021-01-01"), 2022.0),
        ],
    )


def test_balance_requires_supply_and_four_quarters_of_demand(spark, folder_of):
    quarters = [f"2021-Q{quarter}" for quarter in (1, 2, 3, 4)]
    supply = build_single_sheet_xlsx(
        ["Item", 2021, 2022, "2021-Q1"], ["North", 10, 20, 99]
    )
    demand = build_single_sheet_xlsx(
        ["Item", *quarters, "2022-Q1", "2030-Q1", 2021], ["Coins", *range(1, 8)]
    )
    folder = folder_of(
        workbooks=[
            make_workbook("a", supply),
            make_workbook("b", supply),
            make_workbook("c", demand, "demand"),
        ],
        supply_plans=[{"plan_id": 1, "market_id": 1}],
    )
    assert_same_rows(
        raw.supply_demand_balance(spark, folder),
        [
            (1, 2021, 20.0, 10.0, 4, 10.0, 3720.0),
            (1, 2022, 40.0, 5.0, 1, None, 3740.0),
            (1, 2030, None, 6.0, 1, None, None),
        ],
    )


def test_cast_to_positional_text_accepts_arbitrary_columns(spark):
    df = spark.createDataFrame(
        [(1, 0.1 + 0.2, math.nan, to_date("2020-01-02"), "nan")],
        ["id", "a.b", "c`d", "e", "f"],
    )
    (row,) = cast_to_positional_text(df, keep=["id"]).collect()
    expected_values = ["0.30000000000000004", None, "2020-01-02", "nan"]
    assert row.asDict() == {"id": 1} | {
        f"col_{i}": text for i, text in enumerate(expected_values)
    }


def test_series_round_trip_through_text_landing(spark, any_folder):
    landed_df = raw.raw_positional_landing(spark, any_folder)
    parsed_df = landed_df.withColumn("col_3", landed_df.col_3.cast("double"))
    expected = run_sql(any_folder, plain_sql("series_frames_as_sent"))
    assert to_sorted_rows(parsed_df) == to_sorted_rows(expected) != []


def test_quotes_round_trip_through_text_landing(spark, any_folder):
    landed_df = raw.raw_quote_landing(spark, any_folder)
    price_cols = set(landed_df.columns[3:]) - {"volume_text"}
    parsed_df = landed_df.withColumns(
        {name: landed_df[name].cast("double") for name in price_cols}
    )
    expected = run_sql(any_folder, plain_sql("quote_frames_as_sent"))
    assert to_sorted_rows(parsed_df) == to_sorted_rows(expected) != []


def test_both_loaders_report_status_of_every_input(spark, folder_of):
    points = [("2020-01", 1.0), ("soon", 2.0)]
    responses = [
        make_response("good", points[:1]),
        make_response("good", error="503", at="2026-04-02"),
        make_response("misdated", points),
        make_response("empty", []),
        make_response("retried", error="503"),
        make_response("retried", points[:1], attempt=2),
    ]
    folder = folder_of(
        feed_catalog=[
            source(name, "crude_oil")
            for name in {row["source_id"] for row in responses}
        ],
        quote_responses=responses,
        series_responses=responses,
        workbooks=[
            make_workbook("held", build_single_sheet_xlsx(["a", "b"]), "holdings"),
            make_workbook("blank", build_single_sheet_xlsx()),
            make_workbook("missing", None),
            make_workbook("broken", b"PK"),
        ],
    )
    common_rows = [
        ("workbook", "blank", "LOADED", 0, 0),
        ("workbook", "broken", "FAILED", 0, 0),
    ]
    assert_same_rows(
        raw.workbook_and_quote_load(spark, folder),
        [
            *common_rows,
            ("workbook", "held", "LOADED", 1, 2),
            ("workbook", "missing", "FAILED", 0, 0),
            ("quotes", "good", "LOADED", 1, 9),
            *(
                ("quotes", name, "FAILED", 0, 0)
                for name in ("misdated", "empty", "retried")
            ),
        ],
    )
    assert_same_rows(
        raw.series_and_workbook_load(spark, folder),
        [
            *common_rows,
            ("workbook", "missing", "MISSING", 0, 0),
            ("series", "good", "LOADED", 1, 5),
            ("series", "misdated", "LOADED", 2, 5),
            ("series", "empty", "EMPTY", 0, 0),
            ("series", "retried", "FAILED", 0, 0),
        ],
    )


def test_typed_and_malformed_row_counts_sum_to_input_count(spark, any_folder):
    output_dfs = (
        query(spark, any_folder)
        for query in (raw.typed_projection, raw.malformed_quotes)
    )
    input_df = Feeds(spark, any_folder).read("text_quotes")
    assert sum(df.count() for df in output_dfs) == input_df.count()


def test_malformed_rows_are_quarantined_intact_or_raise_in_strict_mode(
    spark, folder_of
):
    rows = [
        {"source_id": "good", "date_text": " 2020-01-02 ", "close_text": "7."},
        {
            "source_id": "bad",
            "date_text": "NaT",
            "close_text": "1",
            "volume_text": "1,204",
        },
    ]
    folder = folder_of(text_quotes=rows)
    valid_df = raw.typed_projection(spark, folder).select(
        "source_id", "quote_date", "close_price"
    )
    assert valid_df.collect() == [("good", to_date("2020-01-02"), 7.0)]
    for quarantine_df in (
        spark.table("quarantined_quotes"),
        raw.malformed_quotes(spark, folder),
    ):
        rejected_df = quarantine_df.select("close_text", "malformed_columns")
        assert rejected_df.collect() == [("1", ["date_text", "volume_text"])]
    with pytest.raises(MalformedValueError, match="date_text, volume_text"):
        raw.typed_projection(spark, folder, strict=True)
