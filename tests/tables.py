"""Helpers for building feed directories in tests. All names, values and messages are synthetic."""

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.spreadsheets import build_single_sheet_xlsx
from troylake.schemas import QUOTES, SERIES, TABLE_SCHEMAS

LOADED = "2024-01-01"
FETCHED_AT = "2026-04-01"


def to_date(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def to_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def month(offset: int, start_year: int = 2020) -> str:
    """Return the ISO date of the first day of the month ``offset`` months into ``start_year``."""
    return date(start_year + offset // 12, offset % 12 + 1, 1).isoformat()


def source(source_id: str, role: str = "price", market_id: int = 1, **more) -> dict:
    row = {"source_id": source_id, "target_table": f"t_{source_id}", "provider": "Acme"}
    return row | {"feed_role": role, "market_id": market_id} | more


def make_quote(
    source_id: str, on: str | None, close: float | None, at: str = LOADED, **more
) -> dict:
    row = {"source_id": source_id, "quote_date": to_date(on), "close_price": close}
    return row | {"ingested_at": to_datetime(at)} | more


def make_observation(
    source_id: str, on: str | None, value: float | None, at: str = LOADED
) -> dict:
    row = {"source_id": source_id, "period_date": to_date(on), "obs_value": value}
    return row | {"ingested_at": to_datetime(at)}


def make_response(
    source_id: str,
    entries: Sequence[tuple | None] | None = None,
    error: str | None = None,
    attempt: int = 1,
    at: str = FETCHED_AT,
) -> dict:
    """Build a row for either response table from ``(date_text, value)`` entries."""
    history = entries and [
        entry
        and {"date_text": entry[0], "close_price": entry[1], "obs_value": entry[1]}
        for entry in entries
    ]
    row = {"source_id": source_id, "fetched_at": to_datetime(at), "attempt": attempt}
    return row | {"error_message": error, "bars": history, "points": history}


def make_log_entry(
    source_id: str, at: str, status: str = "SUCCESS", row_count: int = 0, **more
) -> dict:
    row = {
        "source_id": source_id,
        "target_table": f"t_{source_id}",
        "last_updated": to_datetime(at),
    }
    return row | {"row_count": row_count, "status": status} | more


def make_workbook(
    target_table: str, content: bytes | None, topic: str = "supply", **more
) -> dict:
    row = {
        "target_table": target_table,
        "file_path": f"in/{target_table}.xlsx",
        "market_id": 1,
    }
    return row | {"topic": topic, "file_bytes": content} | more


def to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def write_tables(folder: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Write every input table as a single Parquet file or as a directory of part files."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    for table_name in TABLE_SCHEMAS:
        rows = tables.get(table_name, [])
        path = folder / f"{table_name}.parquet"
        if files == 1:
            pq.write_table(to_arrow_table(table_name, rows), path)
            continue
        path.mkdir()
        for part in range(files):
            pq.write_table(
                to_arrow_table(table_name, rows[part::files]),
                path / f"part-{part}.parquet",
            )
    return str(folder)


def make_example_tables() -> dict[str, list[dict]]:
    """Build 2020 data for one market, small enough to verify by hand. Sources are named by role."""
    closes = {
        "price": {
            "01-02": 1490,
            "01-31": 1510,
            "02-03": 1600,
            "02-14": None,
            "03-02": 1550,
        }
        | {"04-01": 1700, "05-01": 1750, "06-01": 1800, "07-01": 1900, "07-02": 1938}
        | {"08-03": None},
        "etf": {"01-02": 140, "01-31": 150, "02-03": None},
        "dollar_index": {"01-02": 96, "01-03": None, "01-31": 98},
        "yield_10y": {"02-03": 1.5},
        "equity_index": {"01-02": 3250},
    }
    obs_values = {
        "real_rate": [0.5, 0.25, None, -0.5, -0.25, -1.0],
        "fx": [1.25, 1.25, 1.1, 1.0, 0.0, 1.6, None],
        "reserves": [1000, 1100, 1105, 1110, 1120, 600],
    }
    return {
        "feed_catalog": [source(role, role) for role in (*closes, *obs_values)],
        "daily_quotes": [
            *(
                make_quote(role, f"2020-{month_day}", x)
                for role in closes
                for month_day, x in closes[role].items()
            ),
            make_quote("dollar_index", "2019-12-31", 95),
        ],
        "macro_observations": [
            *(
                make_observation(role, month(n), x)
                for role in obs_values
                for n, x in enumerate(obs_values[role])
            ),
            make_observation("reserves", month(5), 540),
        ],
        "supply_plans": [{"plan_id": 1, "market_id": 1}],
    }


def make_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Build small tables with every known data quality issue in the feeds, plus extra edge cases."""
    rng = random.Random(seed)
    catalog = _make_dirty_catalog()
    quote_ids = [
        row["source_id"] for row in catalog if row["feed_role"] not in SERIES.roles
    ]
    series_ids = [
        row["source_id"] for row in catalog if row["feed_role"] not in QUOTES.roles
    ]
    # Include sources that land in the other feed type's table or are missing from the catalog.
    quote_ids = [*quote_ids, "fx/1", "stray"]
    series_ids = [*series_ids, "AU=F", "stray"]
    tables = {
        "feed_catalog": [*catalog, source("silent"), source("lone"), source("ancient")],
        "daily_quotes": _make_dirty_quotes(rng, quote_ids),
        "macro_observations": _make_dirty_observations(rng, series_ids),
        "quote_responses": _make_dirty_responses(rng, quote_ids),
        "series_responses": _make_dirty_responses(rng, series_ids),
        "ingestion_log": _make_dirty_log(rng, quote_ids),
        "text_quotes": _make_dirty_text_rows(rng),
        "workbooks": _make_dirty_workbooks(),
        "supply_plans": _make_dirty_supply_plans(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_dirty_catalog() -> list[dict]:
    driver_roles = [role for role in (*QUOTES.roles, *SERIES.roles) if role != "price"]
    edge_case_ids = [
        "AU=F",
        "au=f",
        "AU=F ",
        "^A/U.x",
        "Åu",
        "Ａu",
        "\U0001d400u",
        "",
        "frozen",
    ]
    return [
        *(source(source_id) for source_id in edge_case_ids),
        *(
            source(f"{role}/{n}", role, provider="Öko")
            for role in driver_roles
            for n in (1, 2)
        ),
        *(
            source(source_id, market_id=2**40, target_table="shared")
            for source_id in ("east", "west")
        ),
        *(source(f"{role}/far", role, 2**40) for role in driver_roles if role != "etf"),
        source("driverless", market_id=-3),
        source("miscased", "Price"),
    ]


def _random_load_time(rng: random.Random) -> str:
    late_load_times = [
        "2025-01-01",
        "2025-03-09 02:30",
        "2025-12-31 23:59:59.999999",
        "2026-03-01",
    ]
    return rng.choice(
        [*[LOADED] * 12, *late_load_times, "2026-03-31", "2026-04-01 06:00"]
    )


def _inject_data_errors(rng: random.Random, on: str, value: float) -> list[tuple]:
    """Return the raw records for one value, randomly corrupted, duplicated, revised or dropped."""
    value = rng.choice([value] * 60 + [None, None, 0.0, -value, 10 * value])
    record = (rng.choice([on] * 60 + [None]), value, _random_load_time(rng))
    revision = (
        on,
        value and value + 0.5,
        rng.choice([record[2], _random_load_time(rng)]),
    )
    return rng.choice([[record]] * 20 + [[], [record, record], [record, revision]])


def _make_dirty_quotes(rng: random.Random, source_ids: Sequence[str]) -> list[dict]:
    trend = [rng.gauss(0, 0.1) for _ in range(64)]
    rows = [
        make_quote("lone", "2021-05-05", 7.0),
        make_quote("undated", None, 7.0),
        *(
            make_quote("huge volumes", "2021-05-05", 7.0, volume=2**60 + n)
            for n in range(3)
        ),
        *(
            make_quote("wild volumes", "2021-05-05", 7.0, volume=n * (2**63 - 1))
            for n in (-1, 0, 1)
        ),
        *(
            make_quote("ancient", quote_date, 35.0)
            for quote_date in ("1582-10-10", "1899-12-31", "1969-12-31")
        ),
        *[make_quote("AU=F", "2022-06-15", 101.0)] * 400,
        *(
            make_quote("AU=F", "2022-06-16", 90.0 + n % 7, f"{LOADED} {n % 24:02d}")
            for n in range(300)
        ),
    ]
    for source_id in source_ids:
        for month_offset in range(rng.randrange(6), 64 - rng.randrange(6)):
            for day in rng.sample(
                [1, 15, 28], rng.choice([0, 1, 1, 2, 2, 2, 3, 3, 3, 3])
            ):
                price = 100 * math.exp(trend[month_offset] + rng.gauss(0, 0.02))
                price = (
                    100.1
                    if source_id == "frozen" and month_offset < 40
                    else round(price, 2)
                )
                quote_date = to_date(month(month_offset)).replace(day=day).isoformat()
                extra_fields = {
                    "open_price": rng.choice([price, None]),
                    "low_price": rng.choice([price - 1, None]),
                    "high_price": rng.choice([price + 1, None]),
                    "volume": rng.choice([None, 0, rng.randrange(2**40)]),
                }
                is_clean = source_id in ("frozen", "east", "west", "Åu", "au=f")
                records = (
                    [(quote_date, price, LOADED)]
                    if is_clean
                    else _inject_data_errors(rng, quote_date, price)
                )
                rows += [
                    make_quote(source_id, *record, **extra_fields) for record in records
                ]
    return rows


def _make_dirty_observations(
    rng: random.Random, source_ids: Sequence[str]
) -> list[dict]:
    rows = [
        make_observation(
            "stray", "2021-01-01", float(n // 9 % 3), f"{LOADED} 00:00:{n // 2:02d}"
        )
        for n in range(120)
    ]
    for source_id in source_ids:
        for month_offset in range(rng.randrange(8), 62 - rng.randrange(6)):
            value = 0.1 if 20 <= month_offset < 36 else round(rng.uniform(0.5, 3), 3)
            for day in (1, 15, 22) if source_id == "fx/1" else (1,):
                period_date = to_date(month(month_offset)).replace(day=day).isoformat()
                is_pegged = value == 0.1
                records = (
                    [(period_date, value)]
                    if is_pegged
                    else _inject_data_errors(rng, period_date, value)
                )
                rows += [make_observation(source_id, *record) for record in records]
    return rows


def _make_dirty_responses(rng: random.Random, source_ids: Sequence[str]) -> list[dict]:
    def make_history() -> list[tuple | None]:
        date_formats = ["{:.7}", "{}", "{} 00:00:00+09:00", "{}T23:59:59-11:00", "{}7"]
        entries = [
            (rng.choice(date_formats).format(month(n)), round(rng.uniform(1, 200), 1))
            for n in range(30)
        ]
        return [*entries, entries[0], None, (None, 1.0), ("2023-01-02", math.nan)]

    def make_random_response(source_id: str, at: str, attempt: int) -> dict:
        invalid_date = rng.choice(
            ["2021-02-30", "2021-13", " 2021-01-01", "2021-01 ", "2021", ""]
        )
        entries, error = rng.choice(
            [(make_history(), None)] * 4
            + [
                (None, "Timed out\n"),
                (make_history()[:3], " cut off "),
                ([], ""),
                (None, "Süd 503"),
            ]
            + [(None, None), ([], None), ([*make_history(), (invalid_date, 1.0)], None)]
        )
        return make_response(source_id, entries, error, attempt, at)

    return [
        make_random_response(source_id, fetched_at, attempt)
        for source_id in source_ids
        for fetched_at in rng.sample(
            [FETCHED_AT, "2026-04-02", "2026-04-03"], rng.choice([0, 0, 1, 3])
        )
        for attempt in rng.choice(
            [[1], [1, 2], [1, 2, 3], [1, 2, 3, 4], [2, 3], [0, 4]]
        )
    ]


def _make_dirty_log(rng: random.Random, source_ids: Sequence[str]) -> list[dict]:
    rows = [
        make_log_entry("AU=F", "2026-03-05", "FAILED", error_message='"Again"\r\né')
    ] * 200
    start = to_datetime("2026-03-01")
    for source_id in source_ids[:-4] + source_ids[-1:]:
        for _ in range(400 if source_id == "AU=F" else 12):
            logged_at = (start + timedelta(hours=rng.randrange(240))).isoformat()
            status = rng.choice(
                ["SUCCESS"] * 3 + ["FAILED"] * 6 + ["failed", "FAILED "]
            )
            rows.append(
                make_log_entry(source_id, logged_at, status, rng.randrange(200))
            )
    return rows


def _make_dirty_text_rows(rng: random.Random) -> list[dict]:
    valid_dates = ["2021-01-05", " 2021-01-06 ", "2021-02-28", "2020-02-29", None]
    invalid_dates = [
        "2021-02-29",
        "2021-1-5",
        "05/01/2021",
        "NaT",
        "",
        "2021-01-05\n",
        "2021-01",
    ]
    valid_numbers = [
        "7.",
        ".5",
        "-1e3",
        "+2.5E-2",
        " 12 ",
        "007",
        "NaN",
        "nAn",
        "1e999",
        None,
    ]
    infinities = ["inf", "-Infinity", "+INF"]
    invalid_numbers = [
        "1,204.5",
        "3.2d",
        "0x1p3",
        "１",
        "",
        ".",
        "1e",
        "\t1",
        "1\n",
        "-nan",
        "n/a",
        "1_0",
    ]
    numbers = valid_numbers * 12 + infinities + invalid_numbers
    return [
        {
            "source_id": f"text/{rng.randrange(12)}",
            "date_text": rng.choice(valid_dates * 8 + invalid_dates),
            **{
                column: rng.choice(numbers)
                for column in TABLE_SCHEMAS["text_quotes"].names[2:]
            },
        }
        for _ in range(1500)
    ]


def _make_dirty_workbooks() -> list[dict]:
    quarters = [f"2021-Q{quarter}" for quarter in range(1, 5)]
    supply_xlsx = build_single_sheet_xlsx(
        ["Output"], ["Item", 2021, "2022"], ["North", 10, 11], ["Total", 10, 11]
    )
    return [
        make_workbook("supply", supply_xlsx),
        make_workbook(
            "demand",
            build_single_sheet_xlsx(["Item", *quarters], ["Coins", 1, 2, 3, "2.5"]),
            "demand",
        ),
        make_workbook(
            "held",
            build_single_sheet_xlsx(["Item", "2021-07"], ["Bank", 5]),
            "holdings",
        ),
        make_workbook("blank", build_single_sheet_xlsx()),
        make_workbook("no tab", supply_xlsx, sheet_name="data"),
        make_workbook("missing", None),
        make_workbook("cut off", supply_xlsx[:200]),
    ]


def _make_dirty_supply_plans(rng: random.Random) -> list[dict]:
    return [
        {
            "plan_id": plan_id,
            "market_id": rng.choice([1, 2**40, 99]),
            "region_or_country": rng.choice(["North", " north", "", None]),
            "first_year": rng.choice([2015, 2021, 2027, None]),
            "last_year": rng.choice([2009, 2021, 2030, None]),
            "base_tonnes": rng.choice([0.0, 120.5, None]),
            "step_tonnes": rng.choice([-4000.0, 2.25, None]),
        }
        for plan_id in range(24)
    ]
