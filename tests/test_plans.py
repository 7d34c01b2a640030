"""Test the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from tests.tables import to_date, make_quote, source, write_tables
from troylake.jobs import build
from troylake.plans import marts, monthly
from troylake.plans.staging import MODELS, RoleModel
from troylake.queries import dashboard, quality, research, series, staging
from troylake.queries.registry import QUERIES
from troylake.runtime.session import setting
from troylake.schemas import QUOTES
from troylake.sources.feeds import Feeds
from troylake.storage.warehouse import Warehouse

# Queries that write are excluded because their plan is just a scan of the persisted output.
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__
    in {module.__name__ for module in (staging, series, research, dashboard)}
    or name.startswith(("check_", "ingestion_"))
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, run=False):
        if run:
            df.collect()
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_final_plan_tree(plan):
    """Return the final operator tree, without operator details or the initial pre-AQE plan."""
    return re.split(r"\n\+- == Initial Plan ==|\n\n", plan)[0]


def find_table_scans(table, plan):
    """Return the details of each scan of ``table`` in the final plan."""
    node_ids = re.findall(r"Scan parquet [\w.]* ?\((\d+)\)", get_final_plan_tree(plan))
    matches = (
        re.search(rf"^\({n}\) Scan.*?\n\n", plan, re.DOTALL | re.MULTILINE)
        for n in node_ids
    )
    return [match[0] for match in matches if table in match[0]]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cross_join_row_udf_or_unpartitioned_window(
    strained, messy_folder, plan_of, name
):
    plan = plan_of(QUERIES[name](strained, messy_folder))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    unpartitioned = re.findall(
        r"windowspecdefinition\((?:specifiedw|(\S+)#\w+ (?:ASC|DESC))", plan
    )
    # A global rank takes a running sum of slice sizes, which is safe as the slice count is bounded.
    assert unpartitioned == (["_slice"] if name == "ingestion_history" else [])


@pytest.mark.parametrize(
    "name", [name for name in READ_ONLY_QUERIES if re.search("corr|valuation", name)]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, messy_folder, capsys, name):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        QUERIES[name](spark, messy_folder).explain("codegen")
    method_bytes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_bytes)) < 8000


def test_small_catalog_is_broadcast_and_columns_are_pruned(
    spark, messy_folder, plan_of
):
    plan = plan_of(staging.stage_prices(spark, messy_folder))
    (scan,) = find_table_scans("daily_quotes", plan)
    assert "hashpartitioning" not in plan
    assert (
        "ReadSchema: struct<source_id:string,quote_date:date,close_price:double>"
        in scan
    )
    assert "IsNotNull(close_price)" in scan


@pytest.mark.parametrize(
    "name", [name for name in MODELS if isinstance(MODELS[name], RoleModel)]
)
def test_staging_date_filter_is_pushed_down_to_single_scan_without_broadcasts(
    strained, messy_folder, plan_of, name
):
    kind = MODELS[name].kind
    (date_col,) = (
        column
        for column, source_col in MODELS[name].columns.items()
        if source_col == kind.date
    )
    plan = plan_of(
        QUERIES[name](strained, messy_folder).where(f"{date_col} >= '2020-01-01'")
    )
    (scan,) = find_table_scans(kind.table, plan)
    assert "Broadcast" not in plan
    assert f"GreaterThanOrEqual({kind.date},2020-01-01)" in scan


def test_expanded_supply_plans_are_not_broadcast(feeds_of, plan_of):
    plans = [
        {"plan_id": n, "market_id": n, "first_year": 1, "last_year": 9999}
        for n in range(999)
    ]
    feeds = feeds_of(supply_plans=plans)
    estimate_df = MODELS["stage_supply_estimate"].frame(feeds.read)
    df = marts.supply_vs_price(
        feeds.catalog, monthly.totals(feeds.quotes, QUOTES), estimate_df
    )
    tree = get_final_plan_tree(plan_of(df))
    assert (tree.count("SortMergeJoin"), tree.count("BroadcastExchange")) == (1, 1)


def test_supply_demand_balance_pushes_down_topic_filter(spark, messy_folder, plan_of):
    (scan,) = find_table_scans(
        "workbooks", plan_of(QUERIES["supply_demand_balance"](spark, messy_folder))
    )
    assert "In(topic, [demand,supply])" in scan


def test_daily_prices_filter_to_instruments_before_ranking(
    spark, messy_folder, plan_of
):
    tree = get_final_plan_tree(
        plan_of(dashboard.period_daily_prices(spark, messy_folder))
    )
    assert re.search(r"Window .*Exchange .*BroadcastHashJoin LeftSemi", tree, re.DOTALL)


def test_published_view_uses_skew_join_for_hot_source(spark, tmp_path, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    quotes = [make_quote("AU", "2020-01-01", float(n)) for n in range(3000)]
    folder = write_tables(
        tmp_path, files=3, feed_catalog=[source("AU")], daily_quotes=quotes
    )

    warehouse = Warehouse.scratch(session)
    build.register_sources(warehouse, Feeds(session, folder))
    build.publish_staging(warehouse)
    assert "skew=true" in plan_of(warehouse.models.table("stage_prices"), run=True)


def test_duplicate_dates_are_counted_after_one_shuffle_scaled_to_table_size(
    spark, folder_of, plan_of
):
    def count_shuffle_partitions(n_rows):
        quotes = [make_quote(f"S{n}", "2020-01-01", n / 7) for n in range(n_rows)]
        with setting(spark, "spark.sql.files.maxPartitionBytes", "4k"):
            plan = plan_of(quality.check_unique(spark, folder_of(daily_quotes=quotes)))
        assert get_final_plan_tree(plan).count("Exchange") == 2
        assert not re.search(r"Exchange .*\n.*HashAggregate", get_final_plan_tree(plan))
        return int(
            re.search(
                r"hashpartitioning\(source_id#\d+, quote_date#\d+, (\d+)\)", plan
            )[1]
        )

    assert count_shuffle_partitions(20_000) > 5 * count_shuffle_partitions(2_000)


def test_period_filter_is_pushed_down_to_every_scan(strained, messy_folder, plan_of):
    scans = find_table_scans(
        "daily_quotes", plan_of(dashboard.period_daily_prices(strained, messy_folder))
    )
    assert scans and all(
        "GreaterThanOrEqual(quote_date,2019-03-15)" in scan for scan in scans
    )


def test_period_filter_prunes_market_summary_partitions(spark, messy_folder, plan_of):
    plan = plan_of(
        dashboard.period_overview(spark, messy_folder, to_date("2021-01-01"), None)
    )
    (summary_scan,), (index_scan,) = find_table_scans(
        "market_summary", plan
    ), find_table_scans("valuation_index", plan)
    assert re.search(r"PartitionFilters: .*month#\d+ >= 2021-01-01", summary_scan)
    assert "GreaterThanOrEqual(month,2021-01-01)" in index_scan


def unstored_drivers(spark, folder):
    feeds = Feeds(spark, folder)
    return marts.market_drivers(feeds.catalog, monthly.totals(feeds.quotes, QUOTES))


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (unstored_drivers, 1),
        (research.valuation_as_of, 1),
        (research.driver_correlations, 1),
        (research.daily_rolling_correlation, 1),
        (series.approx_feed_coverage, 1),
        (quality.check_references, 1),
        (quality.staging_quality_report, 1),
    ],
)
def test_daily_quotes_scan_count(spark, messy_folder, plan_of, query, scans):
    assert (
        len(
            find_table_scans(
                "daily_quotes", plan_of(query(spark, messy_folder), run=True)
            )
        )
        == scans
    )


def test_latest_rows_applies_window_group_limit_before_shuffle(
    spark, messy_folder, plan_of
):
    tree = get_final_plan_tree(plan_of(series.latest_rows(spark, messy_folder)))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", tree)


def test_fetch_validation_prunes_nested_measure_fields(spark, messy_folder, plan_of):
    (scan,) = find_table_scans(
        "quote_responses", plan_of(QUERIES["resilient_ingest"](spark, messy_folder))
    )
    assert "bars:array<struct<date_text:string>>" in scan
