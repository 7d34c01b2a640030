"""Test that results are unchanged when shuffle output is lost and recomputed."""

import pytest

from tests.comparing import assert_same_rows
from troylake.queries.registry import QUERIES

# These queries split or slice their rows, so a nondeterministic retry would drop or duplicate some.
EXECUTOR_LOSS_QUERIES = [
    "stage_prices",
    "min_max_normalize",
    "daily_price_eur",
    "percent_change",
    "period_daily_prices",
    "ingestion_history",
    "valuation_without_lookahead",
]


def simulate_shuffle_output_loss(spark, first_shuffle_id: int) -> int:
    """Simulate executor loss by unregistering each shuffle's first map output.

    Applies to shuffles from ``first_shuffle_id`` onward and returns the number affected.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffle_ids = range(first_shuffle_id, next_shuffle_id(spark))
    materialized_ids = [
        shuffle_id
        for shuffle_id in shuffle_ids
        if tracker.getNumAvailableOutputs(shuffle_id) > 0
    ]
    for shuffle_id in materialized_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
    return len(materialized_ids)


def next_shuffle_id(spark) -> int:
    return spark.sparkContext._jsc.sc().newShuffleId()


@pytest.mark.parametrize("name", EXECUTOR_LOSS_QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(strained, messy_folder, name):
    result_df = QUERIES[name](strained, messy_folder)
    first_shuffle_id = next_shuffle_id(strained)
    baseline_rows = result_df.collect()
    assert simulate_shuffle_output_loss(strained, first_shuffle_id) > 0
    assert_same_rows(result_df.collect(), baseline_rows)
