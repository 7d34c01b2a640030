"""Test that every query matches its reference SQL on sample, messy and empty tables.

The messy tables use the ``strained`` session, which splits hot keys and disables broadcast joins.
Queries without reference SQL are only smoke-tested on each input; their values are tested elsewhere.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from troylake.queries.registry import QUERIES, plain_sql

NETWORK_QUERIES = ["live_provider_fetch"]
EMPTY_INPUT_RESULTS = {"approx_feed_coverage": [("all", None, 0, 0, 0)]}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def outcomes(request, spark, strained, messy_folder, empty_folder):
    """Yield a future per selected query, run concurrently because one query leaves cores idle."""
    if request.param == "sample":
        session, folder = spark, str(request.getfixturevalue("sample_data") / "sf0.01")
    elif request.param == "messy":
        session, folder = strained, messy_folder
    else:
        session, folder = spark, empty_folder

    def check_query(name):
        result_df = QUERIES[name](session, folder)
        reference_sql = plain_sql(name)
        if reference_sql is not None:
            assert_matches_sql(result_df, folder, reference_sql)
        elif request.param == "empty" and name == "model_catalog":
            assert [row.row_count for row in result_df.collect()] == [0] * 75
        elif request.param == "empty":
            assert result_df.collect() == EMPTY_INPUT_RESULTS.get(name, [])
        else:
            assert result_df.collect() != []

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    selected_names = [
        case["name"] for case in cases if case["outcomes"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_query, name) for name in selected_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in NETWORK_QUERIES]
)
def test_query(outcomes, name):
    outcomes[name].result()
