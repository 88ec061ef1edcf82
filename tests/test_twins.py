"""Tests that every job with an exact result returns the same rows as its reference SQL query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from sirengrid import sql_twins
from sirengrid.jobs import JOBS
from sirengrid.runtime import BROADCAST_LIMIT, RANGE_LIMIT
from tests.support import assert_matches_reference, get_physical_plan, settings

EXACT_JOBS = [name for name in JOBS if sql_twins.has_sql_equivalent(name)]

# Lower the size thresholds to force the code paths used for large inputs.
LARGE_DATA_CONF = {
    BROADCAST_LIMIT.setting: 0,
    RANGE_LIMIT.setting: 600,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def checks():
    """Yield comparison futures keyed by test ID and the thread pool that runs them concurrently."""
    pool = ThreadPoolExecutor(6)
    yield {}, pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def compare(spark, checks, request):
    """Compare the job with its reference SQL. A test's first case submits all its cases to the pool."""
    futures, pool = checks

    def run_comparison(name, data_dir):
        result = JOBS[name](spark, data_dir)
        assert_matches_reference(result, name, data_dir)
        return result

    def submit_and_wait(data_dir):
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(
                    run_comparison, case.callspec.params["name"], data_dir
                )
        return futures[request.node.nodeid].result()

    return submit_and_wait


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_sample_data(compare, sample_dir, name):
    plan = get_physical_plan(compare(sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan), name


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_reference_on_edge_cases(compare, odd_dir, name):
    assert not compare(odd_dir).isEmpty(), name


@pytest.mark.parametrize(
    "name", [name for name in EXACT_JOBS if name != "input_profile"]
)
def test_matches_reference_on_empty_exports(compare, empty_dir, name):
    compare(empty_dir)


def test_input_profile_lists_columns_of_empty_exports(spark, empty_dir):
    profile = JOBS["input_profile"](spark, empty_dir).collect()
    assert len(profile) == 39
    assert {tuple(row[2:]) for row in profile} == {(0, 0, 0, None)}


@pytest.mark.parametrize(
    "name",
    [
        *("zoned_calls", "training_frame", "zone_ranking", "prediction_residuals"),
        *("borough_response_income", "dispatch_load_response", "feature_drift"),
        *("nearest_crash_match", "stream_training_frame", "stream_crash_call_match"),
    ],
)
def test_matches_reference_without_broadcasts_or_single_partition_sorts(
    spark, odd_dir, name
):
    with settings(spark, LARGE_DATA_CONF):
        assert_matches_reference(JOBS[name](spark, odd_dir), name, odd_dir)
