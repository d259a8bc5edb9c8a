"""Test that rows, IDs and random samples are unchanged when shuffle outputs are lost mid-job."""

import pytest

from tests.support import assert_same_rows, losing_shuffle_outputs
from tillstone.catalog import all_queries


@pytest.mark.parametrize(
    "name",
    ["rebuild_warehouse", "balance_amount_relationship", "bootstrap_mean_amount"],
)
def test_results_are_deterministic_after_shuffle_output_loss(
    spark, as_if_large, awkward_data, name
):
    def run_query():
        return [
            tuple(row) for row in all_queries()[name](spark, awkward_data).collect()
        ]

    expected = run_query()
    with losing_shuffle_outputs(spark) as get_fetch_failures:
        for _ in range(50):
            assert_same_rows(run_query(), expected)
            if get_fetch_failures():
                break
