"""Tests that jobs recover from the loss of an executor's shuffle outputs and cached data."""

import pytest

from martwright.cli.commands import QUERIES
from martwright.specifications import load_specification
from tests.support.comparing import assert_matches_sql
from tests.support.faults import simulate_executor_loss


@pytest.mark.parametrize(
    "name", ["client_spend_rating", "ad_line_lateness", "client_identity_groups"]
)
def test_query_result_is_correct_after_executor_loss(spark, messy, name):
    result_df = QUERIES[name](spark, messy)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, messy, load_specification(name))
