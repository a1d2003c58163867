"""Test that plan results match their reference SQL, regardless of Spark's execution strategy."""

import pytest

from lastleg.catalog import get_all_plans
from lastleg.plans import sql
from tests.compare import assert_matches_reference_sql

PLANS = get_all_plans()
PLANS_WITH_REFERENCE_SQL = [name for name in PLANS if sql.is_defined(name)]


@pytest.mark.parametrize(
    "name",
    [
        "delivery_statistics",
        "requestor_statistics",
        "top_requestors",
        "csv_reject_report",
    ],
)
def test_matches_reference_sql_on_realistic_dataset(spark, small_dir, name):
    assert_matches_reference_sql(PLANS[name](spark, small_dir), name, small_dir)


@pytest.mark.parametrize(
    "name",
    [
        "full_refresh_run",
        "staging_profile",
        "requestor_recency_frequency",
        "failure_rings",
        "order_state_merge",
        "stream_unassigned_alerts",
        "upload_folder_check",
    ],
)
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_reference_sql(PLANS[name](spark, empty_dir), name, empty_dir)
