"""Tests that every deterministic plan matches its reference SQL and avoids operators that scale poorly."""

import re

import pytest

from millrace.plans.catalog import discover_plans
from tests.support import assert_same_rows, physical_plan, run_sql, get_reference_sql

PLANS_WITH_SQL = {
    name: plan for name, plan in discover_plans().items() if get_reference_sql(plan)
}
# Cartesian products, nested loop joins and row-at-a-time Python UDFs.
COSTLY_OPERATOR_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


@pytest.mark.parametrize("plan", PLANS_WITH_SQL.values(), ids=PLANS_WITH_SQL)
def test_result_matches_sql(spark, plan, data_dir, written_plans):
    result = plan(spark, str(data_dir))
    assert_same_rows(result, run_sql(get_reference_sql(plan), data_dir))
    assert (
        COSTLY_OPERATOR_PATTERN.findall(
            "".join([*written_plans, physical_plan(result)])
        )
        == []
    )
