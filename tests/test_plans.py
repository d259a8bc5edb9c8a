"""Test physical plan properties that only matter at scale."""

import re

import pytest

from tests.support import EventLog
from tillstone.catalog import all_queries
from tillstone.plans.complaints.report import top_issues
from tillstone.sources.tables import read_input


@pytest.fixture
def plan_of(spark, awkward_data, capsys):
    def explain_query(name):
        all_queries()[name](spark, awkward_data).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def test_view_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("fraud_by_type")
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["step", "type", "amount", "name_orig", "name_dest", "is_fraud"]
    assert "IsNotNull(name_dest)" in re.search(r"PushedFilters: (.*)", plan)[1]
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_type_filter_is_pushed_down_through_two_aggregates(plan_of):
    assert "EqualTo(type,TRANSFER)" in plan_of("fx_vs_transfer")


def test_top_issues_applies_window_group_limit_before_shuffle(
    spark, awkward_data, capsys
):
    top_issues(read_input(spark, awkward_data, "stored_complaints")).explain()
    assert re.search(r"WindowGroupLimit.*Partial", capsys.readouterr().out)


def test_constraint_audit_scans_fact_table_once(plan_of):
    assert (
        len(
            re.findall(
                r"ReadSchema: .*transaction_id", plan_of("constraint_violations")
            )
        )
        == 1
    )
    assert plan_of("constraint_violations").count("ReadSchema") == 5


def test_orphan_key_check_avoids_joins(plan_of):
    assert "Join" not in plan_of("orphan_fact_keys")


@pytest.mark.parametrize(
    "name",
    [
        "dim_account",
        "denormalized_facts",
        "drain_threshold_curve",
        "balance_amount_relationship",
        "joint_anomaly_scores",
        "payments_in_euros",
        "payment_velocity",
        "balance_continuity_breaks",
    ],
)
def test_row_level_operations_avoid_single_partition_and_python_udfs(
    spark, as_if_large, awkward_data, name
):
    def flatten_plan(plan):
        return [
            plan,
            *(node for child in plan["children"] for node in flatten_plan(child)),
        ]

    event_log = EventLog(spark)
    all_queries()[name](spark, awkward_data).collect()
    for execution in event_log.events("SQLExecutionStart"):
        for node in flatten_plan(execution["sparkPlanInfo"]):
            assert not re.search("Cartesian|NestedLoop|EvalPython", node["nodeName"])
            if "SinglePartition" in node["simpleString"]:
                assert any(
                    "Aggregate" in descendant["nodeName"]
                    for descendant in flatten_plan(node)[:4]
                )
