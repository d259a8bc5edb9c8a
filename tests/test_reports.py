"""Tests for the four reports, using eight payments with hand-calculated expected results."""

import pytest

from tests.support import (
    PAYMENT_HEADER,
    assert_same_rows,
    transactions,
    to_tuples,
    write_files,
)
from tillstone.plans.complaints.report import top_issues, write_complaints_report
from tillstone.plans.fraud.report import write_fraud_report
from tillstone.plans.fraud.summary import fraud_summary
from tillstone.plans.ingestion.payment_files import stage_payments
from tillstone.plans.macro.report import write_macro_report
from tillstone.plans.transactions.report import write_transaction_report
from tillstone.sources.tables import create_literal_df

# Synthetic test data.
PAYMENT_CSV = f"""{PAYMENT_HEADER}
1,PAYMENT,100.0,C1,500.0,400.0,M1,0.0,0.0,0,0
24,TRANSFER,200.0,C2,200.0,0.0,C3,0.0,0.0,1,0
25,CASH_OUT,200.0,C3,200.0,0.0,C4,50.0,250.0,1,0
168,CASH_IN,50.0,C1,400.0,450.0,C4,250.0,200.0,0,0
169,DEBIT,0.0,C4,200.0,200.0,C1,450.0,450.0,0,0
720,TRANSFER,1000.0,C5,1000.0,1000.0,C2,0.0,0.0,1,1
721,CASH_OUT,300.0,C6,0.5,0.0,C1,450.0,750.0,0,0
743,TRANSFER,400.0,C1,750.0,350.0,C5,1000.0,1400.0,0,0
"""


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("reports")
    return stage_payments(
        spark, write_files(base_dir / "csv", log=PAYMENT_CSV), f"{base_dir}/staged"
    ).folder


def test_transaction_report(spark, staged, tmp_path):
    report = write_transaction_report(spark, staged, str(tmp_path))
    assert {name: report.row_count(name) for name in report.tables} == {
        "daily_volume": 8,
        "daily_fraud": 3,
        "daily_mean_amount": 8,
        "daily_panel": 8,
        "amount_density": 400,
        "fitted_normal_curve": 800,
        "drain_histogram": 50,
        "drain_density": 200,
        "drain_inconsistency": 1,
    }
    assert_same_rows(report.table("daily_fraud"), [(1, 1), (2, 1), (30, 1)])
    assert (31, "CASH_OUT", 1) in to_tuples(report.table("daily_volume"))
    assert (31, "CASH_OUT", 300.0) in to_tuples(report.table("daily_mean_amount"))
    assert to_tuples(report.table("drain_inconsistency")) == [(8, 62.5, 37.5)]


def test_fraud_report(spark, staged, tmp_path):
    report = write_fraud_report(spark, staged, str(tmp_path))
    metrics = {
        (metric, group): value
        for metric, group, value in to_tuples(report.table("summary"))
    }
    assert len(metrics) == 14
    assert metrics["overall_fraud_rate", "overall"] == 37.5
    assert metrics["p_fraud_given_type", "CASH_OUT"] == 50
    assert metrics["p95_amount_fraud", "fraud"] == pytest.approx(920)
    assert metrics["pct_fraud_new_balance_dest_zero", "fraud"] == pytest.approx(200 / 3)
    # Two fraud rows equal the 75th percentile, so they are excluded from its tail.
    thresholds = [("p75", 200.0), ("p90", 260.0), ("p95", 330.0), ("p99", 386.0)]
    assert_same_rows(
        report.table("drain_tails"), [(*threshold, 1, 0.0) for threshold in thresholds]
    )


def test_missing_class_has_null_metrics(spark):
    summary_df = fraud_summary(
        transactions(spark, {}, {"type": "DEBIT", "is_fraud": None})
    )
    null_groups = [group for _, group, value in to_tuples(summary_df) if value is None]
    assert sorted(null_groups) == ["DEBIT"] + ["fraud"] * 5


def test_macro_report(spark, staged, tmp_path):
    series_dir = write_files(
        tmp_path / "series",
        UNRATE="DATE,UNRATE\n2021-01-01,6.4\n2021-02-01,6.2\n",
        CPIAUCSL="DATE,CPI\n2021-01-01,262\n",
        DEXUSEU="DATE,DEXUSEU\n2020-12-01,1.2\n2020-12-02,1.3\n2020-12-03,.\n2020-12-04,1.4\n",
    )
    report = write_macro_report(spark, staged, series_dir, f"{tmp_path}/report")
    assert report.row_count("observations") == 6
    assert to_tuples(report.table("unemployment_vs_cash_out").drop("month_start")) == [
        (1, 6.4)
    ]
    assert (
        to_tuples(report.table("exchange_rate_vs_transfer"), "transfer_amount")
        == [(200.0,)] * 3
    )
    assert_same_rows(
        to_tuples(report.table("summary"), "n", "pearson"), [(1, None), (3, None)]
    )


def test_complaints_report_is_written_in_order(spark, awkward_data, tmp_path):
    complaints_path = f"{awkward_data}/stored_complaints.parquet"
    report = write_complaints_report(spark, complaints_path, str(tmp_path))
    for table, sort_cols in (
        ("product_trend", ["row_no"]),
        ("top_issues", ["product", "issue_rank"]),
    ):
        files = sorted(report.table(table).inputFiles())
        rows = [
            row
            for file in files
            for row in to_tuples(spark.read.parquet(file), *sort_cols)
        ]
        assert rows == sorted(rows) != []


def test_top_issues_keep_ties(spark):
    rows = [
        ("card", str(i)) for i, n in enumerate([9, 8, 7, 6, 5, 5, 4]) for _ in range(n)
    ]
    top_df = top_issues(create_literal_df(spark, rows, "product string, issue string"))
    assert sorted(rank for (rank,) in to_tuples(top_df, "issue_rank")) == [
        1,
        2,
        3,
        4,
        5,
        5,
    ]
