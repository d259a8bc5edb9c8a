"""Edge-case tests for each query, using small synthetic inputs and hand-calculated results."""

import math
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    payment_rows,
    transfer,
    to_tuples,
    write_tables,
)
from tillstone.catalog import all_queries


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *payments, **tables):
        folder = write_tables(tmp_path, payments=payment_rows(*payments), **tables)
        return to_tuples(all_queries()[name](spark, folder))

    return run_query


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def series(series_id, *observations):
    columns = "series_id observation_date observed_value"
    return rows(columns, *((series_id, *observation) for observation in observations))


def test_self_payment_counts_as_sent_and_received_but_counts_fraud_once(run):
    actual = run(
        "account_profiles",
        transfer("A", "A", 5, 1.0, is_fraud=1),
        transfer("A", "B", 2, 2.0),
        transfer("B", "A", 9, 4.0, is_fraud=None),
        transfer("A", "C", 1, None),
    )
    assert_same_rows(
        actual, [("A", 2, 3.0, 2, 5.0, 1, 2, 9, 1), ("B", 1, 4.0, 1, 2.0, 1, 2, 9, 0)]
    )


def test_velocity_window_covers_previous_24_hours_and_excludes_current_hour(run):
    transfers = [("X", 1, 1.0), ("Y", 1, 2.0), ("X", 25, 4.0), ("X", 26, 8.0)]
    actual = run("payment_velocity", *(transfer("A", *args) for args in transfers))
    zeros = 0, 0.0, 0, 0.0
    assert_same_rows(
        actual, [(1, *zeros), (2, *zeros), (3, 2, 3.0, 1, 1.0), (4, 1, 4.0, 1, 4.0)]
    )


def test_balance_breaks_exceed_one_cent_and_order_sender_before_receiver(run):
    columns = "step name_orig oldbalance_org newbalance_orig name_dest oldbalance_dest"
    payments = rows(
        columns,
        (1, "A", 9.0, 0.0, None),
        (2, "A", 0.01, 5.0, "A", 6.0),
        (3, "A", 77.0, None, None),
        (4, "A", 0.02, 0.0, None),
        (None, "A", 50.0, 50.0, None),
    )
    expected = [(2, "receiver", "A", 2, 5.0, 6.0), (4, "sender", "A", 2, 0.0, 0.02)]
    assert_same_rows(run("balance_continuity_breaks", *payments), expected)


def test_tied_companies_share_rank_and_issue_ties_break_by_code_point(run):
    complaints = rows(
        "product company state issue resolution",
        ("P", "A", "", "a", "r"),
        ("P", "A", None, "Z", "r"),
        ("P", "", "NY", "", "s"),
        ("P", "", "ny", "i", "r"),
        ("P", "C", "NY", "i", ""),
    )
    expected = [
        ("P", "A", 2, 0.4, 1, 0, "Z", "r", 1.0),
        ("P", "", 2, 0.4, 1, 2, "", "r", 0.5),
        ("P", "C", 1, 0.2, 3, 1, "i", "", 1.0),
    ]
    assert_same_rows(run("company_scorecard", stored_complaints=complaints), expected)


def test_surge_requires_five_complaints_full_history_and_over_three_times_baseline(run):
    counts = {
        ("A", 1): 9,
        ("A", 7): 5,
        ("B", 1): 10,
        ("B", 7): 5,
        ("C", 6): 9,
        ("D", 8): 4,
    }
    counts |= {("E", 1): 99, ("E", 8): 5}
    data = [
        (name, date(2020, month, 28))
        for (name, month), n in counts.items()
        for _ in range(n)
    ]
    complaints = rows("company date_received", *data, ("D", None))
    expected = [("A", date(2020, 7, 1), 5, 1.5), ("E", date(2020, 8, 1), 5, 0.0)]
    assert_same_rows(run("complaint_surges", stored_complaints=complaints), expected)


def test_header_resolution_prefers_highest_priority_alias_and_last_duplicate(run):
    content = "ID, Complaint ID ,product,PRODUCT,Date\r\n1,2,3,4,5"
    files = rows("file_id content", (1, content), (2, ""), (3, None))
    mapping = {"complaint_id": (" Complaint ID ", 2), "product": ("PRODUCT", 4)}
    mapping |= {"date_received": ("Date", 5)}
    mapping |= dict.fromkeys(
        ["sub_product", "issue", "company", "state", "resolution"], (None, None)
    )
    expected = [(1, target, *source, False) for target, source in mapping.items()]
    assert_same_rows(run("resolve_complaint_headers", complaint_files=files), expected)


def test_twice_expected_fraud_is_not_a_spike_and_empty_days_are_included(run):
    labels = {1: [1, 0, None, 0], 3: [1, 0], 4: [1], 12: [1]}
    payments = [
        {"step": 24 * day, "is_fraud": x}
        for day, flags in labels.items()
        for x in flags
    ]
    expected = [(1, 4, 1, None, False), (3, 2, 1, 0.5, False), (4, 1, 1, 1 / 3, True)]
    expected += [
        (12, 1, 1, None, False),
        *((day, 0, 0, 0.0, False) for day in (2, *range(5, 12))),
    ]
    assert_same_rows(run("daily_fraud_spikes", *payments), expected)


def test_fraud_rules_trigger_strictly_above_thresholds_and_never_on_nulls(run):
    payments = rows(
        "is_fraud is_flagged_fraud oldbalance_org newbalance_orig newbalance_dest",
        (1, 0, 100.0, 0.0, 5.0),
        (0, None, 12.0, 1.0, 0.0),
        (1, 0, None, 3.0, None),
        (None, 1, 999.0, 0.0, 0.0),
    )
    metrics = 1, 0, 1, 1, 1.0, 0.5
    expected = [
        ("source_flag", 0, 0, 2, 1, None, 0.0),
        ("receiver_zero", 0, 1, 2, 0, 0.0, 0.0),
    ]
    for rule in ("sender_emptied", "unexplained_drain", "large_drain", "two_or_more"):
        expected.append((rule, *metrics))
    assert_same_rows(run("fraud_rule_backtest", *payments), expected)


def test_drain_thresholds_round_half_up_and_are_exclusive(run):
    balances = (
        (0.125, 0.0, 1),
        (0.0, 0.13, 0),
        (1.0, 3.0, 1),
        (2.0, 0.0, None),
        (None, 0.0, 1),
    )
    payments = rows("oldbalance_org newbalance_orig is_fraud", *balances)
    expected = [(13, 2, 1, 0.5, 0.5), (200, 0, 0, None, 0.0)]
    assert_same_rows(run("drain_threshold_curve", *payments), expected)


def test_fraud_cube_starts_new_week_after_hour_168(run):
    payments = rows(
        "step is_fraud amount", (168, 1, 10.0), (169, None, 5.0), (1, 1, None)
    )
    cells = {(None, None): (2, 15.0, 1, 0.5)}
    cells |= dict.fromkeys([(1, 23), (1, None), (None, 23)], (1, 10.0, 1, 1.0))
    cells |= dict.fromkeys([(2, 0), (2, None), (None, 0)], (1, 5.0, 0, 0.0))
    expected = [
        (*key, kind, *totals)
        for key, totals in cells.items()
        for kind in ("PAYMENT", None)
    ]
    assert_same_rows(run("fraud_time_cube", *payments), expected)


def test_merchant_accounts_require_uppercase_m_prefix(run):
    payments = [transfer("m1", "M1", is_fraud=1), transfer(" M", "M1", is_fraud=None)]
    payments.append(transfer("M", "m"))
    expected = [
        ("Customer", "Merchant", "TRANSFER", 2, 1, 0.5, 10.0, 1),
        ("Merchant", "Customer", "TRANSFER", 1, 0, 0.0, 0.0, 1),
    ]
    assert_same_rows(run("fraud_by_account_types", *payments), expected)


def test_single_outlier_against_n_equal_amounts_has_z_score_sqrt_n(run):
    candidates = (
        ("HIGH", 99.0, None),
        ("LOW", 0.0, 1),
        ("FEW", 99.0, 0),
        ("HIGH", -5.0, 0),
    )
    inliers = (
        [("HIGH", 1.0)] * 16
        + [("LOW", 7.0)] * 25
        + [("FEW", 1.0)] * 8
        + [("FLAT", 0.1)] * 30
    )
    actual = run(
        "log_amount_outliers", *rows("type amount is_fraud", *candidates, *inliers)
    )
    assert_same_rows(
        actual, [(1, "HIGH", 99.0, 4.0, None), (2, "LOW", 0.0, -5.0, True)]
    )


def test_anomaly_scores_for_one_and_two_point_groups(run):
    # The signed logarithms are 1 and -1, so the variance is 1 before adding the 0.01 ridge term.
    data = rows(
        "type amount",
        ("TWO", math.e - 1),
        ("TWO", 1 - math.e),
        ("ONE", 3.0),
        ("ONE", None),
    )
    expected = [
        (1, "TWO", 1 / 1.01, False),
        (2, "TWO", 1 / 1.01, False),
        (3, "ONE", 0.0, False),
    ]
    assert_same_rows(run("joint_anomaly_scores", *data), expected)


def test_inflation_adjustment_forward_fills_months_without_valid_cpi(run):
    cpi = [
        ("2018-11-30", "90"),
        ("11/1/2018", "110"),
        ("2019-02-01", "0"),
        ("3/1/2019", "125"),
    ]
    observations = series("CPIAUCSL", *cpi, ("2019-02-30", "7"))
    payments = {"step": 2}, {"step": 3}
    actual = run(
        "inflation_adjusted_amounts", *payments, macro_observations=observations
    )
    expected = [
        (date(2019, 2, 1), "PAYMENT", 10.0, date(2018, 11, 1), 100.0, 10.0),
        (date(2019, 3, 1), "PAYMENT", 10.0, date(2019, 3, 1), 125.0, 8.0),
    ]
    assert_same_rows(actual, expected)


def test_euro_conversion_uses_mean_of_latest_quotes(run):
    quotes = series(
        "DEXUSEU", ("2019-01-02", "1"), ("1/2/2019", "3"), ("2019-01-03", ".")
    )
    payments = rows("step amount", (24, 10.0), (25, 10.0), (49, None), (None, 10.0))
    jan_1, jan_2, jan_3 = (date(2019, 1, day) for day in (1, 2, 3))
    expected = [(1, jan_1, None, None, None), (2, jan_2, jan_2, 2.0, 5.0)]
    expected += [(3, jan_3, jan_2, 2.0, None), (4, None, None, None, None)]
    assert_same_rows(
        run("payments_in_euros", *payments, macro_observations=quotes), expected
    )


def test_lagged_correlation_joins_each_month_to_earlier_observation(run):
    months = "2018-12-01", "2019-01-01", "2019-02-01", "2019-03-01"
    observations = series("UNRATE", *zip(months, "3213")) + series(
        "CPIAUCSL", *zip(months, "5555")
    )
    payments = [{"step": step} for step in (1, 2, 2, 3, 3, 3)]
    actual = run("lagged_macro_correlation", *payments, macro_observations=observations)
    by_lag = {(name, lag): (n, r) for name, _, lag, n, r in actual}
    assert len(actual) == 39
    assert by_lag["UNRATE", 0] == (3, pytest.approx(0.5))
    assert by_lag["UNRATE", 1] == (3, -1.0)
    assert by_lag["UNRATE", 2] == (2, None)
    assert (by_lag["CPIAUCSL", 0], by_lag["DEXUSEU", 12]) == ((3, None), (0, None))


def test_volatility_requires_two_quotes_per_month(run):
    days = "2019-01-02", "2019-02-01", "2019-02-04", "2019-03-01", "2019-03-04"
    payments = [
        transfer("A", "B", step, amount)
        for step, amount in [(1, 1.0), (2, 3.0), (3, 2.0)]
    ]
    quotes = series("DEXUSEU", *zip(days, "11333"))
    # With one degree of freedom, the p-value of r = 1/2 is 1 - 2 asin(r) / pi.
    expected = [
        ("level", 3, 0.5, 0.5, 1.0, 2 / 3),
        ("volatility", 2, None, None, None, None),
    ]
    assert_same_rows(
        run("fx_volatility_vs_transfer", *payments, macro_observations=quotes), expected
    )


def test_column_profile_treats_signed_zeros_as_equal_and_measures_length_in_code_points(
    run,
):
    payments = rows(
        "amount type step", (0.0, "🙂é", None), (-0.0, "", None), (-2.0, None, None)
    )
    profile = {name: stats for name, *stats in run("payment_column_profile", *payments)}
    assert len(profile) == 11
    assert profile["amount"] == [0, 2, 2, -2.0, 0.0]
    assert profile["type"] == [1, 2, 1, 0.0, 2.0]
    assert profile["step"] == [3, 0, 0, None, None]


def test_duplicate_rows_with_nulls_count_as_one_version(run):
    facts = rows(
        "transaction_id amount", (1, None), (1, None), (2, 1), (2, 1), (2, None), (3, 1)
    )
    assert_same_rows(
        run("duplicate_transaction_ids", stored_facts=facts), [(1, 2, 1), (2, 3, 2)]
    )


STORED_TABLES = {
    "stored_facts": rows(
        "transaction_id transaction_type_id step sender_account_id receiver_account_id",
        (5, 1, 25, 1, 2),
        (6, 9, 25, None, 1),
        (6, 9, 25, None, 1),
        (4, 9, 26, 1, 7),
    ),
    "stored_accounts": rows(
        "account_id account_name account_type_id",
        (1, "b", None),
        (1, "Z", 2),
        (2, None, 0),
        (2, None, 1),
    ),
    "stored_types": rows("transaction_type_id transaction_type_name", (1, "DEBIT")),
    "stored_steps": [{"step": 25}],
}


def test_orphan_keys_include_nulls_and_are_counted_per_column(run):
    expected = [("transaction_type_id", 9, 3, 4), ("step", 26, 1, 4)]
    expected += [("sender_account_id", None, 2, 6), ("receiver_account_id", 7, 1, 4)]
    assert_same_rows(run("orphan_fact_keys", **STORED_TABLES), expected)


def test_duplicate_accounts_do_not_fan_out_facts_and_only_unknown_steps_are_dropped(
    run,
):
    actual = [row[:6] for row in run("denormalized_facts", **STORED_TABLES)]
    duplicate_row = 6, 2, None, None, "Z", "Merchant"
    assert_same_rows(
        actual, [(5, 2, "DEBIT", "Z", None, None), duplicate_row, duplicate_row]
    )


def test_daily_balances_forward_fill_inactive_days_and_null_balances(run):
    payments = rows(
        "step name_orig newbalance_orig name_dest oldbalance_dest newbalance_dest",
        (24, "A", 40.0, "A", 40.0, 50.0),
        (49, "A", None, "B", 0.0, 0.0),
    )
    expected = [("A", 1, 10.0, 10.0, 50.0, 1), ("A", 2, 0.0, 0.0, 50.0, 1)]
    expected += [("A", 3, 10.0, 0.0, 50.0, 1), ("B", 3, 0.0, 10.0, None, None)]
    assert_same_rows(run("account_daily_balances", *payments), expected)


def test_distribution_drift_handles_ties_and_skips_nonconsecutive_weeks(run):
    amounts = {168: [1, 2, 2, 3], 169: [2, 2], 505: [9]}
    data = [
        {"step": step, "amount": float(x)}
        for step, values in amounts.items()
        for x in values
    ]
    threshold = 1.628 * math.sqrt(0.75)
    ks_stats = {"amount": 0.25, "balance_drain": 0.0}
    expected = [
        ("PAYMENT", name, 2, 2, 4, d, threshold, False) for name, d in ks_stats.items()
    ]
    assert_same_rows(run("weekly_distribution_drift", *data), expected)
