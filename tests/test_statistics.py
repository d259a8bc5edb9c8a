"""Tests for fits, estimates and resampling against reference computations on the full dataset."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import brute_force
from tests.support import LOADABLE_PAYMENTS_SQL, assert_same_rows, sql_rows, to_tuples
from tillstone.catalog import all_queries, equivalent_sql
from tillstone.operators.bootstrap import bootstrap_mean
from tillstone.plans.accounts.sketches import find_frequent_receivers
from tillstone.plans.macro.series import clean_observations
from tillstone.sources.tables import read_input


def run(spark, query_name, data_dir):
    return to_tuples(all_queries()[query_name](spark, data_dir))


def group_rows(rows, num_keys=1):
    """Group rows by their first `num_keys` columns, collecting the remaining values per key."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[:num_keys]].append(
            row[num_keys:] if len(row) > num_keys + 1 else row[num_keys]
        )
    return groups


def equivalent_sql_rows(data_dir, query_name, columns):
    return sql_rows(
        data_dir, f"SELECT {columns} FROM ({equivalent_sql(all_queries()[query_name])})"
    )


def test_lognormal_fit(spark, data):
    log_amounts_sql = f"""SELECT type, ln(1 + amount) FROM {LOADABLE_PAYMENTS_SQL}
               WHERE type IN ('TRANSFER', 'CASH_OUT') AND amount > -1"""
    expected = []
    for key, values in group_rows(sql_rows(data, log_amounts_sql)).items():
        v, n = np.sort(values), len(values)
        z = (v - v.mean()) / v.std()
        cdf = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in z])
        ks_statistic = max(
            (np.arange(1, n + 1) / n - cdf).max(), (cdf - np.arange(n) / n).max()
        )
        expected.append(
            (*key, n, v.mean(), v.std(), v[0], v[-1], (z**3).mean(), ks_statistic)
        )
    assert_same_rows(run(spark, "lognormal_fit", data), expected)


def test_balance_amount_relationship(spark, data):
    pairs_sql = """FROM (SELECT type, is_fraud = 1, oldbalance_org, amount FROM payments)
               WHERE COLUMNS(*) IS NOT NULL"""
    expected = []
    for key, group in group_rows(sql_rows(data, pairs_sql), 2).items():
        *fit, p_value = brute_force.linear_regression(group)
        expected.append((*key, *fit, p_value and p_value * (p_value >= 1e-12)))
    assert_same_rows(
        run(spark, "balance_amount_relationship", data), expected, rel=1e-8
    )


def test_controlled_regression(spark, data):
    observations = to_tuples(
        clean_observations(read_input(spark, data, "macro_observations"))
    )
    levels = group_rows(
        [(series, day.replace(day=1), value) for series, day, value in observations], 2
    )
    monthly_rows = [
        [volume, 1, *map(np.mean, values)]
        for month, volume in equivalent_sql_rows(data, "monthly_cashout_volume", "*")
        if all(
            values := [
                levels[series, month] for series in ("UNRATE", "CPIAUCSL", "DEXUSEU")
            ]
        )
    ]
    y = np.array(monthly_rows)[:, 0]
    x = np.array(monthly_rows)[:, 1:]
    n = len(monthly_rows)
    coefficients, (rss,), *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(rss / (n - 4) * np.diag(np.linalg.inv(x.T @ x)))
    terms = zip(
        ["intercept", "unemployment_rate", "cpi", "usd_eur"], coefficients, std_errors
    )
    expected = [(term, n, *fit, 1 - rss / (n * y.var())) for term, *fit in terms]
    assert_same_rows(
        run(spark, "cashout_controlled_regression", data), expected, rel=1e-8
    )


def test_approximate_density_error_is_within_one_percent_of_peak(spark, data):
    log_amounts_sql = """SELECT type, is_fraud = 1, ln(1 + amount) FROM payments
              WHERE type IS NOT NULL AND is_fraud IS NOT NULL AND amount >= 0"""
    groups = {
        key: v
        for key, v in group_rows(sql_rows(data, log_amounts_sql), 2).items()
        if len(set(v)) > 1
    }
    curves = group_rows(run(spark, "approx_amount_density", data), 2)
    assert curves.keys() == groups.keys()
    for key, values in groups.items():
        _, x, density = np.array(sorted(curves[key])).T
        padding = 3 * np.std(values, ddof=1) * len(values) ** -0.2
        assert x == pytest.approx(
            np.linspace(min(values) - padding, max(values) + padding, 200)
        )
        exact = brute_force.kernel_density(values, x)
        assert density.min() >= 0
        assert np.abs(density - exact).max() <= 0.01 * exact.max()


def test_approximate_percentiles_are_within_rank_error_bound(spark, data):
    drains_sql = """SELECT unnest([type, NULL]), abs(oldbalance_org - newbalance_orig) AS d
                FROM payments WHERE type IS NOT NULL AND d IS NOT NULL"""
    groups = group_rows(sql_rows(data, drains_sql))
    thresholds = group_rows(run(spark, "approx_drain_percentiles", data))
    assert thresholds.keys() == groups.keys()
    for key, values in groups.items():
        percentiles, counts, estimates = zip(*sorted(thresholds[key]))
        assert percentiles == (50, 75, 90, 95, 99) and set(counts) == {len(values)}
        assert list(estimates) == sorted(estimates)
        for p, value in zip(percentiles, estimates):
            assert (
                np.sum(np.array(values) < value) <= (p / 100 + 0.001) * len(values) + 1
            )
            assert (
                np.sum(np.array(values) <= value) >= (p / 100 - 0.001) * len(values) - 1
            )


def test_active_account_estimates_are_within_five_percent(spark, data):
    periods_sql = """
        SELECT kind, no, count(*) // 2, count(DISTINCT name)
        FROM payments, unnest([name_orig, name_dest]) AS names (name), (
            VALUES ('day', (step + 23) // 24), ('week', (step + 167) // 168), ('all', 0)
        ) AS periods (kind, no)
        WHERE step IS NOT NULL GROUP BY ALL"""
    estimated = run(spark, "approx_active_accounts", data)
    exact = sql_rows(data, periods_sql)
    for (*actual, estimate), (*expected, exact_count) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert actual == expected
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def assert_heavy_receivers(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {name for name, n in exact_counts.items() if n >= 0.001 * total} <= {
        r[0] for r in actual
    }
    for name, estimate, total_rows in actual:
        assert total_rows == total
        assert (
            exact_counts[name] >= 0.0005 * total >= abs(estimate - exact_counts[name])
        )


def test_heavy_hitter_receivers(spark, data):
    counts_sql = "SELECT name_dest, count(*) FROM payments WHERE name_dest IS NOT NULL GROUP BY 1"
    assert_heavy_receivers(
        run(spark, "approx_heavy_receivers", data), dict(sql_rows(data, counts_sql))
    )


def test_heavy_hitter_receivers_when_cardinality_exceeds_sketch_capacity(spark):
    name = when(col("id") % 1000 < 50, col("id") % 1000).otherwise(col("id"))
    df = spark.range(400_000).select(name.cast("string").alias("receiver_name"))
    exact_counts = dict(to_tuples(df.groupBy("receiver_name").count()))
    assert_heavy_receivers(to_tuples(find_frequent_receivers(df)), exact_counts)


def test_bootstrap_matches_normal_approximation(spark, data):
    amounts_sql = (
        "FROM (SELECT is_fraud = 1, amount FROM payments) WHERE COLUMNS(*) IS NOT NULL"
    )
    classes = group_rows(sql_rows(data, amounts_sql))
    intervals = run(spark, "bootstrap_mean_amount", data)
    assert len(intervals) == len(classes)
    for label, n, mean, std_error, ci_lower, ci_upper in intervals:
        values = classes[label,]
        assert (n, mean) == (len(values), pytest.approx(np.mean(values)))
        assert ci_lower <= ci_upper
        if n >= 200:
            expected_std_error = np.std(values) / math.sqrt(n)
            assert std_error == pytest.approx(expected_std_error, rel=0.25)
            assert ci_lower <= mean <= ci_upper
            assert ci_upper - ci_lower == pytest.approx(
                3.92 * expected_std_error, rel=0.35
            )


def test_bootstrap_is_independent_of_partitioning(spark):
    df = spark.range(2000).selectExpr("id", "id % 2 AS side", "sqrt(id) AS x")
    assert_same_rows(
        bootstrap_mean(df, "x", "side", "id"),
        bootstrap_mean(df.repartition(7), "x", "side", "id"),
    )
