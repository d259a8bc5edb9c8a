"""Test models against reference implementations and held-out data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.awkward_data import edge_case_tables
from tests.support import (
    assert_same_rows,
    create_df,
    sql_rows,
    transactions,
    transfer,
    to_tuples,
    write_tables,
)
from tillstone.plans.models import forecast, fraud_models, mixture, narratives, queries
from tillstone.plans.models.segments import MEASURES, segment_accounts
from tillstone.plans.payments import read_all_transactions


def test_logistic_regression_converges_to_minimum_loss(spark, data):
    features_sql = """
        FROM (SELECT is_fraud, 1, ln(1 + abs(amount)),
                     ln(1 + abs(oldbalance_org - newbalance_orig)),
                     newbalance_orig = 0, newbalance_dest = 0, type = 'TRANSFER', type = 'CASH_OUT'
              FROM payments WHERE amount >= 0) WHERE COLUMNS(*) IS NOT NULL"""
    rows = np.array(sql_rows(data, features_sql), float)
    y = rows[:, 0]
    x = rows[:, 1:]
    penalty = np.array([0] + [0.0005] * 6)

    def objective(w):
        return np.mean(np.logaddexp(0, x @ w) - y * (x @ w)) + penalty @ w**2

    optimal_weights = np.zeros(7)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ optimal_weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(2 * penalty)
        optimal_weights -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + 2 * penalty * optimal_weights
        )

    terms, weights, counts = zip(*to_tuples(queries.fraud_logistic_fit(spark, data)))
    assert terms[:3] == ("intercept", "log_amount", "log_drain") and set(counts) == {
        len(y)
    }
    assert objective(np.array(weights)) <= objective(optimal_weights) + 1e-6


def test_single_class_input_yields_null_coefficients(spark):
    fit_df = fraud_models.explain_fraud(transactions(spark, {}, {}))
    assert to_tuples(fit_df, "coefficient", "training_rows") == [(None, 2)] * 7


def test_risk_scores_meet_auc_and_calibration_thresholds_on_holdout(spark, sample_data):
    scores = (
        queries.fraud_risk_scores(spark, sample_data).dropna().toArrow().to_pandas()
    )
    ranks = scores["fraud_score"].rank()
    is_fraud = scores["is_fraud"]
    auc = (ranks[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (~is_fraud).sum()
    assert auc >= 0.9
    assert 0.5 <= scores["fraud_score"].mean() / is_fraud.mean() <= 2


def test_all_holdout_payments_are_scored(spark, awkward_data):
    scores = to_tuples(queries.fraud_risk_scores(spark, awkward_data))
    holdout_rows = sql_rows(
        awkward_data, "SELECT source_id, is_fraud = 1 FROM payments WHERE step > 504"
    )
    assert_same_rows([row[:2] for row in scores], holdout_rows)
    assert all(0 <= score <= 1 for *_, score in scores)


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_data, tmp_path):
    relabelled = [
        row | {"is_fraud": 1} if (row["step"] or 0) > 504 else row
        for row in edge_case_tables()["payments"]
    ]
    data_dirs = awkward_data, write_tables(tmp_path, payments=relabelled)
    score_dfs = [
        queries.fraud_risk_scores(spark, data_dir).drop("is_fraud")
        for data_dir in data_dirs
    ]
    assert_same_rows(*score_dfs, rel=0)


def test_scores_ignore_ids_labels_and_source_fraud_flag(spark, tmp_path):
    training_df = transactions(spark, {}, transfer("A", "B", is_fraud=1))
    fraud_models.train_risk_model(training_df, str(tmp_path))
    variants_df = transactions(spark, {}, {"is_fraud": 1}, {"is_flagged_fraud": 1})
    scores = to_tuples(
        fraud_models.with_fraud_scores(variants_df, str(tmp_path)), "fraud_score"
    )
    assert len(scores) == 3 and len(set(scores)) == 1


def test_segments_have_low_within_cluster_variance(spark, sample_data):
    accounts = queries.account_segments(spark, sample_data).toArrow()
    account_totals_sql = """
        SELECT name, count(sent), coalesce(sum(sent), 0), count(got), coalesce(sum(got), 0)
        FROM payments,
             (VALUES (name_orig, amount, NULL), (name_dest, NULL, amount)) AS s (name, sent, got)
        WHERE name_orig IS NOT NULL AND name_dest IS NOT NULL AND amount > 0 GROUP BY name"""
    assert_same_rows(
        accounts.drop_columns("segment"), sql_rows(sample_data, account_totals_sql)
    )

    x, segment = (
        np.log1p(to_tuples(accounts, *MEASURES)),
        accounts["segment"].to_numpy(),
    )
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    assert set(segment) == set(range(6))
    distances = (
        (x[:, None] - [x[segment == k].mean(axis=0) for k in range(6)]) ** 2
    ).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segment) >= 0.97
    assert distances[np.arange(len(x)), segment].sum() <= 0.15 * (x**2).sum()


@pytest.mark.parametrize(("receiver", "segments"), [("A", [(0,)]), ("B", [(0,), (1,)])])
def test_fewer_accounts_than_segments(spark, receiver, segments):
    accounts_df = segment_accounts(transactions(spark, transfer("A", receiver)))
    assert_same_rows(to_tuples(accounts_df, "segment"), segments)


def test_near_identical_accounts_populate_all_segments(spark):
    transactions_df = transactions(
        spark, *(transfer(f"C{i}", "M", amount=1000 + i / 2) for i in range(200))
    )
    assert {
        segment
        for (segment,) in to_tuples(segment_accounts(transactions_df), "segment")
    } == set(range(6))


def test_mixture_log_likelihood_matches_em_on_full_data(spark, sample_data):
    def weighted_densities(values, weight, mu, sigma):
        return weight / sigma * np.exp(-(((values[:, None] - mu) / sigma) ** 2) / 2)

    fits = queries.amount_mixture_fit(spark, sample_data).toArrow().to_pandas()
    assert len(fits) == 4
    for txn_type, fit in fits.sort_values("component_no").groupby("transaction_type"):
        log_amounts_sql = f"SELECT ln(1 + amount) FROM payments WHERE type = '{txn_type}' AND amount > 0"
        values = np.ravel(sql_rows(sample_data, log_amounts_sql))
        weight, mu, sigma = (
            np.full(2, 0.5),
            np.quantile(values, [0.25, 0.75]),
            np.full(2, values.std()),
        )
        for _ in range(2000):
            responsibilities = weighted_densities(values, weight, mu, sigma)
            responsibilities /= responsibilities.sum(axis=1, keepdims=True) * len(
                values
            )
            weight = responsibilities.sum(axis=0)
            mu = values @ responsibilities / weight
            sigma = np.sqrt(
                ((values[:, None] - mu) ** 2 * responsibilities).sum(axis=0) / weight
            ).clip(0.1)

        fitted_params = fit[["weight", "mu", "sigma"]].to_numpy().T
        assert set(fit["n"]) == {len(values)} and fitted_params[
            0
        ].sum() == pytest.approx(1)
        assert fitted_params[1][0] <= fitted_params[1][1]
        reference_loglik = np.log(
            weighted_densities(values, weight, mu, sigma).sum(axis=1)
        ).mean()
        assert (
            np.log(weighted_densities(values, *fitted_params).sum(axis=1)).mean()
            >= reference_loglik - 1e-4
        )


def test_mixture_requires_100_distinct_amounts(spark):
    low_variance_rows = [transfer("A", "B", amount=1000 + i / 100) for i in range(100)]
    low_cardinality_rows = [
        {"type": "CASH_OUT", "amount": 1.0 + i % 99} for i in range(300)
    ]
    fits_df = mixture.fit_amount_mixtures(
        transactions(spark, *low_variance_rows, *low_cardinality_rows)
    )
    assert to_tuples(fits_df, "transaction_type", "sigma") == [("TRANSFER", 0.1)] * 2


def test_forecast_outperforms_mean_baseline(spark, sample_data):
    counts_sql = """SELECT type, step, count(*) FROM payments
                WHERE step IS NOT NULL AND type IS NOT NULL GROUP BY ALL"""
    actual_counts = {
        (txn_type, step): n for txn_type, step, n in sql_rows(sample_data, counts_sql)
    }
    last_step = max(step for _, step in actual_counts)
    mean_by_type = Counter()
    for (txn_type, step), n in actual_counts.items():
        if step <= last_step - 168:
            mean_by_type[txn_type] += n / (last_step - 168)
    holdout_keys = [
        (txn_type, step)
        for txn_type in mean_by_type
        for step in range(last_step - 167, last_step + 1)
    ]

    rows = to_tuples(queries.hourly_volume_forecast(spark, sample_data))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, actual_counts.get(key, 0)) for key in holdout_keys],
    )
    total_abs_error = sum(abs(n - predicted) for _, _, n, predicted in rows)
    assert total_abs_error <= 0.65 * sum(
        abs(n - mean_by_type[txn_type]) for txn_type, _, n, _ in rows
    )


def test_holdout_week_does_not_leak_into_forecast(spark, awkward_data):
    transactions_df = read_all_transactions(spark, awkward_data)
    augmented_df = transactions_df.union(transactions_df.where(col("step") > 600))
    forecasts = [
        forecast.forecast_hourly_volume(df).drop("actual_count")
        for df in (transactions_df, augmented_df)
    ]
    assert_same_rows(*forecasts)
    assert min(to_tuples(forecasts[0], "forecast_count")) >= (0,)


def test_routing_outperforms_majority_class_baseline(spark, sample_data):
    complaints_sql = """SELECT export_row, lower(trim(product)),
                           product IS NOT NULL AND export_row % 5 <> 0
                    FROM complaint_exports WHERE narrative IS NOT NULL"""
    rows = sql_rows(sample_data, complaints_sql)
    label_counts = Counter(product for _, product, is_training in rows if is_training)
    predictions = to_tuples(queries.complaint_product_routing(spark, sample_data))
    assert_same_rows(
        [row[:2] for row in predictions], [row[:2] for row in rows if not row[2]]
    )
    assert {predicted for *_, predicted in predictions} <= label_counts.keys()

    labelled_pairs = [
        (actual, predicted)
        for _, actual, predicted in predictions
        if actual is not None
    ]
    baseline = np.mean(
        [actual == label_counts.most_common(1)[0][0] for actual, _ in labelled_pairs]
    )
    assert (
        np.mean([actual == predicted for actual, predicted in labelled_pairs])
        >= baseline + 0.15
    )


def test_routing_uses_full_narrative_and_is_case_insensitive(spark):
    # Synthetic narratives.
    examples = [
        (" Home loan", "my escrow rose"),
        ("CARD", "my miles vanished"),
        ("card", "miles"),
    ]
    texts = ["ESCROW", "escrow", "filler " * 20_000 + "escrow", "Miles!", "", "12 ?"]
    labelled_rows = [
        {"product": product, "narrative": text} for product, text in examples
    ]
    training_df = create_df(spark, "complaint_exports", labelled_rows)
    complaints_df = create_df(
        spark, "complaint_exports", [{"narrative": text} for text in texts]
    )
    predictions_df = narratives.with_predicted_product(training_df, complaints_df)
    expected = dict(zip(texts, ["home loan"] * 3 + ["card"] * 3))
    assert dict(to_tuples(predictions_df, "narrative", "predicted_product")) == expected


def test_known_themes_are_recovered_despite_boilerplate(spark):
    # Synthetic narratives: each has four words from one theme, wrapped in the same boilerplate.
    rng = random.Random(4)
    themes = {
        f"theme{letter}": [f"{letter}word{suffix}" for suffix in "abcdef"]
        for letter in "klmnopqr"
    }
    rows = [
        {
            "issue": name,
            "narrative": f"Please answer about {' '.join(rng.sample(words, 4))} soon",
        }
        for name, words in themes.items()
        for _ in range(40)
    ]
    rows.append({"issue": "nothing", "narrative": "Please answer soon"})
    result_df = narratives.with_themes(
        create_df(spark, "complaint_exports", rows), themes=12
    )

    issues_by_theme = defaultdict(list)
    for issue, terms in to_tuples(result_df, "issue", "theme_terms"):
        issues_by_theme[terms].append(issue)
    assert issues_by_theme.pop(None) == ["nothing"]
    for terms, issues in issues_by_theme.items():
        assert len(set(issues)) == 1
        assert set(terms.split(", ")) <= set(themes[issues[0]])


def test_rare_recurring_words_are_assigned_a_theme_in_large_vocabulary(spark):
    # Synthetic narratives: 70,000 words with document frequency 3, and three with frequency 2.
    words = [
        "w" + "".join(chr(97 + int(digit)) for digit in f"{n:05}")
        for n in range(70_000)
    ]
    common_rows = [
        {"issue": "common", "narrative": " ".join(words[i::10])} for i in range(10)
    ]
    rare_row = {"issue": "rare", "narrative": "zebra yak xerus"}
    result_df = narratives.with_themes(
        create_df(spark, "complaint_exports", common_rows * 3 + [rare_row] * 2), 3
    )
    assert result_df.where("issue = 'rare' AND theme_no IS NOT NULL").count() == 2


def test_themes_count_every_narrative_once(spark, data):
    counts_df = (
        queries.complaint_themes(spark, data).groupBy("product").sum("complaint_count")
    )
    expected_sql = """SELECT lower(trim(product)), count(*) FROM complaint_exports
                  WHERE narrative IS NOT NULL GROUP BY ALL"""
    assert_same_rows(counts_df, sql_rows(data, expected_sql))
