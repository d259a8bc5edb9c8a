"""Queries that train and apply the models on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tillstone.functions.calendar import HOURS_PER_WEEK
from tillstone.plans.models import forecast, fraud_models, mixture, narratives, segments
from tillstone.plans.payments import read_all_transactions
from tillstone.sources.scratch import new_scratch_folder
from tillstone.sources.tables import read_input

TRAINING_WEEKS = 3
HOLDOUT_INTERVAL = 5


def _read_complaints_with_narratives(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    return read_input(spark, data_folder, "complaint_exports").filter(
        isnotnull("narrative")
    )


def fraud_logistic_fit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a logistic regression of fraud on amount, balance drain, zero balances and type."""
    return fraud_models.explain_fraud(read_all_transactions(spark, data_folder))


def fraud_risk_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train and save a model on the first three weeks, then score all later transactions."""
    transactions = read_all_transactions(spark, data_folder)
    folder = new_scratch_folder(spark, "model")
    is_training = col("step") <= TRAINING_WEEKS * HOURS_PER_WEEK
    fraud_models.train_risk_model(transactions.filter(is_training), folder)
    scored = fraud_models.with_fraud_scores(transactions.filter(~is_training), folder)
    return scored.select("source_id", "is_fraud", "fraud_score")


def account_segments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster accounts into six segments by their sent and received counts and amounts."""
    return segments.segment_accounts(read_all_transactions(spark, data_folder))


def amount_mixture_fit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit separate two-component log-normal mixtures to transfer and cash-out amounts."""
    return mixture.fit_amount_mixtures(read_all_transactions(spark, data_folder))


def hourly_volume_forecast(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the last week's hourly counts per type, with a forecast based on earlier weeks."""
    return forecast.forecast_hourly_volume(read_all_transactions(spark, data_folder))


def complaint_product_routing(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict the product for unlabelled complaints and for a holdout set of every fifth row."""
    complaints = _read_complaints_with_narratives(spark, data_folder)
    is_training = isnotnull("product") & (col("export_row") % HOLDOUT_INTERVAL != 0)
    predictions = narratives.with_predicted_product(
        complaints.filter(is_training), complaints.filter(~is_training)
    )
    actual = narratives.product_label().alias("actual_product")
    return predictions.select("export_row", actual, "predicted_product")


def complaint_themes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster narratives into themes and count them by product and month."""
    return narratives.monthly_themes(
        _read_complaints_with_narratives(spark, data_folder)
    )
