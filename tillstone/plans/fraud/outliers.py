"""Unsupervised outlier detection within each transaction type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, try_divide

from tillstone.functions import matrix
from tillstone.functions.probability import signed_log, zero_below
from tillstone.operators.density import summary_statistics
from tillstone.operators.joins import with_group_summary
from tillstone.plans.payments import all_not_null
from tillstone.sources.scratch import materialize

_BY_TYPE = ["transaction_type"]

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27


def log_amount_outliers(transactions: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Return transactions whose log amount has an absolute `z_score` above `z_threshold`."""
    valid = transactions.filter(all_not_null(*_BY_TYPE) & (col("amount") >= 0))
    type_stats = summary_statistics(valid, "log_amount", _BY_TYPE)
    z_score = try_divide(col("log_amount") - col("mu"), "sigma")
    return (
        with_group_summary(valid, type_stats, _BY_TYPE)
        .select(*transactions.columns, z_score.alias("z_score"))
        .filter(F.abs("z_score") > z_threshold)
    )


def joint_anomaly_scores(transactions: DataFrame, ridge: float = 0.01) -> DataFrame:
    """Add the squared Mahalanobis distance of log-scaled amount, drain and remaining balance.

    `ridge` keeps the covariance matrix invertible when features are collinear.
    """
    features = ["amount", "balance_drain", "new_balance_sender"]
    log_features = {f"{name}_scaled": signed_log(col(name)) for name in features}
    scaled = transactions.filter(all_not_null(*_BY_TYPE, *features)).withColumns(
        log_features
    )
    vector = [col(name) for name in log_features]
    covariances = col("covariances")
    type_stats = (
        scaled.groupBy(*_BY_TYPE)
        .agg(
            array(*map(avg, vector)).alias("centre"),
            matrix.covariance_matrix(vector, ridge).alias("covariances"),
        )
        .select(
            *_BY_TYPE,
            "centre",
            matrix.adjugate(covariances).alias("adjugate"),
            matrix.determinant(covariances).alias("determinant"),
        )
    )
    centred = [vector[i] - col("centre")[i] for i in matrix.AXES]
    distance = matrix.quadratic_form(col("adjugate"), centred) / col("determinant")
    return (
        with_group_summary(scaled, materialize(type_stats), _BY_TYPE)
        .select(
            *transactions.columns, zero_below(distance, 1e-9).alias("anomaly_score")
        )
        .withColumn("is_anomaly", col("anomaly_score") > ANOMALY_THRESHOLD)
    )
