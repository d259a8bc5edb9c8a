"""Cluster accounts by their sent and received transaction counts and amounts."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    log1p,
    posexplode,
    stddev_pop,
    when,
)

from tillstone.execution import run_in_parallel
from tillstone.plans.payments import all_not_null
from tillstone.sources.scratch import materialize, materialize_with_metrics

MEASURES = ("sent_count", "sent_amount", "received_count", "received_amount")


def account_flows(transactions: DataFrame) -> DataFrame:
    """Count and sum the positive amounts that each account sent and received."""
    flows = transactions.filter(
        all_not_null("sender_name", "receiver_name") & (col("amount") > 0)
    )
    roles = posexplode(array("sender_name", "receiver_name")).alias(
        "role", "account_name"
    )
    aggregations = []
    for role, direction in enumerate(("sent", "received")):
        amount = when(col("role") == role, col("amount"))
        aggregations.append(count(amount).alias(f"{direction}_count"))
        aggregations.append(
            coalesce(F.sum(amount), lit(0.0)).alias(f"{direction}_amount")
        )
    return flows.select("amount", roles).groupBy("account_name").agg(*aggregations)


def segment_accounts(
    transactions: DataFrame, num_segments: int = 6, num_runs: int = 6
) -> DataFrame:
    """Return each account's flows and `segment`, using k-means on the standardised log flows.

    K-means can converge to a poor local optimum, so the lowest-cost model of `num_runs` is used.
    Accounts with identical flows are deduplicated into one weighted point for training.
    """
    log_measures = {name: log1p(name) for name in MEASURES}
    accounts, stddevs = materialize_with_metrics(
        account_flows(transactions),
        **{
            name: when(F.min(x) < F.max(x), stddev_pop(x))
            for name, x in log_measures.items()
        },
    )
    # Skip mean centring and drop constant measures, since neither affects distances.
    scaled = [x / stddevs[name] for name, x in log_measures.items() if stddevs[name]]
    if not scaled:
        return accounts.withColumn("segment", lit(0))

    features = array_to_vector(array(*scaled)).alias("features")
    weighted_points = materialize(
        accounts.groupBy(*MEASURES).count().select("count", features)
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters. An
    # extreme outlier consumes a whole k-means|| initialisation step, so use one step per segment.
    kmeans = partial(
        KMeans,
        k=num_segments,
        weightCol="count",
        maxIter=50,
        solver="row",
        initSteps=num_segments,
    )
    tasks = [
        partial(kmeans(seed=seed, tol=0.0).fit, weighted_points)
        for seed in range(num_runs)
    ]
    models = run_in_parallel(transactions.sparkSession, *tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    points = accounts.withColumn("features", features)
    return best_model.transform(points).select(
        *accounts.columns, col("prediction").alias("segment")
    )
