"""Two logistic regression fraud models: a small interpretable one, and a richer one for scoring.

The optimiser needs about a hundred iterations. To avoid rescanning the transactions each time, one
pass aggregates them by label and feature bin, and the models are fitted on the weighted bins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    log1p,
    rint,
)

from tillstone.functions.probability import signed_log
from tillstone.plans.payments import CASH_OUT, TRANSFER, all_not_null
from tillstone.sources.published import Transaction, Snapshot, load_current_snapshot
from tillstone.sources.scratch import materialize, materialize_with_metrics
from tillstone.sources.tables import create_literal_df

_MODEL = "risk_model"
_NIGHT_END_HOUR = 6

# On the log scale. Replacing a bin's rows with their mean changes the loss by about 1e-7.
_BIN_WIDTH = 0.02


def _to_numeric_features(features: dict[str, Column]) -> dict[str, Column]:
    """Cast features to double and fill nulls with 0, so every transaction has a full vector."""
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def _assemble_vector(values: Iterable[Column]) -> Column:
    return array_to_vector(array(*values)).alias("features")


def _aggregate_feature_bins(
    transactions: DataFrame, features: dict[str, Column]
) -> DataFrame:
    """Aggregate labelled transactions by label and bin into a count (`weight`) and feature means."""
    values = _to_numeric_features(features)
    bin_keys = [
        floor(value / _BIN_WIDTH).alias(f"{name}_cell")
        for name, value in values.items()
    ]
    means = [avg(value).alias(name) for name, value in values.items()]
    return (
        transactions.filter(isnotnull("is_fraud"))
        .groupBy(col("is_fraud").cast("double").alias("label"), *bin_keys)
        .agg(count("*").alias("weight"), *means)
        .select("label", "weight", *features)
    )


def _interpretable_features() -> dict[str, Column]:
    return {
        "log_amount": signed_log(col("amount")),
        "log_drain": log1p(F.abs("balance_drain")),
        "sender_emptied": col("new_balance_sender") == 0,
        "receiver_zero": col("new_balance_receiver") == 0,
        "is_transfer": col("transaction_type") == TRANSFER,
        "is_cash_out": col("transaction_type") == CASH_OUT,
    }


def explain_fraud(transactions: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Fit a logistic regression on unscaled features and return the coefficient of each term.

    The objective is the mean log loss plus `l2_penalty` times the sum of squared coefficients,
    excluding the intercept. Coefficients are null unless both classes are present.
    """
    features = _interpretable_features()
    is_complete = all_not_null(
        "transaction_type", "balance_drain", "new_balance_receiver"
    )
    valid_transactions = transactions.filter(is_complete & (col("amount") >= 0))
    bins, metrics = materialize_with_metrics(
        _aggregate_feature_bins(valid_transactions, features),
        rows=coalesce(F.sum("weight"), lit(0)),
        both_classes=F.min("label") < F.max("label"),
    )
    coefs = [None] * (len(features) + 1)
    if metrics["both_classes"]:
        model = LogisticRegression(
            weightCol="weight",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-9,
            maxIter=500,
        ).fit(bins.select("label", "weight", _assemble_vector(map(col, features))))
        coefs = [model.intercept, *model.coefficients.toArray().tolist()]
    return create_literal_df(
        transactions.sparkSession,
        [
            (term, coef, metrics["rows"])
            for term, coef in zip(["intercept", *features], coefs)
        ],
        "term string, coefficient double, training_rows bigint",
    )


def _risk_features() -> dict[str, Column]:
    """Build row-level fraud features. Log values are rounded to integers to limit the bin count."""
    amount = col("amount")
    drain = col("balance_drain")
    credited = col("new_balance_receiver") - col("old_balance_receiver")
    features = _interpretable_features() | {
        "log_opening_balance": signed_log(col("old_balance_sender")),
        "log_receiver_balance": signed_log(col("old_balance_receiver")),
        "takes_whole_balance": (amount > 0)
        & (F.abs(col("old_balance_sender") - amount) < 0.01),
        "drain_matches": F.abs(drain - amount) <= 1,
        "credit_matches": F.abs(credited - amount) <= 1,
        "at_night": col("hour_of_day") < _NIGHT_END_HOUR,
    }
    return {name: rint(value) for name, value in _to_numeric_features(features).items()}


def _risk_vector(features: dict[str, Column]) -> Column:
    """Assemble the features and their interactions with the two most fraud-prone types."""
    flags = ("is_transfer", "is_cash_out")
    interactions = [
        features[flag] * features[name]
        for flag in flags
        for name in features
        if name not in flags
    ]
    return _assemble_vector([*features.values(), *interactions])


def train_risk_model(transactions: DataFrame, model_folder: str) -> Snapshot:
    """Train the risk model on the labelled transactions and publish it to `model_folder`.

    One all-zero example per class is added as a prior, so training succeeds even when the
    transactions contain only one class or none.
    """
    spark = transactions.sparkSession
    features = _risk_features()
    bins = materialize(_aggregate_feature_bins(transactions, features))
    prior_rows = [(label, 1, *[0.0] * len(features)) for label in (0.0, 1.0)]
    prior = create_literal_df(spark, prior_rows, bins.schema)
    # Sort to fix the optimiser's summation order, which makes the model deterministic.
    examples = materialize(bins.union(prior).sort(bins.columns))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(
        examples.select(
            "label", "weight", _risk_vector({name: col(name) for name in features})
        )
    )
    publish_txn = Transaction(spark, model_folder)
    publish_txn.notes[_MODEL] = {
        "path": publish_txn.new_subfolder("model"),
        "signs": list(features),
    }
    model.save(f"{publish_txn.folder}/{publish_txn.notes[_MODEL]['path']}")
    return publish_txn.publish()


def with_fraud_scores(transactions: DataFrame, model_folder: str) -> DataFrame:
    """Add `fraud_score`, the fraud probability from the model published in `model_folder`."""
    snapshot = load_current_snapshot(transactions.sparkSession, model_folder)
    features = _risk_features()
    if _MODEL not in snapshot.notes:
        raise FileNotFoundError(f"no risk model is published in {model_folder}")
    if snapshot.notes[_MODEL]["signs"] != list(features):
        raise ValueError(f"the model in {model_folder} was trained on other features")
    model = LogisticRegressionModel.load(
        f"{snapshot.folder}/{snapshot.notes[_MODEL]['path']}"
    )
    return model.transform(transactions.select("*", _risk_vector(features))).select(
        *transactions.columns, vector_to_array("probability")[1].alias("fraud_score")
    )
