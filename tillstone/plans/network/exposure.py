"""Measure each account's exposure to known fraud through the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstone.operators.graph.pagerank import personalized_pagerank
from tillstone.operators.graph.trails import temporal_reachability
from tillstone.plans.payments import TRANSFER, all_not_null


def risk_rank(
    transactions: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score accounts with amount-weighted personalised PageRank, seeded on receivers of fraud."""
    flows = transactions.filter(
        all_not_null("sender_name", "receiver_name") & (col("amount") > 0)
    )
    edges = flows.select("sender_name", "receiver_name", "amount", "is_fraud")
    scores = personalized_pagerank(
        edges.toDF("source", "target", "weight", "seeds_target"), damping, iterations
    )
    return scores.toDF("account_name", "is_seed", "risk_score")


def trace_funds(transactions: DataFrame) -> DataFrame:
    """Find all accounts reachable from a fraudulent transfer through time-ordered transfers.

    `first_step` is the earliest arrival time and `min_hops` the shortest path length; they may come
    from different paths. Path length is unbounded.
    """
    transfers = (
        transactions.filter(col("transaction_type") == TRANSFER)
        .filter(all_not_null("step", "sender_name", "receiver_name"))
        .select("sender_name", "receiver_name", "step", "is_fraud")
    )
    reachable = temporal_reachability(
        transfers.toDF("source", "target", "time", "starts_trail")
    )
    return reachable.toDF("account_name", "first_step", "min_hops")
