"""Queries that run the network analyses on the payments in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.plans.network import exposure, groups
from tillstone.plans.payments import read_all_transactions


def transfer_components(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find the connected components of the transfer graph, with a fraud count for each."""
    return groups.transfer_components(read_all_transactions(spark, data_folder))


def fraud_ring_communities(spark: SparkSession, data_folder: str) -> DataFrame:
    """Detect communities in the transfer graph, with a fraud count for each."""
    return groups.transfer_communities(read_all_transactions(spark, data_folder))


def account_risk_rank(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each account's risk with personalised PageRank, seeded on receivers of known fraud."""
    return exposure.risk_rank(read_all_transactions(spark, data_folder))


def fraud_fund_tracing(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find all accounts reachable from a fraudulent transfer, with the earliest arrival time."""
    return exposure.trace_funds(read_all_transactions(spark, data_folder))
