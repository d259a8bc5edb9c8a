"""Find connected components and communities in the transfer graph, and count fraud within each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, lit

from tillstone.operators.graph.communities import find_communities
from tillstone.operators.graph.components import connected_components
from tillstone.operators.graph.contraction import relabel
from tillstone.operators.joins import lookup_join
from tillstone.plans.payments import TRANSFER, all_not_null
from tillstone.sources.scratch import materialize


def build_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Build undirected edges (`a` <= `b`) with transfer (`weight`) and fraud (`frauds`) counts."""
    endpoints = "sender_name", "receiver_name"
    return materialize(
        transactions.filter(
            (col("transaction_type") == TRANSFER) & all_not_null(*endpoints)
        )
        .groupBy(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .agg(count("*").alias("weight"), count_if("is_fraud").alias("frauds"))
    )


def _with_group_stats(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each account with its group's minimum name, size and intra-group fraud count."""
    intra_group_frauds = (
        relabel(edges.filter(col("frauds") > 0), labels, "a", "b")
        .filter(col("a") == col("b"))
        .select(col("a").alias("label"), "frauds")
    )
    group_stats = (
        labels.unionByName(intra_group_frauds, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.min("node").alias("least_name"),
            count("node").alias("size"),
            coalesce(F.sum("frauds"), lit(0)).alias("frauds"),
        )
    )
    enriched = lookup_join(labels, materialize(group_stats), ["label"], "inner")
    return enriched.select("node", "least_name", "size", "frauds")


def transfer_components(transactions: DataFrame) -> DataFrame:
    """Find the connected components of the transfer graph, ignoring edge direction."""
    edges = build_transfer_edges(transactions)
    groups = _with_group_stats(connected_components(edges), edges)
    return groups.toDF("account_name", "component", "component_size", "fraud_transfers")


def transfer_communities(transactions: DataFrame) -> DataFrame:
    """Detect account communities, which can reveal a fraud ring even inside a giant component."""
    edges = build_transfer_edges(transactions).filter(col("a") != col("b"))
    groups = _with_group_stats(find_communities(edges), edges)
    return groups.toDF("account_name", "community", "community_size", "inner_frauds")
