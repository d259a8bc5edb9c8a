import random
from collections import Counter

import pytest

from tests import brute_force
from tests.support import (
    EventLog,
    assert_same_rows,
    cash_out,
    session_settings,
    sql_rows,
    transactions,
    transfer,
    to_tuples,
)
from tillstone.operators.graph import communities, components
from tillstone.plans.accounts.cash_outs import transfer_cash_out_pairs
from tillstone.plans.network import exposure, queries
from tillstone.sources.tables import create_literal_df

TRANSFERS_SQL = """SELECT name_orig, name_dest, is_fraud IS NOT DISTINCT FROM 1 FROM payments
               WHERE type = 'TRANSFER' AND name_orig IS NOT NULL AND name_dest IS NOT NULL"""


def expected_group_rows(group_by_account, transfers):
    group_sizes = Counter(group_by_account.values())
    fraud_edges = [
        (group_by_account[a], group_by_account[b])
        for a, b, is_fraud in transfers
        if is_fraud
    ]
    fraud_counts = Counter(
        src_group for src_group, dst_group in fraud_edges if src_group == dst_group
    )
    return [
        (name, group, group_sizes[group], fraud_counts[group])
        for name, group in group_by_account.items()
    ]


def assert_good_communities(edges, labels):
    internal_edges = [
        (a, b if labels[a] == labels[b] else a)
        for edge in edges
        for a, b in (edge, edge[::-1])
    ]
    component_labels = brute_force.components(internal_edges)
    assert len(set(component_labels.values())) == len(
        set(labels.values())
    ), "a community is not connected"
    reference_modularity = brute_force.modularity(edges, brute_force.louvain(edges))
    assert brute_force.modularity(edges, labels) >= reference_modularity - 0.05
    return component_labels


def test_connected_components_match_reference(spark, data):
    transfers = sql_rows(data, TRANSFERS_SQL)
    expected = expected_group_rows(
        brute_force.components([row[:2] for row in transfers]), transfers
    )
    assert_same_rows(queries.transfer_components(spark, data), expected)


def test_connected_components_merge_long_chain_across_small_batches(spark, monkeypatch):
    chain = [(i, i + 1) for i in range(600) if i != 400]
    random.Random(0).shuffle(chain)
    monkeypatch.setattr(components, "_BATCHES_AT_A_TIME", 1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        components_df = components.connected_components(
            create_literal_df(spark, chain, "a int, b int")
        )
    labels = dict(to_tuples(components_df))
    assert labels == {
        node: labels[0] if node <= 400 else labels[600] for node in range(601)
    }
    assert labels[0] != labels[600]


def test_communities_are_connected_with_near_reference_modularity(spark, data):
    transfers = [
        (a, b, is_fraud) for a, b, is_fraud in sql_rows(data, TRANSFERS_SQL) if a != b
    ]
    actual = to_tuples(queries.fraud_ring_communities(spark, data))
    component_labels = assert_good_communities(
        [row[:2] for row in transfers], dict(row[:2] for row in actual)
    )
    assert_same_rows(actual, expected_group_rows(component_labels, transfers))


def test_fraud_rings_are_detected_within_dense_component(spark):
    rng = random.Random(2)
    rings = [range(start, start + 30) for start in range(0, 300, 30)]
    edges = [rng.sample(ring, 2) for ring in rings for _ in range(130)]
    edges += [rng.sample(range(300), 2) for _ in range(400)]
    edges_df = create_literal_df(
        spark, [(*edge, 1) for edge in edges], "a int, b int, weight int"
    )
    assert_good_communities(
        edges, dict(to_tuples(communities.find_communities(edges_df)))
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(hub, spoke) for hub in range(3) for spoke in range(10 + hub, 300)],
        [(node, node + 1) for node in range(150) for _ in range(node + 1)],
    ],
    ids=["spokes that share three hubs", "a chain of rising weights"],
)
def test_communities_converge_quickly_with_asymmetric_merge_choices(
    spark, monkeypatch, edges
):
    original_choices = communities._choices

    def choose_with_iteration_limit(links, total, iteration):
        assert iteration < 10
        return original_choices(links, total, iteration)

    monkeypatch.setattr(communities, "_choices", choose_with_iteration_limit)
    edges_df = create_literal_df(
        spark, [(*edge, 1) for edge in edges], "a int, b int, weight int"
    )
    assert_good_communities(
        edges, dict(to_tuples(communities.find_communities(edges_df)))
    )


def test_risk_rank_matches_personalized_pagerank(spark, data):
    edges = sql_rows(
        data,
        """SELECT name_orig, name_dest, amount, is_fraud FROM payments
           WHERE name_orig IS NOT NULL AND name_dest IS NOT NULL AND amount > 0""",
    )
    seeds = {receiver for _, receiver, _, is_fraud in edges if is_fraud == 1}
    out_weights = Counter()
    for sender, _, amount, _ in edges:
        out_weights[sender] += amount
    scores = {name: (name in seeds) / len(seeds) for edge in edges for name in edge[:2]}
    for _ in range(20):
        teleport_mass = sum(
            score * (0.15 if name in out_weights else 1)
            for name, score in scores.items()
        )
        next_scores = {
            name: teleport_mass * (name in seeds) / len(seeds) for name in scores
        }
        for sender, receiver, amount, _ in edges:
            next_scores[receiver] += (
                0.85 * scores[sender] * amount / out_weights[sender]
            )
        scores = next_scores
    assert sum(scores.values()) == pytest.approx(1)
    expected = [(name, name in seeds, score) for name, score in scores.items()]
    assert_same_rows(queries.account_risk_rank(spark, data), expected)


def test_risk_rank_is_zero_without_fraud(spark):
    scores_df = exposure.risk_rank(transactions(spark, transfer("A", "B")))
    assert_same_rows(scores_df, [("A", False, 0.0), ("B", False, 0.0)])


def test_earliest_arrival_path_can_differ_from_shortest_path(spark):
    transactions_df = transactions(
        spark,
        transfer("victim", "A", step=5, is_fraud=1),
        transfer("A", "too early", step=4),
        transfer("A", "C", step=50),
        transfer("A", "B", step=5),
        transfer("B", "C", step=6),
        transfer("C", "D", step=7),
        transfer("D", "A", step=7),
    )
    expected = [("A", 5, 1), ("B", 5, 2), ("C", 6, 2), ("D", 7, 4)]
    assert_same_rows(exposure.trace_funds(transactions_df), expected)


def test_trace_funds_converges_quickly_on_long_path(spark):
    chain = [
        transfer(f"A{i}", f"A{i + 1}", 1 + i // 3, is_fraud=int(i == 0))
        for i in range(300)
    ]
    event_log = EventLog(spark)
    reachable_df = exposure.trace_funds(transactions(spark, *chain))
    assert_same_rows(
        reachable_df, [(f"A{i + 1}", 1 + i // 3, i + 1) for i in range(300)]
    )
    assert len(event_log.events("SQLExecutionStart")) < 15


def test_trace_funds_across_partitions_matches_brute_force_search(spark, as_if_large):
    rng = random.Random(3)
    names = [f"A{i}" for i in range(60)]
    edges = [(*rng.choices(names, k=2), rng.randrange(9)) for _ in range(300)]
    reachable_edges, expected = set(edges[:3]), {}
    for hops in range(1, 61):
        for _, name, step in reachable_edges:
            first_step, min_hops = expected.get(name, (step, hops))
            expected[name] = min(first_step, step), min_hops
        reachable_edges = {
            edge for edge in edges if edge[2] >= expected.get(edge[0], [99])[0]
        }
    transactions_df = transactions(
        spark, *(transfer(*e, is_fraud=int(i < 3)) for i, e in enumerate(edges))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            exposure.trace_funds(transactions_df),
            [(name, *arrival) for name, arrival in expected.items()],
        )


def test_cash_out_matching_bounds_are_inclusive(spark):
    cases = {
        "half": (10, 32.0, True),
        "under half": (10, 31.999999999999996, False),
        "all": (34, 64.0, True),
        "over all": (10, 64.00000000000001, False),
        "before": (9, 64.0, False),
        "too late": (35, 64.0, False),
    }
    rows = [transfer("victim", name, step=10, amount=64.0) for name in cases]
    rows += [cash_out(name, step, amount) for name, (step, amount, _) in cases.items()]
    matched = to_tuples(
        transfer_cash_out_pairs(transactions(spark, *rows)), "account_name"
    )
    assert_same_rows(
        matched, [(name,) for name, (*_, should_match) in cases.items() if should_match]
    )
