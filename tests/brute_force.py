"""Single-machine reference implementations of statistics and graph metrics, used to verify the jobs."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd


def t_test(r, n):
    """Return the two-sided p-value of a correlation by integrating its density under independence."""
    nodes, weights = np.polynomial.legendre.leggauss(1000)

    def integrate_tail(start):
        angles = start + (nodes + 1) / 2 * (math.pi / 2 - start)
        return (math.pi / 2 - start) * weights @ np.cos(angles) ** (n - 3)

    return float(integrate_tail(math.asin(min(1, abs(r)))) / integrate_tail(0))


def correlation(x, y):
    """Return the Pearson correlation, using exact fractions until the final square root."""
    x = list(map(Fraction, x))
    y = list(map(Fraction, y))

    def scaled_cov(u, v):
        return len(u) * sum(a * b for a, b in zip(u, v)) - sum(u) * sum(v)

    cov_xy = scaled_cov(x, y)
    return math.copysign(
        math.sqrt(cov_xy * cov_xy / (scaled_cov(x, x) * scaled_cov(y, y))), cov_xy
    )


def linear_regression(pairs):
    """Return n, Pearson's r, Spearman's rho, slope, intercept, R² and p-value."""
    x, y = np.array(pairs, float).reshape(-1, 2).T
    if len(x) < 3 or np.ptp(x) == 0 or np.ptp(y) == 0:
        return len(x), *[None] * 6
    r = correlation(x, y)
    rho = correlation(pd.Series(x).rank(), pd.Series(y).rank())
    return len(x), r, rho, *np.polyfit(x, y, 1).tolist(), r * r, t_test(r, len(x))


def kernel_density(values, points):
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    z = (np.asarray(points)[:, None] - values) / bandwidth
    return np.exp(-z * z / 2).mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


def components(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(neighbours[node])
    return component_ids


def modularity(edges, labels):
    volumes = Counter(labels[node] for edge in edges for node in edge)
    internal_fraction = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
    return internal_fraction - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def louvain(edges):
    """Assign each node to a community using the Louvain method."""
    rng = random.Random(0)
    total_degree = 2 * len(edges)
    labels = {node: node for edge in edges for node in edge}
    while True:
        adjacency = defaultdict(Counter)
        for a, b in edges:
            adjacency[labels[a]][labels[b]] += 1
            adjacency[labels[b]][labels[a]] += 1
        degree = {node: sum(weights.values()) for node, weights in adjacency.items()}
        community, volume, changed = (
            {node: node for node in adjacency},
            dict(degree),
            True,
        )
        while changed:
            changed = False
            for node in rng.sample(sorted(adjacency), len(adjacency)):
                volume[community[node]] -= degree[node]
                weight_to = Counter({community[node]: 0})
                for neighbour, weight in adjacency[node].items():
                    weight_to[community[neighbour]] += weight * (neighbour != node)
                best = max(
                    weight_to,
                    key=lambda c: weight_to[c] * total_degree
                    - volume[c] * degree[node],
                )
                changed |= best != community[node]
                community[node] = best
                volume[best] += degree[node]
        if len(set(community.values())) == len(community):
            return labels
        labels = {node: community[cluster] for node, cluster in labels.items()}
