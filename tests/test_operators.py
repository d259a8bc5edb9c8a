import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, nullif, when

from tests import brute_force
from tests.support import assert_same_rows, to_tuples
from tillstone.errors import DataQualityError, MissingColumnsError
from tillstone.operators import columns, density, joins, keys, ordering, regression
from tillstone.operators.blocks import BLOCK, Blocks
from tillstone.operators.constraints import Constraints, enforce_constraints
from tillstone.operators.sequences import with_preceding_extreme
from tillstone.sources.tables import create_literal_df


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows in 12 partitions: a third with key 0, and a tenth of the rest null-keyed."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 10 != 1, col("id") % 500)
    return spark.range(0, 3000, numPartitions=12).withColumn("key", key)


def make_numbers_df(spark, values):
    return create_literal_df(spark, [(float(value),) for value in values], "x double")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(spark, as_if_large, skewed, how):
    lookup_df = spark.range(0, 400, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_only_hot_keys_are_salted(as_if_large, skewed):
    hot_keys = joins.HotKeys.find(skewed, ["key"])
    bucket_sizes = Counter(to_tuples(hot_keys.spread(skewed), *hot_keys.join_keys))
    assert {key for key, salt in bucket_sizes if salt} == {0, None}
    assert max(bucket_sizes.values()) < 200


def test_lookup_respects_broadcast_threshold_and_rejects_full_join(spark, skewed):
    assert joins.fits_broadcast(skewed)
    assert not joins.fits_broadcast(spark.range(10**9))
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(skewed, skewed, ["key"], "full")


def test_block_lookup_matches_regular_joins_and_splits_hot_keys(
    spark, as_if_large, skewed
):
    df = skewed.withColumn("other", nullif(col("id") % 7, lit(3)))
    lookup_df = spark.range(0, 400, 2).selectExpr(
        "nullif(id, 4) AS code", "-id AS value"
    )
    blocks = Blocks.deal(df, "key", ["id"])
    result_df = blocks.look_up(
        lookup_df, "code", {"key": {"a": "value"}, "other": {"b": "value"}}
    )
    expected_df = df.join(lookup_df.toDF("key", "a"), "key", "left")
    expected_df = expected_df.join(lookup_df.toDF("other", "b"), "other", "left")
    assert_same_rows(result_df.select(expected_df.columns), expected_df)
    assert max(Counter(to_tuples(blocks.rows, BLOCK)).values()) < 200


def test_salted_join_with_hot_keys_on_both_sides(as_if_large, skewed):
    left_df = skewed.where("id % 11 = 0")
    right_df = skewed.where("id % 13 = 0").withColumnRenamed("id", "other")
    assert_same_rows(
        joins.salted_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_sequential_ids_are_contiguous_and_independent_of_partitioning(skewed):
    numbered_df = keys.assign_sequential_ids(skewed, "no", ["id"], after=100)
    assert sorted(to_tuples(numbered_df, "no")) == [
        (row_id,) for row_id in range(101, 3101)
    ]
    assert_same_rows(
        numbered_df,
        keys.assign_sequential_ids(skewed.repartition(5), "no", ["id"], after=100),
    )


def test_fingerprint_depends_only_on_content(spark, skewed):
    assert keys.fingerprint(skewed) == keys.fingerprint(skewed.repartition(5))
    assert keys.fingerprint(skewed) != keys.fingerprint(skewed.replace(7, 8))
    swapped_null_dfs = [
        create_literal_df(spark, [row], "a int, b int")
        for row in [(1, None), (None, 1)]
    ]
    assert keys.fingerprint(swapped_null_dfs[0]) != keys.fingerprint(
        swapped_null_dfs[1]
    )


@pytest.mark.parametrize(
    "values",
    [
        [5],
        [1, 2],
        [0.0, -0.0] * 40 + [-3, 9],
        list(range(61)),
        np.geomspace(1e-9, 1e9, 997),
    ],
    ids=["one", "two", "tied zeros", "positions on rows", "wide range"],
)
def test_exact_percentiles(spark, values):
    percentiles = [0, 50, 75, 95, 100]
    sorted_values = sorted(values)
    expected = []
    for p in percentiles:
        rows_above = sum(
            value > sorted_values[p * (len(values) - 1) // 100] for value in values
        )
        expected.append((p / 100, float(np.percentile(values, p)), int(rows_above)))
    result_df = ordering.exact_percentiles(
        make_numbers_df(spark, values), "x", [p / 100 for p in percentiles]
    )
    assert_same_rows(
        to_tuples(result_df, "probability", "percentile", "rows_above"), expected
    )


def test_range_buckets_are_balanced_and_isolate_hot_value(skewed):
    values_df = skewed.select(
        when(col("key") == 0, 1500.5).otherwise(col("id")).alias("x")
    )
    buckets = ordering.with_range_buckets(values_df, {"x": "slice"}).groupBy("slice")
    bucket_stats = to_tuples(
        buckets.agg(F.count("*").alias("n"), count_distinct("x").alias("d")), "n", "d"
    )
    assert max(bucket_stats)[1] == 1
    assert all(
        size < 3000 / 10 for size, distinct_count in bucket_stats if distinct_count > 1
    )


def test_average_ranks_with_hot_value(as_if_large, skewed):
    df = skewed.dropna().withColumn("group", col("id") % 2)
    ranked_pdf = (
        ordering.with_average_ranks(df, {"key": "rank"}, ["group"])
        .toArrow()
        .to_pandas()
    )
    assert ranked_pdf["rank"].equals(ranked_pdf.groupby("group")["key"].rank())


def test_preceding_extreme_propagates_across_hot_key_partitions(as_if_large, skewed):
    df = skewed.withColumns({"hour": F.hash("id") % 3, "value": F.hash("id", lit(1))})
    result_df = with_preceding_extreme(
        df, "low", F.min, col("value"), ["key"], ["hour", "id"]
    )
    result_pdf = (
        result_df.fillna({"key": -1}).toArrow().to_pandas().sort_values(["hour", "id"])
    )
    expected = result_pdf.groupby("key")["value"].transform(
        lambda values: values.cummin().shift()
    )
    pd.testing.assert_series_equal(result_pdf["low"], expected, check_names=False)


@pytest.mark.parametrize(
    "pairs",
    [
        list(zip([1, 2, 3, 4, 5], [2, 1, 4, 3, 5])),
        list(zip([1, 2, 2, 3], [1, 2, 3, 4])),
        list(zip([0.1, 0.1, 0.1], [1, 2, 3])),
        list(zip([1, 2, 3], [0.1, 0.1, 0.1])),
        [(1, 2), (2, 3)],
    ],
    ids=["plain", "ties", "constant x", "constant y", "two rows"],
)
def test_linear_regression_matches_reference(spark, pairs):
    df = create_literal_df(spark, [*pairs, (None, 1), (1, None)], "x double, y double")
    fit_df = regression.fit_line(df, "x", "y", spearman=True)
    assert_same_rows(fit_df, [brute_force.linear_regression(pairs)])


@pytest.mark.parametrize("third", ["a + 2 * b", "0.1d", "if(id < 4, sin(id), null)"])
def test_degenerate_regression_returns_nulls(spark, third):
    df = spark.range(30).selectExpr(
        "id / 7 AS a", "cos(id) AS b", f"{third} AS c", "id % 5 AS y"
    )
    fit_df = regression.fit_three_predictors(df, ["a", "b", "c"], "y")
    assert (
        to_tuples(fit_df, "coefficient", "std_error", "r_squared")
        == [(None, None, None)] * 4
    )


def test_kernel_density_matches_reference_in_extreme_tails(spark):
    rng = random.Random(3)
    values = np.array([rng.gauss(0, 1) for _ in range(3000)] + [0.25] * 1500 + [14.0])
    df = make_numbers_df(spark, values)
    density_df = density.kernel_density(df, "x", density.summary_statistics(df, "x"))
    x, actual = np.array(sorted(to_tuples(density_df, "x", "density"))).T
    assert actual == pytest.approx(
        brute_force.kernel_density(values, x), rel=1e-10, abs=1e-40
    )
    assert np.trapezoid(actual, x) == pytest.approx(1, abs=1e-3)


def test_histogram_bin_edges(spark):
    def get_nonempty_bins(values):
        df = make_numbers_df(spark, values)
        bins = to_tuples(
            density.histogram(df, "x", density.summary_statistics(df, "x"))
        )
        assert len(bins) == 50
        return {bin_no: count for bin_no, _, _, count in bins if count}

    assert get_nonempty_bins([100, 200, 200, -50, 0, 0, 0.5, 400]) == {
        0: 1,
        5: 3,
        16: 1,
        27: 2,
        49: 1,
    }
    assert get_nonempty_bins([4, 4]) == {25: 2}


def test_zero_variance_yields_empty_kde_and_zero_normal_density(spark):
    df = make_numbers_df(spark, [0.1] * 7)
    summary = density.summary_statistics(df, "x")
    assert density.kernel_density(df, "x", summary).isEmpty()
    assert (
        to_tuples(density.normal_curve(summary), "x", "density") == [(0.1, 0.0)] * 400
    )


def test_columns_are_resolved_by_alias(spark):
    df = spark.sql(
        "SELECT 1 AS ID, 2 AS ` Complaint ID`, 3 AS `complaint id`, 4 AS `a.b`"
    )
    resolved_df = columns.resolve_columns(
        df, {"key": ["complaint_id", "id"], "dotted": ["a.b"]}
    )
    assert resolved_df.first().asDict() == {"key": 3, "dotted": 4}
    with pytest.raises(MissingColumnsError, match="issue, state"):
        columns.resolve_columns(
            df, {"issue": ["issue"], "key": ["id"], "state": ["state"]}
        )


def test_single_error_lists_all_constraint_violations(spark):
    tables = {
        "child": create_literal_df(
            spark, [(1, 1), (1, 9), (None, None)], "id int, parent_id int"
        ),
        "parent": spark.range(3),
    }
    constraints = {
        "child": Constraints("id", ["parent_id"], {"parent_id": ("parent", "id")})
    }
    with pytest.raises(DataQualityError) as exc_info:
        enforce_constraints(tables, constraints)
    violations = (
        "primary_key child.id: 2",
        "not_null child.parent_id: 1",
        "key child.parent_id: 1",
    )
    assert all(violation in str(exc_info.value) for violation in violations)
