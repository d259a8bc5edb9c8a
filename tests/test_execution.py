import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, to_tuples
from tillstone.execution import (
    filter_without_pushdown,
    coalesce_for_sketches,
    run_in_parallel,
    deduplicate_locally,
)


def test_filter_without_pushdown_matches_regular_filter(spark):
    df = spark.range(9)
    condition = when(col("id") > 2, col("id") % 2 == 0)
    assert_same_rows(filter_without_pushdown(df, condition), df.filter(condition))


def test_deduplicates_within_each_partition(spark):
    df = spark.range(0, 900, numPartitions=3).select(
        when(col("id") % 2 == 0, 1).alias("x")
    )
    assert_same_rows(to_tuples(deduplicate_locally(df)), [(1,), (None,)] * 3)


def test_sketch_input_is_coalesced_to_default_parallelism(spark):
    n_partitions = coalesce_for_sketches(
        spark.range(0, 1000, numPartitions=500)
    ).rdd.getNumPartitions()
    assert n_partitions == spark.sparkContext.defaultParallelism


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
