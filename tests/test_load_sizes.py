"""Test that warehouse loads avoid copying input and shuffle each account at most once per task."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    EventLog,
    arrow_table,
    assert_same_rows,
    payment_rows,
    transfer,
    to_tuples,
    write_tables,
)
from tillstone.operators.blocks import Blocks
from tillstone.sources import published
from tillstone.streaming import queries
from tillstone.streaming.loading import WarehouseLoader

ROLES = {"key": {"a": "value"}, "other": {"b": "value"}}


def test_streaming_load_writes_each_payment_once(spark, tmp_path):
    num_rows = 3000
    rows = payment_rows(*(transfer(f"C{i % 30}", f"M{i % 7}") for i in range(num_rows)))
    data_dir = write_tables(tmp_path, payments=rows)
    event_log = EventLog(spark)
    assert queries.stream_warehouse_load(spark, data_dir).count() == num_rows
    records_written = sum(
        task["Output Metrics"]["Records Written"] for task in event_log.task_metrics()
    )
    assert num_rows <= records_written < 1.1 * num_rows


def test_lookup_rows_are_shuffled_at_most_once_per_task(spark, as_if_large):
    num_rows = 20_000
    num_keys = 500
    num_partitions = 2
    df = spark.range(0, num_rows, numPartitions=num_partitions)
    df = df.selectExpr(
        "id", f"id % {num_keys} AS key", f"id div {num_rows // num_keys} AS other"
    )
    lookup_df = spark.range(num_keys).selectExpr("id AS code", "-id AS value")
    blocks = Blocks.deal(df, "key", ["id"])
    result_df = blocks.look_up(lookup_df, "code", ROLES)
    event_log = EventLog(spark)
    expected = [
        (i, -(i % num_keys), -(i * num_keys // num_rows)) for i in range(num_rows)
    ]
    assert_same_rows(result_df.select("id", "a", "b"), expected)
    records_shuffled = sum(
        t["Shuffle Write Metrics"]["Shuffle Records Written"]
        for t in event_log.task_metrics()
    )
    max_requests = num_partitions * num_keys
    max_responses = blocks.tasks * num_keys
    assert records_shuffled <= num_rows + num_keys + max_requests + max_responses


def test_lookup_avoids_shuffled_hash_join_when_table_is_much_larger_than_input(
    spark, capsys
):
    df = spark.range(50).selectExpr("id", "id * 3 AS key", "id - 1 AS other")
    lookup_df = spark.range(2_500_000).selectExpr("id AS code", "-id AS value")
    result_df = Blocks.deal(df, "key", ["id"]).look_up(lookup_df, "code", ROLES)
    result_df.explain()
    assert "ShuffledHashJoin" not in capsys.readouterr().out
    expected = [(i, -3 * i, 1 - i if i else None) for i in range(50)]
    assert_same_rows(result_df.select("id", "a", "b"), expected)


def test_files_read_in_place_keep_partition_columns_and_load_exactly_once(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    loader = WarehouseLoader(spark, f"{tmp_path}/out")
    first_row, second_row, invalid_row = payment_rows(
        *(transfer("A", name) for name in ("B", "C", None))
    )

    def write_and_load_partition(step, *rows):
        partition_dir = landing_dir / f"step={step}"
        partition_dir.mkdir(parents=True)
        table = arrow_table("payments", list(rows)).drop_columns("step")
        pq.write_table(table, partition_dir / "log [1] 5%+.parquet")
        return loader.run_on_files(str(landing_dir))

    def fail_publish(transaction):
        raise RuntimeError("made to crash")

    assert write_and_load_partition(1).isEmpty()
    (loaded_row,) = to_tuples(write_and_load_partition(2, first_row))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="to crash"
    ):
        patch.setattr(published.Transaction, "publish", fail_publish)
        write_and_load_partition(3, second_row, invalid_row)
    facts_df = loader.run_on_files(str(landing_dir))
    actual = to_tuples(facts_df, "source_id", "transaction_id", "step", "receiver_name")
    assert_same_rows(actual, [(1, 1, 2, "B"), (2, 2, 3, "C")])
    assert loaded_row in to_tuples(facts_df)
    rejected_df = published.read_table(spark, loader.output_folder, "rejected_payments")
    assert to_tuples(rejected_df, "source_id") == [(3,)]
