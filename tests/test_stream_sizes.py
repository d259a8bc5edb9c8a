"""Tests that streaming task sizes stay bounded for a backlog of many files or one large file."""

import pyarrow.parquet as pq
import pytest

from tests.support import EventLog, arrow_table, assert_same_rows, payment_rows
from tillstone.streaming import queries
from tillstone.streaming.alerts import SenderBurstDetector


@pytest.mark.parametrize("files", [1, 6])
def test_burst_backlog_is_distributed_across_tasks(spark, tmp_path, monkeypatch, files):
    num_rows = 48_000
    input_dir = tmp_path / "payments.parquet"
    rows = payment_rows(
        *(dict(name_orig=f"C{i // 4}", step=3 + i % 2) for i in range(num_rows))
    )
    input_dir.mkdir()
    for part in range(files):
        table = arrow_table("payments", rows[part::files])
        pq.write_table(table, input_dir / f"{part}.parquet", row_group_size=1000)
    task_bytes = sum(file.stat().st_size for file in input_dir.iterdir()) // 11
    monkeypatch.setattr(SenderBurstDetector, "task_bytes", task_bytes, raising=False)

    event_log = EventLog(spark)
    original_conf = spark.conf.getAll
    bursts_df = queries.stream_sender_bursts(spark, str(tmp_path))
    task_metrics = event_log.task_metrics()
    assert (
        max(task["Input Metrics"]["Records Read"] for task in task_metrics)
        <= num_rows / 8
    )
    shuffle_reads = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    ]
    assert max(shuffle_reads) <= sum(shuffle_reads) / 8
    assert spark.conf.getAll == original_conf
    assert_same_rows(
        bursts_df, [(f"C{i}", 3, 4, 4, 40.0, 0) for i in range(num_rows // 4)]
    )
