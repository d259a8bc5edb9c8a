"""Tests that running counts stay exact and task sizes stay bounded as the input grows."""

from collections import Counter
from itertools import accumulate

from tests.support import EventLog, assert_same_rows, session_settings, to_tuples
from tillstone.operators import ordering


def test_task_count_scales_and_skewed_key_rows_are_not_shuffled(spark, monkeypatch):
    num_rows, rows_per_task = 60_000, 1000
    monkeypatch.setattr(ordering, "_ROWS_PER_TASK", rows_per_task, raising=False)
    df = spark.range(num_rows).selectExpr("double(if(id % 2 = 0, 7, id % 40000)) AS x")
    event_log = EventLog(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        counts = to_tuples(ordering.running_counts(df, "x"))

    shuffle_reads = [
        task["Shuffle Read Metrics"]["Total Records Read"]
        for task in event_log.task_metrics()
    ]
    assert max(shuffle_reads) < 5 * rows_per_task
    assert sum(shuffle_reads) < 0.6 * num_rows
    values, frequencies = zip(*sorted(Counter(x for (x,) in to_tuples(df)).items()))
    counts_below = accumulate(frequencies, initial=0)
    assert_same_rows(
        counts, [(*row, num_rows) for row in zip(values, frequencies, counts_below)]
    )
