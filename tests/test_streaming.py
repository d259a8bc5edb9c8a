"""Tests that streaming results match batch results regardless of row order, batching or crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    LOADABLE_PAYMENTS_SQL,
    PAYMENT_HEADER,
    EventLog,
    arrow_table,
    assert_same_rows,
    cash_out,
    payment_rows,
    session_settings,
    estimate_amount_shuffles,
    sql_rows,
    transfer,
    to_tuples,
    write_files,
)
from tillstone.operators.constraints import enforce_constraints
from tillstone.plans.warehouse.reading import open_warehouse, read_stored_tables
from tillstone.plans.warehouse.schema import (
    ACCOUNTS,
    FACT,
    TIME,
    TYPES,
    get_constraints,
)
from tillstone.sources import published
from tillstone.streaming import queries
from tillstone.streaming.alerts import CashOutAlerts, SenderBurstDetector
from tillstone.streaming.inputs import landed_file_stream, parquet_stream
from tillstone.streaming.loading import PaymentFolderStaging, WarehouseLoader
from tillstone.streaming.monitoring import QualityMonitor
from tillstone.streaming.revisions import MonthlyComplaintCounts


class StreamFeeder:
    """Writes each batch of rows as a file in a streaming job's input folder, then runs the job."""

    def __init__(self, job, table, base_dir):
        self.job = job
        self.table = table
        self.folder = base_dir / "input"
        self.folder.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
            pq.write_table(arrow_table(self.table, rows), path)
        return self.job.run(parquet_stream(self.job.spark, str(self.folder), 1))

    def deliver_roughly(self, monkeypatch):
        """Deliver four randomized batches, crashing just before and after the second is published."""
        rows = edge_case_tables()[self.table]
        random.Random(1).shuffle(rows)
        original_publish = published.Transaction.publish
        monkeypatch.setattr(published, "MAX_PARTS", 3)

        def inject_failure(txn):
            raise RuntimeError("made to crash")

        self.deliver(rows[0::4])
        scenarios = {
            inject_failure: [rows[1::4]],
            lambda txn: inject_failure(original_publish(txn)): [],
        }
        for failing_publish, batches in scenarios.items():
            monkeypatch.setattr(published.Transaction, "publish", failing_publish)
            with pytest.raises(StreamingQueryException, match="made to crash"):
                self.deliver(*batches)
        monkeypatch.setattr(published.Transaction, "publish", original_publish)
        return self.deliver(rows[2::4], rows[3::4])


def assert_loaded_once(facts, data_dir):
    columns = (
        "source_id",
        "transaction_type",
        "step",
        "sender_name",
        "receiver_name",
        "amount",
    )
    expected_sql = f"SELECT source_id, type, step, name_orig, name_dest, amount FROM {LOADABLE_PAYMENTS_SQL}"
    assert_same_rows(to_tuples(facts, *columns), sql_rows(data_dir, expected_sql))
    assert sorted(facts["transaction_id"].to_pylist()) == list(
        range(1, facts.num_rows + 1)
    )
    account_keys = {
        pair
        for role in ("sender", "receiver")
        for pair in to_tuples(facts, f"{role}_name", f"{role}_account_id")
    }
    assert (
        len(account_keys)
        == len(dict(account_keys))
        == len(set(dict(account_keys).values()))
    )


def test_streaming_load_writes_each_payment_exactly_once(spark, data):
    assert_loaded_once(queries.stream_warehouse_load(spark, data).toArrow(), data)


def test_batch_with_many_accounts_is_shuffled_once_on_load_and_once_on_read(
    spark, tmp_path
):
    assert estimate_amount_shuffles(spark, tmp_path, queries.stream_warehouse_load) < 3


def test_streaming_load_recovers_from_crashes(
    spark, awkward_data, tmp_path, monkeypatch
):
    feeder = StreamFeeder(
        WarehouseLoader(spark, f"{tmp_path}/out"), "payments", tmp_path
    )
    assert_loaded_once(feeder.deliver_roughly(monkeypatch).toArrow(), awkward_data)
    tables = open_warehouse(spark, f"{tmp_path}/out")
    enforce_constraints(tables, get_constraints(FACT, ACCOUNTS, TYPES, TIME))
    total_rows = tables[FACT].count() + tables["rejected_payments"].count()
    assert total_rows == len(edge_case_tables()["payments"])


def test_redelivered_csv_is_staged_once_regardless_of_splits(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = PaymentFolderStaging(spark, f"{tmp_path}/out", str(landing_dir))
    # Synthetic file with valid records and one malformed record.
    csv_text = (
        f"{PAYMENT_HEADER}\n" + "1,DEBIT,5,C1,9,4,M1,0,0,0,0\n" * 2000 + "broken\n"
    )
    split_only_conf = {"spark.sql.sources.binaryFile.maxLength": 1}
    for delivery_count, conf in enumerate(
        [LARGE_DATA_CONF | split_only_conf, {}], start=1
    ):
        write_files(landing_dir / f"day [{delivery_count}]", log=csv_text)
        with session_settings(spark, conf):
            file_log_df = job.run(landed_file_stream(spark, str(landing_dir)))
        assert to_tuples(file_log_df) == [("log.csv", delivery_count, 2000, 1, 10000.0)]
    assert (
        len(published.read_table(spark, f"{tmp_path}/out", "payments").inputFiles()) > 2
    )

    for name in ("first", "second"):
        write_files(landing_dir, **{name: ""})
        job.run(landed_file_stream(spark, str(landing_dir)))
    quarantine_df = published.read_table(spark, f"{tmp_path}/out", "quarantine")
    assert quarantine_df.filter("reason = 'empty_file'").count() == 2


@pytest.mark.parametrize(
    "job_type",
    [
        SenderBurstDetector,
        CashOutAlerts,
        WarehouseLoader,
        QualityMonitor,
        MonthlyComplaintCounts,
    ],
)
def test_small_batch_does_not_scan_or_shuffle_full_state(spark, tmp_path, job_type):
    num_rows = 100_000
    is_complaints = job_type is MonthlyComplaintCounts

    def make_rows(keys):
        if is_complaints:
            return [
                dict(export_row=k, complaint_id=str(k), product="Credit card")
                for k in keys
            ]
        return payment_rows(*(cash_out(f"C{key}", step=1 + key % 700) for key in keys))

    dimensions = {
        ACCOUNTS: spark.range(num_rows).selectExpr("concat('C', id) AS account_name"),
        TYPES: spark.sql("SELECT 'DEBIT' AS transaction_type_name"),
    }
    job = job_type(
        spark, f"{tmp_path}/out", *[dimensions] * (job_type is QualityMonitor)
    )
    feeder = StreamFeeder(
        job, "complaint_exports" if is_complaints else "payments", tmp_path
    )
    feeder.deliver(make_rows(range(num_rows)))
    event_log = EventLog(spark)
    feeder.deliver(
        make_rows(
            [1, 55_555, num_rows - 1]
            if job_type is CashOutAlerts
            else range(0, num_rows, 7777)
        )
    )
    assert 0 < event_log.rows_moved() < num_rows / 5


def test_alert_is_emitted_when_matching_payment_arrives(spark, tmp_path):
    feeder = StreamFeeder(CashOutAlerts(spark, f"{tmp_path}/out"), "payments", tmp_path)
    transfer_row, cash_out_row, other_row = payment_rows(
        transfer("A", "B", step=3), cash_out("B", step=27), {}
    )
    assert feeder.deliver([cash_out_row]).isEmpty()
    assert to_tuples(feeder.deliver([transfer_row])) == [(1, 2, "B", 10.0, 24)]
    assert feeder.deliver([other_row]).count() == 1


def test_late_payment_merges_two_sessions_into_burst(spark, tmp_path):
    feeder = StreamFeeder(
        SenderBurstDetector(spark, f"{tmp_path}/out"), "payments", tmp_path
    )
    *early_rows, late_row = payment_rows(*({"step": step} for step in (1, 2, 4, 5, 3)))
    assert feeder.deliver(early_rows).isEmpty()
    assert to_tuples(feeder.deliver([late_row])) == [("C1", 1, 5, 5, 50.0, 0)]


def published_row_counts(job):
    snapshot = published.load_current_snapshot(job.spark, job.output_folder)
    return {name: snapshot.row_count(name) for name in snapshot.tables}


def test_bursts_are_detected_across_panes_and_short_sessions_are_not_published(
    spark, tmp_path
):
    feeder = StreamFeeder(
        SenderBurstDetector(spark, f"{tmp_path}/out"), "payments", tmp_path
    )
    start_steps = range(-9, 9)

    def make_payments(*offsets):
        return [
            dict(name_orig=f"C{s}", step=s + offset)
            for s in start_steps
            for offset in offsets
        ]

    assert feeder.deliver(payment_rows(*make_payments(0, 1, 2, 5, 5, 6))).isEmpty()
    assert sum(published_row_counts(feeder.job).values()) == 0
    long_burst = [dict(name_orig="busy", step=step) for step in range(50)]
    expected = [(f"C{s}", s, s + 3, 4, 40.0, 0) for s in start_steps] + [
        ("busy", 0, 49, 50, 500.0, 0)
    ]
    assert_same_rows(
        feeder.deliver(payment_rows(*make_payments(3), *long_burst)), expected
    )


def test_revisions_reclassify_complaints_and_only_counts_are_published(spark, tmp_path):
    feeder = StreamFeeder(
        MonthlyComplaintCounts(spark, f"{tmp_path}/out"), "complaint_exports", tmp_path
    )
    product, large_id = "Credit card", 2**55

    # Synthetic complaints with IDs and row numbers that would collide if cast to float.
    def make_rows(*revisions):
        return [
            dict(
                complaint_id=str(key),
                export_row=row_number,
                product=product,
                company_response=response,
            )
            for key, row_number, response in revisions
        ]

    initial_rows = make_rows(
        (1, None, "open"), (large_id, large_id, "open"), (large_id + 1, 9, "open")
    )
    assert to_tuples(feeder.deliver(initial_rows)) == [(product, None, "open", 3)]
    assert published_row_counts(feeder.job) == {"monthly_counts": 1}
    updates = make_rows(
        (1, 2, "closed"), (large_id, large_id + 1, "closed"), (large_id + 1, 8, "stale")
    )
    expected = [(product, None, "closed", 2), (product, None, "open", 1)]
    assert_same_rows(feeder.deliver(updates + initial_rows, initial_rows), expected)
