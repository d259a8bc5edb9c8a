"""Helpers for building small test tables and comparing results."""

import json
import math
import random
import threading
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillstone.plans.payments import as_transactions
from tillstone.session import HOT_KEY_ROWS, WHOLE_FILE_BYTES

# Force large-data code paths on small inputs: shuffle joins, key salting and file splitting.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.files.openCostInBytes": "4k",
    HOT_KEY_ROWS: "10",
    WHOLE_FILE_BYTES: "2000",
}

_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")

_PAYMENT_SCHEMA = {
    "step": _LONG,
    "type": _TEXT,
    "amount": _DOUBLE,
    "name_orig": _TEXT,
    "oldbalance_org": _DOUBLE,
    "newbalance_orig": _DOUBLE,
    "name_dest": _TEXT,
    "oldbalance_dest": _DOUBLE,
    "newbalance_dest": _DOUBLE,
    "is_fraud": _LONG,
    "is_flagged_fraud": _LONG,
}
_FILE_SCHEMA = {
    "file_id": _LONG,
    "file_name": _TEXT,
    "landed_at": _TIME,
    "content": _TEXT,
}


def _columns_of_type(data_type, names):
    return dict.fromkeys(names.split(), data_type)


SCHEMAS = {
    "payments": {"source_id": _LONG} | _PAYMENT_SCHEMA,
    "payment_corrections": _columns_of_type(_LONG, "change_id source_id")
    | {"sent_at": _TIME, "voided": pa.bool_()}
    | _PAYMENT_SCHEMA,
    "payment_files": _FILE_SCHEMA,
    "complaint_files": _FILE_SCHEMA,
    "complaint_exports": {"export_row": _LONG}
    | _columns_of_type(
        _TEXT, "complaint_id date_received product sub_product issue company state"
    )
    | _columns_of_type(_TEXT, "company_response narrative submitted_via"),
    "macro_files": {"file_id": _LONG, "series_id": _TEXT, "landed_at": _TIME}
    | {"http_status": pa.int32(), "content": _TEXT},
    "macro_observations": _columns_of_type(
        _TEXT, "series_id observation_date observed_value"
    ),
    "stored_facts": _columns_of_type(_LONG, "transaction_id transaction_type_id step")
    | _columns_of_type(_LONG, "sender_account_id receiver_account_id")
    | {"amount": _DOUBLE, "is_fraud": pa.bool_(), "is_flagged_fraud": pa.bool_()}
    | _columns_of_type(_DOUBLE, "old_balance_sender new_balance_sender")
    | _columns_of_type(_DOUBLE, "old_balance_receiver new_balance_receiver"),
    "stored_accounts": {
        "account_id": _LONG,
        "account_name": _TEXT,
        "account_type_id": _LONG,
    },
    "stored_types": {"transaction_type_id": _LONG, "transaction_type_name": _TEXT},
    "stored_steps": {"step": _LONG},
    "stored_complaints": {"complaint_id": _LONG, "date_received": pa.date32()}
    | _columns_of_type(_TEXT, "product sub_product issue company state resolution"),
}

PAYMENT_HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,"
    "nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
)
_DEFAULT_PAYMENT = dict(
    zip(_PAYMENT_SCHEMA, (1, "PAYMENT", 10.0, "C1", 50.0, 40.0, "M1", 0.0, 0.0, 0, 0))
)

LOADABLE_PAYMENTS_SQL = (
    "(FROM payments WHERE COLUMNS('step|type|amount|name_') IS NOT NULL)"
)


def arrow_table(table_name, rows):
    """Build an Arrow input table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def create_df(spark, table_name, rows):
    return spark.createDataFrame(arrow_table(table_name, rows))


def payment_rows(*overrides):
    """Build one default payment per dict of column overrides, with source IDs starting at 1."""
    return [
        {"source_id": i, **_DEFAULT_PAYMENT, **row}
        for i, row in enumerate(overrides, 1)
    ]


def payments(spark, *overrides):
    return create_df(spark, "payments", payment_rows(*overrides))


def transactions(spark, *overrides):
    return as_transactions(payments(spark, *overrides))


def transfer(sender, receiver, step=1, amount=10.0, is_fraud=0):
    row = {"type": "TRANSFER", "name_orig": sender, "name_dest": receiver}
    return row | {"step": step, "amount": amount, "is_fraud": is_fraud}


def cash_out(sender, step=1, amount=10.0, is_fraud=0):
    return transfer(sender, "agent", step, amount, is_fraud) | {"type": "CASH_OUT"}


def write_tables(folder, **tables):
    """Write each table as a directory of up to three Parquet files and return the root path."""
    for name, rows in tables.items():
        table_folder = Path(folder) / f"{name}.parquet"
        table_folder.mkdir(parents=True)
        for part in range(3 if rows else 1):
            pq.write_table(
                arrow_table(name, rows[part::3]), table_folder / f"{part}.parquet"
            )
    return str(folder)


def write_files(folder, **contents):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (Path(folder) / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


def sql_table(data_folder, statement):
    """Run SQL in DuckDB on the input tables of a data folder."""
    with duckdb.connect() as conn:
        for path in Path(data_folder).glob("*.parquet"):
            if path.stem in statement:
                file_glob = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_glob}')"
                )
        return conn.sql(statement).to_arrow_table()


def sql_rows(data_folder, statement):
    return to_tuples(sql_table(data_folder, statement))


def to_tuples(result, *columns):
    """Collect a DataFrame or Arrow table as tuples, optionally selecting only `columns`."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def _sort_rows(rows):
    """Sort by non-float values first so floating-point error does not affect row order."""

    def sort_key(row):
        exact_values = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [
            float(f"{value:.8g}") for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, rel=1e-9, abs=0.0):
    """Assert rows match in any order, including duplicates, comparing floats within tolerance."""
    actual = actual if isinstance(actual, list) else to_tuples(actual)
    expected = expected if isinstance(expected, list) else to_tuples(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_match = (
                math.isclose(a, b, rel_tol=rel, abs_tol=abs) if both_floats else a == b
            )
            assert is_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


@contextmanager
def session_settings(spark, settings):
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class EventLog:
    """Reader for Spark events logged after this instance was created."""

    def __init__(self, spark):
        self._bus = spark._jsc.sc().listenerBus()
        (self._file,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
        self._bus.waitUntilEmpty(60_000)
        self._start = self._file.stat().st_size

    def _text(self):
        self._bus.waitUntilEmpty(60_000)
        with self._file.open("rb") as log_file:
            log_file.seek(self._start)
            return log_file.read()

    def events(self, event_type):
        complete_lines = (
            line
            for line in self._text().split(b"\n")[:-1]
            if line.startswith(b'{"Event"')
        )
        return [
            json.loads(line)
            for line in complete_lines
            if f'{event_type}"'.encode() in line[:100]
        ]

    def rows_moved(self):
        """Return input records read plus shuffle records written, summed over all tasks."""
        return sum(
            metrics["Input Metrics"]["Records Read"]
            + metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for event in self.events("TaskEnd")
            if (metrics := event.get("Task Metrics"))
        )

    def task_metrics(self):
        return [
            metrics
            for event in self.events("TaskEnd")
            if (metrics := event.get("Task Metrics"))
        ]

    def bytes_shuffled(self):
        return sum(
            m["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for m in self.task_metrics()
        )

    def failed_fetches(self):
        return self._text().count(b'"Reason":"FetchFailed"')


def estimate_amount_shuffles(spark, folder, query):
    """Estimate how many times a query shuffles the amount column.

    Compares shuffle bytes for constant amounts, which compress well, and random ones, which don't.
    """
    rng = random.Random(0)
    n_rows = 6000
    shuffle_bytes = []
    for name, amount_fn in [("equal", lambda: 0.0), ("random", rng.random)]:
        rows = [
            transfer(f"C{i % 2500}", f"M{i % 700}", amount=amount_fn())
            for i in range(n_rows)
        ]
        data_folder = write_tables(folder / name, payments=payment_rows(*rows))
        event_log = EventLog(spark)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
            assert query(spark, data_folder).toArrow().num_rows == n_rows
        shuffle_bytes.append(event_log.bytes_shuffled())
    return (shuffle_bytes[1] - shuffle_bytes[0]) / (8 * n_rows)


@contextmanager
def losing_shuffle_outputs(spark, fetches=4):
    """Simulate executor loss by unregistering all shuffle map outputs at random intervals.

    Stops after `fetches` fetch failures. Yields a callable that returns the current failure count.
    The `with` block must run until at least one fetch has failed.
    """
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    event_log = EventLog(spark)

    def unregister_map_outputs():
        while event_log.failed_fetches() < fetches and not stop_event.wait(
            0.01 * 100 ** random.random()
        ):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=unregister_map_outputs)
    thread.start()
    try:
        yield event_log.failed_fetches
    finally:
        stop_event.set()
        thread.join()
    assert event_log.failed_fetches(), "no task missed a shuffle output"
