"""Ingestion tests. All input files, including malformed records, are synthetic."""

import csv
import re
from collections import Counter
from datetime import date

import pytest

from tests.support import (
    PAYMENT_HEADER,
    assert_same_rows,
    create_df,
    session_settings,
    sql_rows,
    to_tuples,
    write_files,
    write_tables,
)
from tillstone.functions.parsing import MISSING_TOKENS
from tillstone.plans.ingestion import queries
from tillstone.plans.ingestion.all_sources import ingest_sources
from tillstone.plans.ingestion.complaint_files import source_value, stage_complaints
from tillstone.plans.ingestion.flows import run_complaint_flow, run_payment_flow
from tillstone.plans.ingestion.macro_files import read_series_files, store_series
from tillstone.plans.ingestion.payment_files import stage_payments, transform_payments
from tillstone.plans.ingestion.replay import replay_rejected
from tillstone.plans.macro.series import parse_series_files, report_unreadable_files
from tillstone.plans.payments import PAYMENT_COLUMNS
from tillstone.plans.warehouse.append import append_delivery
from tillstone.session import WHOLE_FILE_BYTES
from tillstone.sources.published import read_table

VALID_PAYMENT_LINE = "1,TRANSFER,1.5E2,C1,200,50,C2,NA,,1,0"
COMPLAINT_HEADER = "ID,Date,Product,Sub-product,Issue,Company,State,Resolution"


def make_download_row(file_id, series_id, content, http_status=200):
    return dict(
        file_id=file_id, series_id=series_id, content=content, http_status=http_status
    )


@pytest.mark.parametrize(
    "settings", [{}, {WHOLE_FILE_BYTES: 0}], ids=["whole", "by line"]
)
def test_malformed_payments_are_quarantined_with_reason(spark, tmp_path, settings):
    reason_by_record = {
        VALID_PAYMENT_LINE + ",extra": "wrong_field_count",
        " ": "wrong_field_count",
        PAYMENT_HEADER: "bad_step",
        VALID_PAYMENT_LINE.replace("1.5E2", '"1,5"'): "bad_amount",
        VALID_PAYMENT_LINE.replace("1.5E2", "1e999"): "number_out_of_range",
        VALID_PAYMENT_LINE.replace(",1,0", ",yes,0"): "bad_is_fraud",
    }
    input_dir = write_files(
        tmp_path / "csv",
        mixed="\n".join(
            [
                PAYMENT_HEADER,
                VALID_PAYMENT_LINE,
                *reason_by_record,
                "",
                VALID_PAYMENT_LINE,
            ]
        ),
        marked=f"\N{ZERO WIDTH NO-BREAK SPACE}{PAYMENT_HEADER}\r\n{VALID_PAYMENT_LINE}\r\n",
        cut_short="step,type\n1,DEBIT\n",
        header_only=PAYMENT_HEADER,
        blank="\n",
        zero_bytes="",
    )
    stage_payments(spark, input_dir, f"{tmp_path}/staged")
    with session_settings(spark, settings):
        rerun = stage_payments(spark, input_dir, f"{tmp_path}/staged")

    parsed_row = (1, "TRANSFER", 150.0, "C1", 200.0, 50.0, "C2", None, None, 1, 0)
    assert (
        to_tuples(rerun.table("payments").drop("source_file", "record_id"))
        == [parsed_row] * 3
    )
    assert rerun.row_count("payments") == 3
    expected = [
        *reason_by_record.items(),
        ("1,DEBIT", "unexpected_header"),
        *[(None, "empty_file")] * 2,
    ]
    assert_same_rows(to_tuples(rerun.table("quarantine"), "record", "reason"), expected)


def test_append_is_idempotent_when_delivery_is_restaged_from_another_path(
    spark, tmp_path
):
    csv_text = "\n".join(
        [
            PAYMENT_HEADER,
            *(VALID_PAYMENT_LINE.replace("C1", f"C{i}") for i in range(100)),
        ]
    )
    for max_partition_bytes in (900, 2000):
        input_dir = write_files(tmp_path / str(max_partition_bytes), log=csv_text)
        split_conf = {
            WHOLE_FILE_BYTES: 0,
            "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        }
        with session_settings(spark, split_conf):
            staged_df = stage_payments(spark, input_dir, f"{tmp_path}/staged").table(
                "payments"
            )
        assert sorted(to_tuples(staged_df, "record_id")) == [
            (record_id,) for record_id in range(1, 101)
        ]
        warehouse = append_delivery(staged_df, f"{tmp_path}/warehouse")
        assert warehouse.row_count("fact_transactions") == 100


def test_replay_recovers_leniently_parsed_records_idempotently(spark, tmp_path):
    amounts = {
        " 7 ": 7.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1,250.00": 1250.0,
        "12,50": None,
        ".": None,
    }
    records = [VALID_PAYMENT_LINE.replace("1.5E2", f'"{text}"') for text in amounts]
    records += [f"2.0{record[1:]}" for record in (records[0], records[-1])] + [
        VALID_PAYMENT_LINE,
        "too,short",
    ]
    dates = {
        "1/2/2020 23:59": date(2020, 1, 2),
        " 2020-01-03T00:00:59 ": date(2020, 1, 3),
    }
    dates |= {"2020-01-04 24:00": None, "2/30/2020": None}
    export = [{"date_received": text} for text in [*dates, "N/A", None, "2020-01-05"]]
    export = (
        f"{write_tables(tmp_path, complaint_exports=export)}/complaint_exports.parquet"
    )
    input_dir = write_files(tmp_path / "csv", log="\n".join([PAYMENT_HEADER, *records]))
    staging_dir = stage_payments(spark, input_dir, f"{tmp_path}/staged").folder

    report = replay_rejected(spark, staging_dir, export, f"{tmp_path}/report")
    expected = [("step", "2.0", 2, 2.0, None, 1)]
    for text, parsed_date in dates.items():
        expected.append(
            ("date_received", text, 1, None, parsed_date, int(bool(parsed_date)))
        )
    for text, value in amounts.items():
        count = 1 + (text in (" 7 ", "."))
        expected.append(("amount", text, count, value, None, count * bool(value)))
    assert_same_rows(report.table("rejected_values"), expected)

    rerun = replay_rejected(spark, staging_dir, export, f"{tmp_path}/report")
    recovered = [(1, 150.0), (1, 7.0), (1, -0.5), (1, 5.0), (1, 1250.0), (2, 7.0)]
    assert_same_rows(
        to_tuples(read_table(spark, staging_dir, "payments"), "step", "amount"),
        recovered,
    )
    reasons = [("bad_amount",), ("bad_amount",), ("bad_step",), ("wrong_field_count",)]
    assert_same_rows(
        to_tuples(read_table(spark, staging_dir, "quarantine"), "reason"), reasons
    )
    recovered_dates = to_tuples(rerun.table("recovered_complaints"), "date_received")
    assert_same_rows(recovered_dates, [("2020-01-02",), ("2020-01-03",)])


def test_all_rejected_numeric_values_are_reported(spark, data):
    numeric_columns = {
        name: dtype for name, dtype in PAYMENT_COLUMNS.items() if dtype != "string"
    }
    patterns = {
        "bigint": r"[+-]?[0-9]{1,18}",
        "double": r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    }
    expected = Counter()
    for (content,) in sql_rows(data, "SELECT coalesce(content, '') FROM payment_files"):
        lines = [
            next(csv.reader([line])) for line in re.split(r"\r?\n", content) if line
        ]
        header, *records = lines or [[]]
        column_names = [
            re.sub("(?<=[a-z])(?=[A-Z])", "_", name).lower() for name in header
        ]
        for record in records:
            if sorted(column_names) == sorted(PAYMENT_COLUMNS) and len(record) == len(
                column_names
            ):
                expected.update(
                    (name, text)
                    for name, text in zip(column_names, record)
                    if name in numeric_columns and text not in MISSING_TOKENS
                    if not re.fullmatch(patterns[numeric_columns[name]], text)
                )
    report_df = queries.replay_rejected_values(spark, data).filter(
        "column_name != 'date_received'"
    )
    actual = to_tuples(report_df, "column_name", "raw_text", "occurrences")
    assert_same_rows(actual, [(*value, count) for value, count in expected.items()])


def test_staged_complaints_preserve_all_source_columns(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "csv",
        a='PRODUCT,Tags,Narrative\nCredit card,N/A,"One, ""two""\nthree"\nHome loan,x,y\n',
        b="Product,product\nCredit card,Credit card\n",
        c=" Product\nCredit card\n",
        d='Product\n"Credit card\n',
    )
    staged = stage_complaints(spark, input_dir, f"{tmp_path}/staged")
    values_df = staged.table("complaints").select(
        "product", *map(source_value, ["tags", "narrative"])
    )
    assert list(map(tuple, values_df.collect())) == [
        ("Credit card", None, 'One, "two"\nthree')
    ]
    reasons = [("repeated_header",), ("missing_columns: product",), ("unclosed_quote",)]
    assert_same_rows(to_tuples(staged.table("quarantine"), "reason"), reasons)


def test_failed_download_does_not_overwrite_stored_series(spark, tmp_path, caplog):
    rates = "DATE,UNRATE\r\n2019-01-01,4.0"
    prices = "DATE,CPI\n2019-02-01,251\n"
    runs = [
        [
            make_download_row(1, "UNRATE", rates),
            make_download_row(2, "CPIAUCSL", "old\n"),
        ],
        [
            make_download_row(3, "UNRATE", "busy", http_status=503),
            make_download_row(4, "CPIAUCSL", prices),
        ],
    ]
    for downloads in runs:
        store_series(create_df(spark, "macro_files", downloads), str(tmp_path))
    stored_df = read_series_files(spark, str(tmp_path))
    assert dict(to_tuples(stored_df)) == {"UNRATE": rates, "CPIAUCSL": prices}
    assert "1 downloads of UNRATE failed" in caplog.text


def test_series_files_with_missing_columns_are_reported(spark, tmp_path, caplog):
    input_dir = write_files(
        tmp_path,
        UNRATE="when,unrate\n1/2/2019,4\n",
        CPIAUCSL="<html>",
        DEXUSEU="DATE,VALUE\n",
    )
    observations_df = parse_series_files(read_series_files(spark, input_dir))
    assert to_tuples(observations_df) == [
        ("UNRATE", "unemployment_rate", date(2019, 1, 2), 4.0)
    ]
    report = report_unreadable_files(
        read_series_files(spark, input_dir), f"{tmp_path}/report"
    )
    missing_columns = [("CPIAUCSL", "date, value"), ("DEXUSEU", "value")]
    assert_same_rows(report.table("unreadable_files"), missing_columns)
    assert "skipped 2 series files" in caplog.text


def test_macro_source_fails_when_latest_download_is_blank(spark, tmp_path):
    downloads = [
        make_download_row(1, "UNRATE", "DATE,UNRATE\n1/1/2019,4"),
        make_download_row(2, "UNRATE", "\r\n\n"),
    ]
    input_dir = write_tables(
        tmp_path, macro_files=downloads, payment_files=[], complaint_files=[]
    )
    assert ("macro", 2, 0, "failed") in to_tuples(
        queries.ingest_all_sources(spark, input_dir)
    )


@pytest.mark.parametrize("in_turn", [False, True])
def test_failing_source_does_not_block_other_sources(spark, tmp_path, caplog, in_turn):
    write_tables(
        tmp_path, macro_files=[make_download_row(1, "UNRATE", "busy", http_status=503)]
    )
    complaints_dir = write_files(tmp_path / "complaints", a="Product\nCredit card\n")
    input_paths = (
        f"{tmp_path}/nowhere",
        f"{tmp_path}/macro_files.parquet",
        complaints_dir,
    )
    report_df = ingest_sources(spark, *input_paths, f"{tmp_path}/out", in_turn)
    expected = [("transactions", 0, 0, "failed"), ("macro", 1, 0, "failed")]
    assert to_tuples(report_df) == [*expected, ("complaints", 1, 1, "ok")]
    assert read_table(spark, f"{tmp_path}/out/complaints", "complaints").count() == 1
    assert "ingesting transactions failed" in caplog.text


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        transform_payments(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out")


def test_payment_flow_is_idempotent(spark, tmp_path):
    records = [
        VALID_PAYMENT_LINE,
        VALID_PAYMENT_LINE,
        VALID_PAYMENT_LINE.replace("1.5E2", "-5"),
        VALID_PAYMENT_LINE.replace("C2", ""),
    ]
    input_dir = write_files(tmp_path / "csv", a="\n".join([PAYMENT_HEADER, *records]))
    for _ in range(2):
        report = run_payment_flow(spark, input_dir, f"{tmp_path}/out")
        assert to_tuples(report.table("fraud_rates")) == [
            ("TRANSFER", 3, 3, 1.0, 295.0, 1)
        ]
    failed_checks_df = report.table("quality_checks").filter("NOT passed")
    assert to_tuples(failed_checks_df, "check_name", "violations") == [
        ("negative_amounts", 1)
    ]


def test_complaint_flow_reports_all_missing_columns_for_skipped_file(spark, tmp_path):
    revisions = ["7,1/5/2024,Credit card,,,,,", "7.0,2024-03-01,Credit card,,,,,"]
    input_dir = write_files(
        tmp_path / "csv",
        good="\n".join([COMPLAINT_HEADER, *revisions]),
        poor="ID,Date,Product,Sub-product,Company,Resolution\n1,,Credit card,,,\n",
    )
    report = run_complaint_flow(spark, input_dir, f"{tmp_path}/out")
    assert to_tuples(report.table("monthly_complaints")) == [
        ("Credit card", "2024-03", 1)
    ]
    skipped = to_tuples(report.table("skipped_files"), "reason", "records")
    assert skipped == [("missing_columns: issue, state", 1)]
