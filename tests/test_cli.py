from pathlib import Path

import pytest

from tests.support import PAYMENT_HEADER, write_files, write_tables
from tillstone.catalog import all_queries
from tillstone.cli import build_parser, main
from tillstone.jobs import JOBS
from tillstone.sources.published import read_table


@pytest.mark.parametrize("command", JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert "folder" in capsys.readouterr().out


def test_csv_ingestion_to_sql_end_to_end(spark, tmp_path, capsys, caplog):
    # A synthetic payment with a negative amount, which loads but fails the data quality check.
    landing = write_files(
        tmp_path / "csv", a=f"{PAYMENT_HEADER}\n1,DEBIT,-5,C1,9,4,M1,0,0,1,0\n"
    )
    staging = f"{tmp_path}/staged"
    warehouse = f"{tmp_path}/warehouse"
    assert main(["ingest-payments", landing, staging]) == 0
    assert main(["resume-load", staging, warehouse, "--max-weeks", "1"]) == 0
    assert main(["check-warehouse", warehouse]) == 1
    assert main(["resume-load", staging, warehouse]) == 0
    assert "fact_transactions: 1 rows" in capsys.readouterr().out

    assert main(["check-warehouse", warehouse]) == 1
    assert "negative_amounts found 1" in caplog.text
    assert main(["sql", warehouse, "SELECT fraud_rate FROM v_fraud_by_type"]) == 0
    assert "1.0" in capsys.readouterr().out


def test_payments_without_source_id_can_be_screened_but_not_corrected(
    spark, tmp_path, caplog
):
    # Two identical synthetic payments.
    landing = write_files(
        tmp_path / "csv", a=PAYMENT_HEADER + "\n1,DEBIT,5,C1,9,4,M1,0,0,0,0" * 2
    )
    staging = f"{tmp_path}/staged"
    screened = f"{tmp_path}/screened"
    assert main(["ingest-payments", landing, staging]) == 0
    assert main(["screen-payments", staging, screened]) == 0
    duplicate = read_table(spark, screened, "quarantine").first()
    assert (duplicate.reasons, duplicate.record_id, duplicate.repeat_of.record_id) == (
        "repeat",
        2,
        1,
    )

    corrections = (
        write_tables(tmp_path, payment_corrections=[]) + "/payment_corrections.parquet"
    )
    assert main(["merge-corrections", corrections, staging]) == 1
    assert "no column found for: source_id" in caplog.text


def test_named_query_writes_to_output_folder(spark, awkward_data, tmp_path):
    assert (
        main(["query", "dim_time", awkward_data, "--output-folder", str(tmp_path)]) == 0
    )
    assert read_table(spark, str(tmp_path), "dim_time").count() > 0


def test_all_commands_and_queries_are_documented():
    repo_root = Path(__file__).parents[1]
    assert all(f"`{name}`" in (repo_root / "README.md").read_text() for name in JOBS)
    assert all(
        f"`{name}`" in (repo_root / "docs/queries.md").read_text()
        for name in all_queries()
    )


def test_maintenance_commands_work_on_stored_tables(spark, awkward_data, tmp_path):
    def run_cli(*args):
        assert main(list(args)) == 0

    payments, corrections, export = (
        f"{awkward_data}/{table}.parquet"
        for table in ("payments", "payment_corrections", "complaint_exports")
    )
    warehouse, totals, model = (
        f"{tmp_path}/{name}" for name in ("warehouse", "totals", "model")
    )
    run_cli("adopt-warehouse", awkward_data, warehouse)
    run_cli("append-payments", payments, warehouse, "--delivery-id", "january")
    run_cli("upsert-complaints", export, warehouse)
    run_cli("monitor-quality", payments, warehouse, f"{tmp_path}/quality")
    run_cli("stream", "rolling-totals", payments, f"{tmp_path}/rolling")
    run_cli("write-daily-totals", payments, totals)
    run_cli("restate-daily-totals", payments, corrections, totals)
    run_cli("train-risk-model", payments, model)
    run_cli("score-payments", payments, model, f"{tmp_path}/scores")

    n_rows = spark.read.parquet(payments).count()
    quality_df = read_table(spark, f"{tmp_path}/quality", "daily_quality")
    assert quality_df.groupBy().sum("row_count").first()[0] == n_rows
    assert (
        read_table(spark, f"{tmp_path}/scores", "scored_transactions").count() == n_rows
    )
    assert not read_table(spark, totals, "restatements").isEmpty()
