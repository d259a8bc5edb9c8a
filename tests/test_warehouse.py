import logging

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    LOADABLE_PAYMENTS_SQL,
    assert_same_rows,
    payments,
    estimate_amount_shuffles,
    sql_rows,
    sql_table,
    transactions,
    to_tuples,
)
from tillstone.errors import DataQualityError
from tillstone.plans.warehouse import (
    append,
    dimensions,
    load,
    quality,
    queries,
    reading,
    views,
)
from tillstone.plans.warehouse.repair import QUARANTINED_FACTS, repair
from tillstone.plans.warehouse.schema import (
    ACCOUNTS,
    COMPLAINTS,
    FACT,
    REJECTED_PAYMENTS,
    STORED_NAMES,
    TIME,
    TYPES,
)
from tillstone.plans.warehouse.screening import validate_payments
from tillstone.sources.published import load_current_snapshot, publish

ACCOUNT_NAMES_SQL = (
    "(SELECT name_orig AS name FROM payments UNION SELECT name_dest FROM payments)"
)


def assert_contiguous_keys(table, column, after=0):
    assert sorted(table[column].to_pylist()) == list(
        range(after + 1, after + table.num_rows + 1)
    )


def highest(data_dir, table, column):
    return sql_rows(data_dir, f"SELECT max({column}) FROM {table}")[0][0]


def test_rebuilt_fact_table_matches_source_payments(spark, data):
    facts = queries.rebuild_warehouse(spark, data).toArrow()
    expected_sql = f"""
        SELECT source_id, type, step, name_orig, name_dest,
               if(name_dest ^@ 'M', 'Merchant', 'Customer'), amount,
               CASE WHEN amount > -1 THEN ln(amount + 1) END, oldbalance_org - newbalance_orig,
               is_fraud = 1, is_flagged_fraud = 1,
               oldbalance_org, newbalance_orig, oldbalance_dest, newbalance_dest
        FROM {LOADABLE_PAYMENTS_SQL}"""
    assert_same_rows(facts.drop_columns("transaction_id"), sql_rows(data, expected_sql))
    assert_contiguous_keys(facts, "transaction_id")


def test_facts_with_many_accounts_are_shuffled_once_on_load_and_once_on_read(
    spark, tmp_path
):
    assert estimate_amount_shuffles(spark, tmp_path, queries.rebuild_warehouse) < 3


def test_account_ids_are_unique_and_contiguous(spark, data):
    accounts = queries.dim_account(spark, data).toArrow()
    expected = sql_rows(
        data, f"SELECT name, if(name ^@ 'M', 2, 1) FROM {ACCOUNT_NAMES_SQL}"
    )
    assert_same_rows(accounts.drop_columns("account_id"), expected)
    assert_contiguous_keys(accounts, "account_id")


def test_type_ids_are_unique_and_contiguous(spark, data):
    types_df = queries.type_dimensions(spark, data)
    transaction_types = types_df.filter("dimension = 'transaction_type'").toArrow()
    expected = sql_rows(data, "SELECT DISTINCT type FROM payments")
    assert_same_rows(to_tuples(transaction_types, "type_name"), expected)
    assert_contiguous_keys(transaction_types, "type_id")
    account_types_df = types_df.filter("dimension = 'account_type'").drop("dimension")
    assert_same_rows(account_types_df, [("Customer", 1), ("Merchant", 2)])


def test_new_account_ids_start_after_max_stored_id(spark, data):
    accounts = queries.extend_account_dimension(spark, data).toArrow()
    expected_sql = f"""
        SELECT name, min(account_id) AS stored_id, stored_id IS NULL,
               CASE WHEN stored_id IS NULL THEN if(name ^@ 'M', 2, 1) END
        FROM {ACCOUNT_NAMES_SQL} FULL JOIN (SELECT account_name AS name, * FROM stored_accounts) USING (name)
        WHERE name IS NOT NULL GROUP BY name"""
    assert_same_rows(accounts.drop_columns("account_id"), sql_rows(data, expected_sql))
    assert all(
        old_id in (None, new_id)
        for new_id, old_id in to_tuples(accounts, "account_id", "stored_id")
    )
    max_id = highest(data, "stored_accounts", "account_id")
    assert_contiguous_keys(
        accounts.filter(accounts["is_new"]), "account_id", after=max_id
    )


def test_appended_facts_reuse_stored_ids_or_get_higher_ids(spark, data):
    facts = queries.append_facts(spark, data).toArrow()
    expected = sql_rows(
        data, f"SELECT source_id, step, amount FROM {LOADABLE_PAYMENTS_SQL}"
    )
    assert_same_rows(to_tuples(facts, "source_id", "step", "amount"), expected)
    assert_contiguous_keys(
        facts, "transaction_id", after=highest(data, "stored_facts", "transaction_id")
    )

    def assert_surrogate_keys(table, prefix, *roles):
        stored_ids = dict(
            sql_rows(
                data, f"SELECT {prefix}_name, min({prefix}_id) FROM {table} GROUP BY 1"
            )
        )
        used_keys, max_id = set(), highest(data, table, f"{prefix}_id")
        for source_col, key_col, flag_col in roles:
            names = dict(
                sql_rows(data, f"SELECT source_id, {source_col} FROM payments")
            )
            used_keys |= {
                (names[row_id], *rest)
                for row_id, *rest in to_tuples(facts, "source_id", key_col, flag_col)
            }
        new_keys = [(name, key) for name, key, is_new in used_keys if is_new]
        assert all(
            stored_ids[name] == key for name, key, is_new in used_keys if not is_new
        )
        assert all(name not in stored_ids and key > max_id for name, key in new_keys)
        assert len(new_keys) == len(dict(new_keys)) == len(set(dict(new_keys).values()))

    assert_surrogate_keys(
        "stored_types",
        "transaction_type",
        ("type", "transaction_type_id", "type_is_new"),
    )
    assert_surrogate_keys(
        "stored_accounts",
        "account",
        ("name_orig", "sender_account_id", "sender_is_new"),
        ("name_dest", "receiver_account_id", "receiver_is_new"),
    )


def test_rebuild_replaces_star_schema_and_preserves_complaints(spark, tmp_path):
    publish(spark, str(tmp_path), {COMPLAINTS: spark.range(4)})
    load.rebuild(payments(spark, {}, {}, {"name_orig": "C2"}), str(tmp_path))
    snapshot = load.rebuild(
        payments(spark, {}, {"type": None}, {"amount": None}), str(tmp_path)
    )
    assert [snapshot.table(name).count() for name in (FACT, ACCOUNTS, COMPLAINTS)] == [
        1,
        2,
        4,
    ]
    rejected = to_tuples(snapshot.table(REJECTED_PAYMENTS), "source_id", "reason")
    assert_same_rows(rejected, [(2, "missing_key"), (3, "missing_value")])


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.withColumn("sender_account_id", lit(-1)), "foreign_key"),
        (lambda df: df.limit(1), "of 2 payments, 1 were loaded"),
    ],
    ids=["orphan keys", "lost rows"],
)
def test_invalid_fact_table_is_not_published(
    spark, tmp_path, monkeypatch, damage, message
):
    original_build_facts = dimensions.build_facts
    monkeypatch.setattr(
        dimensions, "build_facts", lambda *args: damage(original_build_facts(*args))
    )
    with pytest.raises(DataQualityError, match=message):
        load.rebuild(payments(spark, {}, {}), str(tmp_path))
    assert not load_current_snapshot(spark, str(tmp_path)).tables


def test_failed_load_resumes_without_reprocessing(spark, tmp_path, monkeypatch):
    payments_df = payments(
        spark, {"step": 1}, {"step": 168}, {"step": 169}, {"step": None}
    )
    original_number_facts = dimensions.number_facts
    offsets = []

    def fail_on_second_call(week_df, after):
        offsets.append(after)
        assert len({path.split("/")[-2] for path in week_df.inputFiles()}) == 1
        if len(offsets) == 2:
            raise RuntimeError("made to crash")
        return original_number_facts(week_df, after)

    monkeypatch.setattr(dimensions, "number_facts", fail_on_second_call)
    with pytest.raises(RuntimeError, match="made to crash"):
        load.rebuild_resumably(payments_df, str(tmp_path))
    assert not load_current_snapshot(spark, str(tmp_path)).tables

    assert_contiguous_keys(
        load.rebuild_resumably(payments_df, str(tmp_path)).table(FACT).toArrow(),
        "transaction_id",
    )
    assert offsets == [0, 2, 2]
    assert len(list(tmp_path.glob(f"loads/*/{ACCOUNTS}/*"))) == 1


def test_append_is_idempotent_and_preserves_existing_rows(spark, tmp_path):
    folder = str(tmp_path)
    before = load.rebuild(payments(spark, {}, {"name_orig": "C2"}), folder)
    batch_df = payments(
        spark, {"step": 30, "name_orig": "C3", "name_dest": "C3"}, {"type": "NEW"}
    )
    after = append.append_delivery(batch_df, folder)
    assert (
        append.append_delivery(batch_df.repartition(2), folder).number == after.number
    )
    assert append.extend_accounts(batch_df, folder).row_count(ACCOUNTS) == 4

    assert [after.row_count(name) for name in (FACT, ACCOUNTS, TIME)] == [4, 4, 2]
    assert all(
        before.table(name).exceptAll(after.table(name)).isEmpty()
        for name in before.tables
    )
    quality.run_quality_gate(spark, folder)

    load.rebuild(payments(spark, {}), folder)
    assert_contiguous_keys(
        append.append_delivery(batch_df, folder).table(FACT).toArrow(), "transaction_id"
    )
    assert load_current_snapshot(spark, folder).row_count(FACT) == 3


def test_quality_gate_reports_first_failure_or_success(spark, tmp_path, caplog):
    load.rebuild(payments(spark, {"amount": 0.0}), str(tmp_path))
    with caplog.at_level(logging.INFO, "tillstone"):
        quality.run_quality_gate(spark, str(tmp_path))
    assert "all 7 quality checks passed" in caplog.text

    invalid_df = payments(
        spark, {"amount": -1.0}, {"is_fraud": None}, {"is_fraud": None}
    )
    append.append_delivery(invalid_df, str(tmp_path))
    with pytest.raises(DataQualityError, match="null_labels found 2"):
        quality.run_quality_gate(spark, str(tmp_path))


def test_repair_passes_quality_gate_and_is_idempotent(spark, awkward_data, tmp_path):
    star_tables = FACT, ACCOUNTS, TYPES, TIME
    first_repair = repair(
        reading.read_stored_tables(spark, awkward_data, *star_tables),
        f"{tmp_path}/once",
    )
    quality.run_quality_gate(spark, first_repair.folder)
    second_repair = repair(
        reading.open_warehouse(spark, first_repair.folder), f"{tmp_path}/twice"
    )
    assert first_repair.row_count(FACT) and first_repair.row_count(QUARANTINED_FACTS)
    assert not second_repair.row_count(QUARANTINED_FACTS)
    for name in star_tables:
        assert_same_rows(second_repair.table(name), first_repair.table(name))


def test_export_matches_stored_tables(spark, awkward_data):
    tables = {
        name: sql_table(awkward_data, f"FROM {name}") for name in STORED_NAMES.values()
    }
    expected = [
        (
            name,
            ",".join(sorted(t.column_names)),
            len(t),
            sum(c.null_count for c in t.columns),
        )
        for name, t in tables.items()
    ]
    assert_same_rows(queries.export_warehouse(spark, awkward_data), expected)


def test_validation_splits_valid_and_quarantined_rows_without_data_loss(
    spark, tmp_path
):
    payments_df = payments(spark, {}, {}, {"step": None, "amount": -1.0}, {"type": ""})
    snapshot = validate_payments(payments_df, str(tmp_path))
    quarantine_df = snapshot.table("quarantine")
    expected_reasons = [(2, "repeat", 1), (3, "missing_step,negative_amount", None)]
    assert_same_rows(
        to_tuples(quarantine_df, "source_id", "reasons", "repeat_of"), expected_reasons
    )
    assert_same_rows(
        snapshot.table("payments").union(quarantine_df.select(payments_df.columns)),
        payments_df,
    )


def test_tables_and_views_are_queryable_with_sql(spark, awkward_data):
    for _ in range(2):
        queries.warehouse_sql_views(spark, awkward_data)
    assert spark.table("stored_accounts").count() == spark.table(ACCOUNTS).count() > 0
    statements = {
        "v_monthly_volume": """
            SELECT transaction_type_id, ((step - 1) // 24 + 1) / 30, sum(amount), count(*)
            FROM stored_facts JOIN stored_steps USING (step) GROUP BY ALL""",
        "v_fraud_by_type": """
            SELECT transaction_type_id, count(*), count(*) FILTER (is_fraud) AS n, n / count(*)
            FROM stored_facts GROUP BY 1""",
        "v_balance_anomalies": """
            SELECT transaction_id, amount, old_balance_sender - new_balance_sender AS d, is_fraud
            FROM stored_facts WHERE NOT is_fraud AND abs(d) > 0.01""",
    }
    for view, statement in statements.items():
        assert_same_rows(spark.table(view), sql_rows(awkward_data, statement))


def test_monthly_volume_can_use_whole_months(spark):
    df = transactions(spark, {"step": 1}, {"step": 720}, {"step": 721})
    monthly_df = views.monthly_volume(df, "transaction_type", whole_months=True)
    assert_same_rows(monthly_df, [("PAYMENT", 1, 20.0, 2), ("PAYMENT", 2, 10.0, 1)])


def test_warehouse_transactions_match_staged_transactions(
    spark, awkward_data, tmp_path
):
    staged_path = f"{awkward_data}/payments.parquet"
    load.rebuild(spark.read.parquet(staged_path), str(tmp_path))
    staged_df = reading.read_transactions(spark, staged_path).drop(
        "sender_name", "receiver_name"
    )
    assert_same_rows(
        reading.read_transactions(spark, str(tmp_path)).select(staged_df.columns),
        staged_df,
    )
