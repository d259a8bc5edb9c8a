"""Warehouse loads, checks and views, run on a data folder. Loads write to scratch folders."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillstone.execution import run_in_parallel
from tillstone.functions.calendar import sim_week
from tillstone.operators import constraints
from tillstone.operators.profile import profile_columns
from tillstone.plans.ingestion.staging import QUARANTINE
from tillstone.plans.payments import (
    PAYMENT_COLUMNS,
    read_all_transactions,
    read_loadable_transactions,
)
from tillstone.plans.warehouse import (
    append,
    dimensions,
    load,
    quality,
    reading,
    repair,
    screening,
    views,
)
from tillstone.plans.warehouse.schema import (
    ACCOUNTS,
    FACT,
    FACT_KEYS,
    FACT_MEASURES,
    RECONCILIATION,
    STORED_NAMES,
    TIME,
    TYPES,
    get_constraints,
)
from tillstone.sources.export import export_tables
from tillstone.sources.published import load_current_snapshot, publish
from tillstone.sources.scratch import new_scratch_folder
from tillstone.sources.tables import read_input

_STAR_SCHEMA_TABLES = (FACT, TYPES, TIME, ACCOUNTS)

VIEW_COVERAGE_SQL = """
    SELECT view_name, row_count, coalesce(covered_rows, 0) AS covered_rows
    FROM (
        SELECT 'v_monthly_volume', count(*), sum(transaction_count) FROM v_monthly_volume
        UNION ALL
        SELECT 'v_fraud_by_type', count(*), sum(total_count) FROM v_fraud_by_type
        UNION ALL
        SELECT 'v_monthly_complaints', count(*), sum(complaint_count) FROM v_monthly_complaints
        UNION ALL
        SELECT 'v_balance_anomalies', count(*), count(*) FROM v_balance_anomalies
    ) AS coverage (view_name, row_count, covered_rows)
"""


def rebuild_warehouse(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build and publish the warehouse, and return its facts with keys resolved to names."""
    payments = read_input(spark, data_folder, "payments")
    tables = reading.warehouse_tables(
        load.rebuild(payments, new_scratch_folder(spark, "warehouse"))
    )
    return reading.denormalize_facts(tables, validated=True).select(
        "source_id",
        "transaction_id",
        "transaction_type",
        "step",
        "sender_name",
        "receiver_name",
        "receiver_type",
        *FACT_MEASURES,
    )


def reconcile_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the warehouse and reconcile the staged and loaded row counts."""
    payments = read_input(spark, data_folder, "payments")
    return load.rebuild(payments, new_scratch_folder(spark, "warehouse")).table(
        RECONCILIATION
    )


def resume_warehouse_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Pause a load after its first week, resume it, and aggregate the published facts by week.

    `visible_at_stop` counts the fact rows visible to readers while the load was paused.
    """
    payments = read_input(spark, data_folder, "payments")
    folder = new_scratch_folder(spark, "warehouse")
    week = sim_week(col("step")).alias("sim_week")

    load.rebuild_resumably(payments, folder, max_weeks=1)
    facts_at_pause = load_current_snapshot(spark, folder).table_or_empty(
        FACT, "step bigint"
    )
    facts = load.rebuild_resumably(payments, folder).table(FACT)

    weekly_summary = facts.groupBy(week).agg(
        count("*").alias("fact_rows"),
        count_distinct("transaction_id").alias("distinct_ids"),
        count_distinct("sender_account_id").alias("senders"),
        count_distinct("receiver_account_id").alias("receivers"),
        F.sum("amount").alias("total_amount"),
    )
    visible_counts = facts_at_pause.groupBy(week).agg(
        count("*").alias("visible_at_stop")
    )
    return weekly_summary.join(visible_counts, "sim_week", "left").fillna(
        {"visible_at_stop": 0}
    )


def append_facts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Append the payments to the stored warehouse, and return the appended facts."""
    folder = new_scratch_folder(spark, "warehouse")
    base_snapshot = reading.adopt_stored_tables(
        spark, data_folder, folder, *_STAR_SCHEMA_TABLES
    )
    new_snapshot, max_fact_id, max_type_id, max_account_id = run_in_parallel(
        spark,
        partial(
            append.append_delivery, read_input(spark, data_folder, "payments"), folder
        ),
        *(
            partial(append.last_id, base_snapshot, table)
            for table in (FACT, TYPES, ACCOUNTS)
        ),
    )
    appended = new_snapshot.table(FACT).filter(col("transaction_id") > max_fact_id)
    return appended.select(
        "source_id",
        "transaction_id",
        "transaction_type_id",
        "sender_account_id",
        "receiver_account_id",
        "step",
        "amount",
        (col("transaction_type_id") > max_type_id).alias("type_is_new"),
        (col("sender_account_id") > max_account_id).alias("sender_is_new"),
        (col("receiver_account_id") > max_account_id).alias("receiver_is_new"),
    )


def extend_account_dimension(spark: SparkSession, data_folder: str) -> DataFrame:
    """Insert new accounts from the payments into the stored dimension and return each name's id."""
    folder = new_scratch_folder(spark, "warehouse")
    base_snapshot = reading.adopt_stored_tables(spark, data_folder, folder, ACCOUNTS)
    new_snapshot = append.extend_accounts(
        read_input(spark, data_folder, "payments"), folder
    )
    account_id = F.min("account_id")
    is_new = account_id > append.last_id(base_snapshot, ACCOUNTS)
    named_accounts = new_snapshot.table(ACCOUNTS).filter(isnotnull("account_name"))
    return named_accounts.groupBy("account_name").agg(
        account_id.alias("account_id"),
        when(~is_new, account_id).alias("stored_id"),
        is_new.alias("is_new"),
        when(is_new, F.min("account_type_id")).cast("int").alias("new_type_id"),
    )


def dim_account(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return one row per distinct sender or receiver, with a dense id and its account type."""
    accounts = dimensions.ACCOUNT_DIMENSION.build(
        read_all_transactions(spark, data_folder)
    )
    return accounts.select(
        "account_name", "account_id", col("account_type_id").cast("int")
    )


def dim_time(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each distinct hourly step with its day, week and hour of day."""
    return dimensions.time_dimension(read_input(spark, data_folder, "payments"))


def type_dimensions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the transaction types in the payment log and the two account types, with their ids."""
    transaction_types = dimensions.TYPE_DIMENSION.build(
        read_all_transactions(spark, data_folder)
    )
    account_types = dimensions.account_type_dimension(spark)

    def label_members(members: DataFrame, dimension_name: str) -> DataFrame:
        label = lit(dimension_name).alias("dimension")
        return members.toDF("type_id", "type_name").select(
            label, "type_name", "type_id"
        )

    return label_members(transaction_types, "transaction_type").unionByName(
        label_members(account_types, "account_type")
    )


def screen_payments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Split the payments into accepted and quarantined rows, and return the quarantine reasons."""
    payments = read_input(spark, data_folder, "payments")
    snapshot = screening.validate_payments(
        payments, new_scratch_folder(spark, "screened")
    )
    return snapshot.table(QUARANTINE).select("source_id", "reasons", "repeat_of")


def payment_column_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Profile the nulls, distinct values, skew and range of each payment log column."""
    return profile_columns(
        read_input(spark, data_folder, "payments"), list(PAYMENT_COLUMNS)
    )


def warehouse_quality_gate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the seven quality checks on the stored warehouse and flag the first failure."""
    return quality.quality_report(
        reading.read_stored_tables(spark, data_folder, *_STAR_SCHEMA_TABLES)
    )


def duplicate_transaction_ids(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find duplicate ids in the stored facts, distinguishing exact duplicates from conflicts."""
    return quality.duplicate_ids(read_input(spark, data_folder, "stored_facts"))


def orphan_fact_keys(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find foreign key values in the stored fact table that match no dimension row."""
    return quality.orphan_fact_keys(
        reading.read_stored_tables(spark, data_folder, *_STAR_SCHEMA_TABLES)
    )


def constraint_violations(spark: SparkSession, data_folder: str) -> DataFrame:
    """Audit the stored tables against their key and not-null constraints."""
    tables = reading.read_stored_tables(spark, data_folder, *STORED_NAMES)
    audit = constraints.constraint_violations(tables, get_constraints(*STORED_NAMES))
    return audit.replace(STORED_NAMES, subset="table_name")


def repair_warehouse(spark: SparkSession, data_folder: str) -> DataFrame:
    """Repair the stored warehouse, and return each distinct fact row with its repair outcome."""
    tables = reading.read_stored_tables(spark, data_folder, *_STAR_SCHEMA_TABLES)
    return repair.get_repair_outcomes(
        repair.repair(tables, new_scratch_folder(spark, "warehouse"))
    ).select("transaction_id", *FACT_KEYS, "amount", "is_fraud", "copies", "outcome")


def export_warehouse(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish the stored tables twice, export them as plain Parquet, and profile each export."""
    folder = new_scratch_folder(spark, "warehouse")
    tables = {
        name: read_input(spark, data_folder, stored_name)
        for name, stored_name in STORED_NAMES.items()
    }
    for _ in range(2):
        publish(spark, folder, tables)

    def profile_export(name: str, path: str) -> DataFrame:
        rows = spark.read.parquet(path)
        return rows.agg(
            lit(STORED_NAMES[name]).alias("table_name"),
            lit(",".join(sorted(rows.columns))).alias("column_names"),
            count("*").alias("row_count"),
            sum(count_if(isnull(column)) for column in rows.columns).alias(
                "null_values"
            ),
        )

    exports = export_tables(
        spark, folder, new_scratch_folder(spark, "export")
    ).collect()
    return reduce(
        DataFrame.union, (profile_export(row.table_name, row.path) for row in exports)
    )


def denormalized_facts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join the stored facts to the time, type and account (sender and receiver) dimensions."""
    return reading.denormalize_facts(
        reading.read_stored_tables(spark, data_folder, *_STAR_SCHEMA_TABLES)
    ).select(
        "transaction_id",
        "sim_day",
        "transaction_type",
        "sender_name",
        "receiver_name",
        "receiver_type",
        "amount",
        "is_fraud",
        col("new_balance_sender").alias("new_balance_orig"),
        col("new_balance_receiver").alias("new_balance_dest"),
    )


def warehouse_sql_views(spark: SparkSession, data_folder: str) -> DataFrame:
    """Register the stored tables and the four views with Spark SQL, and count each view's rows."""
    tables = reading.read_stored_tables(spark, data_folder, *STORED_NAMES)
    by_stored_name = {alias: tables[name] for name, alias in STORED_NAMES.items()}
    views.register_views({**tables, **by_stored_name})
    return spark.sql(VIEW_COVERAGE_SQL)


def monthly_volume(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the total amount and transaction count per type and fractional month."""
    return views.monthly_volume(
        read_loadable_transactions(spark, data_folder), "transaction_type"
    )


def fraud_by_type(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return fraud metrics per transaction type."""
    return views.fraud_by_type(
        read_loadable_transactions(spark, data_folder), "transaction_type"
    )


def monthly_complaints(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count complaints per product and calendar month."""
    return views.monthly_complaints(read_input(spark, data_folder, "stored_complaints"))


def balance_anomalies(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find transactions labelled as not fraud whose sender balance changed by more than a cent."""
    return views.balance_anomalies(
        read_loadable_transactions(spark, data_folder), "source_id"
    )
