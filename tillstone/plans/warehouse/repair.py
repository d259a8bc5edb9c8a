"""Repair a warehouse that was loaded without constraints so that it passes the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from tillstone.execution import run_in_parallel
from tillstone.operators.constraints import enforce_constraints, find_invalid_keys
from tillstone.operators.joins import lookup_join
from tillstone.plans.warehouse import dimensions
from tillstone.plans.warehouse.quality import check_quality
from tillstone.plans.warehouse.reading import deduplicate_accounts
from tillstone.plans.warehouse.schema import (
    ACCOUNT_TYPES,
    ACCOUNTS,
    FACT,
    TIME,
    TYPES,
    get_constraints,
)
from tillstone.sources.published import Transaction, Snapshot
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import Tables

QUARANTINED_FACTS = "quarantined_facts"
DROPPED_DUPLICATES = "dropped_copies"

_ROLES = ("sender", "receiver")


def repair(tables: Tables, output_folder: str) -> Snapshot:
    """Repair the fact and dimension tables, and publish them atomically if every check passes.

    Accounts with the same name are merged, missing steps are added, and exact duplicate facts are
    dropped and counted in `dropped_copies`. Facts that cannot be repaired are written to
    `quarantined_facts` with all their columns.
    """
    spark = tables[FACT].sparkSession
    columns = tables[FACT].columns
    accounts = merge_duplicate_accounts(tables[ACCOUNTS])
    classified = materialize(classify_facts(tables[FACT], tables[TYPES], accounts))
    merged_ids = {f"{role}_account_id": col(f"merged_{role}") for role in _ROLES}
    valid_facts = classified.filter(isnull("reason")).withColumns(merged_ids)
    type_id = dimensions.account_type_id(col("account_name")).cast("bigint")

    draft = Transaction(spark, output_folder)
    draft.replace(
        {
            FACT: valid_facts.select(columns),
            ACCOUNTS: accounts.filter("account_id = merged_id").select(
                "account_id", "account_name", type_id.alias("account_type_id")
            ),
            ACCOUNT_TYPES: dimensions.account_type_dimension(spark),
            TYPES: tables[TYPES],
            TIME: dimensions.time_dimension(
                tables[TIME].select("step").union(valid_facts.select("step"))
            ),
            DROPPED_DUPLICATES: valid_facts.filter("copies > 1").select(
                "transaction_id", "copies"
            ),
            QUARANTINED_FACTS: classified.dropna(subset="reason").select(
                *columns, "copies", "reason"
            ),
        }
    )
    constraints = get_constraints(FACT, TYPES, ACCOUNT_TYPES, ACCOUNTS, TIME)
    repaired_tables = {name: draft.table(name) for name in constraints}
    run_in_parallel(
        spark,
        lambda: check_quality(repaired_tables),
        lambda: enforce_constraints(repaired_tables, constraints),
    )
    return draft.publish()


def merge_duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Return one row per account id, with its minimum name and its canonical `merged_id`.

    `merged_id` is the lowest id with the same name, or the account's own id if the name is null.
    """
    deduplicated = deduplicate_accounts(accounts).select("account_id", "account_name")
    canonical_ids = deduplicated.groupBy("account_name").agg(
        F.min("account_id").alias("merged_id")
    )
    merged = lookup_join(deduplicated, materialize(canonical_ids), ["account_name"])
    return materialize(
        merged.withColumn("merged_id", coalesce("merged_id", "account_id"))
    )


def classify_facts(
    facts: DataFrame, types: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return distinct facts with their `copies`, merged account ids and any quarantine `reason`."""
    distinct_facts = materialize(
        facts.groupBy(facts.columns).agg(count("*").alias("copies"))
    )
    conflicts = find_invalid_keys(distinct_facts, "transaction_id").toDF(
        "transaction_id", "versions"
    )
    known_types = types.select("transaction_type_id", lit(True).alias("known_type"))
    joined = lookup_join(distinct_facts, materialize(conflicts), ["transaction_id"])
    joined = lookup_join(
        joined, known_types, ["transaction_type_id"], key_source=distinct_facts
    )
    for role in _ROLES:
        id_lookup = accounts.drop("account_name").toDF(
            f"{role}_account_id", f"merged_{role}"
        )
        joined = lookup_join(
            joined, id_lookup, [f"{role}_account_id"], key_source=distinct_facts
        )
    reason = (
        when(isnotnull("versions"), "conflicting_id")
        .when(isnull("is_fraud"), "null_label")
        .when(isnull("known_type"), "orphan_type")
        .when(isnull("step"), "missing_step")
        .when(isnull("merged_sender"), "orphan_sender")
        .when(isnull("merged_receiver"), "orphan_receiver")
        .when(isnull("amount") | (col("amount") < 0), "bad_amount")
    )
    return joined.withColumn("reason", reason)


def get_repair_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return every distinct fact row processed by a repair, with its `copies` and `outcome`."""
    valid_facts = lookup_join(
        snapshot.table(FACT), snapshot.table(DROPPED_DUPLICATES), ["transaction_id"]
    )
    return (
        valid_facts.unionByName(
            snapshot.table(QUARANTINED_FACTS), allowMissingColumns=True
        )
        .withColumnRenamed("reason", "outcome")
        .fillna({"copies": 1, "outcome": "kept"})
    )
