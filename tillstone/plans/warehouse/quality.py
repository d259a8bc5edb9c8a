"""The data quality gate, and diagnostic queries for finding the rows that fail a check."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from tillstone.errors import DataQualityError
from tillstone.operators.constraints import find_invalid_keys, find_orphan_keys
from tillstone.operators.joins import lookup_join
from tillstone.plans.warehouse.reading import open_warehouse
from tillstone.plans.warehouse.schema import CONSTRAINTS, FACT
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import Tables

log = logging.getLogger(__name__)

ORPHAN_CHECKS = {
    "transaction_type_id": "orphan_type",
    "step": "orphan_step",
    "sender_account_id": "orphan_sender",
    "receiver_account_id": "orphan_receiver",
}
CHECKS = ("duplicate_ids", "null_labels", *ORPHAN_CHECKS.values(), "negative_amounts")


def duplicate_ids(facts: DataFrame) -> DataFrame:
    """Return each duplicate id with its row count (`copies`) and distinct row count (`versions`).

    A single version means the same row was reloaded. Only ids are shuffled to find duplicates;
    full rows are compared only for the duplicate ids.
    """
    duplicate_keys = materialize(
        find_invalid_keys(facts, "transaction_id").select("transaction_id")
    )
    return (
        lookup_join(facts, duplicate_keys, ["transaction_id"], "left_semi")
        .groupBy(*facts.columns)
        .count()
        .groupBy("transaction_id")
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
    )


def orphan_fact_keys(tables: Tables) -> DataFrame:
    """Return each orphan foreign key value, including null, with its fact count and lowest id."""
    first_id = F.min("transaction_id").alias("first_transaction_id")
    orphans = [
        find_orphan_keys(
            tables[FACT], column, tables[parent], parent_key, first_id
        ).select(lit(column).alias("fk_column"), "*")
        for column, (parent, parent_key) in CONSTRAINTS[FACT].foreign_keys.items()
    ]
    return reduce(DataFrame.unionByName, orphans).withColumnRenamed("rows", "fact_rows")


def quality_report(tables: Tables) -> DataFrame:
    """Count the `violations` for each of the seven checks and flag the first failure."""
    facts = tables[FACT]
    orphan_counts = [
        F.sum(when(col("fk_column") == column, col("fact_rows"))).alias(check)
        for column, check in ORPHAN_CHECKS.items()
    ]
    counts = [
        find_invalid_keys(facts, "transaction_id").agg(
            F.count("*").alias("duplicate_ids")
        ),
        orphan_fact_keys(tables).agg(*orphan_counts),
        facts.agg(
            count_if(isnull("is_fraud")).alias("null_labels"),
            count_if(col("amount") < 0).alias("negative_amounts"),
        ),
    ]
    ordered_counts = array(*(coalesce(F.max(check), lit(0)) for check in CHECKS))
    combined_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), counts
    )
    first_failure = array_position(transform("counts", lambda count: count > 0), True)
    check_no = col("index") + 1
    return (
        combined_counts.agg(ordered_counts.alias("counts"))
        .select("counts", posexplode("counts").alias("index", "violations"))
        .select(
            check_no.alias("check_no"),
            element_at(lit(list(CHECKS)), check_no).alias("check_name"),
            "violations",
            (col("violations") == 0).alias("passed"),
            (check_no == first_failure).alias("first_failure"),
        )
    )


def check_quality(tables: Tables) -> None:
    """Raise `DataQualityError` for the first failed check, with its name and violation count."""
    failure = quality_report(tables).filter("first_failure").first()
    if failure:
        raise DataQualityError(
            f"check {failure.check_name} found {failure.violations} violations"
        )
    log.info("all %d quality checks passed", len(CHECKS))


def run_quality_gate(spark: SparkSession, warehouse_folder: str) -> None:
    """Run read-only quality checks on a published warehouse, raising for the first failure."""
    check_quality(open_warehouse(spark, warehouse_folder))
