"""Validate primary key, not-null and foreign key constraints by query, since Parquet has none."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.types import IntegralType

from tillstone.errors import DataQualityError
from tillstone.sources.tables import create_literal_df


@dataclass(frozen=True)
class Constraints:
    """A table's constraints. `foreign_keys` maps each column to its parent table and column."""

    primary_key: str
    not_null: Sequence[str] = ()
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)


def find_invalid_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate or null primary key values, with their row counts in `copies`."""
    counts_df = df.groupBy(key).agg(count("*").alias("copies"))
    return counts_df.filter((col("copies") > 1) | isnull(key))


def find_orphan_keys(
    df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_key: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return each `missing_key` absent from the parent, including null, with its count in `rows`.

    Aggregating a union of both tables, rather than joining them, reduces a hot key to one row per
    task before the shuffle. `extra_aggs` are additional aggregates computed per key.
    """
    child_df = df.withColumn("missing_key", col(column))
    parent_keys_df = parent_df.select(
        col(parent_key).alias("missing_key"), isnotnull(parent_key).alias("_in_parent")
    )
    return (
        child_df.unionByName(parent_keys_df, allowMissingColumns=True)
        .groupBy("missing_key")
        .agg(
            count("*").alias("rows"),
            *extra_aggs,
            count_if("_in_parent").alias("_parents"),
        )
        .filter(col("_parents") == 0)
        .drop("_parents")
    )


def constraint_violations(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraints]
) -> DataFrame:
    """Return one row per constraint with its number of `violations`, or 0 if it is satisfied.

    Primary key checks count distinct invalid values, and other checks count rows. Null foreign keys
    are not violations. Each table is scanned once: the keys for all of its constraints are counted
    in a single aggregation, which reduces a hot key to one row per task.
    """
    checks = [
        check for name, spec in constraints.items() for check in _checks(name, spec)
    ]
    occurrence_dfs = []
    for name, df in tables.items():
        keys = [
            _key_occurrence(df, check_id, check, column, is_parent)
            for check_id, check in enumerate(checks)
            for is_parent, (table_name, column) in zip((False, True), check.columns)
            if table_name == name
        ]
        if keys:
            occurrence_dfs.append(df.select(inline(array(*keys))).filter("counts"))

    pk_check_ids = [
        check_id for check_id, check in enumerate(checks) if check.kind == "primary_key"
    ]
    is_pk_check = col("check").isin(pk_check_ids)
    row_count = count_if(~col("is_parent"))
    parent_count = count_if("is_parent")
    is_invalid = (row_count > 1) | (isnull("number") & isnull("text"))
    violations = when(is_pk_check, is_invalid.cast("bigint")).when(
        parent_count == 0, row_count
    )
    totals_df = (
        reduce(DataFrame.unionByName, occurrence_dfs)
        .groupBy("check", "number", "text")
        .agg(violations.alias("found"))
        .groupBy("check")
        .agg(F.sum("found").alias("violations"))
    )
    checks_df = create_literal_df(
        totals_df.sparkSession,
        [
            (check_id, check.kind, *check.columns[0])
            for check_id, check in enumerate(checks)
        ],
        "check int, constraint_kind string, table_name string, column_name string",
    )
    # Safe to broadcast: there is at most one row per constraint.
    return (
        checks_df.join(broadcast(totals_df), "check", "left")
        .select("table_name", "constraint_kind", "column_name", "violations")
        .fillna({"violations": 0})
    )


class _Check(NamedTuple):
    kind: str
    columns: Sequence[tuple[str, str]]
    """The constrained (table, column) pair, followed by the parent's pair for a foreign key."""


def _checks(table_name: str, constraints: Constraints) -> Iterator[_Check]:
    yield _Check("primary_key", [(table_name, constraints.primary_key)])
    for column in constraints.not_null:
        yield _Check("not_null", [(table_name, column)])
    for column, parent in constraints.foreign_keys.items():
        yield _Check("foreign_key", [(table_name, column), parent])


def _key_occurrence(
    df: DataFrame, check_id: int, check: _Check, column: str, is_parent: bool
) -> Column:
    """Build a struct of a row's key (`number` or `text`) and whether to check it (`counts`)."""
    key = f"`{column}`"
    is_integral = isinstance(df.schema[column].dataType, IntegralType)
    number_expr, text_expr = (key, "NULL") if is_integral else ("NULL", key)
    predicates = {"not_null": f"{key} IS NULL", "foreign_key": f"{key} IS NOT NULL"}
    return expr(f"""named_struct(
            'check', {check_id},
            'number', bigint({number_expr}),
            'text', string({text_expr}),
            'is_parent', {is_parent},
            'counts', {predicates.get(check.kind, True)})""")


def enforce_constraints(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, Constraints]
) -> None:
    """Raise a single `DataQualityError` listing all violated constraints, if there are any."""
    failures = [
        f"{row.constraint_kind} {row.table_name}.{row.column_name}: {row.violations}"
        for row in constraint_violations(tables, constraints).collect()
        if row.violations
    ]
    if failures:
        raise DataQualityError(f"constraints violated: {'; '.join(failures)}")
