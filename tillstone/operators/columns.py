"""Normalize and resolve column names for sources whose headers drift between loads."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstone.errors import MissingColumnsError
from tillstone.functions.parsing import CAMEL_BOUNDARY


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Convert column names to snake case where needed, e.g. `oldbalanceOrg` to `oldbalance_org`."""
    return df.toDF(*(re.sub(CAMEL_BOUNDARY, "_", name).lower() for name in df.columns))


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Return `df` unchanged, or raise a single error listing all missing columns."""
    if missing := [name for name in names if name not in df.columns]:
        raise MissingColumnsError(missing)
    return df


def resolve_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Select one column per target, using the first of its aliases present in `df`.

    Headers are matched after trimming, lowercasing and replacing spaces with underscores. If they
    then collide, the last one wins. Raises a single error listing all unresolved targets.
    """
    index_by_name = {
        re.sub(" ", "_", name.strip().lower()): i for i, name in enumerate(df.columns)
    }
    resolved = {
        target: next(
            (index_by_name[name] for name in names if name in index_by_name), None
        )
        for target, names in aliases.items()
    }
    if missing := [target for target, i in resolved.items() if i is None]:
        raise MissingColumnsError(missing)
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    return positional_df.select(
        *(col(f"_{i}").alias(target) for target, i in resolved.items())
    )
