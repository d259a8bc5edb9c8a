"""Spark session setup and accessors for the settings that jobs use."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.tillstone.hotKeyRows"
WHOLE_FILE_BYTES = "spark.tillstone.wholeFileBytes"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark builds an explain string for every plan update, even if no listener reads it.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM's own case mapping is enough for headers and loads seconds faster than ICU's.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Iterative jobs cycle through more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the library's defaults. If omitted, `master` is set by spark-submit."""
    builder = SparkSession.builder.appName("tillstone")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def set_default(spark: SparkSession, key: str, value: int | str) -> None:
    """Set a config value for the rest of the session, unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(value))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def max_partition_bytes(spark: SparkSession) -> int:
    """`spark.sql.files.maxPartitionBytes` in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a skewed key may be split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "50000"))


def whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a CSV file parsed by a single task. Larger files are split."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(8 << 20)))
