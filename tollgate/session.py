"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Largest shuffle output (bytes, measured at run time) that adaptive execution may broadcast.
RUNTIME_BROADCAST_BYTES = 10 * 1024 * 1024


def use_wall_clock_time(spark: SparkSession) -> SparkSession:
    """Trip and transaction times are zone-less wall-clock values. Jobs pin the session time
    zone to UTC so that no step (truncation, formatting) shifts them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_checked_broadcasts(spark: SparkSession) -> SparkSession:
    """Broadcast only what has a checked size.

    The planner's own broadcast choice rests on size estimates, which can pick a side that
    grows with the data; it is turned off. Lookups are broadcast through an explicit hint after
    their row count is checked, and adaptive execution may still broadcast a side whose shuffle
    output it has measured below ``RUNTIME_BROADCAST_BYTES``."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", str(RUNTIME_BROADCAST_BYTES))
    return spark


def use_adaptive_execution(spark: SparkSession) -> SparkSession:
    """Re-plan at run time from measured shuffle sizes: coalesce small partitions and split a
    join partition that a hot key has made much larger than the rest. Aggregates already reduce
    hot keys map-side; this covers the joins (merge anti-joins, the earliest-file rule)."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """The settings every job runs with: wall-clock time, adaptive execution and checked
    broadcasts."""
    return use_checked_broadcasts(use_adaptive_execution(use_wall_clock_time(spark)))
