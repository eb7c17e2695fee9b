"""Merges into Parquet tables.

* :func:`merge_insert_only` appends the batch rows whose key the target lacks and never updates.
* :func:`earliest_file_rows` applies the rule for a batch read from several files at once: each
  key keeps only the rows of the earliest file holding it.
* :func:`incremental_upsert` replaces target rows whose key reappears and inserts the rest,
  rewriting only the partitions the batch touches.

All assume one writer per target at a time; a run interrupted between its two writes leaves
the target readable but possibly without the batch (re-running the merge completes it).
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.joins import sized_broadcast
from tollgate.tables.locations import staged
from tollgate.tables.writers import read_stored, table_exists


def partition_filter(batch: DataFrame, partition_column: str) -> Column | None:
    """A static filter selecting the partitions a batch touches.

    The distinct partition values are few (days or months), so they are fetched to the
    driver and turned into an ``IN`` list that prunes the target's folders at planning time."""
    values = [r[0] for r in batch.select(partition_column).distinct().collect()]
    if not values:
        return None
    non_null = [v for v in values if v is not None]
    cond = F.col(partition_column).isin(non_null) if non_null else F.lit(False)
    if len(non_null) < len(values):
        cond = cond | F.col(partition_column).isNull()
    return cond


def gathered(rows: DataFrame, partition_column: str) -> DataFrame:
    """Bring the rows of each partition together before a write, so that it gets few files instead
    of one from every task. Adaptive execution splits large partitions and joins small ones."""
    return rows.hint("rebalance", F.col(partition_column))


def overwrite_partitions(rows: DataFrame, target_path: str, partition_column: str) -> None:
    """Put ``rows`` in place of the partitions they belong to; all other partitions stay.

    The rows may be read from the same table: a dynamic overwrite writes new files to a folder of its own, and
    swaps the partitions in once all of them are complete."""
    (gathered(rows, partition_column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(target_path))


def merge_insert_only(spark: SparkSession, target_path: str, batch: DataFrame, key: str,
                      partition_column: str | None = None, parts: tuple[str, str] | None = None,
                      touched: DataFrame | None = None) -> None:
    """Append the batch rows whose ``key`` is absent from the target; rows sharing a key inside
    the batch all land.

    ``parts`` names the columns holding a row's file and the part of that file it arrived in, for
    files that arrive in several parts: a row also lands when the target holds its key only from
    other parts of the same file. A part that arrives again adds nothing.

    When the target is partitioned by a column that the key determines (a pickup date when the
    key fingerprints the pickup time), only the target partitions the batch touches are read
    for the anti-join. They are looked up in ``touched``, if given: stored rows that cover the batch's
    partitions, for a batch that takes long to compute. The append reads the target's files as listed when the plan is built
    and publishes its own files only when the write job commits, so reading and appending the
    same table in one job is safe; a failed job publishes nothing."""
    if table_exists(spark, target_path):
        target = spark.read.schema(batch.schema).parquet(target_path) if parts else read_stored(spark, target_path)
        existing = target
        if partition_column:
            cond = partition_filter(batch if touched is None else touched, partition_column)
            existing = target.where(cond) if cond is not None else target.limit(0)
        # Joining on the key alone (it determines the partition) keeps the batch's partitioning
        # by key, so a batch already shuffled by key is not shuffled again.
        if existing.isEmpty():
            new_rows = batch
        elif parts:
            file, part = parts
            held = existing.select(F.col(key).alias("__key"), F.col(file).alias("__file"), F.col(part).alias("__part"))
            other_part = F.coalesce((F.col(file) == F.col("__file")) & (F.col(part) != F.col("__part")), F.lit(False))
            new_rows = batch.join(held, (F.col(key) == F.col("__key")) & ~other_part, "left_anti")
        else:
            new_rows = batch.join(existing.select(key), [key], "left_anti")
    else:
        new_rows = batch
    if partition_column:
        gathered(new_rows, partition_column).write.mode("append").partitionBy(partition_column).parquet(target_path)
    else:
        new_rows.write.mode("append").parquet(target_path)


@contextmanager
def earliest_file_rows(batch: DataFrame, key: str, file_order: Column):
    """Keep, for every key, the rows of the earliest file (by ``file_order``) holding it, all of
    its copies there. The rows can be read while the ``with`` block runs.

    Only keys found in several files lose rows. They are found by an aggregate over keys alone and stored; while
    they are few enough to be broadcast, the rows themselves need no shuffle."""
    ordered = batch.withColumn("__file_order", file_order).where(F.col("__file_order").isNotNull())
    files = ordered.groupBy(key).agg(F.min("__file_order").alias("__first_order"), F.max("__file_order").alias("__last_order"))
    with staged(files.where("__first_order < __last_order").drop("__last_order"), "resent-keys") as resent:
        kept = ordered.join(sized_broadcast(resent), [key], "left").where("__first_order IS NULL OR __file_order = __first_order")
        yield kept.drop("__file_order", "__first_order")


def incremental_upsert(spark: SparkSession, target_path: str, batch: DataFrame, key: str, partition_column: str,
                       output_columns: Sequence[str] | None = None) -> None:
    """Merge ``batch`` into the table at ``target_path`` on ``key``: a target row whose key
    reappears is replaced, other batch rows are inserted. The key must determine
    ``partition_column``.

    Only the partitions the batch touches are rewritten, once: their new content (old rows not
    replaced, plus the batch) is swapped in with a dynamic partition overwrite. The first run (no target yet) writes the batch as the table. Columns
    the batch adds appear in the table; rows of untouched partitions read them as NULL."""
    if not table_exists(spark, target_path):
        gathered(batch, partition_column).write.mode("overwrite").partitionBy(partition_column).parquet(target_path)
        return
    target = read_stored(spark, target_path, merge_schema=True)
    cond = partition_filter(batch, partition_column)
    if cond is None:
        return
    touched = target.where(cond)
    kept = touched.join(batch.select(key), [key], "left_anti")
    merged = kept.unionByName(batch, allowMissingColumns=True)
    if output_columns:
        merged = merged.select(*output_columns, partition_column)
    overwrite_partitions(merged, target_path, partition_column)


def replace_keys(spark: SparkSession, target_path: str, target: DataFrame, keys: DataFrame, rows: DataFrame, key: str,
                 partition_column: str) -> None:
    """Put ``rows`` in place of all target rows with one of ``keys`` (``key`` and its partition); a key
    without rows goes. Only the partitions of these keys are rewritten, and one that is left without
    rows is overwritten by an empty file, since a dynamic overwrite leaves it alone."""
    values = [r[0] for r in keys.select(partition_column).distinct().collect()]
    if not values:
        return
    of_value = [F.col(partition_column).eqNullSafe(F.lit(v)) for v in values]
    kept = target.where(reduce(Column.__or__, of_value)).join(keys.select(key), key, "left_anti")
    written = Observation("replaced partitions")
    content = kept.unionByName(rows).observe(written, *[F.count_if(of).alias(f"n{i}") for i, of in enumerate(of_value)])
    overwrite_partitions(content, target_path, partition_column)
    for i, value in enumerate(values):
        if not written.get.get(f"n{i}"):
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            empty = spark.createDataFrame([], target.schema).drop(partition_column)
            empty.write.mode("overwrite").parquet(f"{target_path}/{partition_column}={folder}")
