"""Exact deduplication by a tree of merges over sorted digest runs.

Every input partition yields one run: its distinct text digests, each with the identifier that
stays and the number of copies. Runs are merged ``fan_in`` at a time; every level sorts the
digests of the runs it joins and keeps one identifier per digest. Only digests and identifiers
are shuffled, never texts, and a group of copies shrinks to one row in every run before it moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.operators.joins import sized_broadcast
from tollgate.tables.locations import stored

# What tells two texts apart. The length and a second hash verify the digest at every level.
TEXT_KEY = ["text_sha256", "n_bytes", "text_check"]


def text_key(text: Column) -> list[Column]:
    return [F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"),
            F.xxhash64(text).alias("text_check")]


def merge_runs(runs: DataFrame, fan_in: int, keep: str) -> DataFrame:
    """Merge runs (``run``, the text key, ``kept`` struct, ``copies``) until one is left.

    The kept identifier is compared as a struct, for which Spark sorts the digests of each task
    and merges them in order rather than hashing them."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    choose = {"smallest": F.min, "largest": F.max}[keep]
    last_run = runs.agg(F.max("run")).first()[0] or 0
    while True:
        runs = runs.groupBy("run", *TEXT_KEY).agg(choose("kept").alias("kept"), F.sum("copies").alias("copies"))
        if last_run == 0:
            return runs
        last_run //= fan_in
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest",
                     fan_in: int = 16) -> DataFrame:
    """Group rows with identical texts. Returns one row per input row: the identifier,
    ``keep_id`` (the ``smallest`` or ``largest`` identifier of its group), ``group_size`` (rows),
    ``kept`` and ``text_sha256``.

    A NULL text counts as empty. A NULL identifier stays only when its whole group has none. Rows
    that repeat an identifier and its text count separately in ``group_size`` and share ``kept``.
    Other columns of ``docs`` are ignored."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = stored(docs.select(F.col(id_column).alias("id"), *text_key(text), F.spark_partition_id().alias("run")),
                   "text-digests")
    ranked = F.struct((F.col("id").isNull() if keep == "smallest" else F.col("id").isNotNull()).alias("order"), "id")
    merged = merge_runs(keyed.select("run", *TEXT_KEY, ranked.alias("kept"), F.lit(1).cast("long").alias("copies")),
                        fan_in, keep)
    groups = stored(merged.where("copies > 1").select(*TEXT_KEY, F.col("kept.id").alias("keep_id"), "copies"),
                    "copied-texts")
    keep_id = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return (keyed.join(sized_broadcast(groups), TEXT_KEY, "left")
            .select(F.col("id").alias(id_column), keep_id.alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))
