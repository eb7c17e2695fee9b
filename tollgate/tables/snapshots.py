"""Tables that are replaced as a whole, kept as numbered snapshots.

A snapshot counts only once its write has been committed, so a run that is stopped leaves the one before
it in use. Earlier snapshots stay until the owner of the table removes them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tollgate.tables.locations import file_system


def latest_snapshot(spark: SparkSession, path: str) -> tuple[int | None, DataFrame | None]:
    """Number and rows of the newest committed snapshot; ``(None, None)`` if there is none."""
    folder, fs = file_system(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    for number in sorted((int(m[1]) for n in names if (m := re.fullmatch(r"snapshot-(\d+)", n))), reverse=True):
        if fs.exists(file_system(spark, f"{path}/snapshot-{number}/_SUCCESS")[0]):
            return number, spark.read.parquet(f"{path}/snapshot-{number}")
    return None, None


def write_snapshot(rows: DataFrame, path: str, number: int) -> DataFrame:
    """Store ``rows`` as snapshot ``number`` and return what was stored."""
    rows.write.mode("overwrite").parquet(f"{path}/snapshot-{number}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/snapshot-{number}")
