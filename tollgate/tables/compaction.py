"""Merging the small files of a partitioned table.

Loads that add a few rows to many partitions leave many small files. A partition is rewritten when it has
more files than its data needs. The new files are first written beside the table and compared with the
old rows; only then does a dynamic partition overwrite put them in place. Spark replaces partition after
partition, so a run that is stopped there can leave one of them empty. Each run therefore notes down
where its copy is, and the next one first restores what the last did not finish."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgate.functions.fingerprints import rows_digest
from tollgate.tables.locations import file_system, fresh_location, single_writer

FILE_BYTES = 128 * 1024 * 1024


class RowsChanged(RuntimeError):
    """A rewritten partition does not hold the rows it had."""


def partition_files(table: DataFrame, partition: str) -> DataFrame:
    """Rows, data files and their total size for every partition that has rows."""
    files = table.groupBy(partition, "_metadata.file_path").agg(F.count(F.lit(1)).alias("n"), F.max("_metadata.file_size").alias("size"))
    return files.groupBy(partition).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


def _finish_last_run(spark: SparkSession, path: str, schema: StructType, partition: str) -> None:
    """Put back the partitions that a stopped run had taken out and not yet replaced."""
    notes, fs = file_system(spark, f"{path}.compactions")
    for note in fs.listStatus(notes) if fs.exists(notes) else []:
        name = note.getPath().getName()
        if name.endswith(".done") or fs.exists(file_system(spark, f"{path}.compactions/{name}.done")[0]):
            continue
        copy, _ = file_system(spark, spark.read.text(f"{path}.compactions/{name}").first()[0])
        folders = [f.getPath().getName() for f in fs.listStatus(copy) if "=" in f.getPath().getName()]
        lost = [f for f in folders if not fs.exists(file_system(spark, f"{path}/{f}")[0])]
        for folder in lost:
            rows = spark.read.schema(schema).option("basePath", copy.toString()).parquet(f"{copy.toString()}/{folder}")
            rows.coalesce(1).write.mode("append").partitionBy(partition).parquet(path)
        fs.create(file_system(spark, f"{path}.compactions/{name}.done")[0]).close()


def compact_partitions(spark: SparkSession, path: str, schema: StructType, partition: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the partitions of the table at ``path`` that have more files than one for every ``file_bytes``.

    Returns one row per partition: its value, ``rows``, and ``files_before``, ``files_after``, ``bytes_before`` and
    ``bytes_after``. A second run finds nothing to do. No load may write to the table between a stopped run and
    the next one; both take the table's lock."""
    with single_writer(spark, path):
        _finish_last_run(spark, path, schema, partition)
        before = partition_files(spark.read.schema(schema).parquet(path), partition).collect()  # one row per partition
        surplus = {r[partition]: need for r in before if r["files"] > (need := ceil(r["bytes"] / file_bytes))}
        if surplus:
            value = schema[partition].dataType.simpleString()
            wanted = F.broadcast(spark.createDataFrame(list(surplus.items()), f"value {value}, wanted_files int"))  # one row per partition
            columns = [f.name for f in schema.fields if f.name != partition]
            old = spark.read.schema(schema).parquet(path).join(wanted, F.col(partition).eqNullSafe(F.col("value"))).drop("value")
            name = fresh_location(spark, "compacted").rsplit("/", 1)[-1]
            copy = fresh_location(spark, "compacted-partitions")
            part = F.pmod(F.xxhash64(*columns), F.col("wanted_files"))
            old.repartition(F.col(partition), part).drop("wanted_files").write.partitionBy(partition).parquet(copy)
            new = spark.read.schema(schema).parquet(copy)
            digests = [rows.groupBy(partition).agg(rows_digest(columns).alias("digest")) for rows in (old, new)]
            if not digests[0].exceptAll(digests[1]).isEmpty():
                raise RowsChanged(f"rewriting {path} would change its rows")
            out = file_system(spark, path)[1].create(file_system(spark, f"{path}.compactions/{name}")[0])
            out.writeBytes(copy)
            out.close()
            (new.repartition(F.col(partition), F.col("_metadata.file_path")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(partition).parquet(path))
            file_system(spark, path)[1].create(file_system(spark, f"{path}.compactions/{name}.done")[0]).close()
            made, fs = file_system(spark, copy)
            fs.delete(made, True)
        after = {r[partition]: r for r in partition_files(spark.read.schema(schema).parquet(path), partition).collect()}
        return spark.createDataFrame(
            [(r[partition], r["rows"], r["files"], after[r[partition]]["files"], r["bytes"], after[r[partition]]["bytes"]) for r in before],
            f"{partition} {schema[partition].dataType.simpleString()}, rows long, files_before long, files_after long, bytes_before long, bytes_after long")
