"""Writers and table layouts.

Tables are Parquet folders addressed by path. A job that publishes a table under a name also
registers a temporary view over the written files, so later steps read the stored table rather
than recomputing its plan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgate.tables.locations import file_system


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds files or partitions of a table. A table that cannot be read exists all
    the same, so nothing takes its place."""
    target, fs = file_system(spark, path)
    if not fs.exists(target):
        return False
    names = [f.getPath().getName() for f in fs.listStatus(target)]
    # Names that start with an underscore are hidden, save for partitions such as "__month=2024-01-01".
    return any(not n.startswith(".") and ("=" in n or not n.startswith("_")) for n in names)


def read_stored(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    reader = spark.read.option("mergeSchema", True) if merge_schema else spark.read
    return reader.parquet(path)


def parquet_overwrite(df: DataFrame, path: str, n_files: int | None = None, max_records_per_file: int | None = None) -> None:
    """Replace a Parquet folder. ``n_files`` fixes the number of output files with a
    round-robin repartition; leave it unset to write one file per task, which scales with the
    data."""
    out = df.repartition(n_files) if n_files else df
    w = out.write.mode("overwrite")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def json_write(df: DataFrame, path: str, keep_nulls: bool = True) -> None:
    """Write records as JSON Lines; ``keep_nulls`` writes NULL fields as ``null`` instead of
    dropping the key."""
    df.write.mode("overwrite").option("ignoreNullFields", not keep_nulls).json(path)


def jdbc_batch_write(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
                     properties: dict[str, str] | None = None) -> None:
    """Recreate a database table from the frame's schema and fill it in batches of
    ``batch_size`` rows per insert round trip. No index column is written. Each task opens its
    own connection, so the load is spread over the executors."""
    (df.write.mode("overwrite").option("batchsize", batch_size).option("truncate", False)
     .jdbc(url, table, properties=properties or {}))


def truncate_load(spark: SparkSession, source_paths: str | Sequence[str], target_path: str) -> DataFrame:
    """Replace the table at ``target_path`` with every row of the Parquet files at
    ``source_paths`` and return one row holding the reloaded table's row count."""
    paths = [source_paths] if isinstance(source_paths, str) else list(source_paths)
    spark.read.parquet(*paths).write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path).agg(F.count(F.lit(1)).alias("row_count"))


def create_table_if_absent(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> bool:
    """Create an empty typed table once; returns True when it was created by this call. A partitioned
    table starts with one empty file in its partition for NULL, so that it can be read at once."""
    if table_exists(spark, path):
        return False
    folder = "".join(f"/{column}=__HIVE_DEFAULT_PARTITION__" for column in partition_by)
    spark.createDataFrame([], schema).drop(*partition_by).write.mode("append").parquet(path + folder)
    return True


def aligned(batch: DataFrame, columns: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """The listed columns of a batch with the types of the table it goes to (text where none is
    given); columns the batch lacks are NULL."""
    types = types or {}

    def column(name: str) -> Column:
        value = F.col(name) if name in batch.columns else F.lit(None).cast("string")
        return (value.cast(types[name]) if name in types else value).alias(name)

    return batch.select(*map(column, columns))


def create_table_as(df: DataFrame, path: str) -> DataFrame:
    """Create or replace a table from a query and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def partitioned_clustered_write(df: DataFrame, path: str, partition_column: str, cluster_by: Iterable[str],
                                max_records_per_file: int | None = 5_000_000) -> None:
    """Lay a table out in one folder per value of ``partition_column``, rows ordered by
    ``cluster_by`` inside every file, so that range filters on the partition column prune
    folders and filters on the clustering columns skip row groups by their statistics.

    Rows are dealt to tasks by ranges of all these columns, so a partition's files hold neighbouring
    values. End ``cluster_by`` with a column of many values, which lets a busy partition be split."""
    cluster_by = list(cluster_by)
    (df.repartitionByRange(partition_column, *cluster_by).sortWithinPartitions(partition_column, *cluster_by).write.mode("overwrite")
     .option("maxRecordsPerFile", max_records_per_file).partitionBy(partition_column).parquet(path))


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a model under ``name``: as a view over its plan, or as a table written to
    ``path`` with a view over the stored rows."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or path is None:
        raise ValueError("a table needs kind='table' and a path")
    stored = create_table_as(df, path)
    stored.createOrReplaceTempView(name)
    return stored


def materialize_counted(df: DataFrame, name: str, path: str, columns: Sequence[str]) -> tuple[DataFrame, dict[str, int]]:
    """As :func:`materialize` for a table, with the number of NULLs in each of ``columns``, counted as the rows are
    written."""
    nulls = Observation(f"nulls in {name}")
    observed = df.observe(nulls, *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return materialize(observed, name, "table", path), dict(nulls.get)
