"""Insert-only tables whose files are bucketed by the merge key.

A merge has to find out which keys of a batch the table already holds. In a plain table that means
shuffling the keys of every partition the batch touches. Here each file holds one bucket of keys, so
Spark brings the batch's keys to the buckets and leaves the table where it is: the shuffle grows with
the batch, not with the table.

The files are ordinary Parquet and can be read by path. Only :meth:`BucketedTable.insert_new` may add
to them, as Spark refuses to join by bucket when a file belongs to none."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgate.operators.joins import sized_broadcast
from tollgate.tables.locations import file_system, staged
from tollgate.tables.merge import partition_filter

# Holds the number of buckets; Spark ignores names that start with an underscore.
COUNT_FILE = "_bucket_count"


class BucketedTable:
    """The bucketed table at ``path``, created with its first rows. ``buckets`` counts only for a new
    table; an existing one keeps its number. The key must determine ``partition_column``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, partition_column: str, buckets: int = 64):
        self.spark, self.path, self.schema, self.key, self.partition = spark, path, schema, key, partition_column
        self.buckets = self._settled_count(buckets)

    def _settled_count(self, wanted: int) -> int:
        marker, fs = file_system(self.spark, f"{self.path.rstrip('/')}/{COUNT_FILE}")
        if not fs.exists(marker):
            if fs.exists(marker.getParent()) and len(fs.listStatus(marker.getParent())):
                raise ValueError(f"{self.path} holds files that are not bucketed")
            out = fs.create(marker, False)
            out.writeBytes(str(wanted))
            out.close()
            return wanted
        written = fs.open(marker)
        try:
            return int(written.readLine())
        finally:
            written.close()

    @contextmanager
    def in_catalog(self) -> Iterator[str]:
        """The table under a name of its own in the catalog, which is where Spark looks up buckets. The
        name goes when the block ends; the files stay."""
        name = f"bucketed_{uuid.uuid4().hex}"
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet PARTITIONED BY (`{self.partition}`) "
                       f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        try:
            self.spark.catalog.recoverPartitions(name)
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def held_keys(self, batch: DataFrame, table: str) -> DataFrame | None:
        """The keys of the batch that the table has, or None for a batch without rows. The batch's distinct
        keys go to the buckets, so a key that fills much of a batch weighs no more than others."""
        touched = partition_filter(batch, self.partition)
        if touched is None:
            return None
        stored = self.spark.table(table).where(touched).select(self.key)
        # Dealing the keys into as many parts as there are buckets keeps Spark from dealing out the table instead.
        wanted = batch.select(self.key).distinct().repartition(self.buckets, self.key)
        return stored.join(wanted, self.key, "left_semi").distinct()

    def insert_new(self, batch: DataFrame) -> None:
        """Append the batch rows whose key the table lacks; rows sharing a key inside the batch all land."""
        with self.in_catalog() as table:
            found = self.held_keys(batch, table)
            if found is None:
                return
            with staged(found, "held-keys") as held:
                rows = batch.join(sized_broadcast(held), self.key, "left_anti")
                # Spark puts a row into the bucket that this expression gives, so each gets few files.
                bucket = F.pmod(F.hash(self.key), F.lit(self.buckets))
                dealt = rows.withColumn("__bucket", bucket).hint("rebalance", F.col(self.partition), F.col("__bucket"))
                dealt.select(*self.spark.table(table).columns).write.insertInto(table)

    def rows(self) -> DataFrame:
        """All rows; none before the first insert."""
        return self.spark.read.schema(self.schema).parquet(self.path)
