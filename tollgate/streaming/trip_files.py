"""Insert-only ingestion of monthly trip files as they land in a folder.

Each run merges every file that arrived since the last run into the merged trip table, then
stops. Within one micro-batch, a fingerprint keeps only the rows of the earliest file holding
it; against the table, only fingerprints it lacks are inserted, or holds only from other parts of the
same monthly file, which may arrive in any number of Parquet files. These parts are told apart by the
rows they hold, so one that is delivered again under another name adds nothing, and neither does a
micro-batch that is replayed after a failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgate.plans.loads import LANDED_PART, MergedTripTable
from tollgate.session import prepare_session
from tollgate.sources.schemas import GREEN_RAW, YELLOW_RAW
from tollgate.streaming.runner import run_available


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows from Parquet files arriving under ``landing_dir``. Files sit in
    ``filename=<monthly file name>`` folders, which fill the ``filename`` column."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def ingest_new_files(spark: SparkSession, landing_dir: str, target_path: str, checkpoint: str, service: str = "yellow",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the newly landed files of one service into the merged table at ``target_path`` and
    stop; returns the table."""
    prepare_session(spark)
    schema = YELLOW_RAW if service == "yellow" else GREEN_RAW
    table = MergedTripTable(spark, target_path, service)

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        table.load_files_at_once(batch)

    stream = landing_stream(spark, landing_dir, schema, max_files_per_trigger).select("*", F.col("_metadata.file_path").alias(LANDED_PART))
    run_available(stream.writeStream.foreachBatch(merge_batch), checkpoint)
    table.create_if_absent()
    return table.table()
