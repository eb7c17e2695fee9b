"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``; each run takes
a fresh sub-folder, so a run never overwrites or removes another run's output. Only a local
session without that setting falls back to a new temporary folder."""

from __future__ import annotations

import tempfile
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder (and uses it as its
    checkpoint directory); a cluster session without it is an error, because executors could
    not see a machine-local folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tollgate-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root.rstrip('/')}/rdd")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one table or checkpoint of one run."""
    return f"{work_root(spark)}/tollgate/{name}/{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop path object and the file system that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared location and return the stored rows.

    Later steps read the files instead of repeating the plan, and a lost executor costs only the
    reads it was doing. The location belongs to this run and goes when the driver process ends."""
    spark = df.sparkSession
    path = fresh_location(spark, name)
    df.write.parquet(path)
    target, fs = file_system(spark, path)
    fs.deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str, rows_per_file: int = 0):
    """As :func:`stored`, for rows that only the ``with`` block reads: their files go when it ends, so
    a load or a stream that runs for long leaves no copies behind. ``rows_per_file`` limits the files, so that many
    tasks can read what few have written."""
    spark = df.sparkSession
    path = fresh_location(spark, name)
    try:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        target, fs = file_system(spark, path)
        fs.delete(target, True)


@contextmanager
def scratch_folder(spark: SparkSession, name: str):
    """A fresh folder for what only the ``with`` block needs; it goes with all it holds when the block ends."""
    path = fresh_location(spark, name)
    try:
        yield path
    finally:
        target, fs = file_system(spark, path)
        fs.delete(target, True)


class TargetBusy(RuntimeError):
    """Another run is writing the same target."""


@contextmanager
def single_writer(spark: SparkSession, target_path: str, stale_hours: float = 24):
    """Hold an exclusive lock on ``target_path`` while the ``with`` block writes to it.

    The lock is a marker file that names its owner, created with the file system's create-if-absent,
    which fails when another run holds it; the marker goes when the block ends, successful or not. A
    run that was killed leaves its marker, which the next run takes over once it is ``stale_hours``
    old; no single write may take longer."""
    marker, fs = file_system(spark, f"{target_path.rstrip('/')}.lock")
    owner = uuid.uuid4().hex

    def sign(overwrite: bool) -> None:
        out = fs.create(marker, overwrite)
        out.writeBytes(owner)
        out.close()

    def signed() -> bool:
        if not fs.exists(marker):
            return False
        with_owner = fs.open(marker)
        try:
            return with_owner.readLine() == owner
        finally:
            with_owner.close()

    try:
        sign(overwrite=False)
    except Exception as exc:  # the file system reports an existing marker as an error
        age = time.time() - fs.getFileStatus(marker).getModificationTime() / 1000 if fs.exists(marker) else 0
        if age < stale_hours * 3600:
            raise TargetBusy(f"another run is writing {target_path}") from exc
        sign(overwrite=True)
    if not signed():
        raise TargetBusy(f"another run has taken over {target_path}")
    try:
        yield
    finally:
        if signed():
            fs.delete(marker, False)
