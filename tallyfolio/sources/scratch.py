"""Room for intermediate results, in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.sources.files import Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark is running in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfolio-"))
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for output that should outlive the application."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@cache
def _new_staging_dir(spark: SparkSession) -> str:
    return Location(spark, get_checkpoint_dir(spark)).new_temporary_folder("staging")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet under the checkpoint directory and read them back.

    This truncates lineage in a way that survives executor loss. Downstream steps benefit from column pruning
    and accurate size statistics. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = f"{_new_staging_dir(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    If ``eager``, populate the cache up front so that consumers know its size and don't race to compute it.
    """
    rows.persist()
    try:
        if eager:
            drain(rows.select())
        yield rows
    finally:
        rows.unpersist()


def drain(rows: DataFrame) -> None:
    """Force evaluation of ``rows`` by writing to the noop sink."""
    rows.write.format("noop").mode("append").save()
