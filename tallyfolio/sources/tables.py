"""Batch and streaming readers for Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallyfolio.session import clone_session
from tallyfolio.sources.files import Location
from tallyfolio.sources.schemas import Table

# Maximum micro-batch size, so that a stream processes a large backlog incrementally.
BATCH_BYTES = 64 * 1024**3

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of ``table`` in a plain directory of Parquet tables."""
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read Parquet files or directories with the table's declared schema."""
    return spark.read.schema(table.ddl).parquet(*paths)


def stream_table(
    spark: SparkSession, table: Table, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files as they land in a directory. A single file produces one micro-batch.

    The stream runs in a cloned session that keeps query state on disk in RocksDB.
    """
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"There is no folder or file to follow at {path}")
    if location.is_file():
        # The file source requires a directory or glob, so build a glob that matches only this file.
        parent_dir, file_name = location.absolute().rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    # With the default maxFileAge, Spark would skip a file moved in more than a week after it was written.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return (
        clone_session(spark, _ROCKSDB_STATE_SETTINGS)
        .readStream.schema(table.ddl)
        .options(**options)
        .parquet(path)
    )
