"""Stream sources, running the queries, and reading result logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.schemas import INPUT_SCHEMAS

# State of keyed streaming aggregations can grow with the number of keys;
# RocksDB keeps it on local disk instead of the executor heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streaming queries started from now on keep their state in RocksDB."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of files) as a stream.

    The path is given as a glob (``name.parque[t]``) because a file stream
    source refuses a plain single-file path; the glob matches exactly that
    name and works for folders too.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def stream_path(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume all input, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_batches(out: str):
    """``foreachBatch`` writer appending each micro-batch with its batch id.

    If a batch is retried after a failure it produces the same rows with the
    same batch id; readers drop such exact repeats (see :func:`latest_per_key`).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)
    return write


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the newest batch (exact repeats of a retried batch collapse)."""
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return (log.withColumn("__newest", newest).where(F.col("batch_id") == F.col("__newest"))
            .drop("__newest", "batch_id").dropDuplicates(keys))
