"""Streaming file sources and an exactly-once sink that writes to a store."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from coursepulse.sources.exports import logical_file_path
from coursepulse.sources.files import escape_glob_path
from coursepulse.sources.scratch import scratch_scope
from coursepulse.sources.store import Commit, Store

# Micro-batch input size per cluster core. A file is never split across batches.
BYTES_PER_CORE = 512 * 1024**2

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# State grows with the data, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or the files arriving in a directory, with an explicit schema."""
    # The file source treats a plain path as a directory. A glob pattern can also match a file.
    parent, separator, name = escape_glob_path(str(path).rstrip("/")).rpartition("/")
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def read_export_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``location`` of each CSV file that arrives under ``landing_dir``.

    A file, or a directory of its part files, must appear atomically: write it elsewhere and move it
    in. Each part file maps to its logical file's path, so no micro-batch sees a partial file.
    """
    reader = (
        _create_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files_df = reader.load(escape_glob_path(landing_dir), recursiveFileLookup=True)
    return files_df.select(logical_file_path("path").alias("location"))


def start(
    stream_df: DataFrame,
    output_mode: str,
    store: Store,
    name: str,
    write_batch: Callable[[Commit, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` within one store commit.

    The commit also records the batch id, so a batch that Spark replays after a restart is not
    written twice. The checkpoint is located inside the store and must be kept with it.

    With an ``interval`` such as ``"1 minute"`` the query runs until it is stopped. Without one, it
    terminates after processing all available input.
    """
    last_batch_key = f"last_batch.{name}"

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.current().notes.get(last_batch_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The checkpoint of {name} is older than its tables in {store.root}"
            )
        if batch_id == last_committed_id:
            # Stateful operators only update their state when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.commit() as commit:
            write_batch(commit, batch_df)
            commit.notes[last_batch_key] = batch_id

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(write_idempotently)
    )
    with _apply_default_conf(stream_df.sparkSession, _STATE_STORE_DEFAULTS):
        return writer.start()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", BYTES_PER_CORE * cores)


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys while a query starts. The query keeps its own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
