"""Shared pieces of the streaming jobs: sources, idempotent batch sinks, runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meritmap.plans.incremental import IncrementStore


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int = 16) -> DataFrame:
    """A Parquet table (a folder of files, or one file) read as a stream."""
    schema = spark.read.parquet(path).schema
    reader = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger))
    if _is_file(spark, path):
        # A single file is named by a one-file glob; the source would
        # otherwise take the file itself as the base folder.
        parent, name = path.rsplit("/", 1)
        reader = reader.option("basePath", parent)
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def batch_writer(spark: SparkSession, out_dir: str,
                 frames: Callable[[DataFrame], dict[str, DataFrame]]):
    """A foreachBatch function that commits each batch's frames exactly once."""
    store = IncrementStore(spark, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id:010d}"
        if store.is_committed(name):
            return
        store.commit(name, frames(batch))

    return write


def run_available(stream: DataFrame, writer, checkpoint_dir: str, name: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = (stream.writeStream.foreachBatch(writer)
             .option("checkpointLocation", checkpoint_dir)
             .queryName(name)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
