"""Reading feeds as streams, and the changelog tables streams write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_stored
from ..sources.feeds import FEED_COLUMNS, feed_path


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    A landing folder is streamed as is (new files become new micro-batches);
    a single file is addressed by a glob that matches only itself, since the
    stream source requires a folder or a pattern.
    """
    if path.endswith("/") or "*" in path or "[" in path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_feed(spark: SparkSession, data_dir: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame with its delivered schema."""
    path = feed_path(data_dir, feed)
    schema = spark.read.parquet(path).select(*FEED_COLUMNS[feed]).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def changelog_writer(table_dir: str):
    """A ``foreachBatch`` function appending each micro-batch's updated rows.

    Each batch goes to its own ``batch_id=N`` folder, overwritten when a
    batch is retried after a failure, so every batch lands exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, table_dir: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """Compact a changelog: the latest version of every key.

    ``max_by`` over the batch id is a per-key aggregation, so compaction
    scales with the number of keys and combines map-side.
    """
    log = read_stored(spark, table_dir)
    if log is None:
        return spark.createDataFrame([], schema)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
