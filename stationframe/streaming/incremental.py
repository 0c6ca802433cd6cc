"""Daily rollups maintained incrementally from batches of arriving rows.

Each feed is read as a file stream, whose checkpoint remembers which files have been
taken, so a feed or a file that comes late is never skipped, whatever arrival times it
holds.  The rows of new files are taken in batches by arrival time (``received_at``).
Each batch is reduced to partial daily aggregates (sums, counts, per-sector counts, a
max), written to its own folder, and then committed by a marker that says how far it
went.  A job stopped after any batch resumes behind the last marker; a half-written
batch is written again, never counted twice.  The stored daily table is the merge of
all committed partials, and as these are additive it is the same for any batch sizes.
Every few batches they are folded into one base, so reads stay cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import SECTORS
from ..plans.common import STATION_KEYS
from ..plans.humidity import humidity_readings
from ..plans.thunder import phenomena_readings
from ..plans.wind import mode_from_counts, sector_counts, wind_readings
from ..session import read_stored
from .source import stream_feed

_SUMMED = ["hum_rows", "hum_sum", "hum_n", "wind_rows", *[f"n_{s}" for s in SECTORS], "thunder_rows"]

#: For each feed, how its rows are read and reduced to additive daily aggregates.
SOURCES = {
    "humidity_log": (humidity_readings, lambda: [
        F.count(F.lit(1)).alias("hum_rows"), F.sum("humidity").alias("hum_sum"), F.count("humidity").alias("hum_n")]),
    "wind_log": (wind_readings, lambda: [F.count(F.lit(1)).alias("wind_rows"), *sector_counts()]),
    "phenomena_log": (phenomena_readings, lambda: [F.count(F.lit(1)).alias("thunder_rows"), F.max("thunder").alias("thunder_max")]),
}
PARTIAL = "station_id long, day date, hum_sum double, thunder_max int, " + ", ".join(f"{c} long" for c in _SUMMED if c != "hum_sum")


def batch_bounds(start: dt.datetime, end: dt.datetime, batch: dt.timedelta) -> list[tuple[dt.datetime, dt.datetime]]:
    """Half-open arrival windows [lo, hi) that cover [start, end) and no more."""
    bounds = []
    while start < end:
        bounds.append((start, min(start + batch, end)))
        start += batch
    return bounds


def merge_partials(df: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Combine partial aggregates of the same station-day."""
    aggs = [F.sum(c).alias(c) for c in _SUMMED] + [F.max("thunder_max").alias("thunder_max")]
    return df.groupBy(*keys, "day").agg(*aggs)


def finish(partials: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """The daily table from merged partials: mean humidity, prevailing sector, thunder."""
    def rows(c: str):
        return F.coalesce(F.col(c), F.lit(0)) > 0

    return partials.select(
        *keys, "day",
        F.when(rows("hum_rows"), F.col("hum_sum") / F.col("hum_n")).alias("humidity"),
        F.when(rows("wind_rows"), mode_from_counts()).alias("wind_sector"),
        F.when(rows("thunder_rows"), F.col("thunder_max")).cast("int").alias("thunder"),
    )


class IncrementalRollup:
    """A stored daily table fed batch by batch, restartable after any batch.

    Layout under ``store``: ``progress/<feed>`` (the checkpoint of its stream),
    ``partials/batch=<name>`` and ``commits/batch=<name>`` (a batch's aggregates, and the
    marker written after them), ``base/fold=N`` (partials folded together) and
    ``folded/fold=N`` (the names of the batches in it, written last).
    """

    def __init__(self, spark: SparkSession, store: str, keys=STATION_KEYS, fold_every: int = 8):
        self.spark, self.store, self.keys, self.fold_every = spark, store.rstrip("/"), keys, fold_every

    def _stored(self, part: str, schema: str) -> DataFrame:
        found = read_stored(self.spark, f"{self.store}/{part}", schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def commits(self) -> DataFrame:
        """One row per finished batch: its feed and round of the stream, and the arrival time it covers, exclusive."""
        return self._stored("commits", "feed string, round long, upto timestamp_ntz, batch string")

    def take(self, feed: str, rows: DataFrame, stream_round: int, size: dt.timedelta) -> None:
        """Apply the rows of one round of the feed's stream, in batches of ``size`` by arrival time.

        A round that was stopped comes again with the same rows, and goes on behind
        its last finished batch.  Rows without an arrival time count as the first to arrive.
        """
        read, aggregates = SOURCES[feed]
        first, last = rows.agg(F.min("received_at"), F.max("received_at")).first()
        first, last = first or dt.datetime(1970, 1, 1), last or dt.datetime(1970, 1, 1)
        done = self.commits().where((F.col("feed") == feed) & (F.col("round") == stream_round)).agg(F.max("upto")).first()[0]
        arrived = F.coalesce("received_at", F.lit(first).cast("timestamp_ntz"))
        for lo, hi in batch_bounds(done or first, last + dt.timedelta(microseconds=1), size):
            part = rows.where((arrived >= F.lit(lo).cast("timestamp_ntz")) & (arrived < F.lit(hi).cast("timestamp_ntz")))
            self.apply(f"{feed}-{stream_round}-{lo:%Y%m%dT%H%M%S.%f}", read(part, self.keys).groupBy(*self.keys, "day").agg(*aggregates()),
                       (feed, stream_round, hi))

    def apply(self, name: str, partial: DataFrame, marker: tuple) -> None:
        partial.write.mode("overwrite").parquet(f"{self.store}/partials/batch={name}")
        self.spark.createDataFrame([marker], "feed string, round long, upto timestamp_ntz").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.store}/commits/batch={name}")

    def _folded(self) -> tuple[int, list[str]]:
        folded = self._stored("folded", "name string, fold int")
        latest = folded.agg(F.max("fold")).first()[0]
        return (-1, []) if latest is None else (latest, [r.name for r in folded.where(F.col("fold") == latest).collect()])

    def merged(self) -> DataFrame:
        """The aggregates of all finished batches, one row per station-day."""
        fold, names = self._folded()
        later = [r.batch for r in self.commits().select("batch").collect() if r.batch not in set(names)]
        parts = [f"{self.store}/partials/batch={name}" for name in later] + [f"{self.store}/base/fold={fold}"] * (fold >= 0)
        rows = self.spark.read.schema(PARTIAL).parquet(*parts) if parts else self.spark.createDataFrame([], PARTIAL)
        return merge_partials(rows, self.keys)

    def fold(self) -> None:
        """Fold all finished batches into a new base, if enough have come since the last one."""
        fold, names = self._folded()
        done = [r.batch for r in self.commits().select("batch").collect()]
        if len(done) - len(names) >= self.fold_every:
            self.merged().write.mode("overwrite").parquet(f"{self.store}/base/fold={fold + 1}")
            self.spark.createDataFrame([(n,) for n in done], "name string").coalesce(1) \
                .write.mode("overwrite").parquet(f"{self.store}/folded/fold={fold + 1}")

    def run(self, data_dir: str, size: dt.timedelta, max_files: int | None = None) -> DataFrame:
        """Apply everything that was delivered under ``data_dir`` since the last run; returns the daily table."""
        for feed in SOURCES:
            def take(rows: DataFrame, stream_round: int, feed: str = feed) -> None:
                self.take(feed, rows, stream_round, size)

            stream_feed(self.spark, data_dir, feed, max_files).writeStream.foreachBatch(take) \
                .option("checkpointLocation", f"{self.store}/progress/{feed}").trigger(availableNow=True).start().awaitTermination()
        self.fold()
        return finish(self.merged(), self.keys)


def daily_rollups_incremental(spark: SparkSession, data_dir: str, store: str,
                              size: dt.timedelta = dt.timedelta(days=365 * 8)) -> DataFrame:
    """Bring the daily table under ``store`` up to date with all files that have come."""
    return IncrementalRollup(spark, store).run(data_dir, size)
