"""The rain-tomorrow label emitted from a stream of rain rows.

A day's labelled row needs the day and the next calendar day.  Each micro-batch is
put beside the known days next to its own, which earlier batches stored, and a
row is emitted when its day or the next one was not known before.  So every row comes
exactly once, as soon as both days are there, in any arrival order.  Repeats of a day
change nothing; a second, different amount fails the job as in the batch job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import at_least
from ..operators.daily import collapse_repeats
from ..operators.nextday import next_day_label
from ..plans.common import STATION_KEYS
from ..plans.rain import RAINY_MM, rain_rows
from ..session import new_run_dir, read_stored
from .source import changelog_writer, stream_feed

OUTPUT_SCHEMA = "station_id long, day date, rain_mm double, rainy int, rain_tomorrow int"
KNOWN_SCHEMA = "station_id long, day date, rain_mm double, batch_id long"


def _beside(known: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The known days that are in ``rows``, or one day before or after one of them."""
    near = rows.select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                       F.explode(F.array(*[F.date_add("day", n) for n in (-1, 0, 1)])).alias("_near"))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return known.join(near, reduce(lambda a, b: a & b, same, F.col("day") == F.col("_near")), "left_semi")


def newly_labelled(days: DataFrame, keys=STATION_KEYS) -> DataFrame:
    """Labelled rows of ``days`` that could not be given before: ``known`` is 1 for days of earlier batches."""
    flagged = days.withColumn("rainy", at_least("rain_mm", RAINY_MM))
    paired = next_day_label(flagged, "known", "next_known", keys, keep_open=True)
    labelled = next_day_label(paired, "rainy", "rain_tomorrow", keys)
    return labelled.where("known = 0 or next_known = 0").select(*keys, "day", "rain_mm", "rainy", "rain_tomorrow")


def label_batches(spark: SparkSession, run_dir: str, keys=STATION_KEYS):
    """A ``foreachBatch`` function that stores new days in ``days`` and labelled ones in ``labelled``.

    Both get a folder for each batch.  A batch that was stopped comes again with the
    same rows; it looks only at days of earlier batches and writes its folders anew.
    """
    write_days, write_labelled = changelog_writer(f"{run_dir}/days"), changelog_writer(f"{run_dir}/labelled")

    def take(batch: DataFrame, batch_id: int) -> None:
        rows = rain_rows(batch, keys).withColumn("known", F.lit(0))
        known = read_stored(spark, f"{run_dir}/days", KNOWN_SCHEMA)
        if known is not None:
            earlier = known.where(F.col("batch_id") < batch_id).drop("batch_id").withColumn("known", F.lit(1))
            rows = rows.unionByName(_beside(earlier, rows, keys))
        days = collapse_repeats(rows, keys, ["rain_mm"], "rain_log", also={"known": F.max("known")}).persist()
        try:
            write_labelled(newly_labelled(days, keys), batch_id)
            write_days(days.where("known = 0").drop("known"), batch_id)
        finally:
            days.unpersist()

    return take


def rain_tomorrow_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Run the labelling stream over everything available and return the labelled days.

    A run on the ``run_dir`` of an earlier one takes only new files, at most ``max_files`` in a batch.
    """
    run_dir = run_dir or new_run_dir(spark, "rain_tomorrow_stream")
    query = stream_feed(spark, data_dir, "rain_log", max_files).writeStream.foreachBatch(label_batches(spark, run_dir)) \
        .option("checkpointLocation", f"{run_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    labelled = read_stored(spark, f"{run_dir}/labelled", OUTPUT_SCHEMA)
    return spark.createDataFrame([], OUTPUT_SCHEMA) if labelled is None else labelled.drop("batch_id")
