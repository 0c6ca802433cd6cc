"""Daily rollups of sub-daily feeds maintained from streams.

A reading counts only when it arrives before 00:00 of its day + 3 (the same
rule as the late-arrival report); later rows are dropped.  Aggregation runs
in update mode with a watermark on the reading's day, so the state of a day
is evicted once no counted row can arrive for it any more.  Each micro-batch
appends the days it changed to a changelog (exactly once per batch); the
daily table is the latest version of every station-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import SECTORS
from ..plans.common import STATION_KEYS
from ..plans.humidity import humidity_readings
from ..plans.quality import LATE_AFTER_DAYS, late_flag
from ..plans.thunder import phenomena_readings
from ..plans.wind import mode_from_counts, sector_counts, wind_readings
from ..session import new_run_dir
from .source import changelog_writer, latest_rows, stream_feed

# Watermark delay on the reading day: a day's state stays open one day
# longer than rows may count for it.
WATERMARK_DELAY = f"{LATE_AFTER_DAYS + 1} days"


def counted(rows: DataFrame) -> DataFrame:
    """Rows that are not late, with the reading day as event time."""
    return rows.where(~late_flag()).withColumn("_event_day", F.col("day").cast("timestamp"))


def run_update_stream(agg: DataFrame, run_dir: str) -> None:
    """Run an update-mode aggregation over everything available, then stop.

    The checkpoint keeps offsets and state, so a restart on the same
    ``run_dir`` resumes after the last committed batch.
    """
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(f"{run_dir}/changes"))
        .option("checkpointLocation", f"{run_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _daily(agg_rows: DataFrame, keys, aggs) -> DataFrame:
    grouped = counted(agg_rows).withWatermark("_event_day", WATERMARK_DELAY).groupBy(*keys, "_event_day").agg(*aggs)
    return grouped.withColumn("day", F.to_date("_event_day")).drop("_event_day")


def humidity_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, keys=STATION_KEYS) -> DataFrame:
    """Daily mean humidity and counted readings per station, from the stream."""
    run_dir = run_dir or new_run_dir(spark, "humidity_daily_stream")
    rows = humidity_readings(stream_feed(spark, data_dir, "humidity_log"), keys)
    run_update_stream(_daily(rows, keys, [F.avg("humidity").alias("humidity"),
                                          F.count(F.lit(1)).alias("readings")]), run_dir)
    return latest_rows(spark, f"{run_dir}/changes", [*keys, "day"], ["humidity", "readings"],
                       "station_id long, day date, humidity double, readings long")


def thunder_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, keys=STATION_KEYS) -> DataFrame:
    """Daily thunder flag per station, from the stream."""
    run_dir = run_dir or new_run_dir(spark, "thunder_stream")
    rows = phenomena_readings(stream_feed(spark, data_dir, "phenomena_log"), keys)
    run_update_stream(_daily(rows, keys, [F.max("thunder").alias("thunder")]), run_dir)
    return latest_rows(spark, f"{run_dir}/changes", [*keys, "day"], ["thunder"],
                       "station_id long, day date, thunder int")


def wind_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, keys=STATION_KEYS) -> DataFrame:
    """Daily prevailing wind sector per station, from the stream."""
    run_dir = run_dir or new_run_dir(spark, "wind_sector_stream")
    rows = wind_readings(stream_feed(spark, data_dir, "wind_log"), keys)
    run_update_stream(_daily(rows, keys, sector_counts()), run_dir)
    counts = [f"n_{s}" for s in SECTORS]
    table = latest_rows(spark, f"{run_dir}/changes", [*keys, "day"], counts,
                        "station_id long, day date, " + ", ".join(f"{c} long" for c in counts))
    return table.select(*keys, "day", mode_from_counts().alias("wind_sector"))
