"""Published tables: each release is a new folder, and a small log names the current one.

A release replaces the earlier one of the same part (say, an owner and run
date) once all of its rows are written.  Readers see the old release in full or
the new one in full, and other parts stay as they are.  Old folders are kept, so
a reader that has begun can finish; whoever owns the storage decides when they go.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import read_stored
from .delimited import read_delimited, write_delimited

LOG = "part string, release bigint, folder string"


def _current(spark: SparkSession, path: str, part: str):
    log = read_stored(spark, f"{path}/releases", LOG)
    return None if log is None else log.where(F.col("part") == part).orderBy(F.desc("release"), "folder").first()


def publish(df: DataFrame, path: str, part: str = "", text: bool = False, by: str | None = None) -> DataFrame:
    """Write ``df`` as the current release of ``part`` of the table at ``path``; returns the stored rows.

    ``text`` writes ';'-separated text instead of Parquet; ``by`` names a column
    that divides a Parquet table into folders.
    """
    spark = df.sparkSession
    earlier, folder = _current(spark, path, part), uuid.uuid4().hex
    if text:
        write_delimited(df, f"{path}/{folder}")
    else:
        (df.write.partitionBy(by) if by else df.write).parquet(f"{path}/{folder}")
    entry = (part, earlier.release + 1 if earlier else 1, folder)
    spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(f"{path}/releases")
    return _read(spark, f"{path}/{folder}", df.schema, text)


def published(spark: SparkSession, path: str, schema: StructType, part: str = "", text: bool = False) -> DataFrame | None:
    """The current release of ``part``; None if nothing has been published."""
    current = _current(spark, path, part)
    return None if current is None else _read(spark, f"{path}/{current.folder}", schema, text)


def _read(spark: SparkSession, path: str, schema: StructType, text: bool) -> DataFrame:
    rows = read_delimited(spark, path, schema=schema) if text else spark.read.schema(schema).parquet(path)
    return rows.select(*schema.names)
