"""Delimited text tables: the ';'-separated exports analysts open in spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.text import MISSING_TOKENS

# Texts keep their white space and line breaks; quotes inside a text are doubled.
TEXT_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "emptyValue": "",
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write a new folder of ';'-separated part files, each with a header.

    Rows are sorted within each part by their leading columns; no global sort
    or single-file coalesce, so the write stays parallel.
    """
    df.sortWithinPartitions(*df.columns[:2]).write.options(sep=sep, **TEXT_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str = ";", tokens=MISSING_TOKENS,
                   schema: StructType | None = None) -> DataFrame:
    """Read a ';'-separated table with a header, as text or with the types of ``schema``.

    The missing-value tokens become nulls, as spreadsheet exports use them.
    """
    reader = spark.read.options(sep=sep, **TEXT_OPTIONS)
    if schema is not None:
        reader = reader.schema(", ".join(f"`{f.name}` string" for f in schema))
    df = reader.csv(path)
    types = {f.name: f.dataType for f in schema} if schema is not None else {}
    return df.select(*[F.when(~F.col(c).isin(*tokens), F.col(c)).cast(types.get(c, "string")).alias(c) for c in df.columns])
