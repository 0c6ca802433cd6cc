"""Which licence covers each file: its own notice, or the nearest licence file above it.

Sentences and paragraphs that speak of licences, and licence files as a whole, are
compared with known notices and licence texts by the cosine of their TF-IDF weights.  An SPDX
tag counts as a notice that fits fully.  A file without a notice of its own takes the licence of
the closest directory above it that has a licence file.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .license_notices import NOTICES, RESERVED
from .tables import Workspace

#: What a passage must mention, and how many characters of its line a sentence may have on either side.
MENTION = r"(?i)licen[cs]|copyright|rights reserved|public domain|creative commons"
REACH = 120
#: Between paragraphs: a line that is empty but for the signs of a comment.
BREAK = r"\n[\s/*#;%<>!-]*\n"
#: A tag that names the licence, or several joined by operators.
TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]*[A-Za-z0-9+](?: (?:OR|AND|WITH) [A-Za-z0-9.+-]*[A-Za-z0-9+])*)"
#: Least cosine with a notice.
LIKENESS = 0.75
#: Names of files that state the licence of their directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def _terms(text: str | Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


def _weighed(terms: DataFrame, keys: list[str], rarity: DataFrame, unknown: float) -> DataFrame:
    """TF-IDF weight of each term, scaled so that a text's weights have length one."""
    counted = terms.groupBy(*keys, "term").agg(F.count("*").alias("n")).join(F.broadcast(rarity), "term", "left") \
        .withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(unknown)))
    return counted.withColumn("weight", F.col("weight") / F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*keys)))) \
        .select(*keys, "term", "weight")


def _passages(text: Column, whole: Column) -> Column:
    """The parts of a text that are compared: sentences of single lines, paragraphs, and all of it if ``whole``."""
    lines = F.regexp_extract_all(text, F.lit(rf".{{0,{REACH}}}(?:{MENTION}).{{0,{REACH}}}"), F.lit(0))
    sentences = F.flatten(F.transform(lines, lambda line: F.split(line, r"(?<=[.;!?])\s+")))
    parts = F.filter(F.concat(sentences, F.split(text, BREAK)), lambda part: part.rlike(MENTION))
    return F.array_distinct(F.concat(parts, F.when(whole, F.array(text)).otherwise(F.array())))


def noticed_licences(files: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The licence that a file's own text states or is most like: ``doc_id``, ``license``, ``score``."""
    spark = files.sparkSession
    known = spark.range(1).select(F.posexplode(F.array(*(F.struct(F.lit(i).alias("license"), F.lit(t).alias("text")) for i, t in notices)))) \
        .select(F.col("pos").alias("notice"), "col.license", F.explode(_terms("col.text")).alias("term"))
    rarity = known.select("notice", "term").distinct().groupBy("term").agg((F.log((len(notices) + 1) / (F.count("*") + 1)) + 1).alias("idf"))
    unknown = math.log(len(notices) + 1) + 1
    # A mention is rare, so only few texts are cut up.  Rows that repeat an id are told apart by their text.
    telling = files.where(F.col("text").rlike(MENTION)).select("doc_id", F.xxhash64("text").alias("copy"), "text",
                                                              F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False)).alias("whole"))
    tags = telling.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(TAG), F.lit(1))).alias("license"), F.lit(1.0).alias("score"))
    terms = telling.select("doc_id", "copy", "whole", F.posexplode(_passages(F.col("text"), F.col("whole"))).alias("passage", "part")) \
        .select("doc_id", "copy", "whole", "passage", F.explode(_terms("part")).alias("term"))
    ours = _weighed(terms, ["doc_id", "copy", "whole", "passage"], rarity, unknown)
    theirs = _weighed(known, ["notice", "license"], rarity, unknown).withColumnRenamed("weight", "notice_weight")
    scores = ours.join(F.broadcast(theirs), "term").groupBy("doc_id", "copy", "whole", "passage", "notice", "license") \
        .agg(F.round(F.sum(F.col("weight") * F.col("notice_weight")), 6).alias("score")).where(F.col("score") >= LIKENESS)
    return scores.select("doc_id", "license", "score").unionByName(tags) \
        .groupBy("doc_id").agg(F.max(F.struct(F.col("license") != RESERVED, "score", "license")).alias("best")).select("doc_id", "best.license", "best.score")


def covering_licences(files: DataFrame) -> DataFrame:
    """``doc_id``, ``path``, ``license``, ``score`` and ``stated_in`` of every file.

    ``files`` holds ``doc_id``, ``path`` and ``text``.  ``stated_in`` is ``file``
    for a file's own notice, the directory for an inherited one (empty: the top),
    and null where no licence is known.  Of several notices the most alike counts,
    then the one that comes last by name.  Null texts have no notice, and a null
    path inherits nothing.  Rows that repeat an id share what their texts state.
    """
    work = Workspace(files.sparkSession, "licences")
    own = work.save(noticed_licences(files))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    stated = work.save(files.where(F.col("path").rlike(LICENCE_FILE)).select("doc_id", folder.alias("above")).join(own, "doc_id")
                       .groupBy("above").agg(F.max(F.struct("score", "license")).alias("folder_best")))
    parts = F.filter(F.split("folder", "/"), lambda p: p != "")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(
        k.alias("depth"), F.array_join(F.slice(parts, F.lit(1), k), "/").alias("above")))
    nearest = work.save(files.select(folder.alias("folder")).where("folder is not null").distinct()
                        .select("folder", F.explode(above).alias("a")).select("folder", "a.*").join(stated, "above")
                        .groupBy("folder").agg(F.max(F.struct("depth", "above", "folder_best")).alias("nearest")))
    return files.select("doc_id", "path", folder.alias("folder")).join(own, "doc_id", "left").join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("license", "nearest.folder_best.license").alias("license"),
        F.coalesce("score", "nearest.folder_best.score").alias("score"),
        F.when(F.col("license").isNotNull(), "file").otherwise(F.col("nearest.above")).alias("stated_in"))
