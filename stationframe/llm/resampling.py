"""Quality selection by importance resampling.

Two generative models give the chance of each hashed word and word pair: one
learned from good labelled documents, one from all documents.  A document's
weight is the log ratio of the two.  Adding Gumbel noise to the weights and
taking the k largest draws k documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Workspace
from .words import shingles, text_blocks

BUCKETS = 10_000
#: Most good documents that the target model is learned from.
MAX_LABELLED = 30_000
#: N-grams of the raw model that the target model starts from.
PRIOR = 200_000.0
#: N-grams that every text counts as, so that length alone neither helps nor harms.
LENGTH = 300


def hashed_ngrams(block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and the index of its text."""
    block = block.lowered()
    starts, ends, text = block.tokens()
    words = block.hashes(starts, ends)
    pairs, at = shingles(words, text, 2)
    return (np.concatenate((words, pairs)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate((text, text[at]))


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of ``texts`` (text).  At most ``BUCKETS`` rows reach the caller."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                total += np.bincount(hashed_ngrams(block)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for row in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of the two models in each bucket; rare n-grams are drawn to no difference."""
    general = (raw + 1) / (raw + 1).sum()
    return np.log((target + PRIOR * general) / (target.sum() + PRIOR)) - np.log(general)


def log_weight(text: Column, ratio: np.ndarray) -> Column:
    """Mean log ratio over the whole text, times ``LENGTH``; null and empty texts weigh 0."""
    def run(texts: pa.Array) -> pa.Array:
        parts = [np.empty(0)]
        for _, block in text_blocks(texts):
            bucket, owner = hashed_ngrams(block)
            parts.append(LENGTH * np.bincount(owner, ratio[bucket], block.n) / np.maximum(1, np.bincount(owner, minlength=block.n)))
        return pa.array(np.concatenate(parts))

    return F.arrow_udf(run, "double").asNondeterministic()(text)


def largest(rows: DataFrame, key: str, k: int, few: int = 10_000) -> DataFrame:
    """The k rows with the largest keys, without sorting them all.

    Histograms narrow down the range that holds the k-th key until few rows are
    left in it.  Rows with a key equal to the k-th all stay.
    """
    low, high, n = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    if k >= n or low is None:
        return rows
    if k <= 0:
        return rows.limit(0)
    above = 0
    while n > few and high > low:
        width = (high - low) / 1000
        bins = rows.where(F.col(key).between(low, high)).groupBy(F.floor((F.col(key) - low) / width).alias("bin")) \
            .agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).collect()
        for b in sorted(bins, key=lambda b: -b.bin):
            if above + b.n >= k:
                low, high, n = b.low, b.high, b.n
                break
            above += b.n
    if high > low:
        keys = sorted((r[0] for r in rows.where(F.col(key).between(low, high)).select(key).collect()), reverse=True)
        low = keys[k - above - 1]
    return rows.where(F.col(key) >= low)


def resample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn documents: ``doc_id``, ``log_weight`` and ``draw``, the weight with its noise.

    The target model is learned from documents of ``labels`` with quality 1 that
    are not toxic.  The share of documents drawn is the share of such documents
    among the labelled ones.  The noise is a hash of the id.  Rows without an id are never drawn;
    without labels every document is.
    """
    judged = labels.where("doc_id is not null and quality is not null")
    good = F.expr("quality = 1 and coalesce(toxic, 0) <> 1")
    share = judged.agg(F.avg(good.cast("double"))).first()[0]
    picked = judged.where(good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).select("doc_id")
    ratio = log_ratio(ngram_counts(documents.join(F.broadcast(picked), "doc_id", "left_semi")), ngram_counts(documents))
    uniform = (F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1 << 50)) + 0.5) / float(1 << 50)
    weighed = Workspace(documents.sparkSession, "resampling").save(
        documents.where("doc_id is not null").select("doc_id", log_weight(F.col("text"), ratio).alias("log_weight"))
        .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))))
    return largest(weighed, "draw", round(weighed.count() * (1.0 if share is None else share)))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn to resemble the good labelled ones."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
