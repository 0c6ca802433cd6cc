"""Mixing documents to target weights when a document may belong to several domains.

A classifier learned from labelled documents gives each document a share in
every domain.  Each document then gets a rate of zero or more, how often it is to be
read, such that the expected tokens of each domain meet the targets.  Documents of
scarce domains are repeated, and those of plentiful ones are read once, so none is
lost.  The rates are fitted by least squares with projected gradient steps: a step
moves every document's rate against the error of its domains, and no lower than
zero.  It needs one sum over all documents for each domain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Workspace, make_room
from .words import LOWER, mix, text_blocks

#: Token shares of the mix, by language.
TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}

#: Most labelled documents that the classifier is learned from.
MAX_LABELLED = 8_000

FEATURES = 512
_PAIRS = (mix(np.arange(65536, dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.int32)


def text_features(block) -> np.ndarray:
    """How often each pair of neighbouring bytes occurs, hashed to a fixed width and scaled to length one."""
    size = int(block.bounds[-1])
    data = LOWER[block.data[:size]].astype(np.int32)
    text = np.repeat(np.arange(block.n, dtype=np.int32), np.diff(block.bounds))
    same = text[1:] == text[:-1]
    at = (text[1:] * FEATURES + _PAIRS[data[:-1] * 256 + data[1:]])[same]
    counts = np.sqrt(np.bincount(at, minlength=block.n * FEATURES).reshape(block.n, FEATURES))
    return (counts / np.maximum(1e-9, np.linalg.norm(counts, axis=1, keepdims=True))).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit_domains(labelled: DataFrame, domains: Sequence[str], max_labelled: int = MAX_LABELLED, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier, learned from ``labelled`` (id, text, domain).

    At most ``max_labelled`` rows are used, picked by a hash of their id.  Rows of
    other domains and null texts are left out.  No document belongs to a domain
    without rows; without any rows every document belongs equally to all.
    """
    rows = (labelled.where(F.col("domain").isin(list(domains)) & F.col("text").isNotNull())
            .orderBy(F.xxhash64("id"), "id").limit(max_labelled)
            .select("domain", F.arrow_udf(_features, "array<float>")("text").alias("x")).collect())
    weights = np.zeros((FEATURES + 1, len(domains)), np.float32)
    if not rows:
        return weights
    x = np.column_stack([np.array([r.x for r in rows], np.float32), np.ones(len(rows), np.float32)])
    truth = np.array([[r.domain == d for d in domains] for r in rows], np.float32)
    weights[-1, ~truth.any(axis=0)] = -1e9
    for _ in range(steps):
        weights -= 8.0 * (x.T @ (_softmax(x @ weights) - truth) / len(x) + 1e-5 * weights)
    return weights


def _features(texts: pa.Array) -> pa.Array:
    x = np.concatenate([text_features(b) for _, b in text_blocks(texts)] or [np.empty((0, FEATURES), np.float32)])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * FEATURES), pa.array(x.ravel()))


def membership(text: Column, weights: np.ndarray) -> Column:
    """``tokens``, the words of the whole text, and ``shares``, its part in each domain; null is empty."""
    def run(texts: pa.Array) -> pa.Array:
        tokens, shares = [np.empty(0, np.int64)], [np.empty((0, weights.shape[1]))]
        for _, block in text_blocks(texts):
            tokens.append(np.bincount(block.words()[2], minlength=block.n))
            shares.append(_softmax(text_features(block) @ weights[:-1] + weights[-1]).astype(float))
        share = np.concatenate(shares)
        offsets = pa.array(np.arange(len(share) + 1, dtype=np.int32) * weights.shape[1])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(tokens)), pa.ListArray.from_arrays(offsets, pa.array(share.ravel()))],
                                          ["tokens", "shares"])

    return F.arrow_udf(run, "struct<tokens: bigint, shares: array<double>>").asNondeterministic()(text)


class Rates(NamedTuple):
    """The steps that lead from a rate of one to a document's own, by its shares."""

    #: What each step takes off the rate of a document that belongs to one domain only.
    steps: np.ndarray
    #: The domains that the mix asks for.
    wanted: np.ndarray
    #: Rate of the documents that are read once.
    once: float

    def apply(self, shares: np.ndarray) -> np.ndarray:
        rates = np.ones(len(shares))
        for step in self.steps:
            rates = np.maximum(0.0, rates - shares @ step)
        return rates


def _fitted(shares: Column, rates: Rates) -> Column:
    def run(values: pa.Array) -> pa.Array:
        return pa.array(rates.apply(values.flatten().to_numpy().reshape(len(values), -1)) if len(values) else np.empty(0))

    return F.arrow_udf(run, "double")(shares)


def _is_wanted(shares: Column, rates: Rates) -> Column:
    return sum((shares[k] for k, w in enumerate(rates.wanted) if w), F.lit(0.0)) > 0.5


def rate(shares: Column, rates: Rates) -> Column:
    """A document's rate as a part of the largest possible one, between 0 and 1."""
    largest = rates.apply(np.eye(len(rates.wanted))).max()  # no mixture of domains exceeds the highest of them
    return F.least(F.lit(1.0), _fitted(shares, rates) / float(largest or 1.0))


def repeats(shares: Column, rates: Rates) -> Column:
    """How often a document is to be read; less than once only if it belongs to unwanted domains."""
    times = _fitted(shares, rates) / rates.once
    return F.when(_is_wanted(shares, rates), F.greatest(F.lit(1.0), times)).otherwise(times)


def fit_rates(members: DataFrame, weights: Sequence[float], tolerance: float = 1e-3, most: int = 100) -> Rates:
    """Rates that bring ``members`` (tokens, shares) to the token weights of the domains.

    The sum of squared errors, each divided by the tokens that the domain has, is
    brought down until every domain is within ``tolerance`` of its target.  Targets
    are so high that no domain has to shrink.  Domains without tokens are left out,
    and the others keep their proportions.  Where no rates meet the targets, the
    steps end once they stop helping.
    """
    size = len(weights)

    def totals(rates: Rates) -> np.ndarray:
        read = members.select("tokens", "shares", _fitted(F.col("shares"), rates).alias("rate"))
        return np.array([v or 0.0 for v in read.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.col("shares")[k]) for k in range(size))).first()])

    rates = Rates(np.empty((0, size)), np.zeros(size, bool), 1.0)
    have = now = totals(rates)
    target = np.where(have > 0, np.array(weights, float), 0.0)
    if not target.any():
        return rates
    wanted = target > 0
    target *= (have[wanted] / target[wanted]).max()
    least, idle = float("inf"), 0
    for _ in range(most):
        error = np.abs(now - target)[wanted] / target[wanted]
        idle = 0 if error.max() < 0.99 * least else idle + 1
        least = min(least, error.max())
        if error.max() <= tolerance and (now[~wanted] <= tolerance * target.sum()).all() or idle == 5:
            break
        step = np.divide(now - target, have, where=have > 0, out=np.zeros(size))
        rates = Rates(np.vstack((rates.steps, step)), wanted, 1.0)
        now = totals(rates)
    rates = rates._replace(wanted=wanted)
    fitted = members.where("tokens > 0").where(_is_wanted(F.col("shares"), rates)).select(_fitted(F.col("shares"), rates).alias("rate"))
    return rates._replace(once=fitted.where("rate > 0").agg(F.min("rate")).first()[0] or 1.0)


def fit_mix(documents: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> tuple[np.ndarray, Rates]:
    """Learn the classifier from good labelled documents and their language, then the rates that meet the targets."""
    good = F.broadcast(labels.where("quality = 1 and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id")
                       .limit(MAX_LABELLED).select("doc_id"))
    labelled = documents.join(good, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("domain"))
    weights = fit_domains(labelled, list(targets))
    members = Workspace(documents.sparkSession, "mixing").save(
        documents.select(membership(F.col("text"), weights).alias("m")).select("m.*"))
    return weights, fit_rates(members, list(targets.values()))


def mixed(documents: DataFrame, weights: np.ndarray, rates: Rates) -> DataFrame:
    """``documents`` with a struct ``mix``: tokens, shares, rate, repeats, readings, and whether the document stays.

    ``readings`` is a whole number that is ``repeats`` on average: chance decides on
    the part of a reading that is left over, and so whether a document that is to be
    read less than once stays.  The draw is a hash of the id, so it is the same in
    every run; rows without an id share one draw.  An existing column of that name
    is replaced.
    """
    out = documents.withColumn("mix", membership(F.col("text"), weights))
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    times = repeats(F.col("mix.shares"), rates)
    return out.withColumn("mix", F.col("mix").withField("rate", rate(F.col("mix.shares"), rates))
                          .withField("repeats", F.greatest(F.lit(1.0), times)).withField("stays", draw < times)
                          .withField("readings", F.ceil(times - draw).cast("int")))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its tokens, its share in each language, its rate, its repeats and whether it stays."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    weights, rates = fit_mix(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return mixed(documents.select("doc_id", "text"), weights, rates).select(
        "doc_id", "mix.tokens", *(F.col("mix.shares")[k].alias(f"share_{d}") for k, d in enumerate(TARGETS)),
        "mix.rate", "mix.repeats", "mix.stays")


def mix_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, each as often as it is to be read; ``reading`` counts a document's rows from 1."""
    fitted = fit_mix(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    moved, own = make_room(documents, "mix")
    return mixed(moved, *fitted).where("mix.stays").select(
        *(column for c, column in own.items() if c != "reading"), F.explode(F.sequence(F.lit(1), "mix.readings")).alias("reading"))
