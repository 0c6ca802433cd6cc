"""Near-duplicate vectors: same label, and a cosine of 0.93 or more.

Iterative quantisation learns rotations after which the signs of a vector's
coordinates are balanced bits.  The bits are cut into substrings, and each
substring is the key of one table.  Close vectors share a key in at least one
table with the target probability.  Vectors that share a key are then compared
by the cosine of the original vectors, in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Workspace, components, in_blocks, map_groups, roots


COSINE = 0.93
#: Chance of finding a pair whose cosine is only just high enough.
RECALL = 0.999
#: Most vectors that the rotations are learned from.
MAX_FITTED = 10_000
BLOCK_ROWS = 1500
#: Where more tables than this were needed, vectors keep their mean: keys are then shared by more of them.
MOST_TABLES = 500


def tables_for(vectors: int, radii: np.ndarray, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a key and number of tables that find pairs at the threshold with chance ``recall``.

    ``radii`` are distances of some vectors from the point that is subtracted from
    all before their bits are taken.  The closer they are, the wider the angle
    between two similar vectors, and the more tables it takes.  Shorter keys need
    fewer tables, but more vectors share them; the cheapest pair of both is taken.
    """
    apart = np.clip(2 * (1 - cosine) / np.maximum(radii, 1e-9) ** 2, 0, 1)
    agree, found = 1 - np.arccos(np.sqrt(1 - apart)) / math.pi, []
    for width in range(6, max(8, math.ceil(math.log2(max(2, vectors)))) + 1):
        missed, low, high = 1 - agree ** width, 1, 1 << 14
        while low < high:
            tables = (low + high) // 2
            low, high = (low, tables) if (missed ** tables).mean() <= 1 - recall else (tables + 1, high)
        found.append((low * (1 + vectors / 2 ** width / 32), width, low))
    return min(found)[1:]


def fit_rotations(x: np.ndarray, count: int, rounds: int = 30, seed: int = 3) -> list[np.ndarray]:
    """Rotations that bring vectors close to the corners of a cube."""
    rng, found = np.random.default_rng(seed), []
    for _ in range(count):
        rotation = np.linalg.qr(rng.standard_normal((x.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(x.T @ np.where(x @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        found.append(rotation)
    return found


def _vectors(column, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy().astype(float).reshape(-1, dims)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers would overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def substring_keys(x: np.ndarray, mean: np.ndarray, rotations: list[np.ndarray], width: int, tables: int) -> np.ndarray:
    """Each vector's key in every table."""
    keys, power = [], 1 << np.arange(width)
    for rotation in rotations:
        bits = (x - mean) @ rotation >= 0
        keys += [bits[:, k:k + width] @ power for k in range(0, bits.shape[1] - width + 1, width)]
    return np.column_stack(keys[:tables])


def _compare(dims: int):
    """Compare the vectors of each block; a pair counts in the first table in which it meets."""
    def run(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        x = _vectors(table.column("vector"), dims)
        keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(len(x), -1)
        ids, copies, chunk, lo, hi, place = (table.column(c).to_numpy() for c in ("rep", "copies", "chunk", "lo", "hi", "place"))
        out = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            linked = x[a:b] @ x[a:b].T >= COSINE
            np.fill_diagonal(linked, False)
            if lo[a] != hi[a]:
                linked &= chunk[a:b, None] != chunk[None, a:b]
            for i in np.flatnonzero(linked.any(axis=1)):
                j = np.flatnonzero(linked[i])
                linked[i, j] = (keys[a + j] == keys[a + i]).argmax(axis=1) == place[a]
            if linked.any():
                out.append((ids[a:b], linked @ copies[a:b], ids[a:b][roots(linked)]))
        rep, links, root = (np.concatenate(c) for c in zip(*out)) if out else (np.empty(0, np.int64),) * 3
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (rep, links, root)], ["rep", "links", "root"])
    return run


def _links(work: Workspace, sets: DataFrame, dims: int, count: int) -> DataFrame:
    """Number of links of each vector of ``sets``, all of length ``dims``, and one vector it is tied to."""
    rows = sets.orderBy(F.xxhash64("rep"), "rep").limit(MAX_FITTED).select("vector").toArrow()
    sample = _vectors(rows.column("vector"), dims)
    mean = sample.mean(axis=0)
    width, tables = tables_for(count, np.linalg.norm(sample - mean, axis=1))
    if tables > MOST_TABLES:
        mean = np.zeros(dims)
        width, tables = tables_for(count, np.ones(1))
    width = min(width, dims)
    rotations = fit_rotations(sample - mean, math.ceil(tables / (dims // width)))

    def run(vectors: pa.Array) -> pa.Array:
        keys = substring_keys(_vectors(vectors, dims), mean, rotations, width, tables) if len(vectors) else np.empty((0, tables), int)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * tables), pa.array(keys.ravel().astype(np.int64)))

    coded = work.save(sets.withColumn("keys", F.arrow_udf(run, "array<bigint>")("vector")))
    placed = coded.select("rep", "label", F.posexplode("keys").alias("place", "key")) \
        .select("rep", "place", F.xxhash64("label", "place", "key").alias("bucket"))
    sizes = work.save(placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"))
    met = in_blocks(placed.join(sizes, "bucket"), "rep", F.ceil(F.col("members") / BLOCK_ROWS)).join(coded, "rep")
    return work.save(map_groups(met.select("bucket", "lo", "hi", "place", "chunk", "rep", "copies", "vector", "keys"),
                                ["bucket", "lo", "hi"], _compare(dims), "rep bigint, links bigint, root bigint"))


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors of the same label with a cosine of 0.93
    or more, ``component_id`` is the smallest id reachable over such links, and
    the vector with that id is kept.  Vectors without a label, and those that are
    null or zero or hold a null or non-finite number, link with nothing.  Vectors
    of different lengths never link; each length is searched by itself.  Rows that
    repeat an id count as copies; rows without an id are left out.
    """
    spark = embeddings.sparkSession
    work = Workspace(spark, "embedding_dedup")
    rows = embeddings.where("vec_id is not null").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").alias("label"), F.col("embedding").alias("vector"))
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    good = rows.where(F.col("label").isNotNull() & ~bad & F.exists("vector", lambda v: v != 0)) \
        .withColumn("low", F.xxhash64("label", "vector")).withColumn("high", F.xxhash64("vector", "label"))
    copies = work.save(good.groupBy("low", "high").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    sets = work.save(good.join(copies, ["low", "high"]).where("vec_id = rep").dropDuplicates(["rep"])
                     .select("rep", "copies", "label", "vector"))
    links = spark.createDataFrame([], "rep bigint, links bigint, root bigint")
    for dims, count in sorted(sets.groupBy(F.size("vector")).count().where("count > 1").collect()):
        links = links.union(_links(work, sets.where(F.size("vector") == dims), dims, count))
    joined = components(work, links.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")
    classes = work.save(copies.join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left").join(joined, "rep", "left")
                        .select("low", "high", F.coalesce("component", "rep").alias("component_id"),
                                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    alone = rows.join(good.select("vec_id").distinct(), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return good.join(classes, ["low", "high"]).select("vec_id", "n_links", "component_id").unionByName(alone) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of links, its component, and whether it stays."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
