"""Short codes for vectors: each of eight parts is named by its nearest codebook entry.

Codebooks are learned from all vectors in rounds of assignment and averaging, in
whole numbers, so the result does not depend on how Spark deals the rows.  To find
the nearest entry, each part is first placed in a coarse grid cell.  For every cell
a task remembers which entries can be nearest to anything inside it: those whose
smallest distance to the cell does not exceed the largest distance of another.  Only
these are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Workspace
from .words import mix

PARTS, ENTRIES, ROUNDS = 8, 16, 6

#: Components become whole numbers of this fraction of one.
STEPS = 4096
#: Largest whole number; components beyond 65,536 count as that, so that sums stay exact.
LARGEST = 1 << 28

#: A cell is this part of the codebook's mean extent wide.
CELL = 0.2
#: Cells that a task remembers for one codebook before it starts anew.
MAX_CELLS = 1 << 16


class CellMemo:
    """One codebook, and for each grid cell met so far the entries that can be nearest there."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.side = max(1, int(CELL * np.ptp(entries, axis=0).mean()))
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.cells = np.empty((0, self.entries.shape[1]), np.int64)
        self.open = np.empty((0, len(self.entries)), bool)

    def contenders(self, cells: np.ndarray) -> np.ndarray:
        """Per cell, the entries that no other one beats everywhere in it."""
        low = (cells * self.side)[:, None]
        below, above = low - self.entries, self.entries - (low + self.side - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry (the lower one of two equally near) and the squared distance."""
        cells = parts // self.side
        key = np.zeros(len(parts), np.uint64)
        for column in cells.T:
            key = mix(key + column.astype(np.uint64) + np.uint64(1))
        met, first, which = np.unique(key, return_index=True, return_inverse=True)
        new = ~np.isin(met, self.keys)
        if len(self.keys) + new.sum() > MAX_CELLS:
            self.forget()
            new[:] = True
        added = cells[first[new]]
        keys = np.concatenate((self.keys, met[new]))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.cells = np.concatenate((self.cells, added))[order]
        self.open = np.concatenate((self.open, self.contenders(added)))[order]
        at = np.searchsorted(self.keys, met)[which]
        tried = self.open[at]
        tried[(self.cells[at] != cells).any(axis=1)] = True  # another cell with the same hash
        row, entry = np.nonzero(tried)
        distances = np.full(tried.shape, np.iinfo(np.int64).max)
        distances[row, entry] = ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)
        best = distances.argmin(axis=1)
        return best, distances[np.arange(len(parts)), best]


def _whole_numbers(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``dims`` finite components, and those as whole numbers."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False)
    x = vectors.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
    finite = np.isfinite(x).all(axis=1)
    return np.flatnonzero(fits.to_numpy(zero_copy_only=False))[finite], \
        np.clip(np.floor(x[finite] * STEPS), -LARGEST, LARGEST).astype(np.int64)


def _usable(vector: str) -> Column:
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))


def _tallies(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Per part, entry and place: the sum of the components assigned to it, and their number."""
    parts, size, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(c) for c in codebooks]
        total, count = np.zeros((parts, size, width), np.int64), np.zeros((parts, size), np.int64)
        for batch in batches:
            x = _whole_numbers(batch.column(0), parts * width)[1].reshape(-1, parts, width)
            for p, memo in enumerate(memos):
                near = memo.nearest(x[:, p])[0]
                np.add.at(total[p], near, x[:, p])
                count[p] += np.bincount(near, minlength=size)
        used = np.flatnonzero(np.repeat(count.ravel(), width))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used]), pa.array(np.repeat(count.ravel(), width)[used])],
                                         ["place", "total", "count"])

    return vectors.mapInArrow(run, "place bigint, total bigint, count bigint").groupBy("place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("count").alias("count"))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (part, entry, component) learned from all of ``vectors`` (id, vector); None without any.

    They start as the vectors of the smallest ids.  Null vectors, those with a null
    or non-finite component, and those whose length is not the commonest one that can
    be cut into equal parts are not learned from.
    """
    good = vectors.where(_usable("vector"))
    usual = good.where((F.size("vector") > 0) & (F.size("vector") % parts == 0)) \
        .groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if usual is None:
        return None
    first = good.where(F.size("vector") == usual.dims).orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    start = _whole_numbers(pa.array([r.vector for r in first], pa.list_(pa.float64())), usual.dims)[1]
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        for r in _tallies(vectors.select("vector"), codebooks).collect():
            codebooks.reshape(-1)[r.place] = int(r.total) // r["count"]
    return codebooks


def encoded(vector: Column, codebooks: np.ndarray) -> Column:
    """A struct of ``code``, two hex digits a part, and ``error``, the squared distance in steps.

    Null for vectors that are null, hold a null or non-finite component, or have
    another length than the codebooks.
    """
    parts, _, width = codebooks.shape
    digits = np.array([f"{k:02x}" for k in range(256)], "S2")

    def run(vectors: pa.Array) -> pa.Array:
        rows, x = _whole_numbers(vectors, parts * width)
        found = [CellMemo(c).nearest(x[:, p * width:(p + 1) * width]) for p, c in enumerate(codebooks)]
        at = np.full(len(vectors), -1)
        at[rows] = np.arange(len(rows))
        code = digits[np.column_stack([near for near, _ in found])].view(f"S{2 * parts}").ravel()
        values = pa.StructArray.from_arrays([pa.array(code.astype(str), pa.string()), pa.array(sum(d for _, d in found), pa.int64())],
                                            ["code", "error"])
        return values.take(pa.array(at, mask=at < 0))

    return F.arrow_udf(run, "struct<code: string, error: bigint>")(vector)


def decoded(code: Column, codebooks: np.ndarray) -> Column:
    """The vector that a code stands for."""
    parts, _, width = codebooks.shape
    middle = (codebooks + 0.5) / STEPS

    def run(codes: pa.Array) -> pa.Array:
        return pa.array([None if c is None else np.concatenate([middle[p, k] for p, k in enumerate(bytes.fromhex(c))])
                         for c in codes.to_pylist()], pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(code)


def digest(codebooks: np.ndarray | Sequence) -> str:
    return hashlib.sha256(",".join(map(str, np.asarray(codebooks).ravel().tolist())).encode()).hexdigest()


def compressed_vectors(embeddings: DataFrame) -> DataFrame:
    """Every usable vector's ``vec_id``, ``code`` and ``error``, the error summed over its label, and the codebooks' digest.

    Vectors that are null or hold a null or non-finite component are left out.
    Those of another length than the codebooks stay, with null code and error.
    Rows without a label count as one label; repeated ids are kept as they are.
    """
    work = Workspace(embeddings.sparkSession, "vector_codes")
    rows = embeddings.select("vec_id", "label", F.col("embedding").alias("vector"))
    codebooks = fit_codebooks(rows.select(F.col("vec_id").alias("id"), "vector"))
    code = encoded(F.col("vector"), codebooks) if codebooks is not None else F.lit(None).cast("struct<code: string, error: bigint>")
    coded = work.save(rows.where(_usable("vector")).select("vec_id", "label", code.alias("c")).select("vec_id", "label", "c.*"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks if codebooks is not None else [])).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes of all ``embeddings`` under ``data_dir``."""
    return compressed_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
