"""Intermediate tables, grouped work in bounded pieces, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir


class Workspace:
    """A folder under the shared checkpoint folder for one run's intermediate tables.

    A saved table cuts the lineage, so a lost executor costs no more than the
    current step, and its measured size lets Spark choose the next joins.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path, self.count = spark, new_run_dir(spark, job), 0

    def save(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.path}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


#: Bits of the map that tells which ids a table may hold: 8 MB, whatever the table's size.
MAP_BITS = 1 << 26


def split_by_ids(work: Workspace, rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` may be among ``ids`` (id), and those for which it surely is not.

    Every task holds a map of hashed ids of fixed size, so large rows that a join
    would drop are not shuffled.  A few rows of the first part match by chance;
    the join that follows leaves them out.
    """
    def place(value: Column) -> Column:
        return F.pmod(F.xxhash64(value.cast("bigint")), F.lit(MAP_BITS)) + 1

    at = place(F.col("id"))
    maps = work.save(ids.select(F.bitmap_bucket_number(at).alias("part"), F.bitmap_bit_position(at).alias("bit"))
                     .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    own = place(F.col(f"row.{column}"))
    bit = F.bitmap_bit_position(own).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.select(F.struct("*").alias("row")).join(F.broadcast(maps), F.bitmap_bucket_number(own) == F.col("part"), "left") \
        .select("row", F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False)).alias("listed"))
    return marked.where("listed").select("row.*"), marked.where("not listed").select("row.*")


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
               schema: str) -> DataFrame:
    """Call ``function`` on whole groups of rows that share their keys.

    It gets a table of one or more complete groups and the row at which each
    begins, the table's length last.  Many small groups share one call.  Callers
    bound the size of a group.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            starts = last is not None and any(c[0] != v for c, v in zip(columns, last))
            if held and starts:
                yield call(held)
                held = []
            if len(change):
                yield call([*held, batch.slice(0, int(change[-1]))])
                held = [batch.slice(int(change[-1]))]
            else:
                held.append(batch)
            last = [c[-1] for c in columns]
        if held:
            yield call(held)

    def call(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        columns = [table.column(k).to_numpy() for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        return function(table, np.concatenate(([0], change, [table.num_rows])))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def tied(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie the same nodes together as ``(a, b)``, at most one for each node."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        low, new = np.minimum(label[x], label[y]), label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            moved = label != np.arange(len(nodes))
            return nodes[moved], nodes[label[moved]]
        label = new


def in_blocks(df: DataFrame, member: str, blocks: Column) -> DataFrame:
    """Deal each group's rows to ``blocks`` chunks and pair every chunk with every other.

    Adds ``chunk`` and the block ``(lo, hi)``; any two rows of a group share one block.
    """
    dealt = df.withColumn("blocks", blocks.cast("int")).withColumn("chunk", F.pmod(F.hash(member), "blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return dealt.withColumn("other", other).withColumn("lo", F.least("chunk", "other")) \
        .withColumn("hi", F.greatest("chunk", "other")).drop("blocks", "other")


def roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row of each row's component."""
    label = np.full(len(linked), -1)
    for start in range(len(linked)):
        if label[start] < 0:
            label[start] = start
            front = np.array([start])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (label < 0))
                label[front] = start
    return label


def components(work: Workspace, edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the links ``(a, b)`` can reach: ``(node, component)``.

    Large-star and small-star steps alternate: every node's neighbours are tied
    to the smallest of them, until each component is a star around its smallest
    node.  The number of rounds grows with the logarithm of the longest chain.
    Only two numbers a round reach the driver.
    """
    def smallest(links: DataFrame) -> DataFrame:
        return work.save(links.groupBy("a").agg(F.min("b").alias("low")))

    links = work.save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = tuple(state)
        both = links.union(links.select("b", "a"))
        low = smallest(both)
        links = work.save(both.join(low, "a").where("b > a")
                          .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = smallest(links)
        links = work.save(links.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())


def make_room(documents: DataFrame, name: str) -> tuple[DataFrame, dict[str, Column]]:
    """``documents`` with room for a new column ``name``, and its own columns by the names they had.

    An own column of that name moves aside instead of being replaced.
    """
    taken, other = {c.lower() for c in documents.columns}, name
    while other.lower() in taken:
        other += "_"
    moved = documents.withColumnRenamed(name, other)
    return moved, {own: F.col(now).alias(own) for own, now in zip(documents.columns, moved.columns)}
