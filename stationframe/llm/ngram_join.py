"""Near duplicates: documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

Candidates come from a chosen-path join.  Every distinct text is a set of
sampled shingles.  A run sends each set down a few paths, each named by a
shingle that a hash of the path picks, so similar sets tend to pick the same
ones.  Small buckets are compared by brute force.  Sets in large buckets are
compared with the bucket's first member, and those like it are tied to it.  The
others go one shingle deeper.  Tied ones that may be similar to one of them are
compared with them there and then, or go deeper too if the others are many.  Runs
repeat until a pair at the threshold is found with the target probability.

The candidates are joined into families, and inside a family every pair is
compared exactly, in blocks, on its whole shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Workspace, components, in_blocks, map_groups, roots, split_by_ids, tied
from .words import mix, shingles, text_blocks

WIDTH = 5
SIMILARITY = 0.8
#: Chance of finding a pair that is only just similar enough.
RECALL = 0.9999

#: Shingles sampled from a text: those with the smallest hashes.
SAMPLE = 64
#: Shared shingles that two sets at the threshold pick in each step, on average.
PICKS = 2.0
DEPTH = 3
#: Larger buckets are split further.
SMALL_BUCKET = 64
#: Rows of a block when a bucket stays large at the last depth.
BLOCK_ROWS = 2000
#: Shingles in a block of the exact comparison.
BLOCK_SHINGLES = 400_000
#: Texts of a block that are compared with the whole block at a time.
TALLIED = 512
#: Share of common sampled shingles from which two texts join a family.
FAMILY = 0.6
#: Two texts at the threshold share 0.89 of their samples on average, so their
#: likeness to any third text differs by at most the rest.  This leaves room for chance.
APART = 0.3

SIGNATURE = "struct<n: bigint, low: bigint, high: bigint, sample: binary>"
STEP = "struct<common: double, paths: array<bigint>>"

_HASH = np.uint64((1 << 52) - 1)
_ROW = np.uint64(52)


def runs_for(recall: float) -> int:
    """Runs after which a pair at the threshold has met in a bucket with this probability."""
    found = 1.0
    for _ in range(DEPTH):
        found = 1 - math.exp(-PICKS * found)
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


def shingle_sets(block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and where each text's begin.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    block = block.lowered()
    starts, ends, text = block.words()
    words = block.hashes(starts, ends)
    hashes, at = shingles(words, text, width)
    parts, owners = [hashes], [text[at]]
    counts = np.bincount(text, minlength=block.n)
    begins = np.concatenate(([0], np.cumsum(counts)))[:-1]
    for k in range(1, width):
        short = np.flatnonzero(counts == k)
        index = (begins[short][:, None] + np.arange(k)).ravel()
        parts.append(shingles(words[index], text[index], k)[0])
        owners.append(short)
    hashes, owner = np.concatenate(parts), np.concatenate(owners).astype(np.uint64)
    keys = np.sort((owner << _ROW) | (hashes & _HASH))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return keys & _HASH, np.searchsorted(keys, np.arange(block.n + 1, dtype=np.uint64) << _ROW)


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpack(column: pa.ChunkedArray | pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    size = np.dtype(dtype).itemsize
    return values.copy().view(dtype), (offsets - offsets[0]) // size


def signature(texts: pa.Array) -> pa.Array:
    """Size of the shingle set, 128 bits that stand for the whole set, and its sample."""
    parts = []
    for _, block in text_blocks(texts):
        values, bounds = shingle_sets(block, WIDTH)
        row = [np.diff(bounds)]
        for salt in (1, 2):
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values * np.uint64(4) + np.uint64(salt)))))
            row.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
        take = np.minimum(row[0], SAMPLE)
        rank = np.arange(len(values)) - np.repeat(bounds[:-1], row[0])
        sampled = (mix(values[rank < SAMPLE]) >> np.uint64(32)).astype(np.uint32)
        parts.append(pa.StructArray.from_arrays(
            [*map(pa.array, row), _binary(sampled, np.concatenate(([0], np.cumsum(take))))], ["n", "low", "high", "sample"]))
    kind = pa.struct([("n", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("sample", pa.binary())])
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def _picked(paths: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The paths that each sampled shingle opens below its set's path, if it is chosen."""
    at = np.repeat(np.arange(len(sizes)), sizes)
    drawn = mix(paths[at] ^ mix(values.astype(np.uint64)))
    odds = PICKS / (SIMILARITY * np.maximum(sizes, 1))
    chosen = (drawn >> np.uint64(11)).astype(float) * 2.0**-53 < odds[at]
    return at[chosen], mix(drawn[chosen])


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(owner, kind="stable")
    offsets = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[order].view(np.int64)))


def first_paths(runs: int):
    @F.arrow_udf("array<bigint>")
    def open_paths(samples: pa.Array) -> pa.Array:
        values, bounds = _unpack(samples, np.uint32)
        found = [_picked(np.full(len(samples), mix(np.array([run + 1], np.uint64))[0]), values, np.diff(bounds))
                 for run in range(runs)]
        return _lists(np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]), len(samples))
    return open_paths


def _matrix(column) -> tuple[np.ndarray, np.ndarray]:
    """Samples as rows of equal length; unused places hold numbers that no other place of the row holds."""
    values, bounds = _unpack(column, np.uint32)
    sizes = np.diff(bounds)
    out = np.tile(np.arange(SAMPLE, dtype=np.uint32) * 2, (len(sizes), 1))
    out[np.arange(SAMPLE) < sizes[:, None]] = values
    return out, sizes


def _common(a: np.ndarray, a_size: np.ndarray, b: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """Common sampled shingles of each pair of rows, as a share of the smaller sample."""
    b = b + (np.arange(SAMPLE) >= b_size[:, None]).astype(np.uint32)
    both = np.sort(np.concatenate((a, b), axis=1), axis=1)
    return (both[:, 1:] == both[:, :-1]).sum(axis=1) / np.maximum(1, np.minimum(a_size, b_size))


def descend(paths: pa.Array, samples: pa.Array, firsts: pa.Array) -> pa.Array:
    """Likeness to the bucket's first member, and the next paths of sets that may have to go on."""
    common = np.concatenate([_common(*_matrix(samples.slice(k, 4096)), *_matrix(firsts.slice(k, 4096)))
                             for k in range(0, len(samples), 4096)] or [np.empty(0)])
    values, bounds = _unpack(samples, np.uint32)
    owner, opened = _picked(paths.to_numpy(zero_copy_only=False).view(np.uint64), values, np.diff(bounds))
    goes = common[owner] < FAMILY + APART
    return pa.StructArray.from_arrays([pa.array(common), _lists(owner[goes], opened[goes], len(paths))], ["common", "paths"])


def _compare_buckets(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """Links that tie together the members of each bucket whose samples are alike."""
    ids = table.column("rep").to_numpy()
    samples, sizes = _matrix(table.column("sample"))
    group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    width = np.diff(bounds)[group]
    found = []
    for step in range(1, min(SMALL_BUCKET, len(ids))):
        a = np.flatnonzero((group[:-step] == group[step:]) & (width[step:] <= SMALL_BUCKET))
        if not len(a):
            break
        for part in np.array_split(a, len(a) // 8192 + 1):
            like = part[_common(samples[part], sizes[part], samples[part + step], sizes[part + step]) >= FAMILY]
            found.append((ids[like], ids[like + step]))
    for k in np.flatnonzero(np.diff(bounds) > SMALL_BUCKET):
        left = np.arange(bounds[k], bounds[k + 1])
        while len(left) > 1:
            first, left = left[0], left[1:]
            common = _common(np.broadcast_to(samples[first], (len(left), SAMPLE)), np.full(len(left), sizes[first]),
                             samples[left], sizes[left])
            like = left[common >= FAMILY]
            found.append((np.full(len(like), ids[first]), ids[like]))
            others = common[common < FAMILY]
            left = left[common < others.max() + APART] if len(others) else left[:0]
    a, b = tied(*(np.concatenate(x) for x in zip(*found))) if found else (np.empty(0, np.int64),) * 2
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _compare_sides(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """For each member of a group that is not tied, the tied members whose samples are like its own."""
    ids, tied_in = table.column("rep").to_numpy(), table.column("tied").to_numpy()
    samples, sizes = _matrix(table.column("sample"))
    found = [(np.empty(0, np.int64),) * 2]
    for a, b in zip(bounds[:-1], bounds[1:]):
        inside, outside = a + np.flatnonzero(tied_in[a:b]), a + np.flatnonzero(~tied_in[a:b])
        for k in outside:
            like = inside[_common(np.broadcast_to(samples[k], (len(inside), SAMPLE)), np.full(len(inside), sizes[k]),
                                  samples[inside], sizes[inside]) >= FAMILY]
            found.append((np.full(len(like), ids[k]), ids[like]))
    a, b = tied(*(np.concatenate(x) for x in zip(*found)))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def candidate_links(work: Workspace, sets: DataFrame, recall: float = RECALL) -> DataFrame:
    """Chosen-path join of ``sets`` (rep, sample): links ``(a, b)`` between sets that look alike."""
    level = work.save(sets.select("rep", F.explode(first_paths(runs_for(recall))("sample")).alias("path")))
    links, buckets = [], []
    for depth in range(1, DEPTH + 1):
        sizes = work.save(level.groupBy("path").agg(F.count("*").alias("members"), F.min("rep").alias("first"))
                          .where("members > 1"))
        last = depth == DEPTH
        small = level.join(sizes.where(F.lit(last) | (F.col("members") <= SMALL_BUCKET)), "path")
        buckets.append(small.select("path", "members", "rep"))
        if last:
            break
        large = sizes.where(F.col("members") > SMALL_BUCKET)
        firsts = work.save(large.join(sets.select(F.col("rep").alias("first"), F.col("sample").alias("first_sample")), "first"))
        below = work.save(level.join(firsts, "path").join(sets, "rep").select(
            "path", "rep", "first", F.arrow_udf(descend, STEP)("path", "sample", "first_sample").alias("d")))
        links.append(below.where((F.col("d.common") >= FAMILY) & (F.col("rep") != F.col("first")))
                     .select(F.col("rep").alias("a"), F.col("first").alias("b")))
        others = work.save(below.where(F.col("d.common") < FAMILY).groupBy("path")
                           .agg(F.max("d.common").alias("nearest"), F.count("*").alias("others"))
                           .join(large.select("path", F.ceil(F.col("members") / BLOCK_ROWS).cast("int").alias("chunks")), "path"))
        few, is_tied = F.col("others") <= SMALL_BUCKET, F.col("d.common") >= FAMILY
        near = work.save(below.join(others, "path").where(F.col("d.common") < F.col("nearest") + APART)
                         .select("path", "rep", "chunks", few.alias("few"), is_tied.alias("tied"),
                                 F.when(~few | ~is_tied, F.col("d.paths")).alias("paths")))
        level = near.where("paths is not null").select("rep", F.explode("paths").alias("path"))
        own = F.pmod(F.hash("rep"), "chunks")
        chunk = F.when(F.col("tied"), F.array(own)).otherwise(F.sequence(F.lit(0), F.col("chunks") - 1))
        sides = near.where("few").select("path", F.explode(chunk).alias("chunk"), "rep", "tied").join(sets, "rep")
        links.append(map_groups(sides.select("path", "chunk", "rep", "tied", "sample"), ["path", "chunk"], _compare_sides, "a bigint, b bigint"))
    rows = in_blocks(buckets[0].union(buckets[1]).union(buckets[2]), "rep", F.ceil(F.col("members") / BLOCK_ROWS))
    links.append(map_groups(rows.join(sets, "rep").select("path", "lo", "hi", "rep", "sample"),
                            ["path", "lo", "hi"], _compare_buckets, "a bigint, b bigint"))
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return work.save(out.distinct())


def whole_set(texts: pa.Array) -> pa.Array:
    parts = [_binary(*shingle_sets(block, WIDTH)) for _, block in text_blocks(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def _exact_block(ids, chunk, copies, values, bounds):
    """Links of one block, each with the number of documents behind it."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    v, who = values[order], owner[order]
    new = np.concatenate(([True], v[1:] != v[:-1])) if len(v) else np.empty(0, bool)
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1 if len(v) else new
    who, column = who[shared], column[shared]
    column = np.cumsum(np.concatenate(([0], column[1:] != column[:-1]))) if len(column) else column
    columns = int(column[-1]) + 1 if len(column) else 0
    strip = max(256, 2_000_000 // max(1, len(sizes)))
    linked, links = np.empty((len(sizes), len(sizes)), bool), np.empty(len(sizes), np.int64)
    for top in range(0, len(sizes), TALLIED):  # only some texts' counts of common shingles are held at a time
        common = np.zeros((min(TALLIED, len(sizes) - top), len(sizes)), np.float32)
        for first in range(0, columns, strip):
            a, b = np.searchsorted(column, (first, first + strip))
            table = np.zeros((len(sizes), min(strip, columns - first)), np.float32)
            table[who[a:b], column[a:b] - first] = 1
            common += table[top:top + TALLIED] @ table.T
        for start in range(top, top + len(common), 128):  # the steps between need many times the memory of their result
            rows = slice(start, min(start + 128, top + len(common)))
            linked[rows] = common[start - top:rows.stop - top] * (1 + SIMILARITY) >= SIMILARITY * (sizes[rows, None] + sizes[None, :]) - 1e-3
            if chunk.min() != chunk.max():
                linked[rows] &= chunk[rows, None] != chunk[None, :]
            np.fill_diagonal(linked[rows, start:], False)
            links[rows] = linked[rows] @ copies
    return ids, links, ids[roots(linked)]


def _compare_families(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
    """Exact links of every block: per text, the documents it links to here and a text it is tied to."""
    values, at = _unpack(table.column("shingles"), np.uint64)
    ids, chunk, copies = (table.column(c).to_numpy() for c in ("rep", "chunk", "copies"))
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if table.column("lo")[int(a)] == table.column("hi")[int(a)] or chunk[a:b].min() != chunk[a:b].max():
            out.append(_exact_block(ids[a:b], chunk[a:b], copies[a:b], values[at[a]:at[b]], at[a:b + 1] - at[a]))
    rep, links, root = (np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, np.int64),) * 3
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (rep, links, root)], ["rep", "links", "root"])


def near_duplicates(documents: DataFrame, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents with a similarity of 0.8 or more,
    copies included, and ``class_id`` is the smallest id reachable over such
    links, the document's own included.  Words are compared in lower case
    (A-Z).  A text of fewer than five words is one shingle.  Null and blank
    texts link with nothing.  Rows without an id are left out; rows that repeat
    an id count as copies.
    """
    work = Workspace(documents.sparkSession, "ngram_join")
    signed = work.save(documents.where("doc_id is not null")
                       .select(F.col("doc_id").cast("bigint").alias("doc_id"), F.arrow_udf(signature, SIGNATURE)("text").alias("s"))
                       .select("doc_id", "s.*"))
    copies = work.save(signed.where("n > 0").groupBy("n", "low", "high")
                       .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")))
    sets = work.save(signed.select(F.col("doc_id").alias("rep"), "sample")
                     .join(copies.select("rep", "n", "copies"), "rep").dropDuplicates(["rep"]))
    family = components(work, candidate_links(work, sets.select("rep", "sample"), recall)) \
        .join(sets.select(F.col("rep").alias("node"), "n", "copies"), "node")
    weight = work.save(family.groupBy("component").agg(F.sum("n").alias("shingles"), F.count("*").alias("texts")))
    parts = F.greatest(F.ceil(F.col("shingles") / BLOCK_SHINGLES), F.ceil(F.col("texts") / BLOCK_ROWS))
    members = work.save(family.join(weight, "component").select(F.col("node").alias("rep"), "component", "copies", parts.alias("parts")))
    listed, _ = split_by_ids(work, documents.select(F.col("doc_id").cast("bigint").alias("rep"), "text"), "rep",
                             members.select(F.col("rep").alias("id")))
    texts = listed.join(members, "rep").dropDuplicates(["rep"])
    rows = in_blocks(texts.withColumn("shingles", F.arrow_udf(whole_set, "binary")("text")).drop("text"), "rep", F.col("parts"))
    exact = work.save(map_groups(rows.select("component", "lo", "hi", "rep", "chunk", "copies", "shingles"),
                                 ["component", "lo", "hi"], _compare_families, "rep bigint, links bigint, root bigint"))
    joined = components(work, exact.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    linked = exact.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = work.save(copies.join(linked, "rep", "left")
                        .join(joined.withColumnRenamed("node", "rep"), "rep", "left")
                        .select("n", "low", "high", F.coalesce("component", "rep").alias("class_id"),
                                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return signed.drop("sample").join(classes, ["n", "low", "high"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate class and number of links."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller id."""
    classes = near_duplicates(documents)
    work = Workspace(spark, "repeats")
    repeats = work.save(classes.where("doc_id <> class_id").select("doc_id").distinct())
    listed, others = split_by_ids(work, documents, "doc_id", repeats.select(F.col("doc_id").alias("id")))
    return others.unionByName(listed.join(repeats, "doc_id", "left_anti").select(*documents.columns))
