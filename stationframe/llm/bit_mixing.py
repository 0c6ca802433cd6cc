"""Language-model scores of whole texts by logistic mixing of bit predictors.

Texts are predicted bit by bit.  Frequent bytes have short codes, so that there are
fewer bits to predict.  Each predictor looks up what followed its own context: the
last two or four bytes, the word so far, and that word with the one before.  The
weights that combine them depend on the place in the word (the gate) and are refined
step by step on training texts that the predictors have not counted.  A last table
corrects each combined prediction by what really followed such predictions.

Contexts are hashed into tables that grow with the corpus, but more slowly: those of
0.1 GB take 8 MB, and those of 100 TB 256 MB.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Workspace, map_groups
from .words import SPACE, TextBlock, mix, text_blocks

#: The most frequent words, whose counts every task holds.  The rest are joined.
FREQUENT = 200_000
#: Distinct words a task gathers before it passes them on.
GATHERED = 600_000
#: Bytes of text whose distinct words are found together.
LISTED = 1 << 20
#: One in so many training texts refines the weights instead of being counted.
REFINING = 32

#: Bytes before a bit that the first predictors see.
ORDERS = (2, 4)
PREDICTORS = len(ORDERS) + 2
GATES = 8
LEVELS = 257  # of a combined prediction, from -8 to 8 on the logistic scale
END = 255  # the byte after each text; it never occurs in UTF-8
_SCALE = 12.0  # of predictions that are stored as bytes
_PIECE = 1 << 15
NEAR = 64  # places beside each other for the first bits after a context, which are so read from memory together
COUNTED = 1 << 17  # bytes of text whose contexts are held while they are counted
_STEPS = 24
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Codes(NamedTuple):
    """The bits of each byte's code, one byte after the other, with the part of the code before each bit."""

    begins: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray
    nodes: np.ndarray


def byte_codes(counts: np.ndarray) -> Codes:
    """Codes that are the shorter the more frequent a byte is; none begins another."""
    codes = [""] * 256
    heap = [(int(n) + 1, k, [k]) for k, n in enumerate(counts)]
    heapq.heapify(heap)
    while len(heap) > 1:
        low, high = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, _, members) in zip("01", (low, high)):
            for k in members:
                codes[k] = bit + codes[k]
        heapq.heappush(heap, (low[0] + high[0], low[1], low[2] + high[2]))
    sizes = np.array([len(c) for c in codes])
    nodes = np.array([int("1" + c[:k], 2) for c in codes for k in range(len(c))], np.uint64)
    nodes = np.where(nodes < NEAR, nodes, mix(nodes) >> np.uint64(1)).astype(np.int64)
    return Codes(np.cumsum(sizes) - sizes, sizes, np.array([int(b) for c in codes for b in c], np.int64), nodes)


@functools.lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the factor that hashes words, and those of its inverse."""
    powers = np.ones((2, n), np.uint64)
    powers[0, 1:], powers[1, 1:] = _ODD, _BACK
    return tuple(np.cumprod(powers, axis=1))


def contexts(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, each text with its end; their texts, hashed contexts (by predictor) and gates.

    A byte's context holds only what comes before it in its own text.
    """
    size = int(block.bounds[-1])
    ends = block.bounds[1:] + np.arange(block.n)
    text = np.repeat(np.arange(block.n), np.diff(block.bounds) + 1)
    data, inside = np.full(size + block.n, END, np.uint8), np.ones(size + block.n, bool)
    inside[ends] = False
    data[inside] = block.data[:size]
    opens = np.concatenate(([0], ends[:-1] + 1))

    last = np.ndarray((len(data),), "<u4", np.concatenate((np.zeros(4, np.uint8), data)), strides=(1,)).copy()
    for k in range(4):  # bytes of the text before do not count
        at = (opens + k)[opens + k <= ends]
        last[at] &= np.uint32((1 << 32) - (1 << (32 - 8 * k)))
    found = np.empty((PREDICTORS, len(data)), np.uint64)
    for row, k in zip(found, ORDERS):
        np.right_shift(last, np.uint32(8 * (4 - k)), out=row)

    begins = np.concatenate(([True], SPACE[data[:-1]]))  # a word begins after white space
    begins[opens] = True
    at = np.flatnonzero(begins)
    sizes = np.diff(np.append(at, len(data)))
    power, back = _powers(1 << len(data).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[:len(data)], out=total[1:])
    back = back[at]
    before = np.concatenate((np.zeros(1, np.uint64), ((total[at + sizes] - total[at]) * back)[:-1]))
    before[np.searchsorted(at, opens)] = 0
    word = np.repeat(np.arange(len(at)), sizes)
    so_far = (total[:-1] - total[at].take(word)) * back.take(word)
    found[-2], found[-1] = so_far, mix(before + _ODD).take(word) + so_far
    found *= _ODD  # their high bits are places in the tables
    return data, text, found, np.minimum(np.arange(len(data)) - at.take(word), GATES - 1)


def bits(codes: Codes, data: np.ndarray, context: np.ndarray, places: int, paired: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """How many bits each byte's code has, the byte of each bit, all bits, and their places in every predictor's table.

    If ``paired``, each place of a table is two: one for zeros and one for ones.
    """
    sizes = codes.sizes.take(data)
    owner = np.repeat(np.arange(len(data)), sizes)
    at = (codes.begins.take(data) - np.cumsum(sizes) + sizes).take(owner)
    at += np.arange(len(owner))
    bit, below, found = codes.bits.take(at), codes.nodes & (places - 1), []
    rows = (context >> np.uint64(65 - places.bit_length())).view(np.int64)
    if paired:
        rows, below = 2 * rows, 2 * below + codes.bits
    nodes = below.take(at)
    for row in rows:
        found.append(row.take(owner))
        found[-1] ^= nodes
    return sizes, owner, bit, found


def _slices(block: TextBlock, step: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    data, text, context, gate = contexts(block)
    for k in range(0, len(data), step):
        yield data[k:k + step], text[k:k + step], context[:, k:k + step], gate[k:k + step]


def count_bytes(texts: DataFrame) -> np.ndarray:
    """How often each byte occurs in ``texts`` (text), in lower case, and how many texts there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(256, np.int64)
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                seen += np.bincount(block.lowered().data[:int(block.bounds[-1])], minlength=256)
                seen[END] += block.n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(seen)], ["byte", "n"])

    counts = np.zeros(256, np.int64)
    for row in texts.select("text").mapInArrow(run, "byte bigint, n bigint").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        counts[row.byte] = row.n
    return counts


def add_bits(seen: np.ndarray, texts: pa.Array, codes: Codes) -> None:
    """Count all bits of ``texts`` in ``seen``: for each predictor, the zeros and the ones that follow each place.

    The counts are changed in place and the texts taken in small pieces, since a task's tables are large as it is.
    """
    for _, block in text_blocks(texts, COUNTED):
        for data, _, context, _ in _slices(block.lowered(), 1 << 13):
            for row, place in zip(seen, bits(codes, data, context, seen.shape[1] // 2, paired=True)[-1]):
                np.add.at(row, place, np.int32(1))


def _pack(seen: np.ndarray) -> pa.Array:
    """Pairs of counts as small numbers; those of frequent contexts are scaled down together."""
    fits = np.minimum(1, 60_000 / np.maximum(1, seen.max(axis=-1, keepdims=True)))
    return pa.array([pa.compress(piece.tobytes(), "zstd", asbytes=True) for piece in (seen * fits).astype(np.float16)], pa.binary())


def count_bits(work: Workspace, texts: DataFrame, codes: Codes, places: int) -> np.ndarray:
    """What each place of each predictor's table foretells, from all ``texts`` (text)."""
    piece = min(places, _PIECE)

    def unpack(data: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(data, 4 * piece, "zstd"), np.float16).reshape(piece, 2).astype(np.float32)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((PREDICTORS, 2 * places), np.int32)
        for batch in batches:
            add_bits(seen, batch.column(0), codes)
        for k in range(PREDICTORS):
            pieces = seen[k].reshape(-1, piece, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pieces)) + k * len(pieces)), pa.array(np.full(len(pieces), TaskContext.get().partitionId())),
                                              _pack(pieces)], ["piece", "part", "seen"])

    def add(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        column = table.column("seen")
        sums = np.stack([sum(unpack(column[k].as_py()) for k in range(a, b)) for a, b in zip(bounds[:-1], bounds[1:])])
        return pa.RecordBatch.from_arrays([table.column(c).combine_chunks().take(pa.array(bounds[:-1])) for c in ("piece", "part")] + [_pack(sums)],
                                          ["piece", "part", "seen"])

    def foretell(column: pa.Array) -> pa.Array:
        seen = (unpack(v.as_py()) for v in column)
        return pa.array([np.clip(np.rint(_SCALE * np.log((n[:, 1] + 0.2) / (n[:, 0] + 0.2))), -127, 127).astype(np.int8).tobytes() for n in seen], pa.binary())

    schema = "piece bigint, part bigint, seen binary"
    parts = work.save(texts.select("text").mapInArrow(count, schema))
    while parts.agg(F.max("part")).first()[0]:
        parts = work.save(map_groups(parts.withColumn("part", F.floor(F.col("part") / _STEPS)), ["piece", "part"], add, schema))
    rows = sorted(parts.select("piece", F.arrow_udf(foretell, "binary")("seen").alias("table")).collect())
    return np.frombuffer(b"".join(r.table for r in rows), np.int8).reshape(PREDICTORS, places) if rows else np.zeros((PREDICTORS, places), np.int8)


class Mixer:
    """Combines the predictors."""

    def __init__(self, codes: Codes, tables: np.ndarray):
        self.codes, self.tables = codes, tables
        self.weights = np.full((PREDICTORS, GATES), 0.3, np.float32)
        self.correct(np.zeros((2, GATES, LEVELS)))

    def correct(self, seen: np.ndarray) -> None:
        """Take over how often a one followed each level of prediction (``seen[1]`` of ``seen[0]``)."""
        plain = 1 / (1 + np.exp(-np.linspace(-8, 8, LEVELS)))
        one = np.clip((seen[1] + 50 * plain) / (seen[0] + 50), 1e-5, 1 - 1e-5)
        self.logs = np.log10(np.stack((1 - one, one), axis=-1)).ravel()

    def combine(self, data: np.ndarray, context: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, ...]:
        """Bits of each byte; for each bit itself, its gate, the predictions and the level of their combination."""
        sizes, owner, bit, at = bits(self.codes, data, context, self.tables.shape[1])
        inputs = [table.take(k) * np.float32(1 / _SCALE) for table, k in zip(self.tables, at)]
        gates, score = gate.take(owner), np.zeros(len(owner), np.float32)
        for x, w in zip(inputs, self.weights):
            score += x * w.take(gates)
        return sizes, bit, gates, inputs, (np.clip(score, -8, 8) * 16 + 128.5).astype(np.int64)

    def refine(self, block: TextBlock, seen: np.ndarray, rate: float = 0.15, step: int = 1024) -> None:
        """Move the weights after every ``step`` bytes, and add to ``seen`` what followed each level."""
        for data, _, context, gate in _slices(block, step):
            _, bit, gates, inputs, level = self.combine(data, context, gate)
            error, n = bit - 1 / (1 + np.exp(8 - level / 16)), np.maximum(50, np.bincount(gates, minlength=GATES))
            for k, x in enumerate(inputs):
                self.weights[k] += rate * np.bincount(gates, x * error, GATES) / n
            seen += np.stack([np.bincount(gates * LEVELS + level, w, GATES * LEVELS) for w in (None, bit)]).reshape(seen.shape)

    def score(self, block: TextBlock) -> np.ndarray:
        """Log10 probability of each text of the block, its end included."""
        out = np.zeros(block.n)
        for data, text, context, gate in _slices(block, 1 << 13):
            sizes, bit, gates, _, level = self.combine(data, context, gate)
            gates *= LEVELS
            gates += level
            gates *= 2
            gates += bit
            first = np.flatnonzero(np.diff(text, prepend=-1))
            out[text[first]] += np.add.reduceat(self.logs.take(gates), (np.cumsum(sizes) - sizes)[first])
        return out


def refine_weights(texts: DataFrame, mixer: Mixer) -> None:
    """Refine the mixer on ``texts`` (text), by parts: the mean of all parts' weights counts."""
    start = texts.sparkSession.sparkContext.broadcast(mixer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = Mixer(start.value.codes, start.value.tables), np.zeros((2, GATES, LEVELS))
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                own.refine(block.lowered(), seen)
        numbers = np.concatenate(((own.weights * seen[0].sum(axis=1)).ravel(), seen.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(numbers))), pa.array(numbers)], ["place", "number"])

    sums = np.zeros(PREDICTORS * GATES + 2 * GATES * LEVELS)
    for row in texts.select("text").mapInArrow(run, "place bigint, number double").groupBy("place").agg(F.sum("number").alias("n")).collect():
        sums[row.place] = row.n
    seen = sums[PREDICTORS * GATES:].reshape(2, GATES, LEVELS)
    n = seen[0].sum(axis=1)
    mixer.weights = np.where(n > 0, sums[:PREDICTORS * GATES].reshape(PREDICTORS, GATES) / np.maximum(1, n), mixer.weights).astype(np.float32)
    mixer.correct(seen)


def learn(work: Workspace, texts: DataFrame) -> Mixer:
    """The model of all ``texts`` (text)."""
    counts = count_bytes(texts)
    codes, places = byte_codes(counts), 1 << round(14 + math.log2(counts.sum() + 1) / 4)
    refining = F.pmod(F.xxhash64("text"), F.lit(REFINING)) == 0
    mixer = Mixer(codes, count_bits(work, texts.where(~refining), codes, places))
    refine_weights(texts.where(refining), mixer)
    return mixer


def count_words(documents: DataFrame, training: Column) -> DataFrame:
    """Every distinct word: ``key``, ``word``, ``n`` in training texts and ``total``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def gathered() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).group_by(["key", "word"]).aggregate([("n", "sum"), ("total", "sum")])
            return table.rename_columns(["key", "word", "n", "total"]).combine_chunks().to_batches()[0]

        for batch in batches:
            learns = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for row, block in text_blocks(batch.column(0), LISTED):
                block = block.lowered()
                starts, ends, text = block.words()
                if not len(starts):
                    continue
                key, first, at = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
                spans = np.column_stack((starts[first], ends[first]))
                raw = block.data.tobytes()
                held.append(pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array([raw[a:b] for a, b in spans.tolist()], pa.binary()),
                     pa.array(np.bincount(at, learns[row + text]).astype(np.int64)), pa.array(np.bincount(at))], ["key", "word", "n", "total"]))
                size += len(key)
                if size > GATHERED:
                    held = [gathered()]
                    if held[0].num_rows > GATHERED // 2:
                        yield held.pop()
                    size = sum(h.num_rows for h in held)
        if held:
            yield gathered()

    found = documents.select("text", training.alias("learns")).mapInArrow(run, "key bigint, word binary, n bigint, total bigint")
    return found.groupBy("key", "word").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``, ``bits_per_byte``.

    Texts are read in lower case (A-Z).  ``base_score`` is the log10 probability of
    the words and one end under word frequencies with one added to each, and
    ``score`` that of the whole text, white space included, under the mixed model.
    Null texts are empty.  Each row is scored by itself, so repeated and null ids
    are kept.
    """
    work = Workspace(documents.sparkSession, "bit_mixing")
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = work.save(count_words(rows, ~F.col("held_out")))
    ends = rows.agg(F.count_if(~F.col("held_out"))).first()[0]
    known = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    tokens, distinct = (known[1] or 0) + ends, known[0] + (ends > 0)

    def base(n: Column) -> Column:
        return F.log10((n + 1) / F.lit(float(tokens + distinct + 1)))

    level, least, held = F.floor(F.log2("total") * 16), 1 << 20, 0
    for row in sorted(counted.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect(), reverse=True):
        if held + row.n > FREQUENT:
            break
        least, held = row.level, held + row.n
    frequent = counted.where(level >= least).select("key", "n").orderBy("key").toArrow()
    shared = documents.sparkSession.sparkContext.broadcast(
        (learn(work, rows.where("not held_out")), frequent.column("key").to_numpy(), frequent.column("n").to_numpy()))

    def look_up(texts: pa.Array) -> pa.Array:
        mixer, keys, n = shared.value
        logs = np.log10((n + 1) / (tokens + distinct + 1))
        parts, rare, sizes = [np.empty((0, 4))], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for _, block in text_blocks(texts):
            block = block.lowered()
            starts, ends_at, text = block.words()
            key = block.hashes(starts, ends_at).view(np.int64)
            at = np.minimum(np.searchsorted(keys, key), max(0, len(keys) - 1))
            hit = keys[at] == key if len(keys) else np.zeros(len(key), bool)
            parts.append(np.column_stack((
                np.bincount(text, minlength=block.n) + 1, np.bincount(text[hit], n[at[hit]] > 0, block.n) + (ends > 0),
                np.bincount(text[hit], logs[at[hit]], block.n) + math.log10((ends + 1) / (tokens + distinct + 1)), mixer.score(block))))
            rare.append(key[~hit])
            sizes.append(np.bincount(text[~hit], minlength=block.n))
        out = np.concatenate(parts)
        offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(out[:, 0].astype(np.int64)), pa.array(out[:, 1].astype(np.int64)), pa.array(out[:, 2]), pa.array(out[:, 3]),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rare)))], ["n_tokens", "n_known", "base", "score", "rare"])

    kind = "struct<n_tokens: bigint, n_known: bigint, base: double, score: double, rare: array<bigint>>"
    read = work.save(rows.select("doc_id", "held_out", F.octet_length("text").alias("bytes"),
                                 F.arrow_udf(look_up, kind).asNondeterministic()("text").alias("s"))
                     .select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "bytes", "s.*"))
    more = read.select("row", F.explode("rare").alias("key")).join(counted.select("key", "n"), "key") \
        .groupBy("row").agg(F.count_if(F.col("n") > 0).alias("more_known"), F.sum(base(F.col("n"))).alias("more_base"))
    return read.drop("rare").join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        "score", F.try_divide(-F.col("score") * math.log2(10), F.col("bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score under a model learned from six sevenths of the documents."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
