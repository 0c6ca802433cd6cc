"""Which language a text is in, learned from documents whose language is known.

Two texts are alike if the same short runs of characters occur in both, however
often: a blended-spectrum presence kernel over runs of one to four bytes of
lower-cased letters.  A fixed number of landmark texts stands for all others
(Nyström), and one ridge regression for each language separates it from the rest.
Since the kernel is a product of presence vectors, landmarks and regressions fold
into one matrix, and a batch of texts is scored by a single product with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import Workspace
from .words import LOWER, text_blocks

#: Labelled documents to learn from and landmarks among them, on average and over all languages.
MAX_LABELLED, LANDMARKS = 8_000, 240

#: Weight of the penalty in the ridge regression, for each labelled document.
PENALTY = 1e-3

#: Places for the runs of each length, powers of two; longer runs are hashed to them.
PLACES = (256, 2048, 8192, 8192)
FEATURES = sum(PLACES)

#: Texts scored by one product, and bytes of a text looked at in one go.
BATCH, SLICE = 256, 1 << 18

#: The answer for texts without a letter.
UNDETERMINED = "und"

# The upper bits of a product with this odd number depend on all bytes of a run.
_SPREAD = np.uint32(0x9E3779B1)

# Lower-case letters and all bytes above ASCII; everything else separates words.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[65:91] = LOWER[65:91]
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def occurring(texts: list[np.ndarray]) -> np.ndarray:
    """One row per text, with a one for each run that occurs in it."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts):
        for begin in range(0, len(text), SLICE):
            data = _LETTER[text[begin:begin + SLICE + len(PLACES) - 1]].astype(np.uint32)
            run, base = data, 0
            for length, places in enumerate(PLACES):
                if length:
                    run = (run[:-1] << np.uint32(8)) | data[length:]
                row[base:base + places][(run * _SPREAD) >> np.uint32(33 - places.bit_length()) if length else run] = 1
                base += places
    return out


def scaled(rows: np.ndarray) -> np.ndarray:
    """Give the runs of each length the same say, and every text a likeness of one to itself."""
    for part in np.split(rows, np.cumsum(PLACES)[:-1], axis=1):
        part /= np.sqrt(np.maximum(1, part.sum(axis=1, keepdims=True)) * len(PLACES))
    return rows


def _batches(texts: pa.Array) -> Iterator[np.ndarray]:
    """``occurring`` for all texts (null: empty), some at a time."""
    for _, block in text_blocks(texts):
        for first in range(0, block.n, BATCH):
            edges = block.bounds[first:first + BATCH + 1]
            yield occurring([block.data[a:b] for a, b in zip(edges[:-1], edges[1:])])


def _runs(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for x in _batches(texts) for row in np.packbits(x > 0, axis=1)], pa.binary())


def products(text: Column, matrix: np.ndarray) -> Column:
    """The presence vector of each text times ``matrix``."""
    def run(texts: pa.Array) -> pa.Array:
        out = np.concatenate([np.empty((0, matrix.shape[1]), np.float32), *(scaled(x) @ matrix for x in _batches(texts))])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(out.ravel()))

    return F.arrow_udf(run, "array<float>").asNondeterministic()(text)


class Languages(NamedTuple):
    names: list[str]
    #: One column per language, and what to add to the product.
    weights: np.ndarray
    offset: np.ndarray


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _picked(rows: DataFrame, most: int, salt: str) -> DataFrame:
    """About ``most`` rows in all, as many of each language as far as there are any; chosen by a hash of the id."""
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return rows
    share = F.create_map(*(F.lit(v) for name, n in counts.items() for v in (name, min(1.0, most / len(counts) / n))))
    return rows.where(F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(1 << 30)) / float(1 << 30) < share[F.col("lang")])


def fit_languages(labelled: DataFrame, most: int = MAX_LABELLED, landmarks: int = LANDMARKS) -> Languages | None:
    """Learn from ``labelled`` (id, text, lang), each language from about as many texts.

    Rows that lack an id, a language or a letter are left out; None if no others are there.
    """
    rows = labelled.where(F.col("id").isNotNull() & F.col("lang").isNotNull() & has_letter(F.col("text"))).select("id", "text", "lang")
    sample = Workspace(labelled.sparkSession, "languages").save(_picked(rows, most, "learn"))
    marks = _picked(sample, landmarks, "landmark").select(F.arrow_udf(_runs, "binary")("text").alias("runs")).distinct().collect()
    if not marks:
        return None
    bits = np.frombuffer(b"".join(sorted(bytes(r.runs) for r in marks)), np.uint8).reshape(len(marks), -1)
    marked = scaled(np.unpackbits(bits, axis=1, count=FEATURES).astype(np.float32))

    # Landmarks that are alike share a direction, so those without one of their own are left out.
    values, vectors = np.linalg.eigh((marked @ marked.T).astype(float))
    used = values > 1e-6 * values.max()
    towards = marked.T @ (vectors[:, used] / np.sqrt(values[used]))
    seen = sample.select("lang", products(F.col("text"), towards.astype(np.float32)).alias("x")).collect()
    names, x = sorted({r.lang for r in seen}), np.array([r.x for r in seen], float)
    truth = np.array([[1.0 if r.lang == name else -1.0 for name in names] for r in seen])
    middle, usual = x.mean(axis=0), truth.mean(axis=0)
    fitted = np.linalg.solve((x - middle).T @ (x - middle) + PENALTY * len(x) * np.eye(x.shape[1]), (x - middle).T @ (truth - usual))
    return Languages(names, (towards @ fitted).astype(np.float32), usual - middle @ fitted)


def language(text: Column, languages: Languages | None) -> Column:
    """A struct of ``lang`` and ``score``, from 0 to 1; texts without a letter, null ones among them, are ``und`` with 0."""
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if languages is None:
        return none

    def run(texts: pa.Array) -> pa.Array:
        scores = np.concatenate([np.empty((0, len(languages.names)), np.float32), *(scaled(x) @ languages.weights for x in _batches(texts))])
        scores = scores + languages.offset
        names = pa.array(languages.names, pa.string()).take(pa.array(scores.argmax(axis=1)))
        return pa.StructArray.from_arrays([names, pa.array(np.clip((scores.max(axis=1) + 1) / 2, 0, 1))], ["lang", "score"])

    return F.when(has_letter(text), F.arrow_udf(run, "struct<lang: string, score: double>")(text)).otherwise(none)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of those whose language is known."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    languages = fit_languages(documents.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"))
    return documents.select("doc_id", held_out.alias("held_out"), language(F.col("text"), languages).alias("l")) \
        .select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")
