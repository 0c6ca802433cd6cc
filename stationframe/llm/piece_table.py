"""Fill-in-the-middle training texts: the middle of a document moves behind its end.

A document is cut into prefix, middle and suffix, and marks tell which part comes
next, so that a model that reads from left to right learns to fill gaps.  Nothing
is copied to do this.  A document is a piece table, a list of descriptors over the
text and over the marks: cutting splits a descriptor, an arrangement permutes them,
and the inverse permutation gives the document back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import SPACE, text_blocks

#: The marks before prefix, suffix and middle.  A text that contains one stays plain.
MARKS = (b"<P>", b"<S>", b"<M>")

#: Percentage of texts to rearrange, and of those the ones that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80

SEED = 42

#: The marked parts of a document are numbered as they stand in it: prefix 0, middle 1, suffix 2.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_MARK_OF = (MARKS[0], MARKS[2], MARKS[1])


class PieceTable:
    """Descriptors ``(buffer, start, end)`` over buffers that never change."""

    def __init__(self, data: bytes | memoryview, pieces: Sequence[tuple] | None = None):
        self.data = memoryview(data)
        self.pieces = list(pieces) if pieces is not None else [(self.data, 0, len(data))]

    def cut(self, *offsets: int) -> "PieceTable":
        """Split the descriptors at these ascending offsets; parts may be empty."""
        out, begin, left = [], 0, list(offsets)
        for buffer, start, end in self.pieces:
            while left and left[0] <= begin + end - start:
                at = start + left.pop(0) - begin
                out.append((buffer, start, at))
                begin, start = begin + at - start, at
            out.append((buffer, start, end))
            begin += end - start
        return PieceTable(self.data, out)

    def arranged(self, form: str) -> "PieceTable":
        """The three parts in the order of ``form``, each behind its mark."""
        marked = [((memoryview(m), 0, len(m)), piece) for m, piece in zip(_MARK_OF, self.pieces)]
        return PieceTable(self.data, [d for part in ORDERS[form] for d in marked[part]])

    def restored(self, form: str) -> "PieceTable":
        """Undo ``arranged``: drop the marks and put the parts back in place."""
        return PieceTable(self.data, [self.pieces[1::2][place] for place in np.argsort(ORDERS[form])])

    def digest(self) -> str:
        """SHA-256 of the text that the descriptors spell, read piece by piece."""
        out = hashlib.sha256()
        for buffer, start, end in self.pieces:
            out.update(buffer[start:end])
        return out.hexdigest()

    def spelled(self) -> bytes:
        return b"".join(buffer[start:end] for buffer, start, end in self.pieces)


def rebuilt(output: bytes, form: str) -> PieceTable:
    """The original document from a rearranged one, which is cut at its marks; each occurs once."""
    if form == "plain":
        return PieceTable(output)
    edges = []
    for part in ORDERS[form]:
        at = output.index(_MARK_OF[part], edges[-1] if edges else 0)
        edges += [at, at + len(_MARK_OF[part])]
    return PieceTable(output).cut(*edges[1:]).restored(form)


def _draws(doc_id: Column, seed: int) -> Column:
    """Four draws from 0 to 2^32 - 1 that depend on the id and the seed alone; rows without an id share theirs."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)))


def _documents(texts: pa.Array, draws: pa.Array):
    """Each document's bytes, number of tokens, form and the two cuts as byte offsets.

    A token is a word with the white space before it; white space at the end of a
    text is one more.
    """
    draws = draws.flatten().to_numpy().reshape(-1, 4)
    for row, block in text_blocks(texts):
        starts, ends, _ = block.words()
        first, bounds, data = np.searchsorted(starts, block.bounds), block.bounds, block.data
        whole = memoryview(data)
        for k in range(block.n):
            begin, end = int(bounds[k]), int(bounds[k + 1])
            text, (h1, h2, h3, h4) = whole[begin:end], draws[row + k].tolist()
            words = int(first[k + 1] - first[k])
            n = words + int(end > begin and bool(SPACE[data[end - 1]]))
            held = bytes(text)
            if not held or h3 % 100 >= REARRANGED or any(m in held for m in MARKS):
                yield held, n, "plain", ()
                continue
            cuts = [0 if c == 0 else end - begin if c > words else int(ends[first[k] + c - 1]) - begin
                    for c in sorted((h1 % (n + 1), h2 % (n + 1)))]
            yield held, n, "spm" if h4 % 100 < SUFFIX_FIRST else "psm", cuts


def _characters(data: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


def rearranged(text: Column, doc_id: Column, seed: int = SEED) -> Column:
    """A struct of ``n`` (tokens), ``form`` (plain, psm or spm) and ``output``, the text to train on.

    Empty texts, null ones among them, and texts that already hold a mark stay plain.
    """
    def run(texts: pa.Array, draws: pa.Array) -> pa.Array:
        rows = [(n, form, (PieceTable(data).cut(*cuts).arranged(form).spelled() if cuts else data).decode("utf-8", "replace"))
                for data, n, form, cuts in _documents(texts, draws)]
        n, form, output = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(output, pa.string())],
                                          ["n", "form", "output"])

    return F.arrow_udf(run, "struct<n: bigint, form: string, output: string>")(text, _draws(doc_id, seed))


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    def run(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([None if data is None or form is None else rebuilt(data.encode(), form).spelled().decode()
                         for data, form in zip(outputs.to_pylist(), forms.to_pylist())], pa.string())

    return F.arrow_udf(run, "string")(output, form)


_DIGESTS = [("n", "bigint"), ("form", "string"), ("prefix_chars", "bigint"), ("middle_chars", "bigint"),
            ("output_sha256", "string"), ("restored_sha256", "string")]


def round_trips(text: Column, doc_id: Column, seed: int = SEED) -> Column:
    """As ``rearranged``, with digests in place of texts: of the output, and of the text rebuilt from it.

    Only one document at a time is spelled out, so that whole texts can be checked
    without sending them back.
    """
    def run(texts: pa.Array, draws: pa.Array) -> pa.Array:
        rows = []
        for data, n, form, cuts in _documents(texts, draws):
            if form == "plain":
                digest = PieceTable(data).digest()
                rows.append((n, form, None, None, digest, digest))
                continue
            table = PieceTable(data).cut(*cuts).arranged(form)
            rows.append((n, form, _characters(data[:cuts[0]]), _characters(data[cuts[0]:cuts[1]]), table.digest(),
                         rebuilt(table.spelled(), form).digest()))
        columns = zip(*rows) if rows else ((),) * len(_DIGESTS)
        types = {"bigint": pa.int64(), "string": pa.string()}
        return pa.StructArray.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, _DIGESTS)], [c for c, _ in _DIGESTS])

    return F.arrow_udf(run, f"struct<{', '.join(f'{c}: {t}' for c, t in _DIGESTS)}>")(text, _draws(doc_id, seed))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged, and proof that it can be rebuilt."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return documents.select("doc_id", round_trips(F.col("text"), F.col("doc_id")).alias("r")).select("doc_id", "r.*")
