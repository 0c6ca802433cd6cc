"""Fill-in-the-middle texts against a plain-Python version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from stationframe.llm import piece_table

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, seed=42):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    tokens = TOKEN.findall(text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows():
    texts = ["", None, " ", "\n\t ", "one", " one", "one ", "é ü\n\nß  x y ", "<P>", "a <M> b", "a<S", "<<S b>", "S> <P M>", "word " * 40_000, "x" * 100_000,
             "same text twice", "same text twice", "日本語 の テキスト 🙂 fin\x00 \x0b"]
    return [(k, texts[k % len(texts)], "other", 1) for k in range(40 * len(texts))] + [(None, "no id here", None, 1), (-7, "a b c d", None, 2)]


def test_texts_are_rearranged_and_restored(spark):
    given = rows()
    df = spark.createDataFrame(given, "doc_id long, text string, form string, n int").repartition(3)
    out = df.withColumn("r", piece_table.rearranged(F.col("text"), F.col("doc_id")))
    got = {r.doc_id: r for r in out.select("doc_id", "r", piece_table.restored(F.col("r.output"), F.col("r.form")).alias("back")).collect()}
    digests = {r.doc_id: r.d for r in df.select("doc_id", piece_table.round_trips(F.col("text"), F.col("doc_id")).alias("d")).collect()}
    forms = set()
    for doc_id, text, *_ in given:
        n, form, prefix, middle, output = expected(doc_id, text)
        assert tuple(got[doc_id].r) == (n, form, output) and got[doc_id].back == (text or "")
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (output, text or "")]
        assert tuple(digests[doc_id]) == (n, form, prefix, middle, *sha)
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert empty.select(piece_table.round_trips(F.col("text"), F.col("doc_id"))).collect() == []


def test_cuts_split_descriptors_and_copy_nothing():
    table = piece_table.PieceTable(b"abcdef").cut(2, 2)
    assert [(s, e) for _, s, e in table.pieces] == [(0, 2), (2, 2), (2, 6)]
    assert all(buffer.obj is table.data.obj for buffer, *_ in table.pieces)
    assert table.arranged("psm").spelled() == b"<P>ab<S>cdef<M>"
