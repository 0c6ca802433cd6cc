"""Page archives and near-duplicate vectors, on rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import math

import numpy as np

from stationframe.llm import embedding_dedup, warc
from stationframe.llm.tables import Workspace


def test_archive_round_trip(spark):
    pages = [(1, "http://a.example/\nx", "é" * 80), (2, None, "é" * 80), (3, "http://b.example/", "short"), (4, "u", "short"), (5, "u", None),
             (6, "http://b.example/2", "z" * 300_000), (7, "u", "é" * 80)]
    pages += [(1, "again", "é" * 80), (1, "other", "w" * 200)]  # a repeated id, once with another payload
    work = Workspace(spark, "archive_test")
    warc.register(spark)
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{work.path}/a", work)
    rows = warc.archived_payloads(spark, f"{work.path}/a", work).collect()
    got = {r.page_id: r for r in rows}
    assert sum(r.page_id == 1 for r in rows) == 3 and len(rows) == len(pages)
    for page, _, html in pages[1:7]:
        data = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 1) if page in (2, 7) else ("response", None))
    read = spark.read.format("warc").load(f"{work.path}/a")
    assert {r.record_id for r in read.where("target_uri like 'http://b%'").collect()} == {"urn:page:3", "urn:page:6"}


def test_archives_of_other_programs_are_read(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 5000\r\n\r\n" + b"y" * 5000 + b"\r\n\r\n"
    (tmp_path / "by_record.warc.gz").write_bytes(b"".join(gzip.compress(record % k) for k in range(4)))
    (tmp_path / "as_a_whole.warc.gz").write_bytes(gzip.compress(b"".join(record % k for k in range(4, 8))))
    (tmp_path / "plain.warc").write_bytes(b"".join(record % k for k in range(8, 12)))
    warc.register(spark)
    read = spark.read.format("warc").load(str(tmp_path))
    assert sorted((int(r.record_id[6:]), len(r.payload)) for r in read.collect()) == [(k, 5000) for k in range(12)]
    assert [r.record_id for r in read.where("record_id = 'urn:x:6'").collect()] == ["urn:x:6"]


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 32))
    near = np.repeat(base[:6], 20, axis=0) + 0.2 * rng.standard_normal((120, 32))
    vectors = [[float(x) for x in v] for v in np.concatenate((base, near, base[:5]))]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] * 32, 1), (904, vectors[0], None), (905, [1.0], 0)]

    def linked(a, b):
        if a[2] != b[2] or a[0] == b[0] or a[0] >= 900 or b[0] >= 900:
            return False
        return np.dot(a[1], b[1]) / math.sqrt(np.dot(a[1], a[1]) * np.dot(b[1], b[1])) >= 0.93

    links = {a[0]: {b[0] for b in rows if linked(a, b)} for a in rows}
    group = {a: a for a in links}
    for _ in range(20):
        group = {a: min([group[a], *(group[b] for b in links[a])]) for a in links}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    assert got == {a: (len(links[a]), group[a], group[a] == a) for a in links}
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_links_among_vectors_of_two_lengths_far_from_zero(spark):
    rng = np.random.default_rng(2)
    rows = []
    for dims in (24, 48):  # all vectors have much in common: their average cosine is about 0.7
        base = rng.standard_normal((400, dims)) + 1.5
        close = base[:300] + 0.55 * rng.standard_normal((300, dims))
        rows += [(len(rows) + k, [float(x) for x in v], 0) for k, v in enumerate(np.concatenate((base, close)))]
    links = 0
    for dims in (24, 48):
        x = np.array([v for _, v, _ in rows if len(v) == dims])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        links += int((x @ x.T >= 0.93).sum()) - len(x)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = sum(r.n_links for r in embedding_dedup.near_duplicate_vectors(df).collect())
    assert links > 300 and 0.99 * links <= found <= links
