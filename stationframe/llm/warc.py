"""WARC archives as a Spark data source, and web pages stored in them once per payload.

``spark.read.format("warc")`` plans one task per stretch of an archive.  Filters
on header columns reach the reader, which parses a record's headers first and
passes over the payload of a record that is not wanted.  Records written here are
compressed one by one; the length of each is in its gzip header, so passing over
one is a seek.  Archives by other programs (``.warc.gz``, compressed by record or
as a whole, and plain ``.warc``) are read from their start.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, IsNotNull,
                                    StringStartsWith, WriterCommitMessage)

from .tables import Workspace

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload binary"
#: Header of each column but the payload.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
#: Columns whose values are URIs, which headers hold in angle brackets.
URIS = ("record_id", "refers_to")
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Compressed bytes after which another task may start reading.
STRETCH = 32 << 20
#: Written last; it lists the archives of tasks that succeeded.
CONTENTS = "_contents.json"
_FRAME = struct.Struct("<4sIBBH2sHII")


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


@dataclass
class Stretch(InputPartition):
    name: str
    start: int
    end: int | None


@dataclass
class Written(WriterCommitMessage):
    name: str | None
    cuts: list[int]


def pack(row: dict, date: str) -> bytes:
    """One record as a gzip member that states its own length."""
    lines = ["WARC/1.1", f"WARC-Date: {date}"]
    for column, header in HEADERS.items():
        if row[column] is not None:
            value = row[column].replace("\r", "%0D").replace("\n", "%0A")
            lines.append(f"{header}: <{value}>" if column in URIS else f"{header}: {value}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    block = HTTP + (row["payload"] or b"")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    data = "\r\n".join(lines).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    frame = _FRAME.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, len(body), len(data) & 0xFFFFFFFF)
    return frame + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _parse(head: bytes) -> dict[str, str]:
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").splitlines()[1:])}
    for column in URIS:
        if (name := HEADERS[column].lower()) in headers:
            headers[name] = headers[name].removeprefix("<").removesuffix(">")
    return headers


def _payload(headers: dict[str, str], block: bytes) -> bytes | None:
    if headers.get("warc-type") == "revisit":
        return None
    return block.partition(b"\r\n\r\n")[2] if "application/http" in headers.get("content-type", "") else block


def records_in_order(file, wanted, payloads: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """As ``records``, from uncompressed bytes that can only be read on."""
    while line := file.readline():
        if not line.strip():
            continue  # records end with blank lines
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was expected, not {line[:40]!r}")
        head = [line]
        while (line := file.readline()).strip():
            head.append(line)
        headers = _parse(b"".join(head))
        take, left, block = wanted(headers), int(headers.get("content-length", 0)), []
        while left > 0:
            part = file.read(min(left, 1 << 20))
            if not part:
                raise EOFError("a WARC record is cut off")
            left -= len(part)
            if take and payloads:
                block.append(part)
        if take:
            yield headers, _payload(headers, b"".join(block)) if payloads else None


def records(file, start: int, end: int | None, wanted, payloads: bool) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Headers of the wanted records that begin between two places, each with its payload if asked for."""
    at = start
    while end is None or at < end:
        file.seek(at)
        frame = file.read(_FRAME.size)
        if not frame:
            return
        if len(frame) < _FRAME.size or frame[3] != 4 or frame[12:14] != b"sl":  # by another program, without lengths
            file.seek(at)
            yield from records_in_order(io.BufferedReader(gzip.GzipFile(fileobj=file)) if frame[:2] == b"\x1f\x8b" else file, wanted, payloads)
            return
        left = _FRAME.unpack(frame)[7]
        at += _FRAME.size + left + 8
        inflate, data = zlib.decompressobj(-15), bytearray()
        while b"\r\n\r\n" not in data and left > 0 and (part := file.read(min(left, 4096))):
            data += inflate.decompress(part)
            left -= len(part)
        head, _, rest = bytes(data).partition(b"\r\n\r\n")
        headers = _parse(head)
        if wanted(headers):
            body = [rest]
            while payloads and left > 0 and (part := file.read(min(left, 1 << 16))):
                body.append(inflate.decompress(part))
                left -= len(part)
            yield headers, _payload(headers, b"".join(body)[:int(headers.get("content-length", 0))]) if payloads else None


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.payloads = options["path"], options.get("payloads", "true") == "true"
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        kinds = {EqualTo: "equal", In: "in", StringStartsWith: "starts", IsNotNull: "known"}
        for f in filters:
            if type(f) in kinds and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.tests.append((kinds[type(f)], HEADERS[f.attribute[0]].lower(), getattr(f, "value", None)))
            else:
                yield f

    def wanted(self, headers: dict[str, str]) -> bool:
        for kind, name, value in self.tests:
            have = headers.get(name)
            if have is None or kind == "equal" and have != value or kind == "in" and have not in value \
                    or kind == "starts" and not have.startswith(value):
                return False
        return True

    def partitions(self) -> list[Stretch]:
        store, path = _store(self.path)
        if store.get_file_info(f"{path}/{CONTENTS}").type == fs.FileType.File:
            with store.open_input_stream(f"{path}/{CONTENTS}") as file:
                cuts = json.loads(file.read())
        else:
            cuts = {i.path: [0] for i in store.get_file_info(fs.FileSelector(path, recursive=True)) if i.path.endswith((".warc.gz", ".warc"))}
            cuts = {name[len(path) + 1:]: c for name, c in cuts.items()}
        return [Stretch(name, a, b) for name, at in sorted(cuts.items()) for a, b in zip(at, [*at[1:], None])] or [Stretch("", 0, 0)]

    def read(self, partition: Stretch):
        if not partition.name:
            return
        store, path = _store(self.path)
        with store.open_input_file(f"{path}/{partition.name}") as raw:
            for headers, payload in records(io.BufferedReader(raw, 1 << 18), partition.start, partition.end, self.wanted, self.payloads):
                yield (*(headers.get(h.lower()) for h in HEADERS.values()), payload)


class WarcWriter(DataSourceArrowWriter):
    """Each task writes an archive of its own; the list of contents, written last, names those that count."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = _store(self.path)
        store.create_dir(path, recursive=True)
        name, date = f"{uuid.uuid4().hex}.warc.gz", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        at, cuts = 0, []
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            for batch in iterator:
                for k in range(batch.num_rows):
                    if not cuts or at - cuts[-1] >= STRETCH:
                        cuts.append(at)
                    at += file.write(data := pack(batch.slice(k, 1).to_pylist()[0], date)) or len(data)
        return Written(name if cuts else None, cuts)

    def commit(self, messages) -> None:
        store, path = _store(self.path)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{CONTENTS}") as file:
            file.write(json.dumps({m.name: m.cuts for m in messages if m and m.name}).encode())


class WarcDataSource(DataSource):
    """Format ``warc``.  Options: ``path``, and ``payloads`` (``false`` reads headers only)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite) -> WarcWriter:
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


#: Begins the record id of a page.
PAGE = "urn:page:"
#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 100


def archive_pages(pages: DataFrame, path: str, work: Workspace) -> None:
    """Write ``pages`` (page_id, url, html) to ``path``: each payload in full once, later ones as revisits.

    The page with the smallest id holds a payload that several share.  A null
    html is an empty payload.  Rows without an id are left out, and each row that
    repeats an id has a record of its own.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    shared = work.save(rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
                       .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    again = F.col("first").isNotNull() & (F.col("first") != F.col("page_id"))
    rows.join(shared, "digest", "left").select(
        F.concat(F.lit(PAGE), "page_id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(again, F.concat(F.lit(PAGE), "first")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), F.when(~again, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)


def archived_payloads(spark: SparkSession, path: str, work: Workspace) -> DataFrame:
    """Size and digest of every archived page's payload, taken from the record that holds it."""
    def page(column: str) -> Column:
        return F.substring_index(column, ":", -1).cast("bigint")

    read = spark.read.format("warc")
    full = work.save(read.load(path).where("record_type = 'response'").select(
        page("record_id").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")))
    again = work.save(read.option("payloads", "false").load(path).where("record_type = 'revisit'").select(
        page("record_id").alias("page_id"), page("refers_to").alias("refers_to"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest")))
    held = full.withColumnRenamed("page_id", "refers_to").distinct()
    return full.select("*", F.lit("response").alias("record_type"), F.lit(None).cast("bigint").alias("refers_to")).unionByName(
        again.join(held, ["refers_to", "payload_digest"]).withColumn("record_type", F.lit("revisit")))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages in WARC archives and report what reading them back gives for each page."""
    register(spark)
    work = Workspace(spark, "page_archive")
    archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), f"{work.path}/archive", work)
    return archived_payloads(spark, f"{work.path}/archive", work)
