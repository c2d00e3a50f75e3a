"""Web archives: writing pages as WARC records, and reading archives record by record.

Each record is a gzip member of its own. A page whose payload another page already has becomes a
revisit record, which keeps the HTTP headers and names the response that holds the payload. The reader
goes through an archive in order and holds only a small buffer: it decompresses step by step, takes each
record's length from its headers, and recomputes the digests. Damaged or cut archives raise an error.

A null payload is empty. Repeated rows (same page, same payload) are each written alike. A page without an
id is always a response, and no other page refers to it.
"""

from __future__ import annotations

import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.components import sized, stored
from cinder.llm.shared import create_file, open_file
from cinder.llm.tables import read_table
from cinder.session import work_path

CHUNK = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"

ARCHIVE_TYPE = "path string, records long"
RECORD_TYPE = ("page_id long, url string, payload_bytes long, payload_digest string, "
               "record_type string, refers_to long")


def _digest(hashed: bytes) -> str:
    return b32encode(hashed).decode()


def build_record(page_id: int | None, url: str, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One record as a gzip member; with ``refers_to`` it is a revisit without the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    kind = "response" if refers_to is None else "revisit"
    uri = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)
    name = "" if page_id is None else page_id
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{PAGE_URN}{name}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{_digest(sha1(payload).digest())}",
             f"WARC-Block-Digest: sha1:{_digest(sha1(block).digest())}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head = "\r\n".join(["WARC/1.1", *lines]) + "\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Member:
    """The decompressed bytes of one gzip member, read from a file in steps."""

    def __init__(self, file: BinaryIO, rest: bytes):
        self.file, self.rest, self.ready = file, rest, b""
        self.unpack = zlib.decompressobj(31)

    def more(self) -> bool:
        """Decompress another step; False at the end of the member."""
        while not self.unpack.eof:
            source = self.unpack.unconsumed_tail or self.rest or self.file.read(CHUNK)
            self.rest = b""
            if not source:
                raise ValueError("the archive ends within a record")
            step = self.unpack.decompress(source, CHUNK)
            if step:
                self.ready += step
                return True
        return False

    def head(self) -> list[str]:
        """The lines up to the next empty line."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise ValueError("a record has no end of headers")
        lines, self.ready = self.ready[:end].decode().split("\r\n"), self.ready[end + 4:]
        return lines

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in steps."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its stated length")
            step, self.ready = self.ready[:size], self.ready[size:]
            size -= len(step)
            yield step


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Records of an archive in order, each checked against its stated lengths and digests."""
    rest = file.read(CHUNK)
    while rest:
        member = _Member(file, rest)
        version, *lines = member.head()
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = _fields(lines)
        whole, body = sha1(), sha1()
        http, http_lines, stored = b"", None, 0
        for step in member.take(int(fields["content-length"])):
            whole.update(step)
            if http_lines is None:
                http += step
                end = http.find(b"\r\n\r\n")
                if end < 0:
                    continue
                http_lines, step = http[:end].decode().split("\r\n")[1:], http[end + 4:]
            body.update(step)
            stored += len(step)
        if b"".join(member.take(4)) != b"\r\n\r\n" or member.ready or member.more():
            raise ValueError("a record goes on beyond its stated length")
        stated = int(_fields(http_lines or [])["content-length"])
        payload_digest = fields["warc-payload-digest"].removeprefix("sha1:")
        is_response = fields["warc-type"] == "response"
        if fields["warc-block-digest"] != f"sha1:{_digest(whole.digest())}" or (
                is_response and (payload_digest != _digest(body.digest()) or stored != stated)):
            raise ValueError(f"wrong digest or length in {fields['warc-record-id']}")
        refers_to = fields.get("warc-refers-to")
        name = fields["warc-record-id"][1:-1].removeprefix(PAGE_URN)
        yield {"page_id": int(name) if name else None,
               "url": fields["warc-target-uri"], "payload_bytes": stated, "payload_digest": payload_digest,
               "record_type": fields["warc-type"],
               "refers_to": int(refers_to[1:-1].removeprefix(PAGE_URN)) if refers_to else None}
        rest = member.unpack.unused_data or file.read(CHUNK)


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every page (page_id, url, html) below ``folder``; returns the list of archives.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the smallest page_id is the response.
    Payloads are compared by their digests alone, so the pages themselves stay where they are read unless
    there are more revisits than fit a broadcast; then they are dealt by page_id.
    Each attempt of a task writes its own archive, and the list names those of finished tasks.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url"), F.lit("")).alias("url"),
                          payload.alias("html"), F.sha1(payload.cast("binary")).alias("payload_key"))
    digests = stored(hashed.where(F.octet_length("html") >= min_revisit_bytes)
                     .select("page_id", "payload_key"), "payload-digests")
    firsts = (digests.groupBy("payload_key").agg(F.min("page_id").alias("first_page"), F.count("*").alias("pages"))
              .where("pages > 1").select("payload_key", "first_page"))
    revisits = stored(digests.join(sized(firsts), "payload_key").where("page_id <> first_page").distinct(), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/warc/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        records = 0
        with create_file(path) as out:
            for batch in batches:
                for page_id, url, html, first in zip(*batch.columns):
                    page_id, first = page_id.as_py(), first.as_py()
                    out.write(build_record(page_id, url.as_py(), html.as_buffer().to_pybytes(), date,
                                           first))
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    (hashed.join(sized(revisits), ["page_id", "payload_key"], "left").select("page_id", "url", "html", "first_page")
     .mapInArrow(write, ARCHIVE_TYPE).where("records > 0").write.parquet(f"{folder}/archives"))
    return pages.sparkSession.read.schema(ARCHIVE_TYPE).parquet(f"{folder}/archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """A row per record of the listed archives; one task reads an archive."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({x.split()[0]: {"long": pa.int64(), "string": pa.string()}[x.split()[1]]
                            for x in RECORD_TYPE.split(", ")})
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_file(path) as file:
                    yield pa.RecordBatch.from_pylist(list(read_records(file)), schema)

    count = max(archives.count(), 1)
    return archives.select("path").coalesce(1).repartition(count).mapInArrow(read, RECORD_TYPE)


def archived_pages(spark: SparkSession, data_dir: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages, then list every record as read back."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages"), work_path(spark, "warc"), date))
