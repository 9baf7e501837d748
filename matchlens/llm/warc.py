"""Convert legacy ARC archives to WARC, write WARC archives and read them back.

An ARC file opens with a version block whose second line names the format version.
Version 1 records have five header fields, version 2 records ten; in both the last
one declares the length of the block that follows. The converter derives from them
what WARC wants: a stable record id, an ISO timestamp, a record type and digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from matchlens.llm.common import stored

#: Fields of a record's header line, by the version in the archive's second line.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"],
}
RECORD_END = "\r\n\r\n"


class ArcRecord(NamedTuple):
    url: str
    ip: str
    date: str
    type: str
    block: bytes


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """Records of one uncompressed ARC file, version block left out.

    A header line with the wrong number of fields or a length that overruns the
    file raises ``ValueError``: a wrong length would misread all that follows.
    """
    position, fields = 0, None
    while position < len(data):
        if data[position:position + 1] == b"\n":  # records are set apart by a line break
            position += 1
            continue
        end = data.find(b"\n", position)
        line = data[position:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        length = int(line[-1]) if end >= 0 and line[-1].isdigit() else -1
        block = data[end + 1:end + 1 + length]
        if length < 0 or len(block) < length:
            raise ValueError(f"no valid length in the ARC header at byte {position}")
        position = end + 1 + length
        if line[0].startswith("filedesc:"):
            version = block.split(b" ", 1)[0].decode("ascii", "replace")
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        if fields is None or len(line) != len(fields):
            raise ValueError(f"ARC header at byte {end} does not fit its archive's version")
        found = dict(zip(fields, line))
        yield ArcRecord(found["url"], found["ip"], found["date"], found["type"], block)


def write_arc(records: list[ArcRecord], version: str = "1") -> bytes:
    """One ARC file with a version block; the counterpart of ``read_arc``."""
    names = {"1": "URL IP-address Archive-date Content-type Archive-length",
             "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
    about = f"{version} 0 archive\n{names[version]}\n".encode()
    parts = [f"filedesc://pages.arc 0.0.0.0 19960101000000 text/plain "
             f"{'200 - - 0 pages.arc ' if version == '2' else ''}{len(about)}\n".encode(), about]
    for r in records:
        middle = "200 - - 0 pages.arc " if version == "2" else ""
        parts += [b"\n", f"{r.url} {r.ip} {r.date} {r.type} {middle}{len(r.block)}\n".encode(), r.block]
    return b"".join(parts)


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response; the whole block if it is none."""
    head, gap, body = block.partition(b"\r\n\r\n")
    return body if gap and head.startswith(b"HTTP/") else block


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class WarcFields(NamedTuple):
    """What the converter derives from one ARC record."""

    record_id: str
    url: str
    date: str
    payload_digest: str
    head: bytes
    payload: bytes


def convert_record(record: ArcRecord) -> WarcFields:
    """Synthesise WARC fields. The id depends on url, date and digest only, so reruns agree."""
    payload = http_payload(record.block)
    digest = payload_digest(payload)
    d = (record.date + "00000000000000")[:14]
    name = f"{record.url} {record.date} {digest} {len(record.block)} {record.block[:512]!r}"
    return WarcFields(f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}", record.url,
                      f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z", digest,
                      record.block[: len(record.block) - len(payload)], payload)


CONVERTED = ("record_id string, url string, date string, payload_digest string, head binary, payload binary")
_CONVERTED_ARROW = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("date", pa.string()),
                              ("payload_digest", pa.string()), ("head", pa.binary()), ("payload", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(schema.names, map(list, zip(*rows)))), schema=schema)


def _inflate(data: bytes) -> bytes:
    """Undo gzip, one member after another; other data stays as it is."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) if parts else data


def convert_arc(archives: DataFrame, content: str = "content") -> DataFrame:
    """Convert ARC files (a binary column, as ``binaryFile`` reads them) to WARC fields.

    One row per archived response. Null or empty files hold none. Gzipped files are
    unpacked. A malformed header fails the job.
    """
    def convert(batches):
        for batch in batches:
            for data in batch.column(0):  # one archive at a time
                rows = [convert_record(r) for r in read_arc(_inflate(data.as_py() or b""))]
                if rows:
                    yield _batch(rows, _CONVERTED_ARROW)

    return archives.select(content).mapInArrow(convert, CONVERTED)


def mark_revisits(records: DataFrame, order: str, min_bytes: int = 0) -> DataFrame:
    """Give each record its type: of equal payloads, that with the largest ``order`` is the response.

    Adds ``record_type`` and, for revisits, ``refers_to`` (the response's record id).
    Payloads under ``min_bytes`` are always responses. Only ids and digests are
    grouped, and grouping keeps one row per digest and task before the shuffle.
    """
    narrow = records.select("payload_digest", F.struct(order, "record_id").alias("_last"))
    chosen = narrow.groupBy("payload_digest").agg(F.max("_last").alias("_last"), F.count("*").alias("_n"))
    chosen = stored(chosen.where("_n > 1").select("payload_digest", F.col("_last.record_id").alias("_response")), "warc-responses")
    revisit = (F.col("_response") != F.col("record_id")) & (F.length("payload") >= min_bytes)
    return (records.join(chosen, "payload_digest", "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("_response"))).drop("_response"))


def warc_text(typed: DataFrame) -> Column:
    """A WARC/1.1 record, without its closing blank lines. A revisit keeps the HTTP head only.

    The column is a string only because text files are written from strings; the
    casts keep every byte, so payloads need not be valid UTF-8.
    """
    is_revisit = F.col("record_type") == "revisit"
    body = F.when(is_revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    length = F.length("head") + F.when(is_revisit, 0).otherwise(F.length("payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(is_revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers_to"), F.lit(">"))),
                                    line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", length),
        F.lit("\r\n"), F.col("head").cast("string"), body)


def write_warc(typed: DataFrame, path: str, max_records: int = 5000) -> None:
    """Write gzipped WARC archives under ``path``, rolled over after ``max_records`` records."""
    (typed.select(warc_text(typed).alias("value")).write.option("lineSep", RECORD_END)
     .option("compression", "gzip").option("maxRecordsPerFile", max_records).text(path))


class _Stream:
    """Unpacks a gzipped archive piece by piece, so that one record at a time is in memory."""

    def __init__(self, data: bytes, piece: int = 1 << 20):
        self.data, self.at, self.piece, self.ready = memoryview(data), 0, piece, bytearray()
        self.unpack = zlib.decompressobj(31) if data[:2] == b"\x1f\x8b" else None

    def more(self) -> bool:
        if self.at >= len(self.data):
            return False
        chunk, self.at = self.data[self.at:self.at + self.piece], self.at + self.piece
        while self.unpack and chunk:
            self.ready += self.unpack.decompress(chunk)
            chunk = self.unpack.unused_data
            self.unpack = zlib.decompressobj(31) if self.unpack.eof else self.unpack
        self.ready += b"" if self.unpack else chunk
        return True

    def take(self, count: int) -> bytes:
        while len(self.ready) < count:
            if not self.more():
                raise ValueError("a WARC record is cut short")
        out = bytes(self.ready[:count])
        del self.ready[:count]
        return out

    def until(self, mark: bytes) -> bytes | None:
        seen = 0
        while (end := self.ready.find(mark, max(0, seen - len(mark)))) < 0:
            seen = len(self.ready)
            if not self.more():
                if self.ready.strip():
                    raise ValueError("a WARC header is cut short")
                return None
        return self.take(end + len(mark))


def read_warc_bytes(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, by the declared lengths."""
    stream = _Stream(data)
    while (header := stream.until(b"\r\n\r\n")) is not None:
        lines = header.decode("utf-8").strip().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
        fields = dict(x.split(": ", 1) for x in lines[1:])
        block = stream.take(int(fields["Content-Length"]))
        stream.take(len(RECORD_END))
        yield fields, block


READ = ("record_id string, record_type string, refers_to string, url string, date string, payload_digest string, "
        "payload_bytes long, head binary, payload binary")
_READ_ARROW = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                         for c in READ.split(", ")])


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read WARC archives: one row per record, ``payload`` null for revisits or if not asked for.

    A response whose payload does not have the stated digest fails the job.
    ``payload_bytes`` of a revisit is the length in its stored HTTP head.
    """
    def read(batches):
        for batch in batches:
            for data in batch.column(0):
                rows = []
                for fields, block in read_warc_bytes(data.as_py()):
                    body = http_payload(block)
                    head = block[: len(block) - len(body)]
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and payload_digest(body) != digest:
                        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                    stated = re.search(rb"(?im)^content-length: *(\d+)", head)
                    size = int(stated[1]) if revisit and stated else len(body)
                    refers = fields.get("WARC-Refers-To")
                    rows.append((fields["WARC-Record-ID"].strip("<>"), fields["WARC-Type"], refers and refers.strip("<>"),
                                 fields["WARC-Target-URI"], fields["WARC-Date"], digest, size, head,
                                 body if payloads and not revisit else None))
                    if len(rows) == 256:
                        yield _batch(rows, _READ_ARROW)
                        rows = []
                if rows:
                    yield _batch(rows, _READ_ARROW)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, READ)


def pages_to_arc(pages: DataFrame) -> DataFrame:
    """Wrap each crawled page (``page_id``, ``url``, ``html``) in a one-record ARC file.

    The HTTP head carries the page id and the payload's length. Null html is an
    empty payload; a null or empty url becomes ``about:blank`` and white space in a
    url is percent-encoded, since it would break the header line.
    """
    url = F.coalesce(F.nullif(F.trim("url"), F.lit("")), F.lit("about:blank"))
    return (pages.select("page_id", F.regexp_replace(url, r"\s", "%20").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
            .mapInArrow(_wrap_pages, "content binary"))


def _wrap_pages(batches):
    for batch in batches:
        files = []
        for page_id, url, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
            payload = html.encode("utf-8")
            head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n"
                    f"X-Page-Id: {'' if page_id is None else page_id}\r\n\r\n").encode()
            files.append(write_arc([ArcRecord(url, "0.0.0.0", "20000101000000", "text/html", head + payload)]))
        yield pa.RecordBatch.from_pydict({"content": files}, schema=pa.schema([("content", pa.binary())]))


def page_id_of(head: Column) -> Column:
    """The page id in a stored HTTP head; null if it has none."""
    return F.nullif(F.regexp_extract(head.cast("string"), r"X-Page-Id: (-?\d*)", 1), F.lit("")).cast("long")
