"""Web archives (WARC 1.1): a writer that stores equal payloads once, and a reader that survives damage.

The reader checks every record: gzip checksum, header form, block length,
closing blank lines and payload digest.  After a failed check it searches for
the next place that starts a sound gzip member or version line, goes on from
there, and reports the bytes between as a gap.  Archives are read as streams;
memory holds one record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_lookup
from ..session import fresh_run_dir
from ..sources.tables import read_table

LEAST_SHARED_BYTES = 0
_CHUNK = 1 << 20
_MOST_HEADER = 1 << 16
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_PAGE = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("file string, offset long, length long, problem string, record_type string, record_id string, uri string, "
          "refers_to string, payload_digest string, payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_value(text: str) -> str:
    """A value that stays on its header line."""
    return re.sub(r"[\x00-\x1f\x7f]+", " ", text).strip()


def build_record(record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One response record, or a revisit record without the payload if ``refers_to`` names an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {_header_value(uri)}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


class Damaged(Exception):
    """A record that fails a check."""


class _Window:
    """A stream's bytes from ``start`` on, read as needed."""

    def __init__(self, stream):
        self.stream, self.start, self.data, self.ended = stream, 0, bytearray(), False

    def fill(self, size: int) -> bool:
        """Have ``size`` bytes from ``start``, unless the stream ends before."""
        while len(self.data) < size and not self.ended:
            more = self.stream.read(max(_CHUNK, size - len(self.data)))
            self.ended = not more
            self.data += more
        return len(self.data) >= size

    def skip(self, size: int) -> None:
        del self.data[:size]
        self.start += size


def _fields(head: bytes) -> dict[str, str]:
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise Damaged("header line without a colon")
        fields[name.strip().lower()] = value.strip()
    return fields


def _plain(window: _Window, at: int) -> tuple[dict, bytes, int]:
    """The record at ``at`` of the window: header fields, block, and where it ends."""
    window.fill(at + _MOST_HEADER)
    if not _VERSION.match(window.data, at):
        raise Damaged("no version line")
    stop = window.data.find(b"\r\n\r\n", at, at + _MOST_HEADER)
    if stop < 0:
        raise Damaged("header without an end")
    fields = _fields(bytes(window.data[at:stop]))
    length = fields.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,15}", length):
        raise Damaged("no content length")
    first, last = stop + 4, stop + 4 + int(length)
    if not window.fill(last + 4):
        raise Damaged("cut short")
    if window.data[last:last + 4] != b"\r\n\r\n":
        raise Damaged("record does not end where its length says")
    return fields, bytes(window.data[first:last]), last + 4


class _Bytes:
    def __init__(self, data: bytes):
        self.data = data

    def read(self, size: int) -> bytes:
        out, self.data = self.data[:size], self.data[size:]
        return out


def _member(window: _Window, at: int) -> tuple[dict, bytes, int]:
    """The record in the gzip member at ``at``."""
    unzip, out, place = zlib.decompressobj(31), [], at
    try:
        while not unzip.eof:
            if not window.fill(place + 1):
                raise Damaged("cut short")
            piece = bytes(window.data[place:place + (1 << min(20, 14 + len(out)))])
            out.append(unzip.decompress(piece))
            place += len(piece) - len(unzip.unused_data)
            if len(out) == 1 and not b"WARC/1.".startswith(out[0][:7]) and not out[0].startswith(b"WARC/1."):
                raise Damaged("member is no record")
    except zlib.error as error:
        raise Damaged(f"gzip: {error}") from None
    body = b"".join(out)
    fields, block, end = _plain(_Window(_Bytes(body)), 0)
    if end != len(body):
        raise Damaged("member holds more than a record")
    return fields, block, place


def _checked(fields: dict, block: bytes) -> dict:
    """The record's columns; its payload must have the digest and length its headers give."""
    kind = fields.get("warc-type")
    if not kind or "warc-record-id" not in fields:
        raise Damaged("no type or id")
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        head, gap, payload = block.partition(b"\r\n\r\n")
        size = int(_fields(head).get("content-length", "0")) if gap and kind == "revisit" else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        payload = None
    elif digest and digest != payload_digest(payload):
        raise Damaged("payload digest differs")
    strip = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_type": kind, "record_id": strip("warc-record-id"), "uri": fields.get("warc-target-uri"),
            "refers_to": strip("warc-refers-to"), "payload_digest": digest or None, "payload_bytes": size,
            "payload": payload}


def read_records(stream) -> Iterator[dict]:
    """Records of one archive, plain or gzipped by record, and a row with ``problem`` for each gap.

    An empty archive has no rows; bytes that belong to no sound record are
    part of exactly one gap.
    """
    window, gap, problem = _Window(stream), None, None
    while window.fill(1):
        try:
            window.fill(3)
            fields, block, end = (_member if window.data.startswith(_MEMBER) else _plain)(window, 0)
            row = _checked(fields, block)
        except (Damaged, ValueError) as error:
            if gap is None:
                gap, problem = window.start, str(error)
            step = 1
            while True:  # to the next place that may start a record
                found = [i for i in (window.data.find(_MEMBER, step), window.data.find(b"WARC/1.", step)) if i >= 0]
                if found or window.ended:
                    break
                step = max(1, len(window.data) - 6)
                window.fill(len(window.data) + _CHUNK)
            window.skip(min(found, default=len(window.data)))
            continue
        if gap is not None:
            yield {"offset": gap, "length": window.start - gap, "problem": problem}
            gap = None
        yield {"offset": window.start, "length": end, **row}
        window.skip(end)
    if gap is not None:
        yield {"offset": gap, "length": window.start - gap, "problem": problem}


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", body: str = "html",
                   date: str = "2026-01-01T00:00:00Z", least_shared: int = LEAST_SHARED_BYTES,
                   files: int | None = None) -> DataFrame:
    """Write one gzipped record per page; returns the table of files (``file``, ``records``).

    Of pages with equal payloads of at least ``least_shared`` bytes the one
    with the smallest key is stored, the others refer to it.  Null bodies are
    empty, a null uri is blank.  Null keys are written as ``null`` and count
    as the largest; rows that share the smallest key are all stored.  Without
    ``files`` each task that reads pages writes one archive.
    """
    store, name = _store(f"{folder}/warc")
    store.create_dir(name, recursive=True)
    payload = F.coalesce(F.col(body).cast("binary"), F.lit(b""))
    number = F.col(key).cast("long")
    # what a page holds and which page it is, as one value without nulls
    held = F.concat_ws(" ", F.sha1(payload), F.coalesce(number.cast("string"), F.lit("null")))
    rows = pages.select(number.alias("key"), F.coalesce(F.col(uri), F.lit("")).alias("uri"), payload.alias("payload"),
                        held.alias("held"))
    digests = pages.filter(F.octet_length(payload) >= least_shared).select(
        number.alias("key"), held.alias("held"), F.sha1(payload).alias("sha"))
    shared = (digests.groupBy("sha").agg(F.min("key").alias("first"), F.count("*").alias("n"))
              .filter("n > 1 AND first IS NOT NULL").select("sha", "first"))
    # Payloads stay where they are read, unless the revisits are too many to send to all tasks.
    revisits = digests.join(shared, "sha").filter("key IS NULL OR key > first").select("held", "first").distinct()
    placed = join_lookup(rows, revisits, "held", "left").select("key", "uri", "payload", "first")
    if files:
        placed = placed.repartition(files)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, sink, count = f"{folder}/warc/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if sink is None and len(batch):
                target, name = _store(path)
                sink = target.open_output_stream(name, compression=None)
            for page, address, content, first in zip(*(c.to_pylist() for c in batch.columns)):
                record = build_record(_PAGE + ("null" if page is None else str(page)), address, date, content,
                                      None if first is None else f"{_PAGE}{first}")
                zipper = zlib.compressobj(1, wbits=31)
                sink.write(zipper.compress(record) + zipper.flush())
                count += 1
        if sink is not None:
            sink.close()
            yield pa.record_batch({"file": [path], "records": pa.array([count], pa.int64())})

    placed.mapInArrow(write, "file string, records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def read_archives(files: DataFrame, file: str = "file", with_payload: bool = True) -> DataFrame:
    """Read archives named in a table, each in a task of its own: records, and gaps with their ``problem``."""
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in (x.split() for x in RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, name = _store(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as stream:
                for row in read_records(stream):
                    size += len(row.get("payload") or b"") if with_payload else 0
                    rows.append({"file": path, **row} | ({} if with_payload else {"payload": None}))
                    if len(rows) >= 5000 or size > 4 * _CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    paths = files.select(file)
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages as archives, read them back, and list what each record holds."""
    files = write_archives(read_table(spark, data_dir, "pages"), fresh_run_dir(spark, "warc"))
    records = read_archives(files, with_payload=False).filter("problem IS NULL")
    page = lambda c: F.substring(c, len(_PAGE) + 1, 32).try_cast("long")
    return records.select(page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page(F.col("refers_to")).alias("refers_to"))
