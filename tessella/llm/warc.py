"""Read and write WARC web archives as a Spark data source.

``register(spark)`` adds the format ``warc``. A column named like a header field, in lower
case with ``_`` for ``-`` (``warc_type``, ``warc_target_uri``, ...), holds that field. Besides
these there are ``payload``, ``payload_length`` and ``payload_digest``.

Reading plans partitions over whole files. Conditions on header columns reach the reader:
it parses a record's header first and passes over the body of a record that fails one
of them, or whose payload no selected column needs. Archives that this module wrote keep the size
of every compressed record, so such a body is neither read nor decompressed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import datasource as ds
from pyspark.sql.types import LongType, StructType

SCHEMA = ("warc_record_id string, warc_type string, warc_target_uri string, warc_date string, warc_refers_to string, "
          "warc_payload_digest string, content_type string, payload_length long, payload_digest string, payload binary")
BODY_COLUMNS = {"payload", "payload_length", "payload_digest"}

FILE_BYTES = 1 << 30  # a task starts a new archive beyond this size
MIN_PART, MAX_PART = 4 << 20, 256 << 20  # compressed bytes that one reading task takes
BATCH_BYTES = 16 << 20
HEAD_BYTES = 1 << 12  # first read of a compressed record
SIZE_FIELD = b"TS"  # own gzip extra field: size of the compressed data that follows


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system and inner path of a local path or URI."""
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# ------------------------------------------------------------------ records


def _headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Fields by lower-case name; a line that starts with white space continues the one before."""
    out: dict[str, str] = {}
    name = ""
    for line in lines:
        text = line.decode("utf-8", "replace")
        if text[:1] in (" ", "\t") and name:
            out[name] += " " + text.strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.strip().lower()
            out[name] = value.strip()
    return out


def _plain(stream) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Records of uncompressed data. The body is read on call and else passed over."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at {stream.tell() - len(line)}")
        headers = _headers(iter(stream.readline, b"\r\n"))
        end = stream.tell() + int(headers["content-length"])
        yield headers, lambda: stream.read(end - stream.tell())
        stream.seek(end)


def _compressed(stream) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Records of gzip data, one member each. Members without a size are decompressed to find the next."""
    while (at := stream.tell(), head := stream.read(20))[1]:
        if head[3:4] != b"\4" or head[12:14] != SIZE_FIELD:
            stream.seek(at)
            yield from _plain(gzip.GzipFile(fileobj=stream))
            return
        end = at + 20 + struct.unpack("<I", head[16:20])[0] + 8
        inflate = zlib.decompressobj(-15)
        text = b""
        while b"\r\n\r\n" not in text:
            data = stream.read(min(HEAD_BYTES, end - 8 - stream.tell()))
            if not data:
                raise ValueError(f"no WARC record at {at}")
            text += inflate.decompress(data)
        lines, start = text.split(b"\r\n\r\n", 1)
        headers = _headers(lines.split(b"\r\n")[1:])
        yield headers, lambda: (start + inflate.decompress(stream.read(end - 8 - stream.tell())))[:int(headers["content-length"])]
        stream.seek(end)


def read_records(file) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Header fields of every record, with a function that reads its body."""
    stream = io.BufferedReader(file, 1 << 18)
    yield from (_compressed if stream.peek(2)[:2] == b"\x1f\x8b" else _plain)(stream)


def _payload(headers: dict[str, str], body: bytes) -> tuple[bytes | None, int]:
    """Payload and its full length. A revisit record states the length but holds no payload."""
    if not headers.get("content-type", "").startswith("application/http"):
        return body, len(body)
    lines, _, payload = body.partition(b"\r\n\r\n")
    if headers.get("warc-type") != "revisit":
        return payload, len(payload)
    return None, int(_headers(lines.split(b"\r\n")).get("content-length", 0))


def make_record(fields: dict[str, str], payload: bytes | None, level: int = 6) -> bytes:
    """One compressed record. Responses and revisits are HTTP messages; a revisit leaves its payload out."""
    payload = payload or b""
    kind = fields["WARC-Type"]
    if kind in ("response", "revisit"):
        fields = fields | {"Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": "sha1:" + digest(payload)}
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        block += b"" if kind == "revisit" else payload
    else:
        block = payload
    lines = [f"{name}: {_one_line(value)}\r\n" for name, value in (fields | {"Content-Length": str(len(block))}).items()]
    text = f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    data = deflate.compress(text) + deflate.flush()
    if len(data) >= 1 << 32:
        raise ValueError("a record has over 4 GB of compressed data")
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHI", 8, SIZE_FIELD, 4, len(data))
    return head + data + struct.pack("<II", zlib.crc32(text), len(text) & 0xFFFFFFFF)


def _one_line(value: str) -> str:
    """Control characters would end a header line; they are written as in a URL."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


# -------------------------------------------------------------- data source


@dataclass
class Files(ds.InputPartition):
    """Archives that one task reads."""

    paths: list[str]


@dataclass
class Written(ds.WriterCommitMessage):
    """Archives that one task wrote."""

    names: list[str]


def _test(condition: ds.Filter) -> Callable[[str | None], bool] | None:
    """The condition on a header field as a function, if the reader can apply it."""
    match condition:
        case ds.EqualTo(_, value):
            return lambda x: x == value
        case ds.In(_, values):
            return lambda x: x is not None and x in values
        case ds.IsNotNull():
            return lambda x: x is not None
        case ds.IsNull():
            return lambda x: x is None
        case ds.StringStartsWith(_, value):
            return lambda x: x is not None and x.startswith(value)
        case ds.StringEndsWith(_, value):
            return lambda x: x is not None and x.endswith(value)
        case ds.StringContains(_, value):
            return lambda x: x is not None and value in x
    return None


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path = path
        self.schema = schema
        self.tests: list[tuple[str, Callable]] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for condition in filters:
            column = condition.attribute[0] if len(getattr(condition, "attribute", ())) == 1 else None
            test = _test(condition)
            if test is None or column is None or column in BODY_COLUMNS or self.schema[column].dataType == LongType():
                yield condition
            else:
                self.tests.append((column.replace("_", "-"), test))

    def partitions(self) -> list[Files]:
        """Whole files, dealt into parts of about equal size."""
        system, inner = _file_system(self.path)
        if system.get_file_info(inner).type == pafs.FileType.File:
            return [Files([inner])]
        found = [f for f in system.get_file_info(pafs.FileSelector(inner))
                 if f.type == pafs.FileType.File and re.search(r"^[^._].*\.warc(\.gz)?$", f.base_name)]
        limit = min(MAX_PART, max(MIN_PART, sum(f.size for f in found) // 1000))
        parts, size = [Files([])], 0
        for file in sorted(found, key=lambda f: f.path):
            if parts[-1].paths and size + file.size > limit:
                parts.append(Files([]))
                size = 0
            parts[-1].paths.append(file.path)
            size += file.size
        return parts

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        names = self.schema.names
        kinds = [pa.binary() if n == "payload" else pa.int64() if self.schema[n].dataType == LongType() else pa.string() for n in names]
        make = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        system, _ = _file_system(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for headers, body in read_records(file):
                    if not all(test(headers.get(name)) for name, test in self.tests):
                        continue
                    row = self._row(headers, body, names, kinds)
                    rows.append(row)
                    size += 500 + sum(len(x) for x in row if isinstance(x, bytes))
                    if size >= BATCH_BYTES:
                        yield make(rows)
                        rows, size = [], 0
        if rows:
            yield make(rows)

    @staticmethod
    def _row(headers, body, names, kinds) -> list:
        own = {}
        if BODY_COLUMNS & set(names):
            payload, length = _payload(headers, body())
            stated = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
            own = {"payload": payload, "payload_length": length}
            if "payload_digest" in names:
                own["payload_digest"] = stated if payload is None else digest(payload)
        out = []
        for name, kind in zip(names, kinds):
            value = own[name] if name in own else headers.get(name.replace("_", "-"))
            out.append(int(value) if kind == pa.int64() and value is not None else value)
        return out


class WarcWriter(ds.DataSourceArrowWriter):
    """Tasks write into a folder of this run; only the archives of successful tasks are moved to the target."""

    def __init__(self, path: str, level: int):
        self.path = path
        self.level = level
        self.staging = f"_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, inner = _file_system(self.path)
        system.create_dir(f"{inner}/{self.staging}")
        names: list[str] = []
        out = None
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        try:
            for batch in iterator:
                fields = [(c, "-".join(w.upper() if w in ("warc", "id", "uri") else w.title() for w in c.split("_")))
                          for c in batch.schema.names if c not in BODY_COLUMNS]
                for k in range(len(batch)):
                    if out is None or out.tell() > FILE_BYTES:
                        if out is not None:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        out = system.open_output_stream(f"{inner}/{self.staging}/{names[-1]}", compression=None)
                        out.write(make_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": now,
                                               "WARC-Filename": names[-1], "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                    found = {field: value for column, field in fields if (value := batch.column(column)[k].as_py()) is not None}
                    out.write(make_record({"WARC-Date": now} | found, batch.column("payload")[k].as_py(), self.level))
        finally:
            if out is not None:
                out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, inner = _file_system(self.path)
        system.create_dir(inner)
        for message in messages:
            for name in message.names if message else ():
                system.move(f"{inner}/{self.staging}/{name}", f"{inner}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove this run's own staging folder, with what failed or repeated tasks left there."""
        system, inner = _file_system(self.path)
        if system.get_file_info(f"{inner}/{self.staging}").type == pafs.FileType.Directory:
            system.delete_dir(f"{inner}/{self.staging}")


class Warc(ds.DataSource):
    """Options: ``path``; ``level``, the compression level for writing (1 to 9, by default 6)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are never overwritten: append, or write to another folder")
        return WarcWriter(self.options["path"], int(self.options.get("level", 6)))


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let conditions reach Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(Warc)


# ------------------------------------------------------------------ copies


def find_revisits(records: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``(key, refers_to)`` for every record whose payload a record with a larger key also has.

    ``refers_to`` is the largest such key. Null payloads count as empty; payloads under
    ``least_bytes`` are never compared. Records with a null key are not compared either.
    Payloads meet as digests, so a group of copies of any size moves few bytes, and adaptive
    execution splits a large one.
    """
    data = F.coalesce(F.col(payload), F.lit("").cast(dict(records.dtypes)[payload]))
    seen = (records.where(F.col(key).isNotNull() & (F.octet_length(data) >= least_bytes))
            .select(F.col(key), F.unhex(F.sha1(data.cast("binary"))).alias("_digest")))
    last = seen.groupBy("_digest").agg(F.max(key).alias("refers_to"), F.min(key).alias("_first")).where("_first < refers_to")
    return seen.join(last, "_digest").where(F.col(key) < F.col("refers_to")).select(key, "refers_to").distinct()
