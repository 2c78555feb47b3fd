"""Web archives: WARC records in ZIP packages, written in parallel and read by byte ranges.

A package is written with two stored (uncompressed) members: ``archive/data.warc.gz``, a compressed
member per record, and ``indexes/index.cdxj``, a line per record with its place. Readers fetch the
directory at the end of the package, then all indexes, and then only the records' own bytes.
Archives that no index names are gone through from end to end."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.columns import stored
from tillcast.session import run_dir

ARCHIVES, INDEXES = "archive/", "indexes/"
DATA, INDEX = "data.warc.gz", "index.cdxj"
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"

Batches = Iterator[pa.RecordBatch]


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or path, and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, captured: str) -> bytes:
    """One record: a response with its payload, or a revisit of the page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": captured,
        "WARC-Target-URI": quote(url or "about:blank", safe=";/?:@&=+$,#%[]!*'()~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if first is not None:
        fields |= {"WARC-Profile": _IDENTICAL, "WARC-Refers-To": f"<{_PAGE}{first}>"}
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The fields of a record, the HTTP fields of its block, and the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")

    def fields(lines: bytes) -> dict[str, str]:
        return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}

    warc = fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _writer(folder: str, captured: str) -> Callable[[Batches], Batches]:
    def write(batches: Batches) -> Batches:
        path, lines, place = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
        store, name = open_store(path)
        store.create_dir(name.rpartition("/")[0])
        with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVES + DATA, "w", force_zip64=True) as data:
                for batch in batches:
                    for page_id, url, html, first in zip(*(column for column in batch.columns)):
                        page_id, first = page_id.as_py(), first.as_py()
                        record = gzip.compress(warc_record(page_id, url.as_py(), (html.as_py() or "").encode(), first, captured), 4, mtime=0)
                        data.write(record)
                        lines.append(json.dumps({"page": page_id, "filename": DATA, "offset": place, "length": len(record)}))
                        place += len(record)
            package.writestr(INDEXES + INDEX, "\n".join(lines))
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(lines)], pa.int64())], ["path", "records"])

    return write


def write_web_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as packages; returns their list (path, records).

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest
    page_id is a response and the others revisit it. Null html is an empty payload. A task that is
    run again writes a package of its own; the list names those of completed tasks only."""
    folder = folder or run_dir(pages.sparkSession, "corpus", f"archives-{uuid.uuid4().hex}")
    page = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    large = page.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_revisit_bytes)
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    revisits = page.join(firsts, "digest", "left").select("page_id", "url", "html", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("first"))
    return stored(revisits.mapInArrow(_writer(folder, captured), "path string, records long"), "archives")


@dataclass(frozen=True)
class Member:
    """A stored member of a package: where its bytes begin and how many there are."""

    start: int
    size: int


def list_members(file: pa.NativeFile) -> dict[str, Member]:
    """Read a package's directory, in the 64-bit form where it has one.

    Compressed members are left out, as their bytes cannot be read by range."""
    total = file.size()
    tail_start = max(0, total - 66_000)
    tail = file.read_at(total - tail_start, tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (record,) = struct.unpack_from("<Q", tail, end - 12)
        count, size, start = struct.unpack("<QQQ", file.read_at(24, record + 32))
    directory, at, members = file.read_at(size, start), 0, {}
    for _ in range(count):
        (method,) = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        (offset,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra, wide = directory[at + 46 + name_size : at + 46 + name_size + extra_size], b""
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            wide, extra = (extra[4 : 4 + length] if kind == 1 else wide), extra[4 + length :]
        # The 64-bit field lists only the values that do not fit their own fields.
        long_values = iter(struct.unpack(f"<{len(wide) // 8}Q", wide[: len(wide) // 8 * 8]))
        plain, packed, offset = (next(long_values) if v == 0xFFFFFFFF else v for v in (plain, packed, offset))
        if method == 0:
            local_name, local_extra = struct.unpack("<HH", file.read_at(4, offset + 26))
            members[name] = Member(offset + 30 + local_name + local_extra, plain)
        at += 46 + name_size + extra_size + comment_size
    return members


def _indexed(file: pa.NativeFile, index: Member) -> Iterator[tuple[str, int, int]]:
    """(archive, offset, length) of each line of an index, plain or compressed, that names a record."""
    data = file.read_at(index.size, index.start)
    for line in (gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data).decode().split("\n"):
        # Other tools put a search key and a time before the fields, and numbers in quotes.
        fields = json.loads(line[line.index("{") :]) if "{" in line else {}
        if {"filename", "offset", "length"} <= fields.keys():
            yield ARCHIVES + fields["filename"].removeprefix(ARCHIVES), int(fields["offset"]), int(fields["length"])


def _scanned(file: pa.NativeFile, archive: Member) -> Iterator[tuple[int, int]]:
    """(offset, length) of each compressed record of an archive."""
    first = at = 0
    unpack = zlib.decompressobj(31)
    while at < archive.size:
        data = file.read_at(min(1 << 16, archive.size - at), archive.start + at)
        unpack.decompress(data)
        at += len(data) - len(unpack.unused_data)
        if unpack.eof:
            yield first, at - first
            first, unpack = at, zlib.decompressobj(31)
    if first < at:
        raise ValueError("an archive ends within a record")


def list_records(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(start, length) in the package of every record of its archives, each once."""
    members = list_members(file)
    places: dict[str, set[tuple[int, int]]] = {name: set() for name in members if name.startswith(ARCHIVES) and not name.endswith("/")}
    for name, member in members.items():
        # An .idx member only points into a compressed index, which is read as a whole.
        if name.startswith(INDEXES) and not name.endswith((".idx", "/")):
            for archive, offset, length in _indexed(file, member):
                places[archive].add((offset, length))
    return sorted((members[name].start + offset, length) for name, found in places.items() for offset, length in found or _scanned(file, members[name]))


def _list_records(batches: Batches) -> Batches:
    for batch in batches:
        for path in batch.column(0).to_pylist():
            store, name = open_store(path)
            with store.open_input_file(name) as file:
                rows = list_records(file)
            columns = [pa.array([path] * len(rows), pa.string()), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(2))]
            yield pa.RecordBatch.from_arrays(columns, ["path", "start", "length"])


def _page_of(field: str | None) -> int | None:
    number = (field or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number else None


def _read_records(batches: Batches) -> Batches:
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    for whole in batches:
        for first in range(0, whole.num_rows, 512):
            rows, path, file = [], None, None
            for next_path, start, length in zip(*(c.to_pylist() for c in whole.slice(first, 512).columns)):
                if next_path != path:
                    path, (store, name) = next_path, open_store(next_path)
                    file = store.open_input_file(name)
                warc, http, payload = parse_record(gzip.decompress(file.read_at(length, start)))
                digest = warc["warc-payload-digest"].removeprefix("sha1:")
                revisit = warc["warc-type"] == "revisit"
                if not revisit and payload_digest(payload) != digest:
                    raise ValueError(f"damaged record at {start} of {path}")
                size, refers = int(http["content-length"]), _page_of(warc.get("warc-refers-to"))
                rows.append((_page_of(warc["warc-record-id"]), warc["warc-target-uri"], size, digest, warc["warc-type"], refers, None if revisit else payload))
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names)


def read_web_archives(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """The records of the packages listed in ``paths`` (path), one row each.

    page_id, url, payload_bytes and payload_digest (base32 SHA-1) of the full payload, record_type,
    refers_to (the page that a revisit repeats) and payload (null for revisits)."""
    places = paths.select("path").repartition("path").mapInArrow(_list_records, "path string, start long, length long")
    ranges = stored(places, "records").repartitionByRange("path", "start").sortWithinPartitions("path", "start")
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return ranges.mapInArrow(_read_records, schema)
