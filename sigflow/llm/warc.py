"""Web archives: WARC records packaged in ZIP files, and a reader that fetches single records from them.

A package holds `archive/data.warc.gz`, one gzip member a record, and
`indexes/index.cdxj`, a line for each record with its place.  Both are stored
without further compression, so a record can be read where it lies.
"""

from __future__ import annotations

import base64
import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigflow.llm.common import saved, small_side

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ROWS, _BYTES = 1024, 8 << 20


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """`page_id, url, payload, digest, refers_to`: equal payloads refer to the page with the largest page_id.

    Payloads under `least_bytes` stand for themselves.  Rows that repeat the
    largest page_id do too; a null page_id counts as the smallest.
    """
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    copies = saved(payloads.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "latest"), "copies")
    return payloads.join(small_side(copies, 100), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest")).alias("refers_to"))


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    body = b"" if refers_to is not None else _HTTP + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(), "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI, and the path there; Spark's name `s3a` stands for S3."""
    return fs.FileSystem.from_uri("s3:" + uri[4:] if uri.startswith("s3a:") else uri)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of `with_revisits` to packages in `folder`, a URI that every executor reaches; return `archive, records`.

    Each task writes one package under a new name and reports it when it is
    complete, so packages of failed tasks are never listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, root = located(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        target, path = located(f"{folder}/pages-{uuid.uuid4().hex}.wacz")
        index, offset = [], 0
        with target.open_output_stream(path) as stream, zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                for batch in (b for group in ([first], batches) for b in group):
                    for row in zip(*(batch.column(i) for i in range(5))):
                        page_id, *rest = (v.as_py() for v in row)
                        record = gzip.compress(warc_record(page_id, *rest, date), 6, mtime=0)
                        data.write(record)
                        index.append(json.dumps({"page_id": page_id, "offset": offset, "length": len(record)}))
                        offset += len(record)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"archive": [path if "://" not in folder else f"{folder.rstrip('/')}/{path.rpartition('/')[2]}"],
                                          "records": pa.array([len(index)], pa.int64())})

    return saved(records.mapInArrow(write, "archive string, records long"), "archives")


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the stored members of a ZIP file begin and how long they are, from its central directory."""
    size = file.size()
    tail_at = max(0, size - 65_600)
    file.seek(tail_at)
    tail = file.read()
    end = tail.rindex(b"PK\x05\x06")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, at):  # the 64-bit directory end has the true figures
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, at = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(at)
    directory, found, i = file.read(length), {}, 0
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_comment, start = struct.unpack_from("<10xH8xIIHHH8xI", directory, i)
        name = directory[i + 46:i + 46 + n_name].decode()
        extra, j = directory[i + 46 + n_name:i + 46 + n_name + n_extra], 0
        while j + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, j)
            if kind == 1:  # 64-bit values, only for the fields that are full
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, j + 4))
                full, packed, start = (next(values) if v == 0xFFFFFFFF else v for v in (full, packed, start))
            j += 4 + n
        if method == 0:
            file.seek(start + 26)
            found[name] = start + 30 + sum(struct.unpack("<HH", file.read(4))), full
        i += 46 + n_name + n_extra + n_comment
    return found


def read_record(file: pa.NativeFile, at: int, length: int) -> tuple[dict[str, str], bytes]:
    """The fields and the payload of the one record at this place."""
    file.seek(at)
    head, _, rest = gzip.decompress(file.read(length)).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the packages listed in `archive`: `page_id, record_type, refers_to, payload_bytes, payload_digest, payload`.

    The payload is null for revisits; its length and digest are those of the
    full payload in either case.  One task reads one package, a few records at a time.
    """
    schema = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    types = {"page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "payload": pa.binary()}
    number = lambda name: int(name[len("<urn:page:"):-1] or 0) if name and name != "<urn:page:>" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))
        for uri in (v.as_py() for b in batches for v in b.column(0)):
            store, path = located(uri)
            with store.open_input_file(path) as file:
                members, rows, size = stored_members(file), [], 0
                start, length = members[INDEX]
                file.seek(start)
                for line in file.read(length).splitlines():
                    place = json.loads(line)
                    fields, payload = read_record(file, members[DATA][0] + place["offset"], place["length"])
                    kind = fields["WARC-Type"]
                    rows.append((number(fields["WARC-Record-ID"]), kind, number(fields.get("WARC-Refers-To")), int(fields["WARC-Payload-Length"]),
                                 base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(), payload if kind == "response" else None))
                    size += len(payload)
                    if len(rows) >= _ROWS or size >= _BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, schema)
