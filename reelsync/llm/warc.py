"""WARC archives of web pages with an index that comes first.

Writing returns the index: archive, offset, length, URL and digest of every
record. Reading takes any selection of index rows, sorts them by position and
joins neighbouring byte ranges into few large reads. Records are separate gzip
members, so each can be read alone and the archives stay valid ``.warc.gz`` files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsync.llm.frames import batch_of, ddl, stored
from reelsync.session import new_run_dir

ARCHIVE_BYTES = 1 << 30
MAX_GAP, MAX_READ = 1 << 16, 8 << 20
INDEX = {"page_id": "bigint", "url": "string", "archive": "string", "offset": "bigint", "length": "bigint",
         "digest": "string"}
RECORDS = {"page_id": "bigint", "url": "string", "record_type": "string", "refers_to": "bigint",
           "payload_bytes": "bigint", "payload_digest": "string", "payload": "binary"}


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit of the record of ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + digest_of(payload),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def full_path(spark: SparkSession, folder: str) -> str:
    """The folder with its scheme and host, resolved as Spark resolves its own paths."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full path, and the path in it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive all pages and return the stored index, one row per page.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest page_id becomes a response and the others revisit it. A null
    html is an empty payload; a page without an id is a response. Every task
    writes archives of its own, named anew for each attempt, and only those of
    the attempt that succeeded are in the index. ``folder`` defaults to a new
    one in the shared work folder; it is resolved as Spark resolves paths, and
    for ``s3a://`` the executors need credentials from their environment.
    Repeated rows get a record each, an empty table an empty index. Columns other than page_id, url and html
    are ignored.
    """
    folder = full_path(pages.sparkSession, folder or new_run_dir(pages.sparkSession, "warc"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keys = pages.select("page_id", F.sha1("payload").alias("sum"), F.length("payload").alias("size"))
    keys = keys.where((F.col("size") >= min_revisit_bytes) & F.col("page_id").isNotNull())
    first = keys.groupBy("sum").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = (keys.join(first, "sum").where("page_id > refers_to")
                .select(F.col("page_id").alias("revisit_id"), "sum", "refers_to").distinct())
    planned = pages.join(stored(revisits, "revisits"), F.expr("page_id = revisit_id and sha1(payload) = sum"), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        store.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                data = packer.compress(record(page_id, url, payload, refers_to, date)) + packer.flush()
                out.write(data)
                rows.append((page_id, url, name, offset, len(data), digest_of(payload)))
                offset += len(data)
            yield batch_of(rows, INDEX)
        if out:
            out.close()

    index = planned.select("page_id", "url", "payload", "refers_to").mapInArrow(write, ddl(INDEX))
    return stored(index.withColumn("archive", F.concat(F.lit(folder + "/"), "archive")), "index")


def read_records(index: DataFrame) -> DataFrame:
    """The records of the selected index rows: type, reference, payload, its size and digest.

    A revisit has an empty payload, but the size and digest of the full one. A
    response whose payload does not have the digest on record raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            at = 0
            while at < len(rows):
                first = last = rows[at]
                upto = at + 1
                while (upto < len(rows) and rows[upto]["archive"] == first["archive"]
                       and rows[upto]["offset"] - last["offset"] - last["length"] <= MAX_GAP
                       and rows[upto]["offset"] + rows[upto]["length"] - first["offset"] <= MAX_READ):
                    last = rows[upto]
                    upto += 1
                store, path = opened(first["archive"])
                with store.open_input_file(path) as source:
                    data = source.read_at(last["offset"] + last["length"] - first["offset"], first["offset"])
                found = []
                for row in rows[at:upto]:
                    begin = row["offset"] - first["offset"]
                    fields, http, payload = parsed(zlib.decompress(data[begin:begin + row["length"]], 31))
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    refers_to = fields.get("WARC-Refers-To")
                    if refers_to is None and digest_of(payload) != digest:
                        raise ValueError(f"damaged record at {row['archive']}:{row['offset']}")
                    found.append((row["page_id"], row["url"], fields["WARC-Type"],
                                  int(refers_to.strip("<>").rpartition(":")[2]) if refers_to else None,
                                  int(http["Content-Length"]), digest, payload))
                yield batch_of(found, RECORDS)
                at = upto

    return (index.select(*INDEX).repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInArrow(read, ddl(RECORDS)))
