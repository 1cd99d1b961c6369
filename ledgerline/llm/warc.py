"""Write pages to sharded WARC archives and read them back.

Records are sorted by URL and id over all tasks.  A task writes gzipped records to a
temporary name, rolls to a new file at a compressed size, and renames each finished
file to its task's and its own number.  The order is total, so a repeated task writes the
same files again.  The names that count are those in the manifest, a table that Spark
commits as a whole.  Headers, lengths and digests are made anew for every record.

Of pages with equal payloads of at least 1000 bytes the one with the largest id is a
response; the others are revisit records that refer to it and hold no payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import scratch_folder
from ledgerline.sources.tables import read_table

REVISIT_BYTES = 1000
ROLL_BYTES = 256 << 20
WRITE_BUFFER = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_FORM = re.compile(r"<urn:page:(-?\d*)>")

MANIFEST = "file string, n_records bigint, n_bytes bigint, first_id bigint, last_id bigint"
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, "
          "payload_bytes bigint, payload_digest string")


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                date: str) -> bytes:
    """One WARC record.  Control characters and spaces in a URL are percent-encoded;
    a page without a URL has no target header."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", _page_uri(page_id)), ("WARC-Date", date)]
    if url is not None:
        headers.append(("WARC-Target-URI", re.sub(
            r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    headers += [("WARC-Payload-Digest", _sha1(payload)), ("WARC-Block-Digest", _sha1(block))]
    if refers_to is not None:
        headers += [("WARC-Refers-To", _page_uri(refers_to)), ("WARC-Profile", PROFILE)]
    headers += [("Content-Type", "application/http;msgtype=response"),
                ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str,
           roll_bytes: int) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    task = TaskContext.get()
    done: list[tuple] = []
    out: IO[bytes] | None = None
    name, temporary, ids, written = "", "", [], 0

    def finish() -> None:
        out.close()
        store.move(f"{root}/{temporary}", f"{root}/{name}")
        done.append((name, len(ids), written, ids[0], ids[-1]))

    for batch in batches:
        for row in zip(*(batch.column(i) for i in range(4)), strict=True):
            page_id, url, payload, refers_to = (value.as_py() for value in row)
            if out is None:
                # A repeated task takes the place of what the first attempt finished.
                name = f"pages-{task.partitionId():06d}-{len(done):04d}.warc.gz"
                temporary = f".{name}.{task.taskAttemptId()}.tmp"
                out, ids, written = store.open_output_stream(
                    f"{root}/{temporary}", compression=None, buffer_size=WRITE_BUFFER), [], 0
            packer = zlib.compressobj(wbits=31)
            record = make_record(page_id, url, payload, refers_to, date)
            member = packer.compress(record) + packer.flush()
            out.write(member)
            ids.append(page_id)
            written += len(member)
            if written >= roll_bytes:
                finish()
                out = None
    if out is not None:
        finish()
    columns = list(zip(*done, strict=True)) or [[]] * 5
    yield pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
        ["file", "n_records", "n_bytes", "first_id", "last_id"])


def write_archives(pages: DataFrame, folder: str, date: str,
                   roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder``, which all
    executors must share, and return the committed manifest.

    ``date`` is the WARC-Date of all records.  A null page is an empty payload; other
    columns are ignored; rows that repeat an id are written each.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    payloads = payloads.withColumn(
        "digest", F.when(F.length("payload") >= REVISIT_BYTES, F.sha1("payload")))
    (payloads.filter("digest is not null").groupBy("digest")
     .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
     .filter("n > 1 and original is not null").select("digest", "original")
     .write.parquet(f"{folder}/_originals"))
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/data")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    (payloads.join(spark.read.parquet(f"{folder}/_originals"), "digest", "left")
     .select("page_id", "url", "payload", refers_to.alias("refers_to"))
     .repartitionByRange("url", "page_id").sortWithinPartitions("url", "page_id", "payload")
     .mapInArrow(lambda it: _write(it, f"{folder}/data", date, roll_bytes), MANIFEST)
     .write.parquet(f"{folder}/_manifest"))
    return spark.read.parquet(f"{folder}/_manifest")


def parse_records(stream: IO[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers['WARC-Record-ID']} is cut off")
        yield headers, block


def _page_id(uri: str | None) -> int | None:
    digits = ID_FORM.fullmatch(uri)[1] if uri else ""
    return int(digits) if digits else None


def _read(batches: Iterator[pa.RecordBatch], folder: str,
          with_payload: bool) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    if with_payload:
        schema = schema.append(pa.field("payload", pa.binary()))
    rows, held = [], 0
    for batch in batches:
        for name in batch.column(0).to_pylist():
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, \
                    gzip.open(raw) as stream:
                for headers, block in parse_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = headers["WARC-Payload-Digest"]
                    revisit = headers["WARC-Type"] == "revisit"
                    if not revisit and (size, digest) != (len(payload), _sha1(payload)):
                        raise ValueError(f"{headers['WARC-Record-ID']} is damaged")
                    rows.append((_page_id(headers["WARC-Record-ID"]),
                                 headers.get("WARC-Target-URI"), headers["WARC-Type"],
                                 _page_id(headers.get("WARC-Refers-To")), size,
                                 base64.b32decode(digest.removeprefix("sha1:")).hex(),
                                 None if revisit else payload)[:len(schema)])
                    held += len(payload) if with_payload else 200
                    if held >= WRITE_BUFFER:
                        yield _record_batch(rows, schema)
                        rows, held = [], 0
    yield _record_batch(rows, schema)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record of the manifest's files, with lengths and digests checked
    against the payloads.  A revisit has the length and digest of the full payload."""
    manifest = spark.read.parquet(f"{folder}/_manifest").select("file")
    files = max(1, manifest.count())
    return manifest.repartition(files).mapInArrow(
        lambda it: _read(it, f"{folder}/data", with_payload),
        RECORD + (", payload binary" if with_payload else ""))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list what they hold."""
    folder = scratch_folder(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), folder, "2024-01-01T00:00:00Z")
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
