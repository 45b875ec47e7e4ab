"""Web pages as WARC records in ZIP archives, written and read in parallel.

Each archive holds ``archive/data.warc.gz``, one gzip member a record, and
``indexes/index.jsonl``, each record's place. Both are stored, not compressed
again, so a reader takes the places from the index and reads records by range
without unpacking the archive. A folder's ``archives`` table lists the finished
archives; what a lost task leaves behind is in no list and is never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import json
import uuid
import zipfile
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrkit.llm.zip_members import data_offset, list_members
from ctrkit.operators.joins import checked_broadcast

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
ARCHIVE_BYTES = 128 << 20  # an archive ends with the record that reaches this
READ_BYTES = 4 << 20  # records are fetched, and passed on, about so many bytes at a time
MIN_REVISIT_BYTES = 1000
URL_CHARACTERS = "".join(map(chr, range(33, 127)))
RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary())])


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if not uri.startswith("file://") else uri)


def with_first_copies(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Adds ``_refers_to`` to (_id, _digest, _payload): the largest id among equal
    payloads of ``min_bytes`` at least, if that is another row's."""
    copies = (pages.where(F.octet_length("_payload") >= min_bytes).groupBy(F.col("_digest").alias("_of"))
              .agg(F.max("_id").alias("_last"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    return (pages.join(checked_broadcast(copies), F.col("_digest") == F.col("_of"), "left")
            .withColumn("_refers_to", F.expr("if(_id <=> _last, null, _last)")).drop("_of", "_last"))


def _record(record_id: str | None, url: str | None, digest: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
             f"WARC-Record-ID: <urn:page:{record_id or ''}>", f"WARC-Date: {date}",
             "Content-Type: application/http; msgtype=response",
             "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
             f"Content-Length: {len(head) + (0 if refers_to else len(payload))}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=URL_CHARACTERS)}")
    if refers_to:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return b"".join(["\r\n".join(lines).encode(), b"\r\n\r\n", head, b"" if refers_to else payload, b"\r\n\r\n"])


def _write_archive(folder: str, records) -> tuple[str, int]:
    """Writes records to a new archive until it is full; its path and their number."""
    system, path = _file_system(folder)
    name, places, at = f"pages-{uuid.uuid4().hex}.wacz", [], 0
    with system.open_output_stream(f"{path}/{name}") as stream, zipfile.ZipFile(stream, "w") as archive:
        with archive.open(DATA, "w", force_zip64=True) as data:
            for record_id, record in records:
                packed = gzip.compress(record, 6, mtime=0)
                data.write(packed)
                places.append(json.dumps({"id": record_id, "offset": at, "length": len(packed)}))
                at += len(packed)
                if at >= ARCHIVE_BYTES:
                    break
        archive.writestr(INDEX, "\n".join(places))
    return f"{folder}/{name}", len(places)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Writes a record for each row to archives in a new folder that Spark and every
    machine can reach by one URI.

    Null payloads count as empty. Of rows with equal payloads of 1,000 bytes or
    more, those with the largest id are responses and the others revisits without a
    payload. Rows with equal ids are written each; a null id stays null. In urls,
    blanks and characters outside ASCII are percent-encoded. An empty table gives a
    folder without archives; other columns are not read.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = with_first_copies(pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"),
                                          payload.alias("_payload"), F.sha1(payload).alias("_digest")))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)

    def run(batches):
        records = ((record_id.as_py(), _record(record_id.as_py(), url.as_py(), digest.as_py(), payload.as_py(),
                                               refers_to.as_py(), date))
                   for batch in batches for record_id, url, digest, payload, refers_to in zip(*batch.columns))
        for first in records:
            name, n = _write_archive(folder, _chain(first, records))
            yield pa.RecordBatch.from_pylist([{"path": name, "n_records": n}])

    (rows.select(F.col("_id").cast("string"), "_url", "_digest", "_payload", F.col("_refers_to").cast("string"))
     .mapInArrow(run, "path string, n_records bigint").write.parquet(f"{folder}/archives"))


def _chain(first, rest):
    yield first
    yield from rest


def _parse(record: bytes) -> dict:
    """A row of the records table from an unpacked record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {name.lower(): value.strip() for name, _, value in
              (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    block = block[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    revisit = fields["warc-type"] == "revisit"
    if not revisit and len(payload) != size:
        raise ValueError(f"{fields['warc-record-id']}: {len(payload)} of {size} bytes")

    def page(name):
        return fields.get(name, "")[len("<urn:page:"):-1] or None

    return {"record_id": page("warc-record-id"), "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"),
            "url": fields.get("warc-target-uri"), "payload_bytes": size, "payload": None if revisit else payload,
            "payload_digest": base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()}


def read_archive(file):
    """The records of an archive, some at a time, by range reads at the places its index gives."""
    members = list_members(file)
    places = [json.loads(line) for line in
              file.read_at(members[INDEX].size, data_offset(file, members[INDEX])).decode().splitlines()]
    start, i = data_offset(file, members[DATA]), 0
    while i < len(places):
        first, stop = places[i]["offset"], i
        while stop < len(places) and (stop == i or places[stop]["offset"] + places[stop]["length"] <= first + READ_BYTES):
            stop += 1
        data = file.read_at(places[stop - 1]["offset"] + places[stop - 1]["length"] - first, start + first)
        rows, size = [], 0
        for place in places[i:stop]:
            at = place["offset"] - first
            rows.append(_parse(gzip.decompress(data[at:at + place["length"]])))
            size += len(rows[-1]["payload"] or b"")
            if size >= READ_BYTES:
                yield rows
                rows, size = [], 0
        yield rows
        i = stop


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``record_id``, ``record_type``, ``refers_to``, ``url``,
    ``payload_digest`` (hex SHA-1) and ``payload_bytes`` of the full payload, and
    ``payload`` (null for revisits)."""
    archives = spark.read.schema("path string, n_records bigint").parquet(f"{folder}/archives")

    def run(batches):
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                system, path = _file_system(uri)
                with system.open_input_file(path) as file:
                    for rows in read_archive(file):
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return (archives.select("path").repartition(max(1, archives.count()))
            .mapInArrow(run, "record_id string, record_type string, refers_to string, url string, "
                             "payload_digest string, payload_bytes bigint, payload binary"))
