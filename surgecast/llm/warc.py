"""WARC archives: one gzip member per record, written by tasks and read back as a stream.

Tasks reach the archive folder through its address, so any store that pyarrow knows will do.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = b"\r\n"
BREAKS = r"[\r\n]+"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD = "record_id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string, intact boolean"

# Bytes that are read at once, and payload bytes that are handed to Spark at once.
BLOCK = 1 << 16
BATCH = 8 << 20


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def head(first: str, fields: dict[str, object]) -> bytes:
    """Header lines; line breaks within a value would end its field and become blanks."""
    lines = [f"{k}: {re.sub(BREAKS, ' ', str(v))}" for k, v in fields.items() if v is not None]
    return END.join([first.encode(), *(x.encode() for x in lines), b"", b""])


def record(name: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit, which leaves out the payload."""
    block = head("HTTP/1.1 200 OK", {"Content-Length": len(payload)}) + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": date, "WARC-Target-URI": url,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to else None, "WARC-Profile": SAME_PAYLOAD if refers_to else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head("WARC/1.0", fields) + block + END + END) + packer.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one after the other; only one is held at a time."""
    data, unpacker, parts = b"", zlib.decompressobj(31), []
    while data or (data := file.read(BLOCK)):
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def fields_of(lines: bytes) -> dict[str, str]:
    pairs = (x.split(b":", 1) for x in lines.split(END)[1:])
    return {k.decode().lower(): v.strip().decode() for k, v in pairs}


def read_records(file: BinaryIO) -> Iterator[dict[str, object]]:
    """Every record of an archive. ``intact`` is false if its digests don't fit what was read."""
    name = lambda text: text.removeprefix("<urn:page:").removesuffix(">") if text else None
    for data in members(file):
        at = data.index(END + END)
        fields = fields_of(data[:at])
        block = data[at + 4:at + 4 + int(fields["content-length"])]
        if data[at + 4 + len(block):] != END + END or len(block) != int(fields["content-length"]):
            raise ValueError(f"record {fields.get('warc-record-id')} isn't as long as it says")
        top, _, payload = block.partition(END + END)
        revisit = fields["warc-type"] == "revisit"
        stated = fields["warc-payload-digest"].removeprefix("sha1:")
        yield {"record_id": name(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
               "refers_to": name(fields.get("warc-refers-to")), "payload": None if revisit else payload,
               "payload_bytes": int(fields_of(top)["content-length"]), "payload_digest": stated,
               "intact": fields["warc-block-digest"] == f"sha1:{digest(block)}" and (revisit or stated == digest(payload))}


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row and return the archives' paths, which only whole archives have.

    Of rows with equal payloads of ``least_bytes`` or more, the one with the smallest key is a response and the others
    refer to it; null is the empty payload. Which rows those are is settled on digests alone, and a payload held by
    very many rows is reduced within each task first. Rows that repeat a key are written each. An empty table gives no
    archives. Other columns are not read.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    slim = pages.select(F.col(key).alias("id"), F.sha1(body).alias("same")).where(F.octet_length(body) >= least_bytes)
    first = slim.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = slim.join(first, "same").where("id <> first").select("id", "same", F.col("first").cast("string").alias("refers_to")).distinct()
    # A key may come with different payloads, so both tell which row refers to an earlier one.
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), body.alias("body"), F.sha1(body).alias("same")).join(again, ["id", "same"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        store, root = fs.FileSystem.from_uri(folder)
        file, path = None, f"{root}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for name, address, data, refers_to in zip(*(c for c in batch.columns), strict=True):
                file = file or store.open_output_stream(path, compression=None)
                file.write(record(str(name.as_py()), address.as_py(), data.as_py(), refers_to.as_py(), date))
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return rows.select("id", "url", "body", "refers_to").mapInArrow(run, "path string")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the archives whose paths ``archives`` lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        rows, size = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as file:
                    for row in read_records(file):
                        rows.append(row)
                        size += len(row["payload"] or b"") + 200
                        if size > BATCH:
                            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    # With a stated number, Spark doesn't put the short list of paths, and so all archives, into one task.
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(parts, "path").mapInArrow(run, RECORD)


SCHEMA = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_())])
