"""Converting legacy ARC web archives to WARC, and reading WARC back.

An ARC file starts with a version block whose second line states the version; it fixes the fields
of every header line after it. Records are found by their declared lengths alone, since payloads
may hold anything. The WARC files are written by Spark's text writer with the record separator as
line end, so they go wherever Spark writes and no record passes through the driver.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.staging import staged

#: Fields of a record's header line in each version of the format.
ARC_FIELDS = {
    "1": ("url", "ip", "archived_at", "content_type", "length"),
    "2": ("url", "ip", "archived_at", "content_type", "status", "checksum", "location", "offset", "file_name", "length"),
}
SEPARATOR = "\r\n\r\n"
#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
#: Records handed on together, by size.
BATCH_BYTES = 4 << 20

ARC_SCHEMA = "url string, ip string, archived_at string, content_type string, http_header string, payload binary, payload_bytes long, payload_digest string"
WARC_SCHEMA = "record_id string, record_type string, url string, refers_to_id string, http_header string, payload_bytes long, payload_digest string"


def _open(content: bytes) -> BinaryIO:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def _split_http(block: bytes) -> tuple[str, bytes]:
    """The HTTP header of a block, when it has one, and the payload."""
    if not block.startswith(b"HTTP/"):
        return "", block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head.decode("utf-8", "replace"), payload


def parse_arc(file: BinaryIO) -> Iterator[dict]:
    """The records of one ARC file, after its version block. Raises ValueError when it is damaged."""
    fields = None
    while line := file.readline():
        if line == b"\n":
            continue
        parts = line.decode("utf-8", "replace").rstrip("\n").split(" ")
        length = int(parts[-1])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"ARC record {parts[0]} is cut short")
        if fields is None:
            version = block.split(b" ", 1)[0].decode()
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version}")
            fields = ARC_FIELDS[version]
            continue
        record = dict(zip(fields, parts, strict=True))
        head, payload = _split_http(block)
        yield {
            **{k: record[k] for k in ("url", "ip", "archived_at", "content_type")},
            "http_header": head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
        }


def parse_warc(file: BinaryIO) -> Iterator[dict]:
    """The response and revisit records of one WARC file. A response's payload is measured anew; a
    revisit repeats what the record it refers to holds."""
    while line := file.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not at the start of a WARC record")
        head = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        http, payload = _split_http(file.read(int(head["content-length"])))
        stored = head["warc-type"] == "response"
        yield {
            "record_id": head["warc-record-id"].strip("<>"),
            "record_type": head["warc-type"],
            "url": head.get("warc-target-uri"),
            "refers_to_id": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
            "http_header": http,
            "payload_bytes": len(payload) if stored else int(head["x-payload-length"]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if stored else head["warc-payload-digest"].removeprefix("sha256:"),
        }


def _read(spark: SparkSession, path: str, parse: Callable, schema: str, columns: list[str] | None = None) -> DataFrame:
    names = columns or [c.split()[0] for c in schema.split(", ")]
    schema = ", ".join(c for c in schema.split(", ") if c.split()[0] in names)
    kinds = pa.schema([(n, {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[k]) for n, k in (c.split() for c in schema.split(", "))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for content in batch["content"]:
                for record in parse(_open(content.as_py())):
                    held.append({n: record[n] for n in names})
                    size += record["payload_bytes"] if "payload" in names else 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, kinds)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, kinds)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(rows, schema)


def read_arc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of all ARC files in a folder, plain or gzipped, of version 1 or 2."""
    return _read(spark, path, parse_arc, ARC_SCHEMA, columns)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The response and revisit records of all WARC files in a folder, plain or gzipped."""
    return _read(spark, path, parse_warc, WARC_SCHEMA)


def record_id(key: Column) -> Column:
    """A version-8 UUID that carries a 64-bit key, so that equal keys give equal ids."""
    h = F.lower(F.lpad(F.hex(key), 16, "0"))
    return F.concat(F.lit("urn:uuid:a4c0"), h.substr(1, 4), F.lit("-0000-8"), h.substr(5, 3), F.lit("-8"), h.substr(8, 3), F.lit("-000"), h.substr(11, 6), F.lit("000"))


def record_key(identifier: Column) -> Column:
    """The key that ``record_id`` put into an id."""
    plain = F.replace(identifier, F.lit("-"), F.lit(""))
    digits = F.concat(plain.substr(14, 4), plain.substr(23, 3), plain.substr(27, 3), plain.substr(33, 6))
    high, low = (F.conv(d, 16, 10).cast("long") for d in (digits.substr(1, 8), digits.substr(9, 8)))
    return F.shiftleft(high, 32).bitwiseOR(low)


def convert_arc(spark: SparkSession, source: str, target: str, key_header: str) -> None:
    """Writes the records of a folder of ARC files as gzipped WARC files in ``target``, a new folder.

    ``key_header`` names the HTTP header with each record's integer key. Record ids are made from it,
    the date from the 14 digits of the ARC date, and the payload digest from the payload. Of records
    with equal payloads of ``LEAST_REVISIT_BYTES`` or more the one with the smallest key is a response
    and the others are revisits of it, written without payload; all others are responses. Records
    without a key are left out. A folder without records gives WARC files without records.
    """
    key = F.regexp_extract("http_header", rf"(?im)^{key_header}:\s*(-?\d+)\s*$", 1)
    key = F.when(key != "", key.cast("long"))
    light = staged(read_arc(spark, source, ["http_header", "payload_bytes", "payload_digest"]).select(key.alias("key"), "payload_bytes", "payload_digest"), "payloads")
    large = light.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    first = staged(large.groupBy("payload_digest").agg(F.min("key").alias("first_key"), F.count("*").alias("n")).where("n > 1").drop("n"), "first_payloads")
    revisits = staged(large.join(first, "payload_digest").where("key > first_key").select(F.col("key").alias("again"), "first_key").distinct(), "revisits")
    records = read_arc(spark, source).withColumn("key", key).where("key IS NOT NULL").join(revisits, F.col("key") == F.col("again"), "left")
    again = F.col("first_key").isNotNull()
    http = F.when(F.col("http_header") == "", "").otherwise(F.concat("http_header", F.lit(SEPARATOR)))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("payload").cast("string")))
    day = F.date_format(F.try_to_timestamp("archived_at", F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), record_id(F.col("key")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.coalesce(day, F.lit("1970-01-01T00:00:00Z"))),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Refers-To: <"), record_id(F.col("first_key")), F.lit(">")),
        F.when(again, F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    records.select(F.concat(header, F.lit(SEPARATOR), block)).write.option("lineSep", SEPARATOR).option("compression", "gzip").text(target)
