"""Convert legacy ARC web archives to WARC.

An ARC file opens with a version block; each record after it has one header line, whose
fields depend on the version, and as many bytes as the line declares.  The converter gives
every record what WARC asks for beyond that: an identifier, an ISO timestamp, a record type
and digests.  Records whose payload another one holds already become revisits without it.
What was not fetched over HTTP, such as the answers of name servers, becomes a resource of its
own content type.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import BATCH_BYTES, broadcast_if_small, join_classes, settings, stored

#: Fields of a record's header line, by the version that the file's first block names.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "content_type", "length"],
    b"2": ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}
RECORD_END = b"\r\n\r\n"
_HTTP_TYPE = "application/http; msgtype=response"
#: Types of the records that hold or stand for a payload.
_WITH_PAYLOAD = ("response", "resource", "revisit")
_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Records and bytes that a task hands on at a time.
_BATCH_RECORDS, _BATCH_BYTES = 1_000, 8_000_000
_ARC_SCHEMA = (
    "record_id string, url string, ip string, date string, content_type string, http_header string, payload binary, "
    "payload_bytes long, payload_digest string, block_digest string"
)
_WARC_SCHEMA = (
    "record_id string, record_type string, url string, date string, refers_to string, content_type string, "
    "http_header string, "
    "payload binary, payload_bytes long, payload_digest string"
)


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _open(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header, with the blank line that ends it, and the payload."""
    end = block.find(b"\r\n\r\n") + 4
    return (block[:end], block[end:]) if block.startswith(b"HTTP/") and end > 3 else (b"", block)


def parse_arc(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an ARC file, version 1 or 2."""
    fields, number = ARC_FIELDS[b"1"], 0
    while line := stream.readline():
        if not (line := line.rstrip(b"\r\n")):
            continue
        length = int(line.rsplit(b" ", 1)[1])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"archive ends within a record of {length} bytes")
        if line.startswith(b"filedesc://"):
            fields = ARC_FIELDS[block.split(b" ", 1)[0]]
            continue
        values = line.rsplit(b" ", len(fields) - 1)  # from the right: a URL may hold spaces
        record = {name: value.decode("utf-8", "replace") for name, value in zip(fields, values)}
        header, payload = _split_http(block)
        number += 1
        identity = b" ".join([line, str(number).encode(), hashlib.sha1(block).digest()])
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, identity.hex())}", "url": record["url"], "ip": record["ip"],
            "date": "{}-{}-{}T{}:{}:{}Z".format(record["date"][:4], *(record["date"][n : n + 2] for n in range(4, 14, 2))),
            "content_type": record["content_type"], "http_header": header.decode("latin-1"), "payload": payload,
            "payload_bytes": len(payload), "payload_digest": sha1(payload), "block_digest": sha1(block),
        }


def parse_warc(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The responses, resources and revisits of a WARC file."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            header[name.decode().lower()] = value.strip().decode("utf-8", "replace")
        block = stream.read(int(header["content-length"]))
        if header["warc-type"] in _WITH_PAYLOAD:
            revisit, content_type = header["warc-type"] == "revisit", header.get("content-type")
            http, payload = _split_http(block) if content_type == _HTTP_TYPE else (b"", block)
            yield {
                "record_id": header["warc-record-id"].strip("<>"), "record_type": header["warc-type"], "url": header.get("warc-target-uri"),
                "date": header["warc-date"], "refers_to": header.get("warc-refers-to", "").strip("<>") or None,
                "content_type": content_type, "http_header": http.decode("latin-1"), "payload": None if revisit else payload,
                "payload_bytes": int(header["payload-length"]) if revisit else len(payload),
                "payload_digest": header["warc-payload-digest"].removeprefix("sha1:"),
            }


def _read(spark: SparkSession, path: str, parse: Callable, schema: str, payload: bool) -> DataFrame:
    columns = [part.split()[0] for part in schema.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for content in files["content"]:
                held, size = [], 0
                for record in parse(_open(content)):
                    record["payload"] = record["payload"] if payload else None
                    held.append(record)
                    size += len(record["payload"] or b"")
                    if len(held) >= _BATCH_RECORDS or size >= _BATCH_BYTES:
                        yield pd.DataFrame(held, columns=columns)
                        held, size = [], 0
                yield pd.DataFrame(held, columns=columns)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, schema)


def read_arc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per record of the ARC files under ``path``, plain or compressed with gzip.

    One task reads a file, record by record.  Without ``payload`` that column is null, and
    the payloads never leave the task.  A file that ends within a record raises an error.
    """
    return _read(spark, path, parse_arc, _ARC_SCHEMA, payload)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per response, resource or revisit of the WARC files under ``path``, as in :func:`read_arc`."""
    return _read(spark, path, parse_warc, _WARC_SCHEMA, payload)


def name_revisited(records: DataFrame, name: str) -> DataFrame:
    """``records`` of :func:`read_warc` with ``refers_to`` told by the column ``name`` instead of identifiers.

    Revisits of a record that is not among ``records`` keep a null.  ``records`` are read
    several times, so they should be stored.
    """
    copies = records.filter("refers_to is not null").groupBy("refers_to").agg(F.count("*").alias("copies"))
    named = records.select(F.col("record_id").alias("refers_to"), F.col(name).alias("named"))
    named = stored(copies.join(named, "refers_to", "left"), "revisited-records")
    revisits = join_classes(records.filter("refers_to is not null"), named, ["refers_to"], "copies")
    others = records.filter("refers_to is null").withColumn("named", F.lit(None).cast(records.schema[name].dataType))
    columns = [F.col("named").alias(c) if c == "refers_to" else F.col(c) for c in records.columns]
    return others.select(columns).union(revisits.select(columns))


#: What gzip makes of nothing.  It ends with a zero byte.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)


def _member(record: bytes) -> bytes:
    """The record compressed by itself, without the zero byte that ends it.

    The last byte counts units of 16 MB.  Records that large are followed by an empty member.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return (member + _EMPTY_MEMBER if member[-1] else member)[:-1]


def convert_archives(
    spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, min_bytes: int = 0
) -> None:
    """Write the records of the ARC files under ``arc_path`` as WARC files to the new folder ``warc_path``.

    Of records with equal payloads of ``min_bytes`` or more, the first by ``order`` (an
    expression over the columns of :func:`read_arc`; by default date, then identifier) is
    written whole and the others revisit it.  Spark names the files.  Each record is compressed
    with gzip by itself, so that it can be read from where it begins.
    """
    order = F.struct("date", "record_id") if order is None else F.struct(order, "record_id")
    first = F.min_by(F.struct("record_id", "url", "date"), order).alias("first")
    repeated = (
        read_arc(spark, arc_path, payload=False).filter(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest").agg(first, F.count("*").alias("n")).filter("n > 1")
        .select("payload_digest", F.col("first.record_id").alias("first_id"), F.col("first.url").alias("first_url"), F.col("first.date").alias("first_date"))
    )
    repeated = broadcast_if_small(stored(repeated, "repeated-payloads"), 100_000)
    revisit = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("record_id"))

    def field(name: str, *value: str | Column) -> Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    http = F.col("http_header") != ""
    header = F.encode("http_header", "ISO-8859-1")
    length = F.length(header) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    fields = F.concat(
        F.lit("WARC/1.0\r\n"), field("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        field("WARC-Record-ID", F.lit("<"), "record_id", F.lit(">")), field("WARC-Date", "date"), field("WARC-Target-URI", "url"),
        field("WARC-IP-Address", "ip"), field("WARC-Payload-Digest", F.lit("sha1:"), "payload_digest"),
        F.when(revisit, F.concat(
            field("WARC-Profile", F.lit(_PROFILE)), field("WARC-Refers-To", F.lit("<"), "first_id", F.lit(">")),
            field("WARC-Refers-To-Target-URI", "first_url"), field("WARC-Refers-To-Date", "first_date"),
            field("Payload-Length", F.col("payload_bytes").cast("string")),
        )).otherwise(field("WARC-Block-Digest", F.lit("sha1:"), "block_digest")),
        field("Content-Type", F.when(http, _HTTP_TYPE).otherwise(F.col("content_type"))), field("Content-Length", length.cast("string")), F.lit("\r\n"),
    )
    payload = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(fields.cast("binary"), header, payload, F.lit(RECORD_END))

    @F.pandas_udf("binary")
    def compressed(records: pd.Series) -> pd.Series:
        return records.map(_member)

    records = read_arc(spark, arc_path).join(repeated, "payload_digest", "left").select(compressed(record).cast("string").alias("value"))
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}):
        # The text writer adds the zero byte that each record lacks.
        records.write.option("lineSep", "\0").text(warc_path)
