"""Web archives without repeated payloads.

``write_archive`` stores every capture as a WARC 1.1 record.  Captures with the
same payload are found by digest: the one with the largest id keeps its body
as a ``response`` record and the others become ``revisit`` records that refer
to it.  ``read_archive`` streams the records back.

Defined results: a missing body is an empty payload; captures with equal ids
and payloads are all kept as responses; a capture without an id is never the
one referred to; a group in which no capture has an id stays as responses; an
empty table gives an empty archive.  Other columns are not archived.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
#: The sixteen digits of RFC 4648 base32 follow its letters; ``conv`` counts 0-9 and then A-V.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload string"


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a text, built from groups of 20 bits."""
    digest = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add payload size, digest, record type and the id of the response a revisit refers to.

    Only ids and digests are grouped, with partial maxima before the shuffle;
    digests seen once do not enter the join.  A digest that holds a large share
    of all captures is split by adaptive execution, as one row meets it.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    heads = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        body.alias("payload"),
        F.octet_length(body).cast("long").alias("payload_bytes"),
        sha1_base32(body).alias("payload_digest"),
    )
    originals = (
        heads.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("captures"))
        .where("captures > 1 and original_id is not null")
        .select("payload_digest", "original_id")
    )
    revisit = F.col("original_id").isNotNull() & ~F.col("original_id").eqNullSafe(F.col("page_id"))
    return heads.join(originals, "payload_digest", "left").select(
        "page_id",
        "url",
        "payload",
        "payload_bytes",
        "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("original_id")).alias("refers_to"),
    )


def _record(at: str) -> Column:
    """One record as text, without the blank lines that end it."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit(END)
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:capture:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        line("WARC-Date", F.lit(at)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Refers-To", F.concat(F.lit("<urn:capture:"), F.col("refers_to"), F.lit(">"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )


def write_archive(pages: DataFrame, path: str, captured_at: str = "2024-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files under ``path``.

    The two line ends that close a WARC record are the line separator of the
    text writer, so executors write the files in parallel and in any store.
    """
    records = resolve_revisits(pages, min_bytes).select(_record(captured_at).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


def _number(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").rpartition(":")[2]
    return int(number) if number.lstrip("-").isdigit() else None


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _parsed(head: bytes, block: bytes) -> tuple:
    fields = _fields(head)
    http, _, payload = block.partition(END.encode())
    size = int(_fields(http).get("content-length", len(payload)))
    return (
        _number(fields.get("warc-record-id")),
        fields.get("warc-target-uri"),
        fields.get("warc-type"),
        _number(fields.get("warc-refers-to")),
        fields.get("warc-payload-digest", "").removeprefix("sha1:"),
        size,
        None if fields.get("warc-type") == "revisit" else payload.decode("utf-8", "replace"),
    )


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Join the pieces of each file again and cut records by their Content-Length."""
    end, held, file, head, needed = END.encode(), bytearray(), None, None, 0
    for batch in batches:
        for name, piece in zip(batch["file"].to_pylist(), batch["value"].to_pylist(), strict=True):
            if name != file:
                held, file, head = bytearray(), name, None
            held += piece + end
            while True:
                if head is None:
                    while held[:2] == b"\r\n":
                        del held[:2]
                    at = held.find(end)
                    if at < 0:
                        break
                    head = bytes(held[:at])
                    del held[: at + len(end)]
                    needed = int(_fields(head)["content-length"])
                if len(held) < needed + len(end):
                    break
                yield _parsed(head, bytes(held[:needed]))
                del held[: needed + len(end)]
                head = None


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``: ids, type, reference, digest, full payload size, payload.

    A gzipped file is read by one task from start to end; a task holds one
    record and one small batch of records at a time.
    """
    pieces = (
        spark.read.option("lineSep", END).text(path)
        .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("value"))
    )
    names = [part.split()[0] for part in RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
        for row in _records(batches):
            rows.append(row)
            size += len(row[-1] or "")
            if len(rows) >= 5_000 or size > 8_000_000:
                yield pack()
                rows, size = [], 0
        if rows:
            yield pack()

    return pieces.mapInArrow(parse, RECORDS)
