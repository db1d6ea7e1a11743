"""Web archives: legacy ARC files converted to WARC, written, and read back."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ordertide.llm.frames import map_texts

RECORDS = (
    "record_id string, url string, ip string, date string, mime string, http_headers string, "
    "payload binary, payload_digest string"
)


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, block) of each record after the version block of an ARC file.

    The version block names the header fields: five in version 1, ten in
    version 2. The last field is the block's length, which alone says where
    the record ends. A URL may hold spaces, so fields are cut from the right.
    """
    start, names = 0, ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while start < len(content):
        end = content.find(b"\n", start)
        line = content[start : end if end >= 0 else len(content)].decode("utf-8", "replace").strip()
        if not line:
            start = end + 1 if end >= 0 else len(content)
            continue
        first = line.startswith("filedesc://")
        values = line.rsplit(" ", (5 if first and line.count(" ") < 9 else 10 if first else len(names)) - 1)
        if end < 0 or not values[-1].isdigit():
            raise ValueError(f"broken ARC header at byte {start}: {line[:100]!r}")
        block = content[end + 1 : end + 1 + int(values[-1])]
        if first:
            lines = block.decode("utf-8", "replace").splitlines()
            names = lines[1].split(" ") if len(lines) > 1 else names
        else:
            yield start, dict(zip(names, values, strict=True)), block
        start = end + 1 + int(values[-1])


def _warc_fields(batch: pa.RecordBatch) -> dict:
    out: dict[str, list] = {name.split()[0]: [] for name in RECORDS.split(", ")}
    for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
        content = content or b""
        for offset, fields, block in arc_records(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content):
            http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
            date = fields["Archive-date"].ljust(14, "0")
            values = (
                f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}')}",
                fields["URL"],
                fields["IP-address"],
                f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
                fields["Content-type"],
                http.decode("utf-8", "replace"),
                payload,
                hashlib.sha256(payload).hexdigest(),
            )
            for column, value in zip(out.values(), values):
                column.append(value)
    return out


def from_arc(archives: DataFrame) -> DataFrame:
    """WARC fields of all records in ARC files given as rows (path, content).

    Record ids follow from the file's path and the record's offset, so a
    repeated run gives the same ones. A null or empty file has no records; a
    header that cannot be read stops the job with its place. Other columns are
    ignored.
    """
    return map_texts(archives.select("path", "content"), _warc_fields, RECORDS)


def mark_revisits(records: DataFrame, order_by: str, least_bytes: int = 100) -> DataFrame:
    """Add ``record_type`` and ``refers_to``: later captures of one payload revisit the first.

    First is the record with the smallest ``order_by`` (null last), then the smallest
    record id. Payloads under ``least_bytes`` are always stored in full.
    """
    large = F.octet_length("payload") >= least_bytes
    first = records.filter(large).groupBy("payload_digest").agg(
        F.min(F.struct(F.col(order_by).isNull(), order_by, "record_id")).alias("first"), F.count("*").alias("captures")
    )
    first = first.filter("captures > 1").select("payload_digest", F.col("first.record_id").alias("refers_to"))
    joined = records.join(first, "payload_digest", "left")
    revisit = F.coalesce(large & (F.col("refers_to") != F.col("record_id")), F.lit(False))
    return joined.withColumn("record_type", F.when(revisit, "revisit").otherwise("response")).withColumn(
        "refers_to", F.when(revisit, F.col("refers_to"))
    )


def follow_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``response_<column>`` for ``columns``: a record's own value, or that of the response it revisits.

    Null where the response is not among ``records``.
    """
    full = records.filter("record_type <> 'revisit'")
    full = full.select(F.col("record_id").alias("refers_to"), *(F.col(name).alias(f"response_{name}") for name in columns))
    own = F.col("record_type") != "revisit"
    found = records.join(full, "refers_to", "left")
    return found.withColumns({f"response_{name}": F.when(own, F.col(name)).otherwise(F.col(f"response_{name}")) for name in columns})


def _warc_record(batch: pa.RecordBatch) -> dict:
    out = []
    for row in batch.to_pylist():
        revisit = row["record_type"] == "revisit"
        http = row["http_headers"].encode("utf-8", "replace")
        block = (http + b"\r\n\r\n" if http else b"") + (b"" if revisit else row["payload"])
        kind = "application/http; msgtype=response" if http else row["mime"]
        fields = [
            "WARC/1.1",
            f"WARC-Type: {row['record_type'] if http or revisit else 'resource'}",
            f"WARC-Record-ID: <{row['record_id']}>",
            f"WARC-Date: {row['date']}",
            f"WARC-Target-URI: {row['url']}",
            f"WARC-IP-Address: {row['ip']}",
            f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
        ]
        if revisit:
            fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
            fields.append(f"WARC-Refers-To: <{row['refers_to']}>")
        fields += [f"Content-Type: {kind}", f"Content-Length: {len(block)}", "", ""]
        out.append("\r\n".join(fields).encode() + block)
    return {"record": out}


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records of :func:`mark_revisits` as gzipped WARC files under ``path``.

    Spark's text writer puts out the bytes as they are and ends each record
    with the blank lines that the format asks for, so a lost task leaves no
    half-written archive.
    """
    made = map_texts(records, _warc_record, "record binary")
    made.select(F.col("record").cast("string")).write.text(path, compression="gzip", lineSep="\r\n\r\n")


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record, by declared length."""
    start = 0
    while (start := content.find(b"WARC/", start)) >= 0:
        end = content.index(b"\r\n\r\n", start)
        lines = content[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4 + int(fields["content-length"])
        yield fields, content[end + 4 : start]


def _read(batch: pa.RecordBatch) -> dict:
    out: dict[str, list] = {name: [] for name in ("record_id", "record_type", "refers_to", "url", "date", "http_headers", "payload", "payload_digest")}
    for content in batch.column("content").to_pylist():
        for fields, block in warc_records(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content):
            http, _, payload = block.partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block)
            values = (
                fields["warc-record-id"].strip("<>"),
                fields["warc-type"],
                fields.get("warc-refers-to", "").strip("<>") or None,
                fields.get("warc-target-uri"),
                fields.get("warc-date"),
                http.decode("utf-8", "replace"),
                None if fields["warc-type"] == "revisit" else payload,
                fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
            )
            for column, value in zip(out.values(), values):
                column.append(value)
    return out


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under ``path``; a revisit has a null payload.

    A file is read whole by one task, so archives should stay well under the
    memory of an executor.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return map_texts(
        files,
        _read,
        "record_id string, record_type string, refers_to string, url string, date string, "
        "http_headers string, payload binary, payload_digest string",
    )
