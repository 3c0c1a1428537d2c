"""Read and write WARC 1.1 archives, deduplicating page payloads with revisit records."""

import base64
import hashlib
import math
import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadloom.functions.text import empty_to_null, null_to_empty, strip
from leadloom.llm.arrays import slice_by_budget
from leadloom.llm.joins import skew_aware_join
from leadloom.llm.member_files import read_members, write_members
from leadloom.session import materialize
from leadloom.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
RECORDS_PER_FILE = 100_000
PAYLOAD_BYTES_PER_BATCH = 8 << 20
# File offsets are bucketed by this size so that nearby records are read by the same task.
STRETCH_BYTES = 1 << 20
LOCATION_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORD_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}
WRITE_RESULT_SCHEMA = pa.schema(
    {
        **RECORD_FIELDS,
        "digest": pa.string(),
        "payload_bytes": pa.int64(),
        "record_at": LOCATION_TYPE,
    }
)
CAPTURE_SCHEMA = WRITE_RESULT_SCHEMA.append(pa.field("payload_at", LOCATION_TYPE))
RECORD_SCHEMA = pa.schema({**RECORD_FIELDS, "payload": pa.binary()})


def target_uri(page_id: Column | str, url: Column | str) -> Column:
    """Return a page's WARC target URI: its URL, or `urn:page:<id>` if the URL is null or blank."""
    return F.coalesce(
        empty_to_null(strip(F.make_valid_utf8(url))),
        F.format_string("urn:page:%s", page_id),
    )


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files and return the capture index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as
    a response and the others as revisits that refer to it. Each capture holds the location of its own record
    (`record_at`) and of the record containing its payload (`payload_at`). Each file holds about `file_bytes` of
    payload data. `captured_at` is in UTC.

    Null html becomes an empty payload, and a null or blank URL is replaced as in `target_uri`. Duplicate rows each
    get a record of the same type, and rows with a null id are always responses. Large pages are not split. Other
    columns are ignored. Empty input writes no files. Treat the returned index as the archive's manifest, since a
    failed task may leave an orphaned file.
    """
    payload = null_to_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        target_uri("page_id", "url").alias("url"),
        payload.alias("payload"),
        payload_digest(payload).alias("digest"),
    )
    originals = (
        records.where(
            F.isnotnull("page_id") & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last"),
        )
        .where("original.page_id < last")
    )
    joined = skew_aware_join(
        records, originals.drop("last"), "digest", spread="page_id"
    )
    joined = joined.withColumn(
        "original",
        F.when(F.col("page_id") > F.col("original.page_id"), F.col("original")),
    )
    folder = files.qualify_path(pages.sparkSession, folder)
    write = partial(
        _write_files,
        folder=folder,
        date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    return _with_payload_locations(
        materialize(joined.mapInArrow(write, from_arrow_schema(WRITE_RESULT_SCHEMA)))
    )


def read_records(
    captures: DataFrame, folder: str, task_bytes: int = 32 << 20
) -> DataFrame:
    """Fetch captures with range reads, returning `page_id`, `url`, `record_type`, `refers_to` and the full `payload`.

    All values are parsed from the records. Revisits are resolved to the payload of their response, and a payload that
    does not match the digest in its record header raises an error. Partitions are sized to read about `task_bytes` of
    payload data each; otherwise Spark would size them by the capture rows, which are only pointers.
    """
    locations = materialize(captures.select("record_at", "payload_at", "payload_bytes"))
    total_bytes = (
        locations.selectExpr("sum(payload_bytes + record_at.length)").first()[0] or 1
    )
    offset_bucket = F.expr(f"record_at.offset div {STRETCH_BYTES}")
    partitioned = locations.repartition(
        math.ceil(total_bytes / task_bytes), "record_at.file", offset_bucket
    )
    read = partial(
        _read_ranges, folder=files.qualify_path(captures.sparkSession, folder)
    )
    return partitioned.sortWithinPartitions("record_at").mapInArrow(
        read, from_arrow_schema(RECORD_SCHEMA)
    )


def _with_payload_locations(captures: DataFrame) -> DataFrame:
    response_at = F.min(F.when(F.isnull("refers_to"), F.col("record_at")))
    payloads = captures.groupBy("digest").agg(
        response_at.alias("payload_at"), F.count("refers_to").alias("revisits")
    )
    joined = skew_aware_join(
        captures,
        payloads.where("revisits > 0").drop("revisits"),
        "digest",
        spread="page_id",
    )
    return joined.withColumn("payload_at", F.coalesce("payload_at", "record_at"))


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_file_records(
        pages: Iterator[dict], captures: list[dict]
    ) -> Iterator[bytes]:
        bytes_written = 0
        for page in pages:
            yield format_record(page, date)
            payload = page.pop("payload")
            original = page.pop("original")
            revisit_fields = (
                {"record_type": "revisit", "refers_to": original["page_id"]}
                if original
                else {}
            )
            captures.append(
                {
                    **page,
                    "payload_bytes": len(payload),
                    "record_type": "response",
                    **revisit_fields,
                }
            )
            bytes_written += 0 if original else len(payload)
            if bytes_written >= file_bytes or len(captures) == RECORDS_PER_FILE:
                return

    remaining = (page for batch in batches for page in batch.to_pylist())
    for first_page in remaining:
        file_captures: list[dict] = []
        filename, ranges = write_members(
            folder,
            ".warc.gz",
            iter_file_records(chain([first_page], remaining), file_captures),
        )
        rows = [
            {**capture, "record_at": (filename, *byte_range)}
            for capture, byte_range in zip(file_captures, ranges)
        ]
        yield pa.RecordBatch.from_pylist(rows, WRITE_RESULT_SCHEMA)


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record with its payload, or as a revisit record without it.

    Page ids are stored in the `Page-ID` and `Refers-To-Page-ID` extension fields.
    """
    payload = page["payload"]
    original = page["original"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], page["digest"], date),
            "WARC-Refers-To-Target-URI": quote(
                original["url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), BLANK_LINE, block, BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP body."""
    header, _, rest = record.partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("The byte range does not hold a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    return fields, rest[: int(fields["Content-Length"])].partition(BLANK_LINE)[2]


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_budget(
            batch["payload_bytes"].to_numpy(), PAYLOAD_BYTES_PER_BATCH
        ):
            record_ranges, payload_ranges = (
                [tuple(loc.values()) for loc in batch[name][chunk].to_pylist()]
                for name in ("record_at", "payload_at")
            )
            ranges = sorted({*record_ranges, *payload_ranges})
            parsed = dict(zip(ranges, map(parse_record, read_members(folder, ranges))))
            rows = [
                _verify_record(parsed[record_at][0], parsed[payload_at][1])
                for record_at, payload_at in zip(record_ranges, payload_ranges)
            ]
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _verify_record(fields: dict[str, str], payload: bytes) -> dict:
    if (
        fields["WARC-Payload-Digest"]
        != f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    ):
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    values = (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        payload,
    )
    return dict(zip(RECORD_SCHEMA.names, values))
