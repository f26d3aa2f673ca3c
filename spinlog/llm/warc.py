"""WARC archives of web pages with an index of byte ranges.

Tasks write one compressed archive each and report offset, length, address and digest of every record;
those rows are the index. A selection of records is read by sorting their byte ranges and joining
neighbours into one read. A page whose payload another page already holds becomes a short revisit record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.session import materialize, ship_by_value

INDEX = ("archive string, offset long, length long, page_id long, url string, payload_digest string, "
         "record_type string")
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload binary")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None,
                  date: str) -> bytes:
    """One gzip member with a response record, or a revisit where ``original`` names the page it repeats."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: {_page_uri(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    head.append("WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())
    if original is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {_page_uri(original)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple:
    """A record's fields in the order of ``RECORDS``; the payload of a response is checked against its digest."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    if fields["WARC-Type"] == "revisit":
        payload = None
    elif hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To"), size,
            digest, payload)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 1000) -> DataFrame:
    """Write every page's ``html`` into archives under ``folder`` and return their index.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the largest ``page_id`` is
    stored and the others revisit it. A null payload is empty. A page without an id is always stored, and
    so is every row that repeats the id of a stored page. Other columns are ignored. ``folder`` must be
    shared by all executors. Archives are named per attempt, and the index names only those of tasks that
    finished, so a lost executor leaves at most unused files.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Only payloads that occur more than once need a decision, which keeps this table short.
    originals = materialize(rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
                            .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                            .where("copies > 1").select(F.col("digest").alias("copied"), "original"), "copied_payloads")
    rows = (rows.join(originals, F.col("digest") == F.col("copied"), "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("original")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, offset, stream = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                stream = stream or store.open_output_stream(f"{root}/{name}", compression=None)
                index = []
                for page_id, url, payload, digest, original in zip(*batch.columns, strict=True):
                    page_id, url, digest = page_id.as_py(), url.as_py(), digest.as_py()
                    record = format_record(page_id, url, payload.as_py(), digest, original.as_py(), date)
                    stream.write(record)
                    kind = "response" if original.as_py() is None else "revisit"
                    index.append((f"{folder}/{name}", offset, len(record), page_id, url, digest, kind))
                    offset += len(record)
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(INDEX_SCHEMA.names, row, strict=True)) for row in index], INDEX_SCHEMA)
        finally:
            if stream:
                stream.close()

    return materialize(rows.mapInArrow(run, INDEX), "archive_index")


INDEX_SCHEMA = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()),
                          ("url", pa.string()), ("payload_digest", pa.string()), ("record_type", pa.string())])


def joined_ranges(ranges: list[tuple[str, int, int]], gap: int, most: int) -> list[tuple[str, int, int, list[int]]]:
    """Join sorted (archive, offset, length) ranges at most ``gap`` bytes apart into reads of up to ``most`` bytes.

    Each read lists the positions of its ranges. A single longer range is a read of its own.
    """
    reads: list[tuple[str, int, int, list[int]]] = []
    for i, (archive, offset, length) in enumerate(ranges):
        if reads and reads[-1][0] == archive:
            _, start, size, members = reads[-1]
            if offset <= start + size + gap and offset + length - start <= most:
                reads[-1] = (archive, start, max(size, offset + length - start), [*members, i])
                continue
        reads.append((archive, offset, length, [i]))
    return reads


def read_records(selected: DataFrame, with_payload: bool = True, gap: int = 64 << 10, most: int = 8 << 20) -> DataFrame:
    """The records that rows of an index select; revisits have no payload of their own.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest`` (of
    the full payload, lower-case hex SHA-1) and ``payload`` (null unless ``with_payload``).
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        opened: tuple = (None, None)
        for batch in batches:
            ranges = list(zip(*(column.to_pylist() for column in batch.columns), strict=True))
            for archive, start, size, members in joined_ranges(ranges, gap, most):
                if opened[0] != archive:
                    store, path = fs.FileSystem.from_uri(archive)
                    opened = (archive, store.open_input_file(path))
                data = opened[1].read_at(size, start)
                rows = [parse_record(data[offset - start:offset - start + length])
                        for _, offset, length in (ranges[i] for i in members)]
                rows = rows if with_payload else [(*row[:-1], None) for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), schema.types,
                                                                                       strict=True)], schema=schema)

    parts = selected.sparkSession.sparkContext.defaultParallelism
    return (selected.select("archive", "offset", "length").repartitionByRange(parts, "archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInArrow(run, RECORDS))


ship_by_value(__name__)
