"""Web archives as seekable Zstandard bundles.

Records are grouped into independent compressed frames, so that one record can be
read without the rest of its bundle.  A bundle ends with the table of its frames'
sizes in the seekable format's skippable frame; decompressing a whole bundle gives
a plain WARC file.  An index maps record ids to a frame and an offset inside it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import files
from tickertone.llm.tables import join_side_table
from tickertone.session import cut_lineage

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
FRAMES_A_TASK = 8
MAX_TASKS = 10_000
# Table of records beside the bundles.
INDEX_NAME = "records.parquet"
# Magic numbers of the seekable format: the skippable frame's, and the one that ends the file.
SEEK_FRAME = 0x184D2A5E
SEEK_END = 0x8F92EAB1
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMES = uuid.UUID("b3c0f7de-5f5d-4f6e-9a55-0d7f0c6c7a11")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMES, f'{page_id} {digest}')}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, is_revisit: bool,
                date: str) -> tuple[str, bytes]:
    """Id and bytes of one record.  A revisit keeps the response's HTTP head but not its payload."""
    digest = payload_digest(payload)
    name = record_id(page_id, digest)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if is_revisit else http + payload
    fields = [("WARC-Type", "revisit" if is_revisit else "response"), ("WARC-Record-ID", name), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url)))
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if page_id is not None:
        fields.append(("Page-ID", page_id))
    if is_revisit:
        fields += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", record_id(response_id, digest)),
                   ("Refers-To-Page-ID", response_id)]
    fields.append(("Content-Length", len(block)))
    head = "".join(f"{key}: {value}\r\n" for key, value in fields).encode()
    return name, b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def read_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record in uncompressed archive data."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at offset {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        block = data[end + 4:end + 4 + int(fields["Content-Length"])]
        yield at, fields, block
        at = end + 8 + len(block)


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer that lists every frame's compressed and full size."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEK_END)
    return struct.pack("<II", SEEK_FRAME, len(body)) + body


def read_seek_table(address: str) -> list[tuple[int, int]]:
    """Start and compressed size of every frame of a bundle, from its last bytes alone."""
    size = files.file_size(address)
    count, flags, end = struct.unpack("<IBI", files.read_file(address, size - 9, 9))
    if end != SEEK_END:
        raise ValueError(f"{address} has no seek table")
    width = 12 if flags & 0x80 else 8
    entries = files.read_file(address, size - 9 - count * width, count * width)
    frames, at = [], 0
    for i in range(count):
        packed = struct.unpack_from("<I", entries, i * width)[0]
        frames.append((at, packed))
        at += packed
    return frames


def write_archives(pages: DataFrame, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record for each page (``page_id``, ``url``, ``html``) and return the index of records.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest page_id becomes a response and the others revisit it; rows that
    repeat that page_id are responses, too.  A null html is an empty payload, a
    null url leaves the address out.  A page without id revisits like any other,
    and is a response if no equal page has an id.  Columns: ``record_id``,
    ``file``, ``frame`` (start), ``frame_bytes``, ``offset`` (inside the frame).
    """
    folder = files.new_folder(pages.sparkSession, "archives")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(F.col("digest").alias("of_digest"))
              .agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    shared = cut_lineage(shared)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        bundle, sizes, index = [], [], []
        frame, names, filled = [], [], 0

        def close_frame() -> None:
            nonlocal frame, names, filled
            packed = packer.compress(b"".join(frame))
            start = sum(s for s, _ in sizes)
            index.extend({"record_id": n, "frame": start, "frame_bytes": len(packed), "offset": o} for n, o in names)
            bundle.append(packed)
            sizes.append((len(packed), filled))
            frame, names, filled = [], [], 0

        def close_bundle() -> pa.RecordBatch:
            nonlocal bundle, sizes, index
            address = files.write_file(folder, "pages.warc.zst", b"".join([*bundle, seek_table(sizes)]))
            rows = pa.RecordBatch.from_pylist([{"file": address} | row for row in index])
            bundle, sizes, index = [], [], []
            return rows.select(["record_id", "file", "frame", "frame_bytes", "offset"])

        for batch in batches:
            for start in range(0, len(batch), 256):
                for row in batch.slice(start, 256).to_pylist():
                    response = row["response_id"]
                    name, record = make_record(row["page_id"], row["url"], row["payload"], response,
                                               response is not None and response != row["page_id"], date)
                    names.append((name, filled))
                    frame.append(record)
                    filled += len(record)
                    if filled >= FRAME_BYTES:
                        close_frame()
                        if sum(s for s, _ in sizes) >= BUNDLE_BYTES:
                            yield close_bundle()
        if frame:
            close_frame()
        if sizes:
            yield close_bundle()

    marked = join_side_table(pages, shared, F.col("digest") == F.col("of_digest"))
    index = marked.select("page_id", "url", "payload", "response_id").mapInArrow(
        write, "record_id string, file string, frame bigint, frame_bytes bigint, offset bigint")
    index.write.parquet(f"{folder}/{INDEX_NAME}")
    return open_index(pages.sparkSession, folder)


def open_index(spark: SparkSession, folder: str) -> DataFrame:
    """The table of records that ``write_archives`` stored beside its bundles in ``folder``."""
    return spark.read.parquet(f"{folder}/{INDEX_NAME}")


def find_records(index: DataFrame, record_ids: DataFrame) -> DataFrame:
    """The records whose ``record_id`` is asked for.  Only the frames that hold them are read."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                packed = files.read_file(row["file"], row["frame"], row["frame_bytes"])
                data = zstandard.ZstdDecompressor().decompress(packed)
                found = next(read_records(data[row["offset"]:]))
                yield pa.RecordBatch.from_pylist([_parsed(*found[1:])], schema=_RECORD)

    return index.join(record_ids.select("record_id").distinct(), "record_id").mapInArrow(pick, _RECORD_FIELDS)


def read_archives(bundles: DataFrame) -> DataFrame:
    """Read every record of the bundles named in ``file``, one task for a few frames.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_bytes``
    and ``payload_digest`` (both of the full payload), ``refers_to`` (a page_id,
    for revisits) and ``payload`` (null for revisits).  A payload that doesn't
    match its digest raises ValueError.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch["file"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [{"file": address, "start": start, "size": size} for start, size in read_seek_table(address)])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = zstandard.ZstdDecompressor().decompress(files.read_file(row["file"], row["start"], row["size"]))
                yield pa.RecordBatch.from_pylist([_parsed(*found[1:]) for found in read_records(data)], schema=_RECORD)

    # Frames are listed in rows of a few bytes, which Spark would merge into one task if it were left to it.
    listed = cut_lineage(bundles.select("file").distinct().mapInArrow(frames, "file string, start bigint, size bigint"))
    n_tasks = min(1 + listed.count() // FRAMES_A_TASK, MAX_TASKS)
    return listed.repartition(n_tasks, "file", "start").mapInArrow(records, _RECORD_FIELDS)


_RECORD_FIELDS = ("record_id string, record_type string, page_id bigint, url string, payload_bytes bigint, "
                  "payload_digest string, refers_to bigint, payload binary")
_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()),
                     ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("refers_to", pa.int64()), ("payload", pa.binary())])


def _parsed(fields: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    is_revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not is_revisit and payload_digest(payload) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")

    def number(key: str) -> int | None:
        return int(fields[key]) if key in fields else None

    return {"record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"], "page_id": number("Page-ID"),
            "url": fields.get("WARC-Target-URI"), "payload_digest": digest, "refers_to": number("Refers-To-Page-ID"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload": None if is_revisit else payload}
