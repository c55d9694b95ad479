"""Write pages to ``.warc.zst`` archives and read those archives into a DataFrame.

All file I/O goes through Spark, so archives can be on any file system it supports, and failed or
retried tasks leave no orphaned files.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import warc_format
from spokewise.llm.documents import doc_key, doc_id_from_key, text_or_empty
from spokewise.llm.groups import with_salted_totals
from spokewise.llm.runtime import map_batches, materialize
from spokewise.llm.warc_format import ArchiveError
from spokewise.sources import files

SUFFIX = ".warc.zst"
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 16 * 2**20
_SAMPLE_BYTES = 2**20
_BATCH_BYTES = 4 * 2**20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = {
    "archive": "string",
    "offset": "long",
    "error": "string",
    "record_type": "string",
    "url": "string",
    "page_id": "long",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
    "fields": "map<string, string>",
}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the smallest id is
    written as a response, and the others as revisit records that refer to it and have no payload.
    Duplicate rows produce identical records. A null html is written as empty and a null url as
    ``about:blank``. A null id is omitted from the record and ranks last when choosing the original.
    Other columns are ignored, and empty input produces no records.
    """
    pages = pages.select(
        doc_key("page_id", "html").alias("page"),
        F.make_valid_utf8("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.length("payload")})
    digests = materialize(
        pages.where(F.col("size") >= MIN_REVISIT_BYTES).select("page", "digest")
    )
    originals = with_salted_totals(
        digests, "digest", spread_by="page", original=F.min("page")
    )
    revisits = materialize(
        originals.where("page <> original").select("page", "original").distinct()
    )
    records = pages.join(revisits, "page", "left").select(
        doc_id_from_key("page").alias("page_id"),
        doc_id_from_key("original").alias("refers_to"),
        "url",
        "digest",
        "size",
        F.when(F.col("original").isNull(), F.col("payload")).alias("payload"),
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    archives = map_batches(
        records, partial(_pack_archives, date, archive_bytes), "archive binary"
    )

    # The text writer preserves raw bytes but requires a line separator, so use an empty skippable frame.
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        output_dir, compression="none", lineSep=warc_format.EMPTY_FRAME.decode("ascii")
    )
    for name in files.list_file_names(pages.sparkSession, output_dir):
        final_name = name.removesuffix(".txt") + SUFFIX
        files.rename(
            pages.sparkSession, f"{output_dir}/{name}", f"{output_dir}/{final_name}"
        )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every ``.warc.zst`` file in a directory as one ``RECORD_COLUMNS`` row per frame.

    Validates the version, required fields, lengths and digests. An invalid frame or record yields
    a row with its location and an ``error``, and reading resumes after it. A revisit record has no
    ``payload`` but reports the original's size and digest. Each task holds one compressed archive
    in memory at a time (limited to 2 GB by Spark), plus a few megabytes of its records.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(input_dir)
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items()
    )
    return map_batches(archives.select("path", "content"), _unpack_archives, schema)


def _build_page_record(date: str, page: dict) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"page/{page_id}/{page['digest']}/{date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["payload"] is None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe=":/?#[]@!$&'()*+,;=%"
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(page["refers_to"])
        fields["Refers-To-Page-ID"] = page["refers_to"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = warc_format.build_header("HTTP/1.1 200 OK", http_headers) + (
        page["payload"] or b""
    )
    return warc_format.build_record(fields, block)


def _take_bytes(chunks: Iterable[bytes], bytes_needed: int) -> list[bytes]:
    """Consume chunks up to and including the one that brings their total to ``bytes_needed``."""
    consumed = []
    for chunk in chunks:
        consumed.append(chunk)
        bytes_needed -= len(chunk)
        if bytes_needed <= 0:
            break
    return consumed


def _pack_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield archives of about ``archive_bytes``, each with a dictionary trained on its first records."""
    records = (
        _build_page_record(date, page)
        for batch in batches
        for page in batch.to_pylist()
    )
    while samples := _take_bytes(records, min(_SAMPLE_BYTES, archive_bytes)):
        dictionary_frame, compressor = warc_format.init_archive(samples)
        remaining_frames = _take_bytes(map(compressor.compress, records), archive_bytes)
        yield [
            [
                b"".join(
                    chain(
                        [dictionary_frame],
                        map(compressor.compress, samples),
                        remaining_frames,
                    )
                )
            ]
        ]


def _unpack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    rows, buffered_bytes = [], 0
    for archive in (archive for batch in batches for archive in batch.to_pylist()):
        for offset, frame in warc_format.read_frames(archive["content"]):
            rows.append(
                {"archive": archive["path"], "offset": offset, **_parse_frame(frame)}
            )
            buffered_bytes += (
                len(frame) if isinstance(frame, bytes) else len(str(frame))
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield [[row.get(name) for row in rows] for name in RECORD_COLUMNS]
                rows, buffered_bytes = [], 0
    yield [[row.get(name) for row in rows] for name in RECORD_COLUMNS]


def _parse_frame(frame: bytes | ArchiveError) -> dict:
    if isinstance(frame, ArchiveError):
        return {"error": str(frame)}
    try:
        fields, block = warc_format.parse_record(frame)
        payload, size = _extract_payload(fields, block)
    except ArchiveError as error:
        return {"error": str(error)}
    return {
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "page_id": warc_format.number(fields.get("page-id")),
        "refers_to": warc_format.number(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": payload,
        "fields": fields,
    }


def _extract_payload(
    fields: dict[str, str], block: bytes
) -> tuple[bytes | None, int | None]:
    """Return a record's validated payload and its size. For an HTTP message, this is the body."""
    http_headers = {}
    if block and fields.get("content-type", "").startswith("application/http"):
        _, http_headers, block = warc_format.parse_header(block)
    content_length = warc_format.number(http_headers.get("content-length"))
    if fields["warc-type"] == "revisit":
        return None, content_length
    if "warc-truncated" not in fields:
        if content_length not in (None, len(block)):
            raise ArchiveError("the HTTP content-length does not match the payload")
        warc_format.verify_digest(fields, "warc-payload-digest", block)
    return block, len(block)
