"""The archives in this file are synthetic, and some are intentionally corrupted."""

import io
import struct

import pytest
import zstandard

from spokewise.llm import warc_format
from spokewise.llm.warc import read_archives, write_archives
from tests.llm.corpus import sort_rows, documents, edge_case_rows, generate_text, sha256

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nNote: one\r\n two\r\n"
    b"WARC-Date: 2025-01-02T03:04:05Z\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"content-length: 5\r\n\r\nhello\r\n\r\n"
)


def pages(spark, rows, partitions=3):
    column_mapping = {"doc_id": "page_id", "text": "html", "source": "url"}
    return documents(spark, rows, partitions).withColumnsRenamed(column_mapping)


def test_edge_case_rows_and_duplicates_round_trip(spark, tmp_path):
    revisits = [
        (31, "é" * 50),
        (None, "é" * 50),
        *[(n, "é" * 50) for n in range(100, 400)],
    ]
    responses = [*edge_case_rows(), (20, "x" * 99), (21, "x" * 99), (30, "é" * 50)]
    responses.append(
        (40, "\r\n\r\nWARC/1.1\r\n\r\n", "http://a.example/é b\r\nPage-ID: 1")
    )
    write_archives(pages(spark, responses + revisits), str(tmp_path / "out"))
    records = read_archives(spark, str(tmp_path / "out"))

    def build_expected_record(row, record_type, refers_to):
        payload = (row[1] or "").encode()
        stored_payload = payload if record_type == "response" else None
        return (
            None,
            record_type,
            row[0],
            refers_to,
            len(payload),
            f"sha256:{sha256(payload)}",
            stored_payload,
        )

    assert sort_rows(
        records.drop("archive", "offset", "url", "fields").collect()
    ) == sort_rows(
        [build_expected_record(row, "response", None) for row in responses]
        + [build_expected_record(row, "revisit", 30) for row in revisits]
    )
    fields = {row.page_id: row.fields for row in records.collect()}
    assert fields[31]["warc-refers-to"] == fields[30]["warc-record-id"]
    assert (
        fields[40]["warc-target-uri"] == "http://a.example/%C3%A9%20b%0D%0APage-ID:%201"
    )


def test_archives_start_with_zstd_dictionary_and_roll_over(spark, tmp_path):
    rows = [(n, generate_text(n, 200)) for n in range(1_000)]
    write_archives(
        pages(spark, rows, partitions=1), str(tmp_path / "out"), archive_bytes=150_000
    )
    archives = [path.read_bytes() for path in tmp_path.glob("out/*.warc.zst")]
    n_records = 0
    for archive in archives:
        magic, size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        content = decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        ).read()
        n_records += content.count(b"WARC/1.1\r\n")
    assert len(archives) > 1 and n_records == 1_000


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).collect() == []


def test_reader_continues_after_corrupt_frames_in_external_archive(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        2_000, [RECORD + generate_text(n, 9).encode() for n in range(99)]
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    valid_frame = compress(RECORD)
    frames = [
        struct.pack("<II", 0x184D2A5D, len(dictionary.as_bytes())),
        dictionary.as_bytes(),
    ]
    frames += [
        valid_frame,
        valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        struct.pack("<II", 0x184D2A51, 2),
        b"??",
    ]
    frames += [compress(RECORD * 2), valid_frame, valid_frame[:-6]]
    (tmp_path / "foreign.warc.zst").write_bytes(b"".join(frames))
    records = read_archives(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.payload for row in records] == [b"hello", None, None, b"hello", None]
    assert (
        "checksum" in records[1].error
        and "length" in records[2].error
        and "ends" in records[4].error
    )
    assert records[0].fields["note"] == "one two"


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"WARC/1.0", b"WARC/9", "version"),
        (b"WARC-Type", b"Type", "missing warc-type"),
        (b"2025-01", b"January", "date"),
        (b"length: 5", b"length: 4", "length"),
        (b"hello\r\n\r\n", b"hello", "length"),
        (b"hello", b"hullo", "digest"),
        (b"Note:", b"Note", "header"),
    ],
)
def test_rejects_invalid_records(old, new, reason):
    with pytest.raises(warc_format.ArchiveError, match=reason):
        warc_format.parse_record(RECORD.replace(old, new))
