"""WARC 1.1 records and their Zstandard framing, following the IIPC specification.

An archive may start with a skippable frame containing an optionally compressed dictionary. Each
record follows as one frame, compressed with that dictionary. Other skippable frames are ignored.
"""

import hashlib
import re
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping

import zstandard

_SKIPPABLE_HEADER = struct.Struct("<II")
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGICS[0], 0)

DICTIONARY_BYTES = 64 * 2**10
MAX_RECORD_BYTES = 2**30
_READ_BYTES = 8 * 2**10

BLANK_LINE = b"\r\n\r\n"
# Requirements that the WARC standard places on every record.
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class ArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


def build_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def parse_header(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Return the first line, the fields keyed by lowercase name, and the bytes after the header."""
    header, separator, body = message.partition(BLANK_LINE)
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = [line.partition(":") for line in lines]
    if not separator or not all(colon for _, colon, _ in fields):
        raise ArchiveError("malformed header")
    return (
        first_line,
        {name.strip().lower(): value.strip() for name, _, value in fields},
        body,
    )


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        build_header(VERSIONS[-1], {**fields, "Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate exactly one record, returning its fields and content block."""
    version, fields, body = parse_header(record)
    if version not in VERSIONS:
        raise ArchiveError("unknown WARC version")
    if missing := [name for name in REQUIRED_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"missing {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise ArchiveError("malformed warc-date")
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or number(fields["content-length"]) != len(block):
        raise ArchiveError("content-length does not match the block")
    verify_digest(fields, "warc-block-digest", block)
    return fields, block


def number(value: str | None) -> int | None:
    """Parse a numeric field, returning None if it is not a signed 64-bit integer."""
    is_integer = value and re.fullmatch(r"-?[0-9]{1,19}", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def verify_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    """Verify a hex or Base32 digest. Missing digests and unsupported algorithms are skipped."""
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        expected = expected.rstrip("=")
        if expected != digest.hex() and expected != b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ArchiveError(f"{field_name} does not match")


def init_archive(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records and return the dictionary frame and record compressor."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        # Too few samples to train a dictionary. The format allows omitting it.
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return (
        _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict,
        compressor,
    )


def read_frames(archive: bytes) -> Iterator[tuple[int, bytes | ArchiveError]]:
    """Yield each frame's offset and content. A corrupt frame yields an error and reading continues."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            magic, size = _SKIPPABLE_HEADER.unpack_from(archive, offset)
            end = offset + _SKIPPABLE_HEADER.size + size
            if magic not in _SKIPPABLE_MAGICS:
                content, end = _decode_frame(decompressor, archive, offset)
                yield offset, content
            elif end > len(archive):
                raise ArchiveError("the archive ends inside it")
            elif magic == _DICTIONARY_MAGIC:
                decompressor = _load_dictionary(archive[end - size : end])
        except (ArchiveError, zstandard.ZstdError, struct.error) as error:
            yield offset, ArchiveError(f"broken frame: {error}")
            end = archive.find(zstandard.FRAME_HEADER, offset + 1)
        offset = end if end > 0 else len(archive)


def _load_dictionary(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content, _ = _decode_frame(zstandard.ZstdDecompressor(), content, 0)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, data: bytes, offset: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        chunk = data[offset : offset + _READ_BYTES]
        if not chunk:
            raise ArchiveError("the archive ends inside it")
        content += stream.decompress(chunk)
        offset += len(chunk)
        if len(content) > MAX_RECORD_BYTES:
            raise ArchiveError("too large for one row")
    return bytes(content), offset - len(stream.unused_data)
