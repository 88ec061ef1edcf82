"""Read and write WARC 1.1 records in Zstandard archives with one frame per record."""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"

# Magic number and header layout of the skippable frame that stores the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")

_READ_BYTES = 2**14


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes


def compute_digest(content: bytes) -> str:
    """Return the uppercase base32 SHA-1 digest used by WARC, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and length and omitting None fields."""
    digest = f"sha1:{compute_digest(block)}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return b"".join(
        (VERSION_LINE, "\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE)
    )


def parse_record(content: bytes) -> Record:
    """Parse a serialized record and validate its block length and digest."""
    header, _, body = content.partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("a frame does not hold a WARC record")
    fields = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields["Content-Length"])
    block = body[:length]
    digest = fields.get("WARC-Block-Digest", "")
    digest_mismatch = (
        digest.startswith("sha1:") and digest != f"sha1:{compute_digest(block)}"
    )
    if body[length:] != BLANK_LINE or digest_mismatch:
        raise ValueError(f"the record {fields.get('WARC-Record-ID')} is damaged")
    return Record(fields, block)


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes | None:
    """Train a compression dictionary of up to `max_bytes`, or return None on too little data."""
    max_bytes = min(max_bytes, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(
            max_bytes, list(records), k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def build_dictionary_frame(dictionary: bytes | None) -> bytes:
    """Return the archive's leading skippable frame, or empty bytes if there is no dictionary."""
    if dictionary is None:
        return b""
    compressed = zstandard.compress(dictionary)
    return _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed)) + compressed


def make_record_compressor(
    dictionary: bytes | None, level: int
) -> zstandard.ZstdCompressor:
    """Create a compressor that writes the content size, checksum and dictionary ID per frame."""
    zstd_dict = dictionary and zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=level, dict_data=zstd_dict, write_checksum=True
    )


def read_records(archive: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Stream an archive, yielding (frame offset, frame length, record) for each record."""
    buffer = archive.read(_FRAME_HEADER.size)
    offset = 0
    zstd_dict = None
    if int.from_bytes(buffer[:4], "little") == DICTIONARY_MAGIC:
        dictionary = archive.read(_FRAME_HEADER.unpack(buffer)[1])
        buffer = b""
        offset = _FRAME_HEADER.size + len(dictionary)
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstd_dict)

    while buffer := buffer or archive.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(buffer)]
        length = len(buffer)
        while not frame.eof:
            if not (buffer := archive.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            chunks.append(frame.decompress(buffer))
            length += len(buffer)
        buffer = frame.unused_data
        length -= len(buffer)
        yield offset, length, parse_record(b"".join(chunks))
        offset += length
