"""Multi-member gzip files on shared storage, which tasks write in full and read by byte range."""

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote

from pyarrow.fs import FileSystem

GZIP_WBITS = 31
COMPRESSION_LEVEL = 3


def write_members(
    folder: str, suffix: str, payloads: Iterable[bytes]
) -> tuple[str, list[tuple[int, int]]]:
    """Write each payload as a gzip member of one file. Return the file name and each member's offset and length.

    The file is written to a temporary path and renamed to its content hash once complete. A failed task therefore
    leaves no partial file under a final name, and a retry cannot change a file that is already in use.
    """
    fs, path = FileSystem.from_uri(quote(folder, safe=":/@"))
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.open"
    digest = hashlib.sha1()
    ranges = []
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for payload in payloads:
            member = zlib.compress(payload, COMPRESSION_LEVEL, GZIP_WBITS)
            ranges.append((stream.tell(), len(member)))
            stream.write(member)
            digest.update(member)
    file_name = digest.hexdigest() + suffix
    fs.move(temp_path, f"{path}/{file_name}")
    return file_name, ranges


def read_members(
    folder: str, ranges: Iterable[tuple[str, int, int]]
) -> Iterator[bytes]:
    """Yield the decompressed payload at each (file name, offset, length). Consecutive ranges in a file share a handle."""
    fs, path = FileSystem.from_uri(quote(folder, safe=":/@"))
    for file_name, file_ranges in groupby(ranges, key=lambda byte_range: byte_range[0]):
        with fs.open_input_file(f"{path}/{file_name}") as file:
            for _, offset, length in file_ranges:
                yield zlib.decompress(file.read_at(length, offset), GZIP_WBITS)
