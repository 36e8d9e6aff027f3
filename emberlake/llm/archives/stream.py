"""Sequential reader for gzipped and uncompressed archive files."""

import gzip
import io
import zlib
from collections.abc import Callable

_GZIP_MAGIC = b"\x1f\x8b"
# Read in chunks so that an incorrect declared length can't trigger a huge allocation.
_CHUNK_BYTES = 1 << 20


class ArchiveStream:
    """Decompressed byte stream of a file. A decompression error ends it early and sets `damaged`."""

    def __init__(self, content: bytes):
        raw = io.BytesIO(content)
        self._source = (
            gzip.GzipFile(fileobj=raw) if content.startswith(_GZIP_MAGIC) else raw
        )
        self._ended = False
        self.offset = 0
        self.damaged = False

    def line(self) -> bytes:
        """Read the next line, including its line terminator. Return empty bytes at EOF."""
        return self._guarded(self._source.readline, -1)

    def take(self, length: int) -> bytes:
        """Read up to `length` bytes, setting `damaged` if fewer are available."""
        chunks = []
        while length and (
            chunk := self._guarded(self._source.read1, min(length, _CHUNK_BYTES))
        ):
            chunks.append(chunk)
            length -= len(chunk)
        self.damaged |= length > 0
        return b"".join(chunks)

    def _guarded(self, read_fn: Callable[[int], bytes], size: int) -> bytes:
        try:
            data = b"" if self._ended else read_fn(size)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            data, self._ended, self.damaged = b"", True, True
        self.offset += len(data)
        return data
