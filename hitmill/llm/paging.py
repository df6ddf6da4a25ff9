"""Slice and search arbitrarily large files through a bytes-like interface."""

import pyarrow as pa

PAGE_BYTES = 8 * 2**20

_SEARCH_CHUNK_BYTES = 2**12


class PagedFile:
    """A file wrapper that buffers one page at a time, or one slice if that is larger."""

    def __init__(self, file: pa.NativeFile, page_bytes: int = PAGE_BYTES) -> None:
        self._file = file
        self._size = file.size()
        self._page_bytes = page_bytes
        self._start, self._page = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        if start >= stop:
            return b""
        if start < self._start or stop > self._start + len(self._page):
            # Start the page slightly early, so a short backward seek does not need another read.
            self._start = max(start - self._page_bytes // 16, 0)
            end = min(max(stop, start + self._page_bytes), self._size)
            self._page = self._file.read_at(end - self._start, self._start)
        return self._page[start - self._start : stop - self._start]

    def find(self, marker: bytes, start: int, end: int) -> int:
        """Return the offset of the first ``marker`` fully within ``[start, end)``, or -1."""
        for offset in range(start, min(end, self._size), _SEARCH_CHUNK_BYTES):
            index = self[
                offset : min(offset + _SEARCH_CHUNK_BYTES + len(marker) - 1, end)
            ].find(marker)
            if index >= 0:
                return offset + index
        return -1
