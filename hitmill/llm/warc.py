"""Read and write web archives in the WARC format (ISO 28500).

A record consists of header lines followed by a content block. A ``.warc`` file is a concatenation
of records; in a ``.warc.gz`` file, each record is a separate gzip member.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitmill.llm.batches import CHUNK_BYTES
from hitmill.llm.paging import PagedFile
from hitmill.llm.splitting import compute_aligned_splits
from hitmill.sources.folders import Folder
from hitmill.sources.scratch import materialize

ARCHIVE_BYTES = 128 * 2**20
WHOLE_FILE_BYTES = 8 * 2**20

# Twice the typical archive size, so that only oversized archives are split and read twice.
SPLIT_BYTES = 2 * 2**30

_RECORD_SCHEMA = """archive STRING, offset LONG, length LONG, digest BINARY, readable BOOLEAN,
    record_id STRING, record_type STRING, target_uri STRING, block BINARY"""
_WARC_MAGIC = b"WARC/1."
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
# A header that is not terminated within this many bytes is treated as corrupt.
_MAX_HEADER_BYTES = 64 * 2**20
_RECORD_TERMINATOR = b"\r\n\r\n"
_EXTRACTED_HEADER_FIELDS = (b"warc-record-id", b"warc-type", b"warc-target-uri")
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_GZIP_CHUNK_BYTES = 2**14

_Content = bytes | PagedFile


def write_warc(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write each page (``page_id, url, html``) as a resource record into ``.warc.gz`` files.

    Each task writes its own files without a shuffle, rolling over at about ``archive_bytes``. A
    file becomes visible only once complete, and a retried task writes the same files. The folder
    must be new or empty, on a file system that Arrow supports. ``date`` is the capture time and
    defaults to now. Returns ``archive, records, bytes`` for each file.

    Null HTML produces an empty block, and a null URL a record with no target URI. Invalid URL
    characters are percent-encoded. Long pages are not truncated, and rows are not deduplicated.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_archives, folder=target.uri, stamp=stamp, archive_bytes=archive_bytes
    )
    binary_pages = pages.selectExpr(
        "page_id", "BINARY(url) AS url", "BINARY(html) AS html"
    )
    manifest = binary_pages.sortWithinPartitions(*binary_pages.columns).mapInArrow(
        write_partition, "archive STRING, records LONG, bytes LONG"
    )
    return materialize(manifest, "archives")


def read_warc(
    spark: SparkSession,
    folder: str,
    blocks: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Recursively read the records of all ``.warc`` and ``.warc.gz`` files in a folder.

    Returns ``archive``, the file's relative path; the ``offset``, ``length`` and SHA-256 ``digest``
    of the record's bytes as stored; and ``readable, record_id, record_type, target_uri, block``.
    ``block`` is null if ``blocks`` is false. Corrupt data does not fail the read: each unparseable
    byte range produces a row with ``readable`` set to false, and parsing resumes at the next
    record. A file's rows therefore cover all its bytes, and an empty file produces no rows.

    Spark loads files of up to ``whole_file_bytes`` whole. Larger files, of any size, are streamed
    through Arrow, with only one page and the current record in memory. For file systems that only
    Spark supports, raise this threshold; Spark can load files of up to 2 GB. Files that also exceed
    ``split_bytes`` are split across tasks. Neither setting affects the result.
    """
    files = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    source = Folder(spark, folder)
    archive = F.substr("path", F.lit(len(source.qualified) + 2)).alias("archive")
    whole_file_split = (archive, F.lit(0).alias("start"), F.col("length").alias("end"))
    is_small = F.col("length") <= whole_file_bytes
    is_oversized = F.col("length") > max(whole_file_bytes, split_bytes)
    oversized_files = files.where(is_oversized).select(archive, "length")
    paged_splits = files.where(~is_small & ~is_oversized).select(*whole_file_split)
    paged_splits = paged_splits.union(
        compute_aligned_splits(
            oversized_files, partial(_find_record_bounds, source.uri), split_bytes
        )
    )
    small_files = files.where(is_small).select(*whole_file_split, "content")
    spark_schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)
    read_partition = partial(
        _read_archives, folder=source.uri, schema=arrow_schema, blocks=blocks
    )
    return small_files.unionByName(paged_splits, allowMissingColumns=True).mapInArrow(
        read_partition, spark_schema
    )


def build_resource_record(
    record_id: uuid.UUID, stamp: str, url: bytes | None, html: bytes
) -> bytes:
    """Serialize a page as a WARC resource record."""
    header_lines = [
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{record_id.urn}>",
        f"WARC-Date: {stamp}",
        *([] if url is None else [f"WARC-Target-URI: {quote(url, _URL_SAFE_CHARS)}"]),
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(html)}",
    ]
    return (
        "\r\n".join(header_lines).encode()
        + _RECORD_TERMINATOR
        + html
        + _RECORD_TERMINATOR
    )


def _write_archives(
    batches: Iterable[pa.RecordBatch], folder: str, stamp: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    fs, root = FileSystem.from_uri(folder)
    members = _iter_gzip_members(batches, stamp, task.partitionId())
    for file_index, first_member in enumerate(members):
        name = f"{task.partitionId():06d}-{file_index:04d}.warc.gz"
        temp_path = f"{root}/_{name}.{task.taskAttemptId()}"
        num_records = num_bytes = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as out:
            for member in chain([first_member], members):
                out.write(member)
                num_records, num_bytes = num_records + 1, num_bytes + len(member)
                if num_bytes >= archive_bytes:
                    break
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            {"archive": [name], "records": [num_records], "bytes": [num_bytes]}
        )


def _iter_gzip_members(
    batches: Iterable[pa.RecordBatch], stamp: str, partition_id: int
) -> Iterator[bytes]:
    row_counter = count()
    for batch in batches:
        for page_id, url, html in zip(*batch.columns):
            url = url.as_py()
            record_key = (
                f"{stamp} {partition_id} {next(row_counter)} {page_id.as_py()} {url}"
            )
            record_id = uuid.uuid5(uuid.NAMESPACE_URL, record_key)
            record = build_resource_record(record_id, stamp, url, html.as_py() or b"")
            yield zlib.compress(record, level=3, wbits=_GZIP_WBITS)


def _read_archives(
    batches: Iterable[pa.RecordBatch], folder: str, schema: pa.Schema, blocks: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive, content, low, high in _iter_splits(batches, folder):
        for start, end, fields, block in _iter_segments(archive, content, low, high):
            header_values = [
                _decode_text(fields.get(name)) for name in _EXTRACTED_HEADER_FIELDS
            ]
            metadata = (
                archive,
                start,
                end - start,
                _compute_digest(content, start, end),
                block is not None,
            )
            rows.append((*metadata, *header_values, block if blocks else None))
            buffered_bytes += 256 + len(rows[-1][-1] or b"")
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _iter_splits(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[tuple]:
    """Yield each split's archive, content and byte range, opening the file if content is null."""
    for batch in batches:
        for row in zip(*batch.columns):
            archive, low, high, content = (value.as_py() for value in row)
            if content is not None:
                yield archive, content, low, high
                continue
            with _open_archive(folder, archive) as file:
                yield archive, PagedFile(file), low, high


def _open_archive(folder: str, archive: str) -> pa.NativeFile:
    fs, root = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{root}/{archive}")


def _find_record_bounds(
    folder: str, archive: str, low: int, high: int
) -> tuple[int | None, int | None]:
    """Return the first start offset and last end offset of records starting in ``[low, high)``."""
    first_start = last_end = None
    with _open_archive(folder, archive) as file:
        for start, last_end, _, _ in _iter_records(archive, PagedFile(file), low, high):
            first_start = start if first_start is None else first_start
    return first_start, last_end


def _compute_digest(content: _Content, start: int, end: int) -> bytes:
    digest = hashlib.sha256()
    for offset in range(start, end, CHUNK_BYTES):
        digest.update(content[offset : min(offset + CHUNK_BYTES, end)])
    return digest.digest()


def _iter_segments(
    archive: str, content: _Content, low: int, high: int
) -> Iterator[tuple]:
    """Like ``_iter_records``, but also yield corrupt byte ranges, with no fields or block."""
    prev_end = low
    for start, end, fields, block in _iter_records(archive, content, low, high):
        if prev_end < start:
            yield prev_end, start, {}, None
        yield start, end, fields, block
        prev_end = end
    if prev_end < high:
        yield prev_end, high, {}, None


def _iter_records(
    archive: str, content: _Content, low: int, high: int
) -> Iterator[tuple]:
    """Yield the start, end, header fields and block of each record starting in ``[low, high)``."""
    is_gzipped = archive.endswith(".gz")
    parse, magic = (
        (_parse_gzip_record, _GZIP_MAGIC)
        if is_gzipped
        else (_parse_plain_record, _WARC_MAGIC)
    )
    offset = low
    while 0 <= offset < high:
        if record := parse(content, offset):
            yield offset, *record
            offset = record[0]
        else:
            offset = content.find(magic, offset + 1, high + len(magic) - 1)


def _parse_plain_record(
    content: _Content, at: int
) -> tuple[int, dict[bytes, bytes], bytes] | None:
    """Parse the record at offset ``at`` into its end, header fields and block; None if invalid."""
    if content[at : at + len(_WARC_MAGIC)] != _WARC_MAGIC:
        return None
    header_end = content.find(_RECORD_TERMINATOR, at, at + _MAX_HEADER_BYTES)
    block_start = header_end + len(_RECORD_TERMINATOR)
    header_match = (
        _HEADER_PATTERN.fullmatch(content[at:block_start]) if header_end >= 0 else None
    )
    if not header_match:
        return None
    lines = re.sub(rb"\r\n[ \t]+", b" ", header_match[1]).split(b"\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(b":") for line in lines)
    }
    length = fields.get(b"content-length", b"")
    if not length.isdigit() or len(length) > 18:
        return None
    block_end = block_start + int(length)
    if content[block_end : block_end + len(_RECORD_TERMINATOR)] != _RECORD_TERMINATOR:
        return None
    return block_end + len(_RECORD_TERMINATOR), fields, content[block_start:block_end]


def _parse_gzip_record(
    content: _Content, at: int
) -> tuple[int, dict[bytes, bytes], bytes] | None:
    """Like ``_parse_plain_record``, for a gzip member that contains exactly one record."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while not decompressor.eof and at < len(content):
        chunk = content[at : at + _GZIP_CHUNK_BYTES]
        at += len(chunk)
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return None
    decompressed = b"".join(parts)
    record = _parse_plain_record(decompressed, 0) if decompressor.eof else None
    if record is None or record[0] != len(decompressed):
        return None
    return at - len(decompressor.unused_data), *record[1:]


def _decode_text(value: bytes | None) -> str | None:
    return None if value is None else value.decode(errors="replace")
