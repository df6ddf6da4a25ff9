"""Tests for WARC round trips and replica audits. All pages and corruption are synthetic."""

import gzip
import hashlib
import random
import uuid
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from hitmill.llm.fixity import (
    ROOT_LEVEL,
    audit_replica,
    compare_trees,
    build_merkle_trees,
)
from hitmill.llm.paging import PagedFile
from hitmill.llm.tables import SCHEMAS
from hitmill.llm.warc import read_warc, build_resource_record, write_warc
from tests.llm import corpus

DATE = datetime(2024, 1, 1, tzinfo=UTC)


def record(index, html=None):
    html = html or random.Random(index).randbytes(5000)
    return build_resource_record(
        uuid.UUID(int=index), "2024-01-01T00:00:00Z", b"u:%d" % index, html
    )


def store(folder, files):
    for name, records in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"".join(records))
    return str(folder)


def test_warc_round_trip_preserves_pages(spark, tmp_path):
    nested_record = record(1, b"a record within a page").decode()
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        nested_record,
        corpus.generate_random_text(random.Random(14), 500_000),
        "after",
    ]
    rows = [(i, f"http://h.com/{i}?q=%20#f", text) for i, text in enumerate(texts)]
    rows += [rows[3], (None, None, "no address"), (99, "http://ü/a b\r\nX: y", "")]
    pages = corpus.with_conflicting_columns(
        corpus.table(spark, SCHEMAS["pages"], rows), "archive"
    )
    folder = tmp_path / "web archive"
    files = write_warc(pages, str(folder), DATE, archive_bytes=500).collect()
    assert {row.archive: row["bytes"] for row in files} == {
        path.name: path.stat().st_size for path in folder.iterdir()
    }
    actual = read_warc(spark, str(folder)).collect()
    rows[-1] = (99, "http://%C3%BC/a%20b%0D%0AX:%20y", "")
    expected = [(url, (html or "").encode()) for _, url, html in rows]
    assert sorted(((r.target_uri, r.block) for r in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert len(files) > 3 and len({row.record_id for row in actual}) == len(rows)
    for row in actual:
        raw_bytes = (folder / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert hashlib.sha256(raw_bytes).digest() == row.digest
        assert gzip.decompress(raw_bytes).endswith(
            b"\r\n\r\n" + row.block + b"\r\n\r\n"
        )
    with pytest.raises(FileExistsError):
        write_warc(pages, str(folder))


def test_audit_locates_each_type_of_corruption(spark, tmp_path):
    plain = [record(i) for i in range(150)]
    gzipped = [gzip.compress(rec, mtime=0) for rec in plain]
    primary = dict.fromkeys(
        ["same.warc", "a/rot.warc", "cut.warc", "grown.warc"], plain
    )
    primary |= {"packed.warc.gz": gzipped, "gone.warc": [plain[0]] * 2}
    corrupt_plain = list(plain)
    corrupt_gzipped = list(gzipped)
    corrupt_plain[7] = plain[7][:-10] + b"??????" + plain[7][-4:]
    corrupt_plain[120] = b"JUNK" + plain[120][4:]
    for i in (30, 31):
        corrupt_gzipped[i] = gzipped[i][:900] + b"\0\0\0" + gzipped[i][903:]
    replica = {
        "same.warc": plain,
        "a/rot.warc": corrupt_plain,
        "packed.warc.gz": corrupt_gzipped,
        "gone.warc": [],
    }
    replica |= {
        "cut.warc": plain[:147] + plain[148:],
        "grown.warc": [*plain, record(150)],
    }
    findings = audit_replica(
        spark, store(tmp_path / "p", primary), store(tmp_path / "r", replica)
    )

    def offset_of(index, records=plain):
        return sum(map(len, records[:index]))

    columns = ("archive", "finding", "target_uri", "offset", "replica_offset")
    assert sorted(findings.select(*columns).collect()) == [
        ("a/rot.warc", "altered", "u:7", offset_of(7), offset_of(7)),
        ("a/rot.warc", "damaged", "u:120", offset_of(120), None),
        ("a/rot.warc", "unreadable", None, None, offset_of(120)),
        ("cut.warc", "missing", "u:147", offset_of(147), None),
        ("cut.warc", "moved", "u:148", offset_of(148), offset_of(147)),
        ("cut.warc", "moved", "u:149", offset_of(149), offset_of(148)),
        ("gone.warc", "missing", "u:0", 0, None),
        ("gone.warc", "missing", "u:0", offset_of(1), None),
        ("grown.warc", "extra", "u:150", None, offset_of(150)),
        ("packed.warc.gz", "damaged", "u:30", offset_of(30, gzipped), None),
        ("packed.warc.gz", "damaged", "u:31", offset_of(31, gzipped), None),
        ("packed.warc.gz", "unreadable", None, None, offset_of(30, gzipped)),
        ("same.warc", "intact", None, None, None),
    ]


def test_merkle_root_covers_all_ranges_and_matching_subtrees_are_skipped(
    spark, tmp_path
):
    plain = [record(i) for i in range(150)]
    tree = build_merkle_trees(
        read_warc(spark, store(tmp_path, {"a.warc": plain}), blocks=False)
    )
    nodes, offset = {}, 0
    for rec in plain:
        nodes[offset], offset = hashlib.sha256(rec).digest(), offset + len(rec)
    for level in range(1, ROOT_LEVEL + 1):
        children = defaultdict(list)
        for node, digest in nodes.items():
            children[node >> (15 if level == 1 else 4)].append(
                f"{node}:{digest.hex().upper()}"
            )
        hash_inputs = {
            node: " ".join([str(level), *entries]) for node, entries in children.items()
        }
        nodes = {
            node: hashlib.sha256(text.encode()).digest()
            for node, text in hash_inputs.items()
        }
    assert (
        dict(tree.filter(tree.level == ROOT_LEVEL).select("node", "digest").collect())
        == nodes
    )
    findings = compare_trees(tree, tree.filter("level > 0")).collect()
    assert [row.finding for row in findings] == ["intact"]


@pytest.mark.parametrize("page_bytes", [1, 100, 5000, 10**6])
def test_paged_file_slice_and_find_match_bytes(page_bytes):
    rng = random.Random(page_bytes)
    content = bytes(rng.choices(b"abcd", k=20_000))
    paged = PagedFile(pa.BufferReader(content), page_bytes)
    for _ in range(500):
        start, stop = rng.randrange(21_000), rng.randrange(21_000)
        marker = bytes(rng.choices(b"abcd", k=7))
        assert paged[start:stop] == content[start:stop]
        assert paged.find(marker, start, stop) == content.find(marker, start, stop)
    marker = content[9000:9040]
    assert {paged.find(marker, start, 9040) for start in range(9001)} == {9000}


def test_whole_paged_and_split_reads_match_on_corrupt_files(spark, tmp_path):
    rng, files = random.Random(15), {}
    for i in range(30):
        suffix, encode = ((".warc", bytes), (".warc.gz", gzip.compress))[i % 2]
        content = bytearray(b"".join(encode(record(n)) for n in range(i // 2)))
        for _ in range(i % 5):
            offset = rng.randrange(len(content) + 1)
            noise = rng.choice([b"", b"WARC/1.1\r\n", b"\x1f\x8b\x08", b"\r\n\r\n"])
            content[offset : offset + rng.randrange(300)] = noise
        files[f"a b/{i}{suffix}"] = [content]
    folder = store(tmp_path / "web archive", files)
    paged_rows = sorted(read_warc(spark, folder, whole_file_bytes=0).collect())
    assert paged_rows == sorted(read_warc(spark, folder).collect())
    assert paged_rows == sorted(
        read_warc(spark, folder, True, 0, split_bytes=30_000).collect()
    )
    assert {row.readable for row in paged_rows} == {True, False}
    assert sum(row.length for row in paged_rows) == sum(
        len(content) for [content] in files.values()
    )


@pytest.mark.parametrize("split_bytes", [len(record(0)), 7001])
def test_split_read_ignores_archives_nested_in_records(spark, tmp_path, split_bytes):
    def gzip_level_zero(data):
        return gzip.compress(data, compresslevel=0, mtime=0)

    # The fake header's Content-Length spans the two real records after the one that contains it.
    trailing_records = [record(3), record(4)]
    fake_header = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % len(
        b"".join(trailing_records)
    )
    nested_records = [record(i) for i in range(5, 9)]
    plain = [
        record(0),
        record(1, b"".join(nested_records)),
        record(2, bytes(8000) + fake_header),
        *trailing_records,
    ]
    gzipped = [
        gzip_level_zero(record(0, b"".join(map(gzip_level_zero, nested_records)))),
        bytes(15_000),
        gzip_level_zero(record(1)),
    ]
    folder = store(tmp_path, {"a.warc": plain, "b.warc.gz": gzipped})
    split_df = read_warc(spark, folder, whole_file_bytes=0, split_bytes=split_bytes)
    actual = sorted(split_df.selectExpr("*", "spark_partition_id() AS task").collect())
    assert [row[:-1] for row in actual] == sorted(read_warc(spark, folder).collect())
    assert [row.length for row in actual] == [len(rec) for rec in plain + gzipped]
    assert len({row.task for row in actual if row.archive == "a.warc"}) >= 3


def test_findings_span_block_boundaries_in_large_archive(spark):
    record_size = 100 * 2**20
    schema = (
        "offset LONG, length LONG, digest BINARY, readable BOOLEAN, record_id STRING"
    )

    def build_tree(rows):
        records = corpus.table(spark, schema, rows)
        return build_merkle_trees(
            records.selectExpr("*", "'a' AS archive", "'u' AS target_uri")
        )

    primary = [
        (n * record_size, record_size, b"same", True, "repeated") for n in range(40)
    ]
    replica = [
        *primary[:30],
        (30 * record_size, 8 * record_size, b"noise", False, None),
    ]
    findings = (
        compare_trees(build_tree(primary), build_tree(replica))
        .select("finding", "offset")
        .collect()
    )
    assert sorted(findings) == [
        *(("damaged", n * record_size) for n in range(30, 38)),
        *(("missing", n * record_size) for n in (38, 39)),
        ("unreadable", None),
    ]


def test_file_over_2gb_has_single_merkle_root(spark, tmp_path):
    large_offset = 2**31 + 1
    with open(tmp_path / "sparse.warc", "wb") as file:
        file.write(record(0))
        file.seek(large_offset)
        file.write(record(1))
    tree = build_merkle_trees(read_warc(spark, str(tmp_path), blocks=False))
    leaves = tree.filter("level = 0").select("node", "record.target_uri")
    assert sorted(leaves.collect()) == [
        (0, "u:0"),
        (len(record(0)), None),
        (large_offset, "u:1"),
    ]
    assert tree.filter(tree.level == ROOT_LEVEL).count() == 1


def test_empty_input_produces_no_archives_or_findings(spark, tmp_path):
    folder = str(tmp_path / "none")
    assert write_warc(corpus.table(spark, SCHEMAS["pages"], []), folder).collect() == []
    assert audit_replica(spark, folder, folder).collect() == []
