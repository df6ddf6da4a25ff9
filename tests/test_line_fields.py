"""Compare the log parsers with a pure Python reference on synthetic and corrupted lines."""

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hitmill import with_fields
from hitmill.functions import hosts, paths
from hitmill.functions.numbers import share_label
from hitmill.lines.parsing import (
    REQUEST_FIELDS,
    cached_log,
    parse_extended_log,
    parse_log,
)
from tests.made_up import line, make_log_df

TIMESTAMP_TEXT = "03/Feb/2024:07:15:00 +0100"
HOST = "a.example.de"

STRICT_LINE_PATTERN = re.compile(
    r'([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "(.*?)" ([0-9]{3}) ([0-9]{1,12}|-)'
    r'(?: "([^"]*)" "([^"]*)")?',
    re.DOTALL,
)


def parse_int(text):
    match = re.fullmatch(r"[ \t]*([+-]?[0-9]+)(\.[0-9]*)?[ \t]*", text)
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def parse_timestamp(ts_text):
    pattern = (
        r"\d\d/[A-Z][a-z]{2}/(199\d|20\d\d):\d\d:\d\d:[0-5]\d [+-](0\d|1[0-4])[0-5]\d"
    )
    if not re.fullmatch(pattern, ts_text, re.ASCII):
        return None
    try:
        return datetime.strptime(ts_text, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None


def parse_reference_fields(text):
    _, separator, ts_text = text.rpartition("]")[0].rpartition(" - - [")
    ts_text = ts_text if separator else ""
    request = text.split('"')[-2] if text.count('"') > 1 else ""
    tokens = text.split(" ")
    request_parts = [*request.split(" "), ""]
    timestamp = parse_timestamp(ts_text)
    return {
        "host": text.rpartition(" - -")[0],
        "ts_text": ts_text,
        "request": request,
        "status": parse_int(tokens[-2]) if len(tokens) > 1 else None,
        "bytes": parse_int(tokens[-1]),
        "size": int(tokens[-1]) if re.fullmatch("[0-9]{1,12}", tokens[-1]) else None,
        "day": parse_int(ts_text[:2]),
        "hour": parse_int(ts_text[12:14]),
        "log_date": timestamp and timestamp.date(),
        "second": timestamp and int(timestamp.timestamp()),
        "method": request_parts[0],
        "path": (
            request_parts[1].split("?")[0] if request_parts[1].startswith("/") else None
        ),
    }


def damaged(seed_lines, count):
    rng = random.Random(7)
    fragments = [*' \t"[]-+.:/?0129\x00\x0b\x85\u2028ü٣𝒳', " - -", " - - ["]
    for _ in range(count):
        text = rng.choice(seed_lines)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            start = rng.randrange(len(text) + 1)
            end = start + rng.choice([0, 1, 1, 1, 2, 200])
            text = text[:start] + rng.choice([*fragments, "", text]) + text[end:]
        yield text


@pytest.mark.parametrize("ansi", [True, False])
def test_parsed_fields_match_reference_on_corrupted_lines(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    dates = [
        f"{day}/{month}/{year}:23:59:59 {offset}"
        for day in ("00", "01", "28", "29", "30", "31", "32")
        for month in ("Jan", "Feb", "Apr", "Dec", "FEB")
        for year in (1989, 1990, 2000, 2023, 2099, 2100)
        for offset in ("-1459", "+1400", "+1500", "-0060")
    ]
    sizes = [
        2**31 - 1,
        2**31,
        -(2**31),
        10**12 - 1,
        10**12,
        "1.",
        ".5",
        "+7",
        "1e3",
        "-",
    ]
    seed_lines = [
        line(HOST, 3600 * n, "/a?b", size=size) for n, size in enumerate(sizes)
    ]
    lines = [
        *(f'h - - [{date}] "GET /" 200 1' for date in dates),
        *damaged(seed_lines, 30_000),
    ]
    fields = list(parse_reference_fields(""))
    parsed_df = with_fields(make_log_df(spark, lines), *fields).select("value", *fields)
    for row in parsed_df.toArrow().to_pylist():
        text = row.pop("value")
        assert row == parse_reference_fields(text), repr(text)


def test_strict_parser_matches_reference_on_corrupted_lines(spark):
    common = f'{HOST} - pat [{TIMESTAMP_TEXT}] "GET /a" 200 3000000000'
    combined = f'{common} "-" "agent/1 (x)"'
    seed_lines = [common, combined, 'a b c [] "" 200 -', 'a " " ["] "" 200 1 "" ""']
    lines = list(damaged(seed_lines, 30_000))
    for line_id, _, *fields in parse_extended_log(make_log_df(spark, lines)).collect():
        match = STRICT_LINE_PATTERN.fullmatch(lines[line_id])
        expected = ["invalid", *[None] * 9]
        if match:
            expected = ["common" if match[9] is None else "combined", *match.groups()]
            for index in (2, 3, 7, 8, 9):
                expected[index] = None if expected[index] == "-" else expected[index]
            expected[6:8] = [number and int(number) for number in expected[6:8]]
        assert fields == expected, repr(lines[line_id])


def test_fields_are_parsed_independently(spark):
    prefix = f"{HOST} - - [{TIMESTAMP_TEXT}]"
    cases = {
        f'{prefix} "GET /a HTTP/1.0" 200 512': (
            HOST,
            TIMESTAMP_TEXT,
            "GET /a HTTP/1.0",
            200,
            512,
            3,
            7,
        ),
        f'{prefix} "GET /a" 302 -': (HOST, TIMESTAMP_TEXT, "GET /a", 302, None, 3, 7),
        f'{prefix} "GET /a" 304 0': (HOST, TIMESTAMP_TEXT, "GET /a", 304, 0, 3, 7),
        f'{prefix} "GET /a" 200 12.9': (HOST, TIMESTAMP_TEXT, "GET /a", 200, 12, 3, 7),
        f'{prefix} "GET /a" 200 3000000000': (
            HOST,
            TIMESTAMP_TEXT,
            "GET /a",
            200,
            None,
            3,
            7,
        ),
        f'{prefix} "GET /a" 200 512 ': (
            HOST,
            TIMESTAMP_TEXT,
            "GET /a",
            512,
            None,
            3,
            7,
        ),
        f'{prefix} "GET /a"b" 200 1': (HOST, TIMESTAMP_TEXT, "b", 200, 1, 3, 7),
        f'{prefix} "GET /[1]" 200 1': (
            HOST,
            f'{TIMESTAMP_TEXT}] "GET /[1',
            "GET /[1]",
            200,
            1,
            3,
            7,
        ),
        f'{HOST} - pat [{TIMESTAMP_TEXT}] "GET /a" 200 1': (
            "",
            "",
            "GET /a",
            200,
            1,
            None,
            None,
        ),
        f"{HOST} - -": (HOST, "", "", None, None, None, None),
        "": ("", "", "", None, None, None, None),
    }
    parsed_df = parse_log(make_log_df(spark, cases), keep_line=True).select(
        "value", *REQUEST_FIELDS
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == cases


def test_cached_log_derives_fields_without_raw_lines(spark):
    log_df = cached_log(make_log_df(spark, [line(HOST, 5, "/a.html?x")]))
    assert log_df.is_cached and "value" not in log_df.columns
    assert with_fields(log_df, "page").first().page == "/a.html"
    assert with_fields(log_df, "size").first()["size"] == 100
    with pytest.raises(ValueError, match="lacks"):
        with_fields(log_df.drop("size"), "size")
    log_df.unpersist()


def test_share_label_matches_python_float_formatting(spark):
    shares = [
        count / total * 100
        for total in (8, 800, 4000, 20_000)
        for count in range(total + 1)
    ]
    shares_df = spark.createDataFrame([(share,) for share in shares], "pct DOUBLE")
    for pct, label in shares_df.select(
        "pct", share_label(F.lit("a"), F.col("pct"))
    ).collect():
        assert label == f"a - {pct:.2f} %"


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            hosts.ipv4_address,
            {"1.0.0.010": 2**24 + 10, "1.2.3.256": None, "9" * 30: None},
        ),
        (hosts.network_of, {"a.b.de": "b.de", "de": "de", ".de": "de", "a.": ""}),
        (hosts.canonical_name, {"A.DE.": "a.de", "Ü.de..": "Ü.de."}),
        (
            hosts.top_level_domain,
            {"a.de": ".de", "1..2": "(numeric)", "a.d1": "(other)"},
        ),
        (paths.extension_of, {"/a.tar.GZ": "gz", "/a.toolong": "", "/a.b/": ""}),
        (paths.section_of, {"/a/b/c": "a", "/a": "", "//a/": ""}),
        (paths.depth_of, {"/": 0, "/a": 0, "/a/": 1, "//ü/b": 2}),
    ],
)
def test_extracts_host_and_path_components(spark, function, cases):
    input_df = spark.createDataFrame([(text,) for text in cases], "text STRING")
    assert dict(input_df.select("text", function(F.col("text"))).collect()) == cases
