"""Synthetic test data. All hosts, users and log lines are fictional; malformed ones are intentional."""

import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hitmill.functions.clock import SECONDS_PER_DAY

# A Monday, shortly before a leap day and a change to daylight saving time.
START = datetime(2024, 2, 19, tzinfo=UTC)

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
SCHEMAS = {
    "access_log": {"line_id": _LONG, "log_file": _TEXT, "value": _TEXT},
    "log_feed": {
        "line_id": _LONG,
        "received_at": _TIME,
        "log_file": _TEXT,
        "value": _TEXT,
    },
    "countries": {
        "country": _TEXT,
        "suffix": _TEXT,
        "position": pa.int32(),
        "rest_label": _TEXT,
        "utc_offset_minutes": pa.int32(),
    },
    "address_blocks": {
        "block_id": _LONG,
        "first_ip": _LONG,
        "last_ip": _LONG,
        "country": _TEXT,
    },
    "site_files": {
        "path": _TEXT,
        "published_at": _TIME,
        "size_bytes": _LONG,
        "media_type": _TEXT,
    },
    "host_labels": {
        "host": _TEXT,
        "is_robot": pa.bool_(),
        "reviewed_at": _TIME,
        "holdout": pa.bool_(),
    },
}

COUNTRIES = [
    ("Germany", ".de", 1, "Other German hosts", 60),
    ("Canada", ".ca", 2, "Other Canadian hosts", -210),
    ("Ontario / Côte=Nord", ".on.ca", 2, "Other hosts", None),
    ("Singapore", ".sg", 4, "Other Singapore hosts", 480),
    ("Antarctica", ".aq", 5, "Nobody", 0),
]


def at(second: float) -> datetime:
    """Return the timestamp ``second`` seconds after ``START``."""
    return START + timedelta(seconds=second)


def line(
    host, second=0, path="/", status=200, size=100, method="GET", offset_minutes=0
) -> str:
    """Return a well-formed log line for a request ``second`` seconds after ``START``."""
    local_time = at(second).astimezone(timezone(timedelta(minutes=offset_minutes)))
    return f'{host} - - [{local_time:%d/%b/%Y:%H:%M:%S %z}] "{method} {path} HTTP/1.1" {status} {size}'


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table from the rows, using the schema of the named input table."""
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def make_log_df(spark, lines, log_file="a.log"):
    """Build an ``access_log`` DataFrame from the lines, with line IDs starting at 0."""
    rows = [(line_id, log_file, value) for line_id, value in enumerate(lines)]
    return spark.createDataFrame(table("access_log", rows))


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


_HOSTS = [
    *(f"h{i}.net{i % 11}.de" for i in range(14)),
    *("H1.net1.de", "büro.net1.de", "ｚ.net2.de", "𝒳.net2.de", " h1.net1.de", ".de"),
    *("a.on.ca", "b.on.ca", "c.example.ca", "only.example.sg"),
    *(
        "x.DE",
        "y.de.",
        "z.xde",
        "w.de.example.net",
        "on-ca",
        ".",
        "1.2.3",
        "2001:db8::1",
    ),
    *(
        "10.0.0.1",
        "010.0.0.200",
        "10.0.1.0",
        "10.0.1.256",
        "255.255.255.255",
        "0.0.0.0",
    ),
]
_PROXY_HOST = "gate1.tolvireka.example.ca"
_SHOP_PAGES = ["/", "/shop/", "/shop/basket.html", "/shop/thanks.html"]
_PAGES = [
    *_SHOP_PAGES,
    "/a/",
    "/a/1.html",
    "/a/b/2.html",
    "/A/1.html",
    "//x.html",
    "/ü/../3.html?q=/z",
]
_FILES = [
    "/a/p.gif",
    "/a/P.GIF",
    "/big.tar.gz",
    "/no.extension",
    "/robots.txt",
    "*",
    "?q",
    "",
]
_PAUSES = [0, 0, 0, 1, 1, 2, 5, 59, 60, 61, 300, 301, 599, 600, 601, 1799, 1800, 1801]
_STATUSES = [200] * 14 + [304, 304, 206, 302, 404, 404, 500, 599, 600, 99, "-"]
_SIZES = [
    0,
    1,
    50,
    99,
    100,
    100,
    101,
    5000,
    "-",
    3_000_000_000,
    10**12,
    "12.5",
    "-3",
    "007",
]
_CORRUPTIONS = [
    lambda text: "",
    lambda text: text[: len(text) // 2],
    lambda text: text.partition(" [")[0],
    lambda text: text + " ",
    lambda text: text + text,
    lambda text: text + ' "-" "agent/1 (x; y)"',
    lambda text: text.replace(" - - ", " - pat "),
    lambda text: text.replace(" HTTP", ' - - [x] "y HTTP'),
    lambda text: text.replace(" HTTP", "\x16 \x85 HTTP"),
    lambda text: text.replace("/2024:0", "/2024:7"),
    lambda text: text.replace("[2", "[3"),
    lambda text: text.replace("Mar", "Mär"),
    lambda text: " - -" + text.partition(" - -")[2],
]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate small input tables with many ties, duplicates, malformed lines and boundary values."""
    rng = random.Random(seed)
    requests = sorted(
        _generate_requests(rng),
        key=lambda r: r[0] + rng.choice([0] * 8 + [400, SECONDS_PER_DAY]),
    )
    log_files = ["a.log", "b.log.gz", "gateway.log.gz"]
    log_rows = [
        (3 * i - 9, rng.choice(log_files), text) for i, (_, text) in enumerate(requests)
    ]
    log_rows.append((2**62, "junk.log", "no log line"))

    feed_rows = []
    for index in rng.sample(range(len(requests)), 150):
        line_id = log_rows[index][0] + rng.choice([0, 0, 1])
        for _ in range(rng.choice([1, 1, 2, 4])):
            second, text = requests[rng.choice([index] * 4 + [index // 2])]
            received_at = at(
                second + rng.choice([-5, 1, 1, 600, 600.000001, 3 * SECONDS_PER_DAY])
            )
            value = rng.choice([text, text, text, text[:30], None])
            feed_rows.append(
                (line_id, received_at, rng.choice([*log_files, None]), value)
            )

    base_ip = 10 << 24
    ip_ranges = [
        *[
            (base_ip, base_ip + 255, "Germany"),
            (base_ip, base_ip + 255, "Canada"),
            (base_ip + 1, base_ip + 1, None),
        ],
        *[
            (base_ip + 200, base_ip + 256, "Canada"),
            (base_ip + 256, base_ip + 312, "Nowhere"),
        ],
        *[
            (base_ip + 201, base_ip + 199, "Reversed"),
            (1, 2**63 - 1, "Wide"),
            (-(2**63), -1, "Below"),
        ],
    ]
    site_files = [
        (
            rng.choice([*_PAGES[:7], *_FILES[:3], "/idle.pdf", "/gone.pdf"]),
            at(rng.choice(requests)[0] + rng.choice([0, 0, 0.5, -0.5])),
            rng.choice([100, 100, 5000, 0, None]),
            rng.choice(["text/html", None]),
        )
        for _ in range(60)
    ]
    site_files += [
        (*row[:2], 70, "text/plain") for row in site_files[::3]
    ] + site_files[::7]
    is_robot_values = [True, False, None]
    labels = [
        (host, rng.choice(is_robot_values), at(rng.choice([0, 1])), rng.random() < 0.15)
        for host in rng.choices([*_HOSTS, "absent.example.org"], k=60)
    ]
    rng.shuffle(log_rows)
    return {
        "access_log": log_rows,
        "log_feed": feed_rows + feed_rows[::9],
        "countries": COUNTRIES,
        "address_blocks": [
            (len(ip_ranges) - i, *row) for i, row in enumerate(ip_ranges)
        ],
        "site_files": site_files,
        "host_labels": labels,
    }


def _generate_requests(rng: random.Random):
    for _ in range(330):
        host = _PROXY_HOST if rng.random() < 0.3 else rng.choice(_HOSTS)
        num_days = 12 if host in _HOSTS[::3] else 38
        second = rng.randrange(num_days) * SECONDS_PER_DAY + rng.choice(
            [0, 600, 43_200, SECONDS_PER_DAY - 70]
        )
        pauses = rng.choice([_PAUSES, _PAUSES, [0, 1, 2]])
        statuses = rng.choice([_STATUSES] * 5 + [[200], [200, 503]])
        funnel_step = 0
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13] * 4 + [50, 60])):
            path = rng.choice(
                [_SHOP_PAGES[funnel_step % 4], rng.choice(_PAGES), rng.choice(_FILES)]
            )
            funnel_step += path == _SHOP_PAGES[funnel_step % 4]
            method = rng.choice(["GET"] * 20 + ["POST", "HEAD", "get"])
            offset_minutes = rng.choice([-300, -300, -240, 330, 0, 840])
            status = rng.choice(statuses)
            size = rng.choice(_SIZES)
            text = line(host, second, path, status, size, method, offset_minutes)
            if rng.random() < 0.06:
                text = rng.choice(_CORRUPTIONS)(text)
            yield from [(second, text)] * rng.choice([1] * 15 + [3])
            second += rng.choice(pauses)
