"""Helpers for running named queries on small synthetic logs with hand-computed expected results."""

from datetime import date, timedelta

from hitmill.catalogue import get_named_queries
from hitmill.functions.clock import SECONDS_PER_DAY
from tests.made_up import COUNTRIES, START, line, write_tables

QUERIES = get_named_queries()


def answer(
    spark, folder, name, lines=(), countries=COUNTRIES[:1], **tables
) -> list[tuple]:
    """Run the named query and return its rows sorted nulls first, with floats rounded to 3 places."""
    log_rows = [(line_id, "a.log", raw_line) for line_id, raw_line in enumerate(lines)]
    data_dir = write_tables(
        folder, **{"access_log": log_rows, "countries": countries, **tables}
    )
    rows = [
        tuple(
            round(value, 3) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in QUERIES[name](spark, data_dir).toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def day(offset: int) -> date:
    """Return the date ``offset`` days after the Monday on which synthetic logs start."""
    return START.date() + timedelta(days=offset)


def make_daily_lines(host: str, *day_offsets: int) -> list[str]:
    """Build one log line for the host on each of the given days."""
    return [line(host, offset * SECONDS_PER_DAY) for offset in day_offsets]


def make_page_views(host: str, *pages: str, start: int = 0) -> list[str]:
    """Build one log line per page, at one-second intervals."""
    return [line(host, start + offset, page) for offset, page in enumerate(pages)]
