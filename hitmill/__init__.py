"""Web access-log analytics on PySpark: parsing, country reports, visits, models and streams."""

from hitmill.operators.countries import Countries, default_countries
from hitmill.operators.fields import page_views, timed_lines, with_fields
from hitmill.sources.scratch import scratch_scope
from hitmill.sources.store import TableStore
from hitmill.sources.text_logs import read_log

__version__ = "0.1.0"

__all__ = [
    "Countries",
    "TableStore",
    "default_countries",
    "page_views",
    "read_log",
    "scratch_scope",
    "timed_lines",
    "with_fields",
]
