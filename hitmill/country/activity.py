"""Heatmap data: requests by day and hour for each country's busiest host.

Day of month and hour are in server time as logged, so multiple months share one day axis.
``busiest_hosts`` is the output of ``busiest_host``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.country.leaders import busiest_host
from hitmill.country.totals import request_count, requests_per_host, row_weight
from hitmill.functions.numbers import total
from hitmill.operators.axes import axis, pad
from hitmill.operators.countries import Countries
from hitmill.operators.fields import VALID_HOUR, with_fields
from hitmill.operators.reuse import add_optimizer_barrier

VALID_DAY_HOUR_CONDITION = f"day IS NOT NULL AND {VALID_HOUR}"
_CELL_COLUMNS = ("country", "host", "day", "hour")
_EXPLODE_HOURS_EXPR = "explode(sequence(0, 23)) AS hour"


def condensed_log(log: DataFrame) -> DataFrame:
    """Pre-aggregate the log to ``host, day, hour, requests`` in a single pass.

    The result has everything the country report needs and can replace the raw log in
    ``requests_per_host`` and throughout this module.
    """
    group_cols = ("host", "day", "hour")
    return add_optimizer_barrier(
        with_fields(log, *group_cols).groupBy(*group_cols).agg(request_count(log))
    )


def find_busiest_hosts(log: DataFrame, countries: Countries) -> DataFrame:
    """Compute the ``busiest_host`` table from the log."""
    return add_optimizer_barrier(busiest_host(requests_per_host(log, countries)))


def busiest_host_requests(
    log: DataFrame, busiest_hosts: DataFrame, countries: Countries
) -> DataFrame:
    """Filter the log to each country's busiest host and add ``country``, without shuffling it."""
    host_lookup = countries.lookup(busiest_hosts.select("country", "host"))
    return with_fields(log, "host").join(host_lookup, "host")


def day_range(log: DataFrame) -> DataFrame:
    """Return one row with the log's ``min_day, max_day``; both are null if no line has a day."""
    return with_fields(log, "day").selectExpr(
        "min(day) AS min_day", "max(day) AS max_day"
    )


def activity_axes(log: DataFrame) -> DataFrame:
    """Generate ``day, hour`` rows for all 24 hours of every day in ``day_range``."""
    days = day_range(log).selectExpr("explode(sequence(min_day, max_day)) AS day")
    return days.selectExpr("day", _EXPLODE_HOURS_EXPR)


def activity_counts(
    log: DataFrame, busiest_hosts: DataFrame, countries: Countries
) -> DataFrame:
    """Return ``country, host, day, hour, requests`` for the busiest hosts, omitting empty cells."""
    cell_requests = _get_cell_requests(log, busiest_hosts, countries)
    return cell_requests.groupBy(*_CELL_COLUMNS).agg(
        F.sum("requests").alias("requests")
    )


def activity_grid(
    log: DataFrame, busiest_hosts: DataFrame, countries: Countries
) -> DataFrame:
    """Return ``activity_counts`` zero-filled to cover every cell in ``activity_axes``."""
    host_days = busiest_hosts.select(
        "country", "host", axis(with_fields(log, "day"), "day")
    )
    return (
        pad(
            _get_cell_requests(log, busiest_hosts, countries),
            host_days.selectExpr("*", _EXPLODE_HOURS_EXPR),
        )
        .groupBy(*_CELL_COLUMNS)
        .agg(total("requests").alias("requests"))
    )


def build_activity_matrix(grid: DataFrame) -> DataFrame:
    """Reshape ``activity_grid`` to 24 rows of daily counts per host, with hour 23 at row 0."""
    return (
        grid.groupBy("country", "host", "hour")
        .agg(
            F.min("day").alias("min_day"),
            F.expr(
                "sort_array(collect_list(struct(day, requests))).requests AS counts"
            ),
        )
        .selectExpr(
            "country", "host", "23 - hour AS row_index", "hour", "min_day", "counts"
        )
    )


def _get_cell_requests(
    log: DataFrame, busiest_hosts: DataFrame, countries: Countries
) -> DataFrame:
    host_requests = with_fields(
        busiest_host_requests(log, busiest_hosts, countries), "day", "hour"
    )
    return host_requests.filter(VALID_DAY_HOUR_CONDITION).select(
        *_CELL_COLUMNS, row_weight(log).alias("requests")
    )
