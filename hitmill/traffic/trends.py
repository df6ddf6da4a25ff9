"""Traffic trends per country. Only lines with a valid timestamp are counted."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.country.leaders import TOP_HOSTS
from hitmill.country.totals import tag_country
from hitmill.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    week_start,
)
from hitmill.functions.numbers import percent, total
from hitmill.operators.axes import axis, pad
from hitmill.operators.countries import Countries
from hitmill.operators.fields import timed_lines, with_fields
from hitmill.operators.ranking import top_k_per_group
from hitmill.operators.reuse import add_optimizer_barrier
from hitmill.operators.salting import salted_join

# The Unix epoch (1 January 1970) was a Thursday, three days after the start of the week.
_EPOCH_IN_WEEK = 3 * SECONDS_PER_DAY

# Maps each cube dimension to SQL expressions for its grouping key and its display label.
_CUBE_DIMENSIONS = {
    "log_month": ("trunc(log_date, 'month')", "left(CAST(log_month AS STRING), 7)"),
    "method_class": (
        "IF(method IN ('GET', 'HEAD', 'POST'), method, 'other')",
        "method_class",
    ),
    "status_class": (
        "IF(status BETWEEN 100 AND 599, status DIV 100, NULL)",
        "coalesce(status_class || 'xx', 'other')",
    ),
}


def daily_country_traffic(log: DataFrame, countries: Countries) -> DataFrame:
    """Return requests, hosts and bytes for every country and every date in the log's date range.

    ``avg_requests_7d`` is the trailing mean. ``week_change_pct`` compares with the same weekday a
    week earlier, and is null if that day had no requests.
    """
    host_days = add_optimizer_barrier(
        timed_lines(countries.blank_others(log), "size")
        .groupBy("host", "log_date")
        .agg(F.count("*").alias("requests"), F.sum("size").alias("size"))
    )
    date_spine = countries.table.select("country", axis(host_days, "log_date"))
    daily_df = (
        pad(countries.tag(host_days), date_spine)
        .groupBy("country", "log_date")
        .agg(
            total("requests").alias("requests"),
            F.count("host").alias("hosts"),
            total("size").alias("total_size"),
        )
    )
    date_window = Window.partitionBy("country").orderBy("log_date")
    previous_requests = F.lag("requests", 7).over(date_window)
    return daily_df.withColumns(
        {
            "avg_requests_7d": F.avg("requests").over(date_window.rowsBetween(-6, 0)),
            "week_change_pct": F.try_divide(
                100 * (F.col("requests") - previous_requests), previous_requests
            ),
        }
    )


def build_hourly_series(log: DataFrame, countries: Countries) -> DataFrame:
    """Return ``requests`` per UTC hour over the log's full range, for each country with traffic.

    Each hour is given as the timestamp ``hour_start`` and as ``utc_hour``, hours since the epoch.
    """
    hourly_df = add_optimizer_barrier(
        countries.tag(timed_lines(log, "host", "second"), keep_unmatched=True)
        .groupBy("country", F.expr(f"second DIV {SECONDS_PER_HOUR} AS utc_hour"))
        .count()
    )
    matched_df = hourly_df.filter("country IS NOT NULL")
    hour_spine = (
        matched_df.select("country")
        .distinct()
        .select("country", axis(hourly_df, "utc_hour"))
    )
    return (
        pad(matched_df, hour_spine)
        .groupBy("country", "utc_hour")
        .agg(
            F.expr(f"timestamp_seconds(utc_hour * {SECONDS_PER_HOUR}) AS hour_start"),
            total("count").alias("requests"),
        )
    )


def local_week_heatmap(log: DataFrame, countries: Countries) -> DataFrame:
    """Count each country's requests and hosts by local ``weekday`` (1 is Monday) and ``local_hour``.

    Every country with a known UTC offset has a row for all 168 hours of the week.
    """
    has_utc_offset = "utc_offset_minutes IS NOT NULL"
    tagged_df = countries.tag(with_fields(log, "host"), "utc_offset_minutes").filter(
        has_utc_offset
    )
    local_second = f"second + {SECONDS_PER_MINUTE}L * utc_offset_minutes"
    lines = timed_lines(tagged_df, "second").selectExpr(
        "country",
        "host",
        f"pmod({local_second} + {_EPOCH_IN_WEEK}, {7 * SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR} AS cell",
    )
    hour_spine = countries.table.filter(has_utc_offset).selectExpr(
        "country", "explode(sequence(0L, 167L)) AS cell"
    )
    return (
        pad(lines, hour_spine)
        .groupBy("country", "cell")
        .agg(F.count("host").alias("requests"), F.count_distinct("host").alias("hosts"))
        .select(
            "country",
            F.expr("INT(cell DIV 24 + 1) AS weekday"),
            F.expr("INT(cell % 24) AS local_hour"),
            "requests",
            "hosts",
            percent(
                "requests", F.sum("requests").over(Window.partitionBy("country"))
            ).alias("pct"),
        )
    )


def traffic_cube(log: DataFrame, countries: Countries) -> DataFrame:
    """Aggregate each country's traffic by month, method and status class; ``all`` marks a subtotal.

    Lines are pre-aggregated per host before being expanded into the eight grouping sets.
    """
    dimensions = list(_CUBE_DIMENSIONS)
    per_host_df = (
        timed_lines(tag_country(log, countries), "method", "status", "size")
        .withColumns(
            {name: F.expr(key_expr) for name, (key_expr, _) in _CUBE_DIMENSIONS.items()}
        )
        .groupBy("country", "host", *dimensions)
        .agg(F.count("*").alias("requests"), F.sum("size").alias("size"))
        .withColumns(
            {
                name: F.expr(label_expr)
                for name, (_, label_expr) in _CUBE_DIMENSIONS.items()
            }
        )
    )
    grouping_sets = [
        ["country", *subset]
        for subset_size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, subset_size)
    ]
    return (
        per_host_df.groupingSets(grouping_sets, "country", *dimensions)
        .agg(
            F.sum("requests").alias("requests"),
            F.count_distinct("host").alias("hosts"),
            total("size").alias("total_size"),
        )
        .fillna("all", dimensions)
    )


def weekly_top_host_moves(
    log: DataFrame, countries: Countries, k: int = TOP_HOSTS
) -> DataFrame:
    """Return each country's ``k`` busiest hosts per week, with their previous week's rank.

    The previous rank, even outside the top ``k``, is computed by counting higher-ranked hosts. This
    takes ``k`` comparisons per host and avoids sorting all of a country's hosts.
    """
    week_keys = ["country", "week_start"]
    host_weeks = (
        timed_lines(tag_country(log, countries))
        .groupBy("country", week_start("log_date").alias("week_start"), "host")
        .agg(F.count("*").alias("requests"))
    )
    host_window = Window.partitionBy("country", "host").orderBy("week_start")
    was_active = F.lag("week_start").over(host_window) == F.date_sub("week_start", 7)
    previous_requests = F.when(
        was_active, F.lag("requests").over(host_window)
    ).otherwise(0)
    weekly_df = add_optimizer_barrier(
        host_weeks.withColumn("previous_requests", previous_requests)
    )

    top_k_df = add_optimizer_barrier(
        top_k_per_group(weekly_df, week_keys, [F.desc("requests"), "host"], k)
    )
    previous_week_df = weekly_df.selectExpr(
        "country",
        "date_add(week_start, 7) AS week_start",
        "host AS rival",
        "requests AS score",
    )
    ranked_at_or_above = salted_join(
        previous_week_df, top_k_df, week_keys, "rival"
    ).filter(
        "previous_requests > 0 AND "
        "(score > previous_requests OR (score = previous_requests AND rival <= host))"
    )
    return (
        pad(ranked_at_or_above, top_k_df)
        .groupBy(*top_k_df.columns)
        .agg(F.expr("nullif(count(rival), 0) AS previous_rank"))
        .select(
            *week_keys, "rank", "host", "requests", "previous_rank", "previous_requests"
        )
    )
