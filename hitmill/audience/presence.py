"""Host activity by date and week, and each country's audience size over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import week_start
from hitmill.operators.axes import axis, pad
from hitmill.operators.countries import Countries
from hitmill.operators.fields import timed_lines
from hitmill.operators.reuse import add_optimizer_barrier


def host_days(log: DataFrame) -> DataFrame:
    """Count ``requests`` per ``host`` and ``log_date``.

    Lines without a host are kept so that the result covers the log's full date range.
    """
    grouped = timed_lines(log, "host").groupBy("host", "log_date")
    return add_optimizer_barrier(grouped.agg(F.count("*").alias("requests")))


def get_host_weeks(log: DataFrame) -> DataFrame:
    """Return the distinct ``host, week_start`` pairs.

    Lines without a host are kept so that the result covers the log's full date range.
    """
    host_weeks = timed_lines(log, "host").select(
        "host", week_start("log_date").alias("week_start")
    )
    return add_optimizer_barrier(host_weeks.distinct())


def daily_active_hosts(
    log: DataFrame, countries: Countries, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Count active and new hosts per country and date, and distinct hosts over trailing windows.

    Each active date adds one to a trailing count, and is subtracted when it falls out of the window
    or is superseded by the host's next active date. Exact distinct counts therefore reduce to
    running sums for any window length.
    """
    daily_activity = host_days(countries.blank_others(log))
    host_window = Window.partitionBy("country", "host").orderBy("log_date")
    event_exprs = ["struct(log_date, is_new, 0 AS leaves)"] + [
        f"struct(least(date_add(log_date, {days}), next_date) AS log_date, false AS is_new, "
        f"{days} AS leaves)"
        for days in window_days
    ]
    events = (
        countries.tag(daily_activity)
        .withColumn("is_new", F.lag("log_date").over(host_window).isNull())
        .withColumn("next_date", F.lead("log_date").over(host_window))
        .selectExpr("country", f"inline(array({', '.join(event_exprs)}))")
    )
    date_spine = countries.table.select("country", axis(daily_activity, "log_date"))
    daily_counts = (
        pad(events, date_spine.withColumn("in_range", F.lit(True)))
        .groupBy("country", "log_date")
        .agg(
            F.bool_or("in_range").alias("in_range"),
            F.expr("count_if(leaves = 0) AS active_hosts"),
            F.count_if("is_new").alias("new_hosts"),
            *[
                F.expr(f"count_if(leaves = {days}) AS leaving_{days}d")
                for days in window_days
            ],
        )
        .filter("in_range")
    )
    running_window = Window.partitionBy("country").orderBy("log_date")
    trailing_cols = [
        F.expr(f"sum(active_hosts - leaving_{days}d)")
        .over(running_window)
        .alias(f"hosts_{days}d")
        for days in window_days
    ]
    return daily_counts.select(
        "country", "log_date", "active_hosts", "new_hosts", *trailing_cols
    )


def weekly_host_flows(log: DataFrame, countries: Countries) -> DataFrame:
    """Count active, new, retained, reactivated and churned hosts per country and week."""
    host_weeks = get_host_weeks(countries.blank_others(log))
    host_window = Window.partitionBy("country", "host").orderBy("week_start")
    days_since = F.datediff("week_start", F.lag("week_start").over(host_window))
    week_spine = countries.table.select(
        "country", axis(host_weeks, "week_start", "INTERVAL 7 DAYS")
    )
    weekly_counts = (
        pad(countries.tag(host_weeks).withColumn("days_since", days_since), week_spine)
        .groupBy("country", "week_start")
        .agg(
            F.count("host").alias("active_hosts"),
            F.expr("count(host) - count(days_since) AS new_hosts"),
            F.expr("count_if(days_since = 7) AS kept_hosts"),
            F.expr("count_if(days_since > 7) AS regained_hosts"),
        )
    )
    country_window = Window.partitionBy("country").orderBy("week_start")
    previous_active_hosts = F.lag("active_hosts", 1, 0).over(country_window)
    return weekly_counts.withColumn(
        "lost_hosts", previous_active_hosts - F.col("kept_hosts")
    )
