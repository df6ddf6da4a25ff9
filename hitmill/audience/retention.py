"""Host retention and churn metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.audience.presence import host_days, get_host_weeks
from hitmill.functions.numbers import percent
from hitmill.operators.axes import global_aggregate
from hitmill.operators.countries import Countries
from hitmill.operators.fields import HAS_HOST, SERVER_ERROR, timed_lines
from hitmill.operators.ranking import rank_all
from hitmill.operators.reuse import add_optimizer_barrier


def weekly_retention_cohorts(log: DataFrame, countries: Countries) -> DataFrame:
    """Compute weekly retention per country, with hosts grouped into cohorts by first active week."""
    host_weeks = get_host_weeks(countries.blank_others(log))
    first_week = F.min("week_start").over(Window.partitionBy("country", "host"))
    cohorts = (
        countries.tag(host_weeks)
        .withColumn("cohort_week", first_week)
        .withColumn("age", F.expr("INT(datediff(week_start, cohort_week) DIV 7)"))
        .groupBy("country", "cohort_week", "age")
        .count()
        .groupBy("country", "cohort_week")
        .agg(F.expr("map_from_entries(collect_list(struct(age, count))) AS active"))
        .withColumn("last_week", global_aggregate(host_weeks, "max(week_start)"))
    )
    week_offsets_expr = "sequence(0, INT(datediff(last_week, cohort_week) DIV 7))"
    return (
        cohorts.selectExpr("*", f"explode({week_offsets_expr}) AS weeks_later")
        .selectExpr(
            "country",
            "cohort_week",
            "weeks_later",
            "active[0] AS cohort_hosts",
            "coalesce(active[weeks_later], 0) AS active_hosts",
        )
        .withColumn("pct", percent("active_hosts", "cohort_hosts"))
    )


def lapsed_hosts(
    log: DataFrame,
    countries: Countries,
    min_active_days: int = 3,
    min_inactive_days: int = 14,
) -> DataFrame:
    """Find regular hosts that churned by the end of the log, ranked by requests per country."""
    daily_activity = host_days(countries.blank_others(log))
    lapsed = (
        daily_activity.groupBy("host")
        .agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("active_days"),
            F.max("log_date").alias("last_date"),
        )
        .withColumn(
            "days_away",
            F.datediff(global_aggregate(daily_activity, "max(log_date)"), "last_date"),
        )
        .filter(
            f"active_days >= {min_active_days} AND days_away >= {min_inactive_days}"
        )
    )
    ranked = rank_all(countries.tag(lapsed), ["country"], [F.desc("requests"), "host"])
    return ranked.select(
        "country", "host", "rank", "requests", "active_days", "last_date", "days_away"
    )


def host_streaks(log: DataFrame) -> DataFrame:
    """Count each host's streaks of consecutive active dates, and find its longest streak and gap."""
    host_window = Window.partitionBy("host").orderBy("log_date")
    gap_days = F.datediff("log_date", F.lag("log_date").over(host_window)) - 1
    streaks = (
        host_days(log)
        .filter(HAS_HOST)
        .withColumns(
            {
                "streak": F.unix_date("log_date") - F.row_number().over(host_window),
                "absence": gap_days,
            }
        )
        .groupBy("host", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("log_date").alias("start"),
            F.max("absence").alias("absence"),
        )
    )
    return streaks.groupBy("host").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streaks"),
        F.expr("INT(max(days)) AS longest_days"),
        F.expr("min_by(start, struct(-days, start)) AS longest_start"),
        F.expr("coalesce(max(absence), 0) AS longest_absence"),
    )


def return_time_curve(log: DataFrame, countries: Countries) -> DataFrame:
    """Compute each country's Kaplan-Meier curve of the time until a host first returns.

    ``still_away`` estimates the share of hosts that have not returned ``wait_days`` after their
    first active date. A host that has not returned by the log's last date is right-censored: it
    counts as at risk until that date, and nothing is assumed beyond it.
    """
    daily_activity = host_days(countries.blank_others(log))
    host_window = Window.partitionBy("country", "host").orderBy("log_date")
    observed_until = F.coalesce(
        "next_date", global_aggregate(daily_activity, "max(log_date)")
    )
    wait_counts = (
        countries.tag(daily_activity)
        .withColumn("next_date", F.lead("log_date").over(host_window))
        .withColumn("number", F.row_number().over(host_window))
        .filter("number = 1")
        .withColumn("wait_days", F.datediff(observed_until, "log_date"))
        .groupBy("country", "wait_days")
        .agg(F.count("*").alias("hosts"), F.count("next_date").alias("returned"))
    )
    country_window = Window.partitionBy("country")
    survival_factor = F.expr("1 - returned / at_risk")
    return (
        wait_counts.withColumn(
            "at_risk", F.sum("hosts").over(country_window.orderBy(F.desc("wait_days")))
        )
        .selectExpr(
            "country",
            "wait_days",
            "at_risk",
            "returned",
            "hosts - returned AS censored",
        )
        .withColumn(
            "still_away",
            F.product(survival_factor).over(country_window.orderBy("wait_days")),
        )
    )


def return_after_errors(
    log: DataFrame, countries: Countries, within_days: int = 7
) -> DataFrame:
    """Compare each country's host return rates after days with and without a server error.

    A return is further activity within ``within_days``, and a server error is a 5xx status. Busy
    hosts both hit more errors and return more often, so days are stratified into buckets starting
    at 1, 4, 16 and 64 requests (``min_requests``). Days too close to the end of the log for a full
    follow-up period are excluded.
    """
    bucket_expr = (
        "CASE WHEN n >= 64 THEN 64 WHEN n >= 16 THEN 16 WHEN n >= 4 THEN 4 ELSE 1 END"
    )
    daily_activity = add_optimizer_barrier(
        timed_lines(countries.blank_others(log), "status")
        .groupBy("host", "log_date")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"count_if({SERVER_ERROR}) > 0 AS met_failure"),
        )
        .withColumn("min_requests", F.expr(bucket_expr))
    )
    host_window = Window.partitionBy("country", "host").orderBy("log_date")
    return (
        countries.tag(daily_activity)
        .withColumn(
            "wait", F.datediff(F.lead("log_date").over(host_window), "log_date")
        )
        .filter(
            F.datediff(global_aggregate(daily_activity, "max(log_date)"), "log_date")
            >= within_days
        )
        .groupBy("country", "min_requests", "met_failure")
        .agg(
            F.count("*").alias("host_days"),
            F.expr(f"count_if(wait <= {within_days}) AS returns"),
        )
        .withColumn("return_pct", percent("returns", "host_days"))
    )
