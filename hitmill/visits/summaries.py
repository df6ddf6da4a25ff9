"""Visit metrics: duration, page depth, entry and exit pages, and concurrency."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitmill.functions.clock import SECONDS_PER_DAY
from hitmill.functions.numbers import percent
from hitmill.operators.countries import Countries
from hitmill.operators.quantiles import add_cumulative_counts, median
from hitmill.visits.cutting import (
    VISIT_GAP,
    aggregate_time_slots,
    merge_spans,
    build_view_sequences,
    select_visit_lines,
)


def visit_summary_per_country(
    log: DataFrame, countries: Countries, gap: int = VISIT_GAP
) -> DataFrame:
    """Return visit count, mean and exact median duration, page depth and bounce rate per country.

    Countries without visits are omitted. A bounce is a visit with exactly one page view; visits
    with no page views are excluded from the bounce rate.
    """
    lines = select_visit_lines(countries.blank_others(log), "page")
    slots = aggregate_time_slots(lines, gap, F.count("page").alias("views"))
    duration_histogram = (
        countries.tag(merge_spans(slots, gap, F.sum("views").alias("views")))
        .groupBy("country", F.expr("last - first AS seconds"))
        .agg(
            F.count("*").alias("visits"),
            F.expr("count_if(visit_number = 1) AS hosts"),
            F.sum("views").alias("views"),
            F.expr("count_if(views = 1) AS bounces"),
            F.expr("count_if(views > 0) AS with_views"),
        )
    )
    return (
        add_cumulative_counts(duration_histogram, ["country"], "seconds", "visits")
        .groupBy("country")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("hosts").alias("hosts"),
            F.expr("sum(seconds * visits) / sum(visits) AS mean_seconds"),
            median("seconds").alias("median_seconds"),
            F.expr("sum(views) / sum(visits) AS mean_page_views"),
            percent(F.sum("bounces"), F.sum("with_views")).alias("bounce_pct"),
        )
    )


def page_engagement(log: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Return views, entries, exits, bounces and mean dwell time per page.

    Dwell time is the time until the visit's next page view, and is null for its last view.
    """

    def add_entry_and_dwell(views: DataFrame, window: WindowSpec) -> DataFrame:
        return views.withColumns(
            {
                "is_entry": F.lag("second").over(window).isNull(),
                "dwell": F.lead("second").over(window) - F.col("second"),
            }
        )

    return (
        build_view_sequences(log, gap)
        .slide(add_entry_and_dwell, reach=1)
        .groupBy("page")
        .agg(
            F.count("*").alias("views"),
            F.count_if("is_entry").alias("entries"),
            F.expr("count_if(dwell IS NULL) AS exits"),
            F.expr("count_if(is_entry AND dwell IS NULL) AS bounces"),
            F.avg("dwell").alias("mean_dwell_seconds"),
        )
    )


def peak_concurrent_visits(log: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Return the number of active visits and the peak concurrency in any second, per UTC date.

    Visits are split at midnight and aggregated into net changes per second, so each date's running
    total covers at most 86,401 rows.
    """
    start_event = (
        f"struct(greatest(first, day * {SECONDS_PER_DAY}) AS second, 1 AS change)"
    )
    end_event = f"struct(least(last + 1, (day + 1) * {SECONDS_PER_DAY}) AS second, -1 AS change)"
    deltas = (
        merge_spans(aggregate_time_slots(select_visit_lines(log), gap), gap)
        .selectExpr(
            "*",
            f"explode(sequence(first DIV {SECONDS_PER_DAY}, last DIV {SECONDS_PER_DAY})) AS day",
        )
        .selectExpr("day", f"inline(array({start_event}, {end_event}))")
        .groupBy("day", "second")
        .agg(F.sum("change").alias("net"), F.expr("count_if(change = 1) AS opened"))
    )
    return (
        deltas.withColumn(
            "open", F.sum("net").over(Window.partitionBy("day").orderBy("second"))
        )
        .groupBy("day")
        .agg(
            F.expr("date_from_unix_date(INT(day)) AS utc_date"),
            F.sum("opened").alias("visits"),
            F.max("open").alias("peak_visits"),
            F.expr(
                "timestamp_seconds(min_by(second, struct(-open, second))) AS peak_at"
            ),
        )
        .drop("day")
    )
