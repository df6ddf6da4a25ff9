"""Forecast each country's hourly request count one week ahead."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitmill.operators.countries import Countries
from hitmill.traffic.trends import build_hourly_series

HOURS_PER_WEEK = 168
HALF_LIFE_WEEKS = 12

# Clip training values to this many mean absolute deviations from their hour-of-week median.
BAND_WIDTH = 6

# Pseudo-count that shrinks each correction factor towards 1. The observed data outweighs this
# prior once it covers more than this many requests.
PRIOR_REQUESTS = 500


def hourly_traffic_forecast(
    log: DataFrame, countries: Countries, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return ``country, hour_start, actual, week_before, forecast`` for the last 168 UTC hours.

    The model is fitted on all earlier weeks of the log, with spikes and outages clipped. The
    baseline is the country's exponentially weighted mean for the hour of day, with a half-life of
    ``half_life_weeks``. It is multiplied by correction factors for the weekday, the hour of the
    week and the level of the last two training weeks. Each factor is shrunk towards 1 when based
    on few requests. Each window partition holds at most one row per hour for a single country,
    regardless of log volume.
    """
    country_window = Window.partitionBy("country")
    hour_window, weekday_window, hour_of_week_window = (
        Window.partitionBy("country", F.expr(season))
        for season in (
            "utc_hour % 24",
            "utc_hour DIV 24 % 7",
            f"utc_hour % {HOURS_PER_WEEK}",
        )
    )
    week_before = F.lag("requests", HOURS_PER_WEEK, 0).over(
        country_window.orderBy("utc_hour")
    )
    weight = (
        f"IF(past IS NULL, NULL, pow(0.5, age / {half_life_weeks * HOURS_PER_WEEK}))"
    )
    weighted_sum, total_weight = (
        F.expr(f"sum({x} * {weight})").over(hour_window) for x in ("steady", "1")
    )
    series = (
        build_hourly_series(log, countries)
        .withColumn("week_before", week_before)
        .withColumn("age", F.max("utc_hour").over(country_window) - F.col("utc_hour"))
        .withColumn("past", F.expr(f"IF(age >= {HOURS_PER_WEEK}, requests, NULL)"))
        .withColumn("level", F.avg("past").over(country_window))
        .filter("level > 0")
        .withColumn("usual", F.median("past").over(hour_of_week_window))
        .withColumn(
            "band", BAND_WIDTH * F.expr("avg(abs(past - usual))").over(country_window)
        )
        .withColumn(
            "steady",
            F.expr("usual + sign(past - usual) * least(abs(past - usual), band)"),
        )
        .withColumn(
            "forecast", F.coalesce(F.try_divide(weighted_sum, total_weight), "level")
        )
    )
    series = _apply_peer_correction(series, weekday_window)
    series = _apply_peer_correction(series, hour_of_week_window)
    series = _apply_peer_correction(
        series, country_window, evidence=f"age < {3 * HOURS_PER_WEEK}"
    )
    return series.filter("past IS NULL").selectExpr(
        "country", "hour_start", "requests AS actual", "week_before", "forecast"
    )


def _apply_peer_correction(
    series: DataFrame, window: WindowSpec, evidence: str = "true"
) -> DataFrame:
    """Scale the forecast by the smoothed ratio of observed to expected requests over ``window``.

    Only training rows that satisfy the SQL predicate ``evidence`` contribute to the ratio.
    """
    observed, expected = (
        F.expr(f"sum(IF(past IS NOT NULL AND {evidence}, {column}, 0))").over(window)
        for column in ("steady", "forecast")
    )
    factor = (observed + PRIOR_REQUESTS) / (expected + PRIOR_REQUESTS)
    return series.withColumn("forecast", F.col("forecast") * factor)
