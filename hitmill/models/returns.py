"""Prediction of which hosts will return to the site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.audience.presence import host_days
from hitmill.models.logistic import fit_logistic_regression
from hitmill.operators.fields import HAS_HOST
from hitmill.sources.scratch import materialize_with_metrics

# Exponential decay time constants: days until the weight of past activity falls to 1/e.
_DECAY_DAYS = (3, 10, 30)

_FEATURES = [
    "ln(active_days)",
    "ln(requests / active_days)",
    "log1p(days_away)",
    "days_away / 14",
    "log1p(days_known)",
    "IF(active_days = 1, 1, 0)",
    # Days since last activity, relative to the host's typical interval between active days.
    "log1p(days_away * (active_days - 1) / (days_known - days_away + 1))",
    *(f"log1p(activity_{decay_days})" for decay_days in _DECAY_DAYS),
]


def host_return_scores(log_df: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Return ``host, last_date, returned, return_score`` for hosts seen up to a cutoff date.

    The cutoff is ``horizon_days`` before the log's last date, so ``returned`` holds the actual
    outcome. To avoid leakage, the model is trained on features as of one horizon earlier, whose
    labels are all known by the cutoff.
    """
    host_days_df, metrics = materialize_with_metrics(
        host_days(log_df), "days", last=F.max(F.unix_date("log_date"))
    )
    cutoff = (metrics["last"] or 0) - horizon_days
    history_df = host_days_df.filter(f"unix_date(log_date) <= {cutoff}")
    score = fit_logistic_regression(
        _build_features_as_of(history_df, cutoff - horizon_days), _FEATURES, "returned"
    )
    return _build_features_as_of(host_days_df, cutoff).select(
        "host", "last_date", "returned", score.alias("return_score")
    )


def _build_features_as_of(host_days_df: DataFrame, cutoff: int) -> DataFrame:
    """Compute each host's features as of epoch day ``cutoff``, and whether it returned later."""
    feature_aggs = {
        "last_date": "max(log_date)",
        "active_days": "count(*)",
        "requests": "sum(requests)",
        "days_away": "min(age)",
        "days_known": "max(age)",
        **{
            f"activity_{decay_days}": f"sum(exp(-age / {decay_days}))"
            for decay_days in _DECAY_DAYS
        },
    }
    return (
        host_days_df.filter(HAS_HOST)
        .withColumn("age", cutoff - F.unix_date("log_date"))
        .groupBy("host")
        .agg(
            F.expr("bool_or(age < 0) AS returned"),
            *[
                F.expr(f"{agg} FILTER (WHERE age >= 0) AS {name}")
                for name, agg in feature_aggs.items()
            ],
        )
        .filter("active_days > 0")
    )
