"""Line-level queries that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.lines import parsing, quality, selection
from hitmill.operators.fields import derive_fields
from hitmill.sources.tables import access_log, log_feed

DEFAULT_SUFFIX = ".de"
GATEWAY_HOST = "gate1.tolvireka.example.ca"


def parse_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into host, timestamp text, request, status, bytes, day and hour."""
    return parsing.parse_log(_lines(spark, data_dir))


def cached_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log and persist it for repeated queries."""
    return parsing.cached_log(access_log(spark, data_dir))


def parse_extended_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line strictly, including its user, referrer and user agent."""
    return parsing.parse_extended_log(_lines(spark, data_dir))


def extract_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's client hostname or IP address."""
    return _select_field(spark, data_dir, "host")


def extract_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's raw timestamp text."""
    return _select_field(spark, data_dir, "ts_text")


def extract_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's quoted request."""
    return _select_field(spark, data_dir, "request")


def extract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's HTTP status code."""
    return _select_field(spark, data_dir, "status")


def extract_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's byte count."""
    return _select_field(spark, data_dir, "bytes")


def day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's day of the month, as logged."""
    return _select_field(spark, data_dir, "day")


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's hour, as logged."""
    return _select_field(spark, data_dir, "hour")


def visit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's host, day and hour."""
    return selection.visit_times(access_log(spark, data_dir), "line_id")


def filter_by_suffix(
    spark: SparkSession, data_dir: str, suffix: str = DEFAULT_SUFFIX
) -> DataFrame:
    """Return the parsed requests of all hosts with the given suffix."""
    return parsing.parse_log(
        selection.filter_by_suffix(_lines(spark, data_dir), suffix)
    )


def filter_by_host(
    spark: SparkSession, data_dir: str, host: str = GATEWAY_HOST
) -> DataFrame:
    """Return the parsed requests of one host."""
    return parsing.parse_log(selection.filter_by_host(_lines(spark, data_dir), host))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 log lines, both raw and parsed."""
    first_lines = selection.preview(_lines(spark, data_dir), order_by="line_id")
    return parsing.parse_log(first_lines, keep_line=True)


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed, duplicate and late lines for each log file."""
    return quality.log_quality_report(access_log(spark, data_dir))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the log shipper's duplicate deliveries, null values and lag for each day."""
    return quality.feed_quality_report(log_feed(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_log(spark, data_dir).select("line_id", "value")


def _select_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return derive_fields(access_log(spark, data_dir), [name]).select("line_id", name)
