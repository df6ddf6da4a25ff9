"""Readers for the Parquet input tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.operators.countries import COUNTRIES_SCHEMA, Countries

ACCESS_LOG_SCHEMA = "line_id BIGINT, log_file STRING, value STRING"
LOG_FEED_SCHEMA = (
    "line_id BIGINT, received_at TIMESTAMP_LTZ, log_file STRING, value STRING"
)
ADDRESS_BLOCKS_SCHEMA = (
    "block_id BIGINT, first_ip BIGINT, last_ip BIGINT, country STRING"
)
SITE_FILES_SCHEMA = (
    "path STRING, published_at TIMESTAMP_LTZ, size_bytes BIGINT, media_type STRING"
)
HOST_LABELS_SCHEMA = (
    "host STRING, is_robot BOOLEAN, reviewed_at TIMESTAMP_LTZ, holdout BOOLEAN"
)


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived log: one raw line per row, with a unique ID assigned in write order."""
    return _read_table(spark, data_dir, "access_log", ACCESS_LOG_SCHEMA)


def log_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log shipper's at-least-once feed. Lines may be late, truncated or null."""
    return _read_table(spark, data_dir, "log_feed", LOG_FEED_SCHEMA)


def countries(spark: SparkSession, data_dir: str) -> Countries:
    """Read the countries to report on."""
    return Countries(_read_table(spark, data_dir, "countries", COUNTRIES_SCHEMA))


def read_log_and_countries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Countries]:
    """Read the access log and the countries, the inputs to every per-country analysis."""
    return access_log(spark, data_dir), countries(spark, data_dir)


def address_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry of IPv4 ranges. Bounds are inclusive, and ranges may nest or overlap."""
    return _read_table(spark, data_dir, "address_blocks", ADDRESS_BLOCKS_SCHEMA)


def site_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change history of the site's static files. A null size marks a deletion."""
    return _read_table(spark, data_dir, "site_files", SITE_FILES_SCHEMA)


def host_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manual labels of whether a host is a robot. A host may have multiple labels."""
    return _read_table(spark, data_dir, "host_labels", HOST_LABELS_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))
