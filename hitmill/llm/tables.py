"""Schemas and readers for the corpus tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_defect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as boolean training targets: ``doc_id, junk, toxic``."""
    labels = read_table(spark, data_dir, "labels")
    return labels.selectExpr("doc_id", "quality = 0 AS junk", "toxic = 1 AS toxic")
