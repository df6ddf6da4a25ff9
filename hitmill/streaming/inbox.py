"""Streaming file source for log landing directories."""

from pyspark.sql import DataFrame, SparkSession

from hitmill.sources.text_logs import LINE_SCHEMA


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: str = LINE_SCHEMA,
    file_format: str = "text",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read files arriving in ``folder`` as a stream, by default as text log lines."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)
