"""Export the log as gzipped text files partitioned by country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.country.totals import tag_country
from hitmill.operators.countries import Countries
from hitmill.sources.store import TableStore

COUNTRY_LOGS = "country_logs"


def export_country_logs(
    log: DataFrame, countries: Countries, store: TableStore
) -> list[str]:
    """Overwrite the export with each country's raw lines and return the partition directories.

    There is no shuffle. Each task writes one file per country, so a large country spans many files
    that readers can decompress in parallel. Readers find each country's current directory through
    the store's ``path_list``.
    """
    lines = tag_country(log, countries).select("value", "country")
    with store.commit() as txn:
        txn.replace(
            COUNTRY_LOGS,
            lines,
            partition_by="country",
            file_format="text",
            compression="gzip",
        )
    return store.folders(COUNTRY_LOGS)


def summarize_export(store: TableStore) -> DataFrame:
    """Return ``country, lines, distinct_lines, text_bytes``, computed from the exported files."""
    return (
        store.read(COUNTRY_LOGS)
        # Partition directories do not distinguish an empty string from null.
        .fillna({"country": ""})
        .groupBy("country")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("value").alias("distinct_lines"),
            F.sum(F.octet_length("value")).alias("text_bytes"),
        )
    )
