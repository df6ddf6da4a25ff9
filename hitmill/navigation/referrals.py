"""Referral traffic by site, based on the referrer field of Combined Log Format lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.functions.hosts import canonical_name
from hitmill.lines.parsing import parse_extended_log
from hitmill.operators.fields import with_fields

NO_REFERRER = "(direct)"
UNREADABLE_REFERRER = "(other)"

# Captures the host of a URL, excluding any user info or port.
URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)"


def referring_sites(log_df: DataFrame) -> DataFrame:
    """Return ``site, requests, hosts, dead_ends, top_path`` for each referring site.

    Only lines with a referrer field are included. ``dead_ends`` counts 404 and 410 responses,
    which indicate broken links worth redirecting. ``top_path`` is the path that receives the most
    requests from the site.
    """
    parsed_df = parse_extended_log(
        log_df.select("value").filter(F.col("value").endswith('"'))
    )
    referrer_host = canonical_name(F.regexp_extract("referrer", URL_HOST, 1))
    site = F.when(F.col("referrer").isNull(), NO_REFERRER).otherwise(
        F.coalesce(F.nullif(referrer_host, F.lit("")), F.lit(UNREADABLE_REFERRER))
    )
    counts_df = (
        with_fields(parsed_df.filter("log_format = 'combined'"), "path")
        .withColumn("site", site)
        .groupingSets([["site", "host"], ["site", "path"]], "site", "host", "path")
        .agg(
            F.count("*").alias("lines"),
            F.expr("count_if(status IN (404, 410)) AS dead_ends"),
        )
    )
    return counts_df.groupBy("site").agg(
        F.expr("sum(lines) FILTER (WHERE host IS NOT NULL) AS requests"),
        F.count("host").alias("hosts"),
        F.expr("sum(dead_ends) FILTER (WHERE host IS NOT NULL) AS dead_ends"),
        F.expr(
            "min_by(path, struct(-lines, path)) FILTER (WHERE path IS NOT NULL) AS top_path"
        ),
    )
