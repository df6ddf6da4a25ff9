"""Concentration of each country's traffic across its hosts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_concentration(host_counts: DataFrame) -> DataFrame:
    """Compute each country's Gini coefficient and the hosts needed for 50% and 90% of requests.

    ``host_counts`` is the output of ``requests_per_host``. Hosts with equal request counts are
    interchangeable, so the computation runs on a histogram of counts. N requests produce at most
    sqrt(2N) distinct counts, regardless of the number of hosts.
    """
    histogram = host_counts.groupBy("country", F.col("requests").alias("each")).agg(
        F.count("*").alias("tied"), F.sum("requests").alias("lines")
    )
    country_window = Window.partitionBy("country")
    cumulative_window = country_window.orderBy(F.desc("each"))
    cumulative_counts = histogram.withColumns(
        {
            "hosts": F.sum("tied").over(country_window),
            "requests": F.sum("lines").over(country_window),
            "busier_hosts": F.sum("tied").over(cumulative_window) - F.col("tied"),
            "busier_lines": F.sum("lines").over(cumulative_window) - F.col("lines"),
        }
    )
    # Weight each request by the number of hosts with fewer requests minus the number with more.
    gini_numerator = (
        "sum(CAST(lines AS DECIMAL(19)) * (hosts - tied - 2 * busier_hosts))"
    )
    return cumulative_counts.groupBy("country", "hosts", "requests").agg(
        F.expr("sum(IF(each = 1, tied, 0)) AS single_request_hosts"),
        _count_hosts_to_reach(50).alias("hosts_for_half"),
        _count_hosts_to_reach(90).alias("hosts_for_90"),
        F.expr(f"DOUBLE({gini_numerator}) / (DOUBLE(hosts) * requests) AS gini"),
    )


def _count_hosts_to_reach(target_pct: int) -> Column:
    shortfall = f"greatest({target_pct} * requests - 100 * busier_lines, 0)"
    return F.expr(f"sum(least(tied, ({shortfall} + 100 * each - 1) DIV (100 * each)))")
