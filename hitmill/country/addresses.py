"""Country lookup for hosts logged as IPv4 addresses, which cannot be matched by domain suffix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.country.totals import request_count
from hitmill.functions.hosts import ipv4_address, is_ipv4
from hitmill.operators.fields import with_fields
from hitmill.operators.ranges import min_over_containing_ranges
from hitmill.operators.reuse import add_optimizer_barrier

ADDRESS_BITS = 32


def numeric_host_countries(log: DataFrame, address_blocks: DataFrame) -> DataFrame:
    """Return ``host, requests, block_id, country`` for every host that is an IPv4 address."""
    host_counts = add_optimizer_barrier(
        with_fields(log, "host").groupBy("host").agg(request_count(log))
    )
    return with_registered_block(
        host_counts.filter(is_ipv4(F.col("host"))), address_blocks
    )


def with_registered_block(hosts: DataFrame, address_blocks: DataFrame) -> DataFrame:
    """Add ``block_id`` and ``country`` from the narrowest block containing each host's address.

    Expects one row per ``host``. Ties are broken by the lowest ``block_id``. Both columns are null
    if no block contains the address.
    """
    ip_ranges = address_blocks.selectExpr(
        "first_ip AS low",
        "last_ip AS high",
        "struct(CAST(last_ip AS DECIMAL(20)) - first_ip AS width, block_id, country) AS block",
    )
    host_addresses = hosts.withColumn("address", ipv4_address(F.col("host")))
    hosts_with_block = min_over_containing_ranges(
        host_addresses, "address", ip_ranges, "block", ADDRESS_BITS
    )
    return hosts_with_block.select(*hosts.columns, "block.block_id", "block.country")
