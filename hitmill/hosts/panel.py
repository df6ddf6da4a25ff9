"""Deterministic hash-based sampling by host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.operators.fields import HAS_HOST, with_fields

_NUM_HASH_BUCKETS = 1_000_000


def host_panel_sample(
    log: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of the hosts, keeping all their lines so sessions stay intact.

    Each host is bucketed by a hash of its name and the seed. For a given seed, membership is
    consistent across logs, and a smaller sample is a subset of a larger one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "host"), F.lit(_NUM_HASH_BUCKETS))
    return (
        with_fields(log, "host")
        .filter(HAS_HOST)
        .filter(hash_bucket < fraction * _NUM_HASH_BUCKETS)
    )
