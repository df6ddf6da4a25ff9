"""Publish requests for external analysts, with hosts replaced by HMAC-based pseudonyms."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.operators.countries import Countries
from hitmill.operators.fields import HAS_HOST, with_fields
from hitmill.sources.store import TableStore

PSEUDONYMOUS_LOG = "pseudonymous_log"
TOKEN_DIGITS = 32

# Any other method is free text that could identify the client.
PLAIN_METHODS = ("GET", "HEAD", "POST")

# The SHA-256 block size and the HMAC inner and outer pad bytes (RFC 2104).
_BLOCK_BYTES = 64
_PADS = (0x36, 0x5C)


def hmac_token(text: Column, key: bytes) -> Column:
    """Return the first 32 hexadecimal digits of the HMAC-SHA256 of ``text``."""
    if not key:
        raise ValueError("the key must not be empty")
    normalized_key = hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    padded_key = normalized_key.ljust(_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in _PADS
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_key, text.cast("binary")), 256))
    return F.substring(F.sha2(F.concat(outer_key, inner_digest), 256), 1, TOKEN_DIGITS)


def publish_pseudonymous_log(
    log: DataFrame, countries: Countries, key: bytes, store: TableStore
) -> None:
    """Overwrite the table of ``line_id, pseudonym, instant, method, path, status, size``.

    The table includes every line that has a host. A pseudonym is the host's ``hmac_token`` followed
    by its longest matching country suffix, so country totals and visits match those of the original
    log. There is no shuffle, and no host mapping table is created.

    Share only the store's current directories. The key appears in the query plan, so the job's
    event log must be protected like the key itself.
    """
    lines = with_fields(
        log, "host", "second", "method", "path", "status", "size"
    ).filter(HAS_HOST)
    requests = countries.with_longest_suffix(lines).select(
        "line_id",
        F.concat(hmac_token(F.col("host"), key), "suffix").alias("pseudonym"),
        F.timestamp_seconds("second").alias("instant"),
        F.when(F.col("method").isin(*PLAIN_METHODS), F.col("method")).alias("method"),
        "path",
        "status",
        "size",
    )
    with store.commit() as txn:
        txn.replace(PSEUDONYMOUS_LOG, requests)
