"""Host parsing: IPv4 address, network and top-level domain."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
IPV4_PATTERN = rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"

NUMERIC_DOMAIN = "(numeric)"
OTHER_DOMAIN = "(other)"


def is_ipv4(host: Column) -> Column:
    """Check whether the host is an IPv4 address: four dot-separated decimal octets up to 255."""
    return host.rlike(IPV4_PATTERN)


def ipv4_address(host: Column) -> Column:
    """Convert the host to a 32-bit address stored as a bigint; null if it is not valid IPv4."""
    address = F.aggregate(
        F.split(host, r"\."),
        F.lit(0).cast("bigint"),
        lambda acc, octet: acc * 256 + octet.try_cast("int"),
    )
    return F.when(is_ipv4(host), address)


def network_of(host: Column) -> Column:
    """Return the text after the host's first dot, or the whole host if it has no dot."""
    return F.substr(host, F.instr(host, ".") + 1)


def canonical_name(host: Column) -> Column:
    """Normalise the host for DNS comparison: lowercase ASCII letters and strip one trailing dot."""
    return F.regexp_replace(
        F.translate(host, ascii_uppercase, ascii_lowercase), r"\.\z", ""
    )


def top_level_domain(name: Column) -> Column:
    """Extract a canonical name's TLD with its leading dot, else ``(numeric)`` or ``(other)``."""
    tld = F.regexp_substr(name, F.lit(r"\.[a-z]+\z"))
    numeric_label = F.when(name.rlike(r"^[0-9.]+\z"), NUMERIC_DOMAIN)
    return F.coalesce(numeric_label, tld, F.lit(OTHER_DOMAIN))
