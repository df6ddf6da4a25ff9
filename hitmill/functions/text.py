"""Byte-based string slicing, which is exact at ASCII delimiters and avoids counting characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def byte_slice(
    text: Column, position: Column | int, length: Column | int = 2**31 - 1
) -> Column:
    """Return ``length`` bytes from the 1-based ``position``; empty if ``length`` is below 1."""
    return F.substring(text.cast("binary"), position, length).cast("string")


def substring_before_last(text: Column, delimiter: str) -> Column:
    """Return the text before the last ASCII ``delimiter``; empty if it is not found."""
    suffix = F.substring_index(text, delimiter, -1)
    return byte_slice(
        text, 1, F.octet_length(text) - F.octet_length(suffix) - len(delimiter)
    )


def split_part_clamped(text: Column, delimiter: str, part_num: int) -> Column:
    """Split on ``delimiter`` and return the 1-based part ``part_num``.

    Negative values count from the end. Out-of-range values are clamped to the nearest part.
    """
    truncated = F.substring_index(text, delimiter, part_num)
    return F.substring_index(truncated, delimiter, -1 if part_num > 0 else 1)
