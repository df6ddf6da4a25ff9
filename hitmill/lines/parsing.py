"""Parse raw log lines into the request table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.functions.text import byte_slice, split_part_clamped
from hitmill.operators.fields import derive_fields
from hitmill.operators.reuse import add_optimizer_barrier

REQUEST_FIELDS = ("host", "ts_text", "request", "status", "bytes", "day", "hour")

# Strict grammar: a line consists of a prefix, an arbitrary request string and a suffix.
_LINE_PREFIX_PATTERN = r'^[^ ]++ [^ ]++ [^ ]++ \[[^\]]*+\] "'
_LINE_SUFFIX_PATTERN = r'^" [0-9]{3} (?:[0-9]{1,12}|-)(?: "[^"]*" "[^"]*")?\z'


def parse_log(log: DataFrame, keep_line: bool = False) -> DataFrame:
    """Replace the raw line with ``REQUEST_FIELDS``, preserving all rows and other columns."""
    excluded_cols = REQUEST_FIELDS if keep_line else (*REQUEST_FIELDS, "value")
    passthrough_cols = [name for name in log.columns if name not in excluded_cols]
    return derive_fields(log, REQUEST_FIELDS).select(*passthrough_cols, *REQUEST_FIELDS)


def cached_log(log: DataFrame) -> DataFrame:
    """Parse the log and persist it for repeated queries. The caller must unpersist it when done.

    The result includes ``size``, so it can replace the raw log in any analysis that does not need
    the raw text. Cached blocks lost with an executor are recomputed from the source.
    """
    return (
        derive_fields(parse_log(log, keep_line=True), ["size"]).drop("value").persist()
    )


def parse_extended_log(log: DataFrame) -> DataFrame:
    """Parse strictly, including authenticated users, referrers, user agents and very large sizes.

    ``log_format`` is ``common``, ``combined`` (with referrer and user agent) or ``invalid``, in
    which case all fields are null. A lone ``-`` is parsed as null. The request may contain quotes:
    a combined line ends with a quote and a common line never does, so the request's closing quote
    is the fifth-last or the last, respectively, and no backtracking is needed.
    """
    passthrough_cols = [name for name in log.columns if name != "value"]
    line = F.col("value")
    prefix = F.col("head")
    suffix = F.col("tail")
    after_request = F.when(
        line.endswith('"'), F.substring_index(line, '"', -5)
    ).otherwise(F.substring_index(line, '"', -1))
    split_lines = log.withColumns(
        {
            "head": F.regexp_extract(line, _LINE_PREFIX_PATTERN, 0),
            "tail": F.concat(F.lit('"'), after_request),
        }
    )
    request_bytes = (
        F.octet_length(line) - F.octet_length(prefix) - F.octet_length(suffix)
    )
    validated_lines = add_optimizer_barrier(split_lines, "head", "tail").withColumn(
        "valid",
        (prefix != "") & (request_bytes >= 0) & suffix.rlike(_LINE_SUFFIX_PATTERN),
    )

    timestamp_offset = F.octet_length(F.substring_index(prefix, " ", 3)) + len(" [")
    timestamp_bytes = F.octet_length(prefix) - timestamp_offset - len('] "')
    is_combined = line.endswith('"')
    fields = {
        "host": split_part_clamped(prefix, " ", 1),
        "ident": _null_if_dash(split_part_clamped(prefix, " ", 2)),
        "auth_user": _null_if_dash(split_part_clamped(prefix, " ", 3)),
        "ts_text": byte_slice(prefix, timestamp_offset + 1, timestamp_bytes),
        "request": byte_slice(line, F.octet_length(prefix) + 1, request_bytes),
        "status": split_part_clamped(suffix, " ", 2).try_cast("int"),
        "size": _null_if_dash(split_part_clamped(suffix, " ", 3)).try_cast("bigint"),
        "referrer": F.when(
            is_combined, _null_if_dash(split_part_clamped(suffix, '"', 3))
        ),
        "agent": F.when(is_combined, _null_if_dash(split_part_clamped(suffix, '"', 5))),
    }
    is_valid = F.col("valid")
    log_format = (
        F.when(is_valid & is_combined, "combined")
        .when(is_valid, "common")
        .otherwise("invalid")
    )
    return validated_lines.select(
        *passthrough_cols,
        log_format.alias("log_format"),
        *[F.when(is_valid, field).alias(name) for name, field in fields.items()],
    )


def _null_if_dash(field: Column) -> Column:
    return F.nullif(field, F.lit("-"))
