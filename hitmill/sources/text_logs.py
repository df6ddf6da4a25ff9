"""Read and write web server log files: one request per line, as plain text or gzip."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "value STRING"
LARGE_GZIP_BYTES = 64 * 2**20
SIZE_SKEW_FACTOR = 3

_LOG_FILE = "_metadata.file_path AS log_file"
_BYTE_ORDER_MARK = "\ufeff"
_IDS_PER_TASK = 2**33


def read_log(
    spark: SparkSession,
    paths: str | Sequence[str],
    large_gzip_bytes: int = LARGE_GZIP_BYTES,
) -> DataFrame:
    """Read files, folders or glob patterns into ``value`` (the line) and ``log_file`` (its path).

    Compression is inferred from the file extension, and large plain-text files are split across
    tasks. Gzip is not splittable, so each gzip file is normally parsed by the task that
    decompresses it. To avoid stragglers, a gzip file that exceeds both ``large_gzip_bytes`` and
    ``SIZE_SKEW_FACTOR`` times the input size per core has its lines rebalanced across tasks. The
    rows are the same either way. Filtering on ``log_file`` prunes other files without reading them.
    """
    lines = _read_text_files(spark, paths)
    size_stats = _files(spark, paths).selectExpr(
        "coalesce(sum(length), 0)",
        "coalesce(max(IF(endswith(path, '.gz'), length, NULL)), 0)",
    )
    total_bytes, max_gzip_bytes = size_stats.first()
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    threshold = max(large_gzip_bytes, SIZE_SKEW_FACTOR * bytes_per_core)
    if max_gzip_bytes <= threshold:
        return lines.selectExpr("value", _LOG_FILE)
    is_large_gzip = F.expr(
        f"endswith(_metadata.file_name, '.gz') AND _metadata.file_size > {threshold}"
    )
    rebalanced = (
        lines.filter(is_large_gzip)
        .selectExpr("value", _LOG_FILE)
        .hint("rebalance", "value")
    )
    return lines.filter(~is_large_gzip).selectExpr("value", _LOG_FILE).union(rebalanced)


def list_log_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List the ``log_file`` paths that ``read_log`` would return, without reading the files."""
    return _files(spark, paths).selectExpr(_LOG_FILE)


def read_numbered_log(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Like ``read_log``, but add a unique ``line_id`` that increases within each file.

    The result has the archived log's schema. IDs depend on the set of input files, so store the
    result if they need to be stable.
    """
    line_id = "monotonically_increasing_id() AS line_id"
    return _read_text_files(spark, paths).selectExpr(line_id, _LOG_FILE, "value")


def write_log(log: DataFrame, folder: str, compressed: bool = True) -> None:
    """Append the lines to ``folder`` as UTF-8 text files, one file per task.

    Readers strip a byte order mark (BOM) at the start of a file. If a file's first line starts
    with a BOM, a second one is prepended so that the line round-trips unchanged.
    """
    line = F.col("value")
    is_first_line = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    needs_bom = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    lines = log.select(
        F.when(needs_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(line)
    )
    lines.write.mode("append").text(folder, "gzip" if compressed else "none")


def _files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.load(_as_list(paths), "binaryFile", recursiveFileLookup=True)


def _read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).text(
        _as_list(paths), recursiveFileLookup=True
    )


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
