"""Divide large files into record-aligned splits that tasks can read independently.

A reader that starts mid-file cannot distinguish a real record from one embedded in another
record's payload. All byte ranges are therefore scanned speculatively in parallel, assuming there
are no embedded records. If a range's first record starts inside a record from an earlier range,
the range is rescanned from the end of that record, until all ranges are consistent. A single pass
is almost always enough.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitmill.llm.batches import add_columns
from hitmill.sources.scratch import Checkpoint

# Scans the records that start within a byte range of the given file. Returns the start offset of
# the first record and the end offset of the last, or (None, None) if there are none.
RangeScanner = Callable[[str, int, int], tuple[int | None, int | None]]


def compute_aligned_splits(
    files: DataFrame, scan: RangeScanner, split_bytes: int
) -> DataFrame:
    """Return ``archive, start, end`` splits covering the non-empty ``files`` (``archive, length``).

    Each file is split at the first record in every range of ``split_bytes`` bytes. The boundaries
    are exactly those that a sequential read from the start of the file would find.
    """
    range_start_expr = f"explode(sequence(0, length - 1, {split_bytes})) AS low"
    pending = files.selectExpr("archive", "length", range_start_expr).withColumn(
        "entry", F.col("low")
    )
    confirmed = pending.selectExpr("*", "low AS first", "low AS reach").limit(0)
    scan_inputs = {name: F.col(name) for name in ("archive", "entry")}
    scan_inputs["high"] = F.least(F.col("low") + split_bytes, "length")
    scan_fn = partial(_scan_ranges, scan=scan)
    offset_window = Window.partitionBy("archive").orderBy("low")
    max_previous_end = F.max("reach").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_consistent = F.expr("entry <= due AND (first IS NULL OR first >= due)")

    checkpoint = Checkpoint("ranges")
    num_ranges = num_pending = pending.count()
    while num_pending:
        scanned = add_columns(
            pending.repartition(num_pending),
            scan_inputs,
            scan_fn,
            "first LONG, reach LONG",
        )
        all_ranges, _ = checkpoint.save(scanned.unionByName(confirmed))
        all_ranges = all_ranges.withColumn("due", F.greatest("low", max_previous_end))
        confirmed = all_ranges.filter(is_consistent).drop("due")
        pending = all_ranges.filter(~is_consistent).selectExpr(
            "archive", "length", "low", "due AS entry"
        )
        num_pending = pending.count()

    split_starts = confirmed.withColumn(
        "start", F.expr("IF(low = 0, 0, first)")
    ).filter("start IS NOT NULL")
    split_end = F.coalesce(F.lead("start").over(offset_window), "length")
    return split_starts.select("archive", "start", split_end.alias("end")).repartition(
        max(num_ranges, 1)
    )


def _scan_ranges(piece: pa.RecordBatch, scan: RangeScanner) -> list:
    return list(zip(*map(scan, *piece.to_pydict().values())))
