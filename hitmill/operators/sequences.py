"""Window operations on neighboring rows of ordered groups, a few of which may be very large."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hitmill.operators.reuse import repartition_for_reuse
from hitmill.operators.running import (
    BLOCKS_PER_TASK,
    assign_range_blocks,
    get_shuffle_partitions,
)
from hitmill.sources.scratch import materialize

Step = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class PartitionedSequences:
    """Rows grouped by ``keys``, sorted by ``order`` and partitioned into task-sized blocks.

    Each group in ``whole`` is a single block. Groups in ``split`` span several blocks, numbered in
    sort order by the ``block`` column.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    split: DataFrame | None = None

    def split_where(
        self, condition: str, max_split_rows: int, rows_per_block: int
    ) -> Self:
        """Split the groups that match the SQL ``condition`` into blocks.

        ``max_split_rows`` is an upper bound on the total rows in those groups. Blocks have about
        ``rows_per_block`` rows, or more if that still leaves several blocks per task.
        """
        df = materialize(self.whole, "sequences")
        max_blocks = BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        num_blocks = min(math.ceil(max_split_rows / rows_per_block), max_blocks)
        split = assign_range_blocks(
            df.filter(condition), [*self.keys, *self.order], num_blocks
        )
        return replace(self, whole=df.filter(f"NOT ({condition})"), split=split)

    def per_block(self, step: Step) -> Self:
        """Apply ``step(df, window)`` with a window partitioned by group and block."""
        whole = step(self.whole, self._window())
        if self.split is None:
            return replace(self, whole=whole)
        return replace(self, whole=whole, split=step(self.split, self._window("block")))

    def slide(self, step: Step, reach: int, thin: Step | None = None) -> DataFrame:
        """Apply a sliding-window ``step``, with the same result as if no group were split.

        ``step`` may look at most ``reach`` rows back or ahead. Interior rows are computed within
        their block. Rows near a block boundary are computed in a second pass that combines only
        the boundary rows of the group's blocks. If ``step`` drops rows, ``thin`` must drop the same
        ones, so that distances to the boundary count only the remaining rows.
        """
        whole = step(self.whole, self._window())
        if self.split is None:
            return whole
        block_window = self._window("block")

        def is_near_boundary(distance):
            preceding = F.lag(F.lit(1), distance)
            following = F.lead(F.lit(1), distance)
            return (
                preceding.over(block_window).isNull()
                | following.over(block_window).isNull()
            )

        shuffled = repartition_for_reuse(self.split, *self.keys, "block")
        filtered = thin(shuffled, block_window) if thin else shuffled
        flagged = filtered.withColumns(
            {"at_end": is_near_boundary(reach), "context": is_near_boundary(2 * reach)}
        )
        interior_rows = step(flagged, block_window).filter("NOT at_end")
        boundary_rows = step(flagged.filter("context"), self._window()).filter("at_end")
        return whole.unionByName(
            interior_rows.unionByName(boundary_rows).select(*whole.columns)
        )

    def blocks(self) -> DataFrame:
        """Return all rows with their ``block``, which is 0 for unsplit groups."""
        whole = self.whole.withColumn("block", F.lit(0))
        return whole if self.split is None else whole.unionByName(self.split)

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)
