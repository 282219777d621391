"""Distributed running maximum for sequences too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Block sizes by position type: 65,536 lines, about four minutes in microseconds, about seven weeks in milliseconds.
LINE_BLOCK_BITS = 16
ARRIVAL_BLOCK_BITS = 28
WINDOW_BLOCK_BITS = 32


def with_max_before(
    df: DataFrame,
    value_col: str,
    position_col: str,
    output_col: str,
    block_bits: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` over the group's preceding rows, or null if there is none.

    Rows are ordered by ``position_col``, which must hold integers unique within a group. Positions are split into
    blocks of ``2 ** block_bits`` that are scanned in parallel, and only each block's maximum is carried forward.
    """
    block_cols = [*groups, "block"]
    blocked = df.withColumn("block", F.shiftright(position_col, block_bits))
    preceding_blocks = (
        Window.partitionBy(*groups)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*block_cols)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    block_maxima = blocked.groupBy(*block_cols).agg(F.max(value_col).alias("block_max"))
    prefix_maxima = block_maxima.select(
        *block_cols, F.max("block_max").over(preceding_blocks).alias("carried")
    )
    scanned = blocked.withColumn(
        output_col, F.max(value_col).over(preceding_rows)
    ).join(prefix_maxima, block_cols)
    return scanned.select(
        *df.columns, F.greatest(output_col, "carried").alias(output_col)
    )
