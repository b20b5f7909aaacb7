"""Dense, ordered ids without funnelling rows through one task.

The rows are range-partitioned and sorted by the order keys; each partition's row count is
aggregated (one small row per partition), turned into partition offsets, and added to the
position of each row inside its partition.  Only the per-partition counts meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import checkpoint_root

_POSITION_BITS = 33


def ordered_ids(df: DataFrame, order_cols: list[str], name: str, start: Column | int = 1) -> DataFrame:
    """Add ``name``: start, start+1, ... following ``order_cols`` (which must be unique)."""
    checkpoint_root(df.sparkSession)
    staged = (df.orderBy(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS))
              .checkpoint())
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
                            .alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = staged.join(F.broadcast(offsets), "_pid", "inner")
    return out.withColumn(name, (start_col + F.coalesce("_off", F.lit(0)) + F.col("_pos")).cast("long")) \
        .drop("_pid", "_pos", "_off")
