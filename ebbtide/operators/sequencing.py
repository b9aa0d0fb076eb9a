"""Row numbering over a total order without gathering the rows in one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition.  Here the rows are range-partitioned and sorted by the order keys,
each partition counts its rows, and a running sum over the (few) partition
counts gives every partition its starting offset.  Only one row per partition
passes through the small window and the broadcast, so both are bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row when ``df`` is sorted by
    ``order``.  ``order`` must be a total order (break ties explicitly) so
    that positions are deterministic.

    The sorted, tagged rows are checkpointed to the session's checkpoint
    directory so the partition layout used for the counts is exactly the one
    used for the rows, even if an executor is lost and work is redone.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int"))
        .drop("_part", "_row", "_first", "_offset")
    )
