"""Exact positions in a global sort order, without a single-partition window.

Rows are range-partitioned and sorted within partitions; each row's position
is its partition's offset plus its index inside the partition. Only one
count per partition reaches the driver. The ranged rows are checkpointed to
the session's shared checkpoint folder first, so the counts and positions
refer to the same materialised data even if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import scratch_dir

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def with_sorted_position(df: DataFrame, order: list[str], name: str = "position"):
    """``df`` with a 0-based ``name`` column giving each row's rank in
    ascending ``order``, and the row count. Ties get distinct positions in an
    unspecified order, so pass a unique ordering to get stable positions."""
    scratch_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = {r["_pid"]: r["count"] for r in ranged.groupBy("_pid").count().collect()}
    offsets, total = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(pid, 0)
    offset = F.element_at(
        F.array(*[F.lit(o).cast("bigint") for o in offsets or [0]]), F.col("_pid") + 1
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT)
    return ranged.withColumn(name, offset + local).drop("_pid", "_mid"), total
