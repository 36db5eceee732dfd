"""Dense, gap-free numbering of rows in a global order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.sources.storage import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def dense_index(df: DataFrame, order_by: list, id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... following ``order_by`` (which must be unique).

    The rows are range-partitioned and sorted on the order key, then checkpointed so
    the partitioning is fixed.  Each row's position inside its partition comes from
    ``monotonically_increasing_id``; one small aggregate gives the row count of every
    partition, and a partition's offset is the sum of the counts before it.  Only one
    number per partition reaches the driver, and no window runs over all rows.
    """
    ordered = materialize(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by))
    counts = (
        ordered.groupBy(F.spark_partition_id().alias("pid")).count().orderBy("pid").collect()
    )
    offsets, running = [0] * (counts[-1]["pid"] + 1 if counts else 1), start
    for row in counts:
        offsets[row["pid"]] = running
        running += row["count"]
    offset = F.get(F.lit(offsets).cast("array<bigint>"), F.spark_partition_id())
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ordered.withColumn(id_col, offset + position)
