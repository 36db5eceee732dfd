"""Entries of a dictionary of any size, looked up for rows that hold lists of its keys.

A row for each key of each list would move many times the size of the lists.  Instead rows are dealt into
blocks of bounded size.  A block asks for each key once, however many of its rows hold it, and gets the
entries found beside its rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192


def look_up(rows: DataFrame, unique: str, keys: str, entries: DataFrame, answer: Callable, schema: str) -> DataFrame:
    """What ``answer(rows, entries)`` makes of each block's rows and of the entries that their lists name.

    ``keys`` names the column of lists, and the first column of ``entries`` their keys.  ``rows`` are read
    three times, so they should be stored; the column ``unique`` deals them into blocks.  Blocks use the hash by
    which Spark deals out rows.  So tables stored after a shuffle by ``unique``, or by this function, hold a block's
    rows side by side, and its repeated keys are dropped before anything moves.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = partitions * max(1, -(-rows.count() // (BLOCK_ROWS * partitions)))
    key = entries.columns[0]
    dealt = rows.withColumn("block", F.pmod(F.hash(unique), F.lit(blocks)))
    asked = dealt.select(F.col("block").alias("asking"), F.explode(keys).alias(key)).distinct()
    if blocks > partitions:  # more rows give more tasks, not larger ones
        dealt = dealt.repartition(blocks, "block")
    return dealt.groupBy("block").cogroup(asked.join(entries, key).groupBy("asking")).applyInArrow(
        lambda left, right: answer(left.drop_columns("block"), right), schema)


def one_array(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def list_starts(lists: pa.Array) -> np.ndarray:
    """Where each list begins among the values of all, and where the last one ends."""
    return np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))).astype(np.int32)
