"""Exactly-once output of micro-batches written with ``foreachBatch``.

Each batch writes its outputs to folders unique to the attempt, then a commit marker
naming that attempt.  Readers see only committed attempts, so a batch replayed after
a failure (Spark re-runs the last uncommitted batch id on restart) writes a fresh
attempt and nothing is lost or counted twice; a replay of an already committed
batch is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revstar.sources import storage


class BatchLog:
    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home = spark, home.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.home}/_commits/{batch_id:012d}"

    def committed(self, batch_id: int) -> bool:
        return storage.path_exists(self.spark, self._marker(batch_id))

    def begin(self, batch_id: int) -> str:
        return f"{batch_id:012d}-{uuid.uuid4().hex}"

    def write(self, attempt: str, name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{self.home}/{name}/{attempt}")

    def commit(self, batch_id: int, attempt: str) -> None:
        storage.write_text_file(self.spark, self._marker(batch_id), attempt)

    def attempts(self) -> list[str]:
        names = storage.list_children(self.spark, f"{self.home}/_commits")
        return [storage.read_text_file(self.spark, f"{self.home}/_commits/{n}").strip()
                for n in sorted(names) if n.isdigit()]

    def read(self, name: str, schema) -> DataFrame:
        paths = [f"{self.home}/{name}/{a}" for a in self.attempts()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
