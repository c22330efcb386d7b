"""A table updated by merges, stored as numbered versions in one folder.

Plain Parquet cannot be rewritten in place while it is being read, so each
merge writes the next version (``v=00000001`` ...) from the previous one and
the new rows; readers take the newest committed version.  A failed merge
leaves the previous version intact, and a replayed merge recomputes the same
next version.  On a lake format with MERGE (Delta, Iceberg) the same merge
logic would be a MERGE statement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnlab.workspace import run_folder


def _list_versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        versions = _list_versions(spark, self.root)
        self.version = versions[-1] if versions else 0

    @classmethod
    def create(cls, spark: SparkSession, purpose: str) -> "VersionedTable":
        return cls(spark, run_folder(spark, purpose))

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def commit(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as the next version and make it current."""
        nxt = self.version + 1
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(nxt))
        self.version = nxt
        return nxt

    def read(self) -> DataFrame:
        if self.version == 0:
            raise ValueError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.path(self.version))
