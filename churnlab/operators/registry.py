"""Model versions under one name: numbered, never changed, at most one of them staged.

The registry is a folder.  Every version has a folder of its own; a small table holds
the stage of each, and a change of stages writes that table's next version, so readers
see either the old staged model or the new one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.operators.model import ChurnModel
from churnlab.operators.state_table import VersionedTable

STAGING, ARCHIVED = "Staging", "Archived"
SCHEMA = "version INT, stage STRING"


class ModelRegistry:
    """The versions of the model that ``root`` stands for."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def stages(self) -> DataFrame:
        """``(version, stage)`` of every registered version."""
        table = VersionedTable(self.spark, f"{self.root}/stages")
        return table.read() if table.version else self.spark.createDataFrame([], SCHEMA)

    def path(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def stage(self, model: ChurnModel, examples: DataFrame) -> int:
        """Save ``model`` as the next version, put it in Staging and archive the one staged before.

        A run that fails before the stages are written leaves the old version staged."""
        before = self.stages()
        version = (before.agg(F.max("version")).first()[0] or 0) + 1
        model.save(self.path(version), examples)
        added = self.spark.createDataFrame([(version, STAGING)], SCHEMA)
        VersionedTable(self.spark, f"{self.root}/stages").commit(before.withColumn("stage", F.lit(ARCHIVED)).unionByName(added).coalesce(1))
        return version

    def staged(self) -> int:
        """The version in Staging."""
        row = self.stages().where(F.col("stage") == STAGING).first()
        if row is None:
            raise ValueError(f"no staged model under {self.root}")
        return row["version"]

    def load(self, version: int | None = None) -> ChurnModel:
        """A version by its number; without one, the staged version."""
        return ChurnModel.load(self.spark, self.path(self.staged() if version is None else version))
