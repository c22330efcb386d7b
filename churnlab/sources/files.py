"""Stored datasets: generated id ranges, reads and overwriting writes in a
configured format."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Options each text format needs to read back what it wrote.
READ_OPTIONS = {"csv": {"header": "true"}}
WRITE_OPTIONS = {"csv": {"header": "true"}}


@dataclass(frozen=True)
class OutputConfig:
    """Where and how a job writes: ``output_format`` and ``output_path``
    (None = a new folder below the checkpoint root), plus writer options."""

    output_format: str = "parquet"
    output_path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


def id_range(spark: SparkSession, start: int, end: int) -> DataFrame:
    """One bigint ``id`` per integer in [start, end); empty when end <= start."""
    return spark.range(start, max(start, end))


def load(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None,
         options: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``path`` in ``fmt``; a declared schema avoids inference."""
    reader = spark.read.format(fmt).options(**READ_OPTIONS.get(fmt, {})).options(**dict(options or {}))
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def overwrite(df: DataFrame, path: str, fmt: str = "parquet",
              options: Mapping[str, str] | None = None) -> None:
    """Replace the contents of ``path`` with ``df``; never appends."""
    (df.write.format(fmt).mode("overwrite").options(**WRITE_OPTIONS.get(fmt, {}))
     .options(**dict(options or {})).save(path))
