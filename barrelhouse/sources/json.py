"""JSON-lines files: one object per line, keys matched to columns by exact name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON records into ``schema``; a missing key gives null, bad records fail."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one object per row; null fields are left out, so an all-null row is ``{}``."""
    df.write.mode("errorifexists").option("ignoreNullFields", "true").json(path)
