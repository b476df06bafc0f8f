"""Streaming reads of the claim feed and the predictions log.

A table is one Parquet file or a folder that new files land in, found as
``read_table`` finds it. Both become a file stream source with the table's
declared schema; ``max_files_per_trigger`` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimsift.sources.tables import SCHEMAS, table_path


def table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over table ``name`` under ``root``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name, spark)
    if path.endswith(".parquet"):
        # A file stream takes a single file only through a glob under its folder; a folder of that name is read alike.
        return reader.option("basePath", root).parquet(path[:-1] + "[t]")
    return reader.parquet(path)


def folder_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over a folder of Parquet files of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
