"""Read the stored Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessella.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet file of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
