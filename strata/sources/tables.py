"""Reading the named input tables of a folder.

A folder holds one Parquet table per name (``<folder>/<name>.parquet``).  Every
read declares only the columns the job needs; Catalyst prunes the rest at the
scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
