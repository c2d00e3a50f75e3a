"""Reader of the corpus tables: documents, pages, labels and benchmark items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``, stored as one Parquet file or a folder of them."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
