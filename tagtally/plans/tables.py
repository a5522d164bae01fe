"""Writing result tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtally.session import new_run_folder


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    Reading back cuts the lineage, so later steps start from the stored table
    instead of recomputing the plan. The path must not exist yet: tables are
    written once and never replaced in place.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` in a fresh folder of this run and return it."""
    return write_table(df, f"{new_run_folder(spark, name)}/{name}")
