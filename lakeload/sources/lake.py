"""The lake's stored tables: one Parquet dataset per table under a folder."""

from pyspark.sql import DataFrame, SparkSession


def lake_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the lake stored at ``lake_dir/name.parquet``."""
    return spark.read.parquet(f"{lake_dir.rstrip('/')}/{name}.parquet")
