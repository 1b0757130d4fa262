"""Intermediate results written to the cluster's shared checkpoint folder.

Long jobs cut their lineage by writing a stage as Parquet into the folder the
session names in ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
directory) and reading it back. The stage is computed exactly once, survives
lost executors, and later stages read a compact columnar copy.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate results, as the session names it."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return base.rstrip("/")


def materialise(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return it read back."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/lakeload/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)
