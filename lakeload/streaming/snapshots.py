"""Results of continuous jobs, published whole after each micro-batch.

Every publication is a new folder, so readers find the last finished one and never
a half-written or missing result. Old ones stay for readers that still use them.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def publish(result: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch's whole result below ``folder``; a replayed batch adds an equal copy."""
    result.write.parquet(f"{folder}/{batch_id:012d}-{uuid.uuid4().hex}")


def latest(spark: SparkSession, folder: str) -> DataFrame:
    """The result that was published last."""
    finished = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = finished.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(finished)
    if not found:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return spark.read.parquet(max(f.getPath().getParent().toString() for f in found))
