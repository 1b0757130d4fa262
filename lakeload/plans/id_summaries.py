"""Distinct persons over any period, from one small stored summary for each table and date."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.dates import is_calendar_date
from lakeload.functions.numbers import id_number

PRECISION = 15  # two to this many registers: a standard error of 0.6 %


def summarise_dates(tables: dict[str, DataFrame], folder: str, dates: list[str] | None = None) -> None:
    """Add a sketch of the distinct id numbers of each table and process date to the summaries in `folder`.

    `dates` restricts this to new dates, so that no other partition is read. Partitions
    that are no real date are left out.
    """
    parts = []
    for name, rows in tables.items():
        rows = rows.filter(is_calendar_date("fecha_proceso"))
        if dates is not None:
            rows = rows.filter(F.col("fecha_proceso").isin(dates))
        parts.append(rows.groupBy("fecha_proceso").agg(F.hll_sketch_agg(id_number("id_persona"), PRECISION).alias("ids")).withColumn("table_name", F.lit(name)))
    reduce(DataFrame.unionByName, parts).coalesce(1).write.mode("append").parquet(folder)


def active_ids(spark: SparkSession, folder: str, periods: list[int]) -> DataFrame:
    """Estimated distinct id numbers in the `periods` of days that end with each summarised date.

    Only summaries are read; a person seen on several dates of a period counts once.
    """
    day = F.to_date("fecha_proceso", "yyyyMMdd")
    stored = spark.read.parquet(folder).withColumn("day", day)
    ends = stored.select("table_name", "fecha_proceso", F.col("day").alias("end"))
    # Each summary is dealt to the periods that its day belongs to.
    dealt = stored.select("table_name", "ids", "day", F.explode(F.lit(periods)).alias("days")).withColumn(
        "end", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))))
    return dealt.join(ends, ["table_name", "end"]).groupBy("table_name", "fecha_proceso", "days").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("ids")), F.lit(0)).cast("double").alias("est_ids"))
