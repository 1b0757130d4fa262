"""Landing-zone metadata: feeds, deliveries and their process dates.

A feed promises one delimited file per process date at a path template in
which ``YYYYMMDD`` stands for the date. A delivery is one landed file. These
functions describe deliveries; they never read file content.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.dates import is_calendar_date

DATE_TOKEN = "YYYYMMDD"


def process_date_from_path(path: Column, template: Column) -> Column:
    """The 8 characters of ``path`` standing where ``template`` has ``YYYYMMDD``."""
    pos = F.instr(template, DATE_TOKEN)
    return F.when(pos > 0, F.substring(path, pos, F.lit(8)))


def deliveries(feeds: DataFrame, landed_files: DataFrame) -> DataFrame:
    """One row per landed file with its feed's promises and its process date.

    Columns: file_id, feed_id, path, landed_at, process_date, date_ok, entity,
    sender, delimiter, has_header, compressed, target_table.
    ``feeds`` is small (one row per sender and entity) and is broadcast.
    """
    f = feeds.select(
        "feed_id", "entity", "sender", "path_template", "delimiter",
        "has_header", "compressed", "target_table",
    )
    d = landed_files.select("file_id", "feed_id", "path", "landed_at").join(
        F.broadcast(f), "feed_id", "left"
    )
    pd_ = process_date_from_path(F.col("path"), F.col("path_template"))
    return d.select(
        "file_id", "feed_id", "path", "landed_at",
        pd_.alias("process_date"),
        F.coalesce(is_calendar_date(pd_), F.lit(False)).alias("date_ok"),
        "entity", "sender", "delimiter", "has_header", "compressed", "target_table",
    )


def latest_deliveries(landed_files: DataFrame) -> DataFrame:
    """``file_id`` and ``is_last`` per delivery.

    A path holds only its last delivery: the greatest ``landed_at``, ties
    broken by the greater ``file_id``. Paths carry a handful of deliveries,
    so this is one aggregation by path and a join back.
    """
    last = landed_files.groupBy("path").agg(
        F.max(F.struct("landed_at", "file_id")).getField("file_id").alias("last_file_id")
    )
    return landed_files.select("file_id", "path").join(last, "path").select(
        "file_id", (F.col("file_id") == F.col("last_file_id")).alias("is_last")
    )
