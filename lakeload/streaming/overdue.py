"""Watching the landing zone for files that are overdue.

Every feed owes one file for each day. A file is overdue if none landed before 00:00 on
the second day after its process date. The clock is the latest arrival of any feed, so a
silent landing zone reports nothing new, and a replay gives the same reports at any speed.

The stream's state holds the first and last arrival for each feed and process date. Both
are the same in whatever portions the notices are read, and so are the reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans.landing_reports import WINDOW_END, WINDOW_START, owed_files
from lakeload.sources.landing import deliveries
from lakeload.streaming.landing import StreamLoad, read_arrivals
from lakeload.streaming.snapshots import publish
from lakeload.workspace import materialise

DAYS_ALLOWED = 2


def arrivals_by_date(feeds: DataFrame, notices: DataFrame) -> DataFrame:
    """First and last arrival for each feed and process date.

    Deliveries with an impossible date share one row without a date: they bring no
    file, but they move the clock.
    """
    day = F.when(F.col("date_ok"), F.col("process_date")).alias("process_date")
    return deliveries(feeds, notices).groupBy("feed_id", day).agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))


def overdue_files(feeds: DataFrame, arrivals: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Each file that was ever overdue, by ``arrivals_by_date``: feed_id, process_date, arrived_at.

    ``arrived_at`` is NULL while the file is still missing; its arrival withdraws the report.
    """
    clock = arrivals.agg(F.max("last_landed_at").alias("now"))
    deadline = F.date_add(F.to_date("process_date", "yyyyMMdd"), DAYS_ALLOWED).cast("timestamp")
    late = F.col("first_landed_at").isNull() | (F.col("first_landed_at") >= deadline)
    owed = owed_files(feeds, start, end).join(arrivals, ["feed_id", "process_date"], "left")
    return owed.filter(late & (deadline <= clock.scalar())).select(
        "feed_id", "process_date", F.col("first_landed_at").alias("arrived_at"))


def start_overdue_watch(spark: SparkSession, load: StreamLoad, feeds: DataFrame, output_dir: str,
                        start: str = WINDOW_START, end: str = WINDOW_END, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Keep the reports of overdue files up to date in ``output_dir`` (``snapshots.latest`` reads them)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Stored first, because the reports read the state twice.
        publish(overdue_files(feeds, materialise(batch, "arrivals"), start, end), output_dir, batch_id)

    writer = arrivals_by_date(feeds, read_arrivals(spark, load.arrivals_dir, max_files_per_trigger)).writeStream.outputMode(
        "complete").foreachBatch(sink).option("checkpointLocation", load.checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
