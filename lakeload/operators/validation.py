"""Checking deliveries before a load.

Reasons, in the order they are checked:

* ``overwritten``   a later delivery of the same path exists (a path holds
  only its last delivery: greatest ``landed_at``, ties to the greater id);
* ``invalid_date``  the process date in the path is no calendar day;
* ``column_count``  the first non-empty line does not split into exactly the
  number of data columns of the feed's target table.

An empty file is accepted and loads no rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.fields import field_count
from lakeload.operators.records import first_nonempty_lines
from lakeload.sources.catalog import data_column_counts
from lakeload.sources.landing import latest_deliveries

OVERWRITTEN = "overwritten"
INVALID_DATE = "invalid_date"
COLUMN_COUNT = "column_count"


def validate_deliveries(deliveries: DataFrame, lines: DataFrame, columns: DataFrame,
                        check_overwritten: bool = True) -> DataFrame:
    """Verdict per delivery.

    ``deliveries`` comes from ``sources.landing.deliveries``; ``lines`` are
    cleaned lines (``operators.records.clean_lines``) of those files;
    ``columns`` is a catalog-columns DataFrame. Output: file_id, path,
    process_date, status (``accepted`` or ``rejected``), reason.
    """
    firsts = first_nonempty_lines(lines).select("file_id", "first_line")
    counts = data_column_counts(columns).withColumnRenamed("table_name", "target_table")
    d = deliveries.join(firsts, "file_id", "left").join(F.broadcast(counts), "target_table", "left")
    if check_overwritten:
        d = d.join(latest_deliveries(deliveries.select("file_id", "path", "landed_at")), "file_id")
        overwritten = ~F.col("is_last")
    else:
        overwritten = F.lit(False)
    bad_count = F.col("first_line").isNotNull() & (
        F.coalesce(field_count(F.col("first_line"), F.col("delimiter")) != F.col("n_data_columns"), F.lit(True))
    )
    reason = (
        F.when(overwritten, F.lit(OVERWRITTEN))
        .when(~F.col("date_ok"), F.lit(INVALID_DATE))
        .when(bad_count, F.lit(COLUMN_COUNT))
    )
    return d.select(
        "file_id", "path", "process_date",
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
    )
