"""One current record for each person, kept up to date from landed files.

The table also stores where a record came from (`landed_at`, `file_id`, `line_no`),
which decides between records of one process date whatever the order of loads.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.numbers import id_number
from lakeload.operators.charsets import decode_lines
from lakeload.operators.records import clean_lines, read_records
from lakeload.operators.replace import Merged, merge_latest
from lakeload.plans.landing_loads import check_landed
from lakeload.plans.persons import VERSION, latest_person_record
from lakeload.workspace import materialise

ORDER = ["fecha_proceso", "landed_at", "file_id", "line_no"]


@dataclass
class Upsert:
    merged: Merged
    verdicts: DataFrame  # file_id, path, process_date, status, reason


def create_current_persons(spark: SparkSession, table: str, location: str, personas: DataFrame) -> None:
    """Create `table` in the new folder `location` with the latest record of each person stored so far."""
    rows = latest_person_record(personas).select(
        "id_persona", *VERSION, "fecha_proceso", F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("long").alias("line_no"))
    rows.write.mode("errorifexists").parquet(location)
    spark.sql(f"CREATE TABLE {table} ({', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}) USING parquet LOCATION '{location}'")


def upsert_landed(spark: SparkSession, root: str, feeds: DataFrame, landed_files: DataFrame, columns: DataFrame,
                  table: str, dates: list[str] | None = None) -> Upsert:
    """Apply the records of all accepted persons files under `root` to the current persons.

    A record replaces a person's whole row, NULL fields included, unless the row's
    process date is later. Among records of one date the file that landed last counts,
    then the later line. All dates go in with one merge, as their order makes no
    difference; `dates` restricts them. Records without an id number are left out.
    """
    deliveries, lines, charsets, verdicts = check_landed(spark, root, feeds, landed_files, columns, "personas")
    verdicts = materialise(verdicts, "verdicts")
    accepted = deliveries.join(verdicts.filter("status = 'accepted'").select("file_id"), "file_id")
    if dates is not None:
        accepted = accepted.filter(F.col("process_date").isin(dates))
    records = read_records(clean_lines(decode_lines(lines, charsets)), accepted, ["id_persona", *VERSION], keep=("process_date", "landed_at"))
    incoming = records.withColumn("id_persona", id_number("id_persona")).withColumnRenamed("process_date", "fecha_proceso")
    return Upsert(merge_latest(incoming, table, "id_persona", ORDER), verdicts)
