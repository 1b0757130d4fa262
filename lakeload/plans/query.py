"""Ad hoc and date-parameterised SQL, preview and export."""

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from lakeload.functions.dates import validate_process_dates
from lakeload.operators.sinks import export_csv

DATE_MARKER = "$FECHA_PROCESO"
PREVIEW_ROWS = 20


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run any Spark SQL statement against the session's catalog."""
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def sql_for_date(sql: str, date: str) -> str:
    """Replace every ``$FECHA_PROCESO`` marker with a validated process date.

    The marker is replaced as text (it may stand inside quotes), which is
    safe because the date was checked to be eight digits of a real day.
    """
    validate_process_dates([date])
    return sql.replace(DATE_MARKER, date)


def query_for_date(spark: SparkSession, sql: str, date: str) -> DataFrame:
    """The result of a dated query for one process date."""
    return spark.sql(sql_for_date(sql, date))


def query_for_dates(spark: SparkSession, sql: str, dates: list[str]) -> DataFrame | None:
    """The result of a dated query for many process dates: its columns, then the date.

    The query becomes a lateral subquery of a table of dates, so its plan is the same
    however many there are. None if it holds the marker other than as a whole quoted
    text, or if Spark cannot relate it to its date; then run it date by date.
    """
    quoted = f"'{DATE_MARKER}'"
    if DATE_MARKER in sql.replace(quoted, ""):
        return None
    rows = ", ".join(f"('{d}')" for d in validate_process_dates(dates))
    text = f"SELECT result.*, requested.__date FROM VALUES {rows} AS requested(__date), LATERAL (\n{sql.replace(quoted, 'requested.__date')}\n) AS result"
    try:
        df = spark.sql(text)
        df._jdf.queryExecution().optimizedPlan()
    except (AnalysisException, ParseException):
        return None
    return df


def preview(spark: SparkSession, sql: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of a query (20, the size of a console preview).

    With an ``ORDER BY`` Spark plans this as a top-k (``TakeOrderedAndProject``),
    keeping only ``n`` rows per task.
    """
    return spark.sql(sql).limit(n)


def export_query_csv(spark: SparkSession, sql: str, path: str) -> dict[str, str]:
    """Save a query's result as CSV into a new folder; return the read options."""
    return export_csv(spark.sql(sql), path)

