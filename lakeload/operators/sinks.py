"""Sinks: partition appends with counts from the write, CSV export, file writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.operators import delta
from lakeload.sources.catalog import table_schema

ROW = "__row"
REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("process_date", T.StringType()),
    T.StructField("rows_inserted", T.LongType()),
])


def partition_rows(spark: SparkSession, table: str, dates: list[str] | None = None) -> DataFrame:
    """``(process_date, n)``: rows of each date in a table; only file footers are read."""
    date = F.col(table_schema(spark, table).partitions[0])
    rows = spark.table(table) if dates is None else spark.table(table).filter(date.isin(dates))
    return rows.groupBy(date.alias("process_date")).agg(F.count(F.lit(1)).alias("n"))


def append(df: DataFrame, table: str, date_column: str, dates: list[str],
           report_name: str | None = None, n_rows: int = 0) -> DataFrame:
    """Append ``df`` to ``table`` and report rows written per date.

    ``df`` must hold the table's columns (data columns, then partition
    columns, as ``conform`` leaves them). With one partition level rows are
    rebalanced on the date, so each date is written by few tasks and AQE
    splits a hot date; deeper levels are hashed on all partition columns.
    ``n_rows`` says how many rows a stored ``df`` has: many are dealt by their number. The
    report tells by how much each date of ``dates`` grew, zeros included; a
    table has one writer at a time. One write is one commit.
    """
    spark = df.sparkSession
    schema = table_schema(spark, table)
    had = {r.process_date: r.n for r in partition_rows(spark, table, dates).collect()}
    df = df.select(*schema.names)
    parts = list(schema.partitions)
    if len(parts) == 1 and n_rows > delta.ROWS_TOGETHER:
        # A task sorts its rows in memory. AQE goes by compressed bytes, which say little
        # of that where rows repeat, so ranges of dates are cut by their number of rows.
        tasks = max(-(-n_rows // delta.ROWS_TOGETHER), spark.sparkContext.defaultParallelism)
        out = df.withColumn(ROW, F.monotonically_increasing_id()).repartitionByRange(tasks, date_column, ROW).drop(ROW)
    elif len(parts) == 1:
        # One level: rebalance on the date, so AQE can split a hot date.
        out = df.hint("rebalance", date_column)
    else:
        # Deeper levels hold many small partitions: hashing on all partition
        # columns spreads them over every task (AQE would coalesce them into
        # a few tasks that then create thousands of files one by one).
        out = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *parts)
    out.write.insertInto(table)
    has = {r.process_date: r.n for r in partition_rows(spark, table, dates).collect()}
    rows = [(report_name or table, d, has.get(d, 0) - had.get(d, 0)) for d in dates]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def export_csv(df: DataFrame, path: str) -> dict[str, str]:
    """Write ``df`` as CSV into a new folder ``path``; return the read options.

    The export is lossless for text: NULL is written as ``\\N``, and a text that
    starts with a backslash gets one more, so no text looks like NULL. Spaces
    are never trimmed, quotes are doubled and every field is quoted, so commas,
    quotes and newlines survive. Complex columns are written as JSON. Fails if ``path`` exists.
    """
    opts = {
        "header": "true",
        "nullValue": "\\N",
        "emptyValue": "",
        "quote": '"',
        "escape": '"',
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
        "lineSep": "\n",
    }
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.regexp_replace(F.col(f"`{f.name}`"), r"^\\", r"\\\\").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    df.select(*cols).write.mode("errorifexists").options(**opts).csv(path)
    read_opts = dict(opts)
    read_opts["multiLine"] = "true"
    read_opts.pop("quoteAll")
    read_opts.pop("lineSep")
    return read_opts


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str]) -> DataFrame:
    """Read back an ``export_csv`` folder with the options it returned."""
    df = spark.read.schema(schema).options(**options).csv(path)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), r"^\\\\", r"\\") for c in text})
