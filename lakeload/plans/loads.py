"""Loading dated files or dated query results into partitioned tables.

Two kinds of source feed a target table:

* **files**: landed delimited files, one per process date and feed. All
  requested dates are read, checked and filtered in **one** job: the
  incremental rule "insert a key only on the first date that brings it" is a
  batched anti-join plus a first-ordinal filter (``operators.delta``), which
  equals loading the dates one after another because files never read the
  target.
* **queries**: a SQL text with a ``$FECHA_PROCESO`` marker. All dates run in one
  plan unless a query reads the target itself; then they run date by date,
  each against the table as the earlier dates left it.

Each load either inserts every row (``keys=None``) or only rows whose key the
table has not seen (``keys`` a list of data columns, or ``"*"`` for all of
them). Loads only append. Row counts per date come from the write itself.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.dates import validate_process_dates
from lakeload.operators.charsets import decode_lines, detect_charsets
from lakeload.operators.conform import conform
from lakeload.operators.delta import ROWS_TOGETHER, first_seen, new_rows, resolve_keys, tasks_for
from lakeload.operators.records import clean_lines, read_records
from lakeload.operators.replace import table_location
from lakeload.operators.sinks import REPORT_SCHEMA, append
from lakeload.plans.query import query_for_dates, sql_for_date
from lakeload.sources.catalog import table_schema
from lakeload.sources.files import resolved_location
from lakeload.workspace import materialise

ORDINAL = "__ordinal"


@dataclass
class LoadResult:
    """What a load did: rows written per date, and the rows themselves."""

    report: DataFrame  # table_name, process_date, rows_inserted
    rows: DataFrame    # the written rows, in the table's column order


def _stage(df: DataFrame) -> DataFrame:
    """Materialise a batch in the session's shared folder.

    The batch is computed once, survives lost executors, and stays readable
    after the write (when recomputing a delta would give nothing).
    """
    return materialise(df, "batch")


def insert_batch(spark: SparkSession, batch: DataFrame, table: str, dates: list[str],
                 report_name: str | None = None, keep_rows: bool = True, n_rows: int = 0) -> LoadResult:
    """Append a conformed batch and report rows per date (zeros included).

    With ``keep_rows`` the batch is first materialised so the written rows
    can be returned; otherwise ``rows`` is None, and the batch is written straight
    from its plan unless ``n_rows``, the most it may hold, is large.
    """
    schema = table_schema(spark, table)
    date_col = schema.partitions[0]
    store = keep_rows or n_rows > ROWS_TOGETHER
    staged = _stage(batch.select(*schema.names)) if store else batch.select(*schema.names)
    report = append(staged, table, date_col, dates, report_name=report_name, n_rows=staged.count() if store else 0)
    return LoadResult(report=report, rows=staged if keep_rows else None)


def load_records(spark: SparkSession, records: DataFrame, table: str, dates: list[str],
                 keys: str | list[str] | None = None, null_sentinel: str | None = None,
                 report_name: str | None = None, n_rows: int = 0) -> LoadResult:
    """Load text records stamped with their process date into ``table``.

    ``records`` holds the target's data columns (any names, bound by
    position, in order) followed by ``process_date``; each row goes to the
    partition of its date. Only dates in ``dates`` are loaded, and with
    ``keys`` they are treated as successive batches in the listed order.
    ``n_rows`` says about how many records come, so that large loads use more tasks.
    """
    dates = validate_process_dates(dates)
    schema = table_schema(spark, table)
    date_col = schema.partitions[0]
    data_cols = [c for c in schema.names if c != date_col]
    conformed = conform(records, schema, data_cols + [date_col])
    conformed = conformed.filter(F.col(date_col).isin(dates))
    if keys is not None:
        key_cols = resolve_keys(keys, [c for c in schema.data_columns])
        history = spark.table(table)
        tasks = tasks_for(spark, n_rows + history.count())
        ordinal = F.array_position(F.array(*[F.lit(d) for d in dates]), F.col(date_col))
        # Rows whose key the table lacks are written once to the shared folder:
        # the earliest-date filter reads them twice, and parsing the files
        # again for each read would cost more than the copy.
        candidates = materialise(
            new_rows(conformed.withColumn(ORDINAL, ordinal), history, key_cols, null_sentinel, tasks),
            "delta-candidates")
        conformed = first_seen(candidates, None, key_cols, ORDINAL, null_sentinel, tasks).drop(ORDINAL)
    return insert_batch(spark, conformed, table, dates, report_name)


def records_from_lines(lines: DataFrame, files: DataFrame, columns: list[str],
                       charsets: DataFrame | None = None) -> DataFrame:
    """Records of landed files, by the reading rule, with their ``process_date``.

    ``lines``: ``(file_id, line_no, raw)``; ``files``: ``file_id``,
    ``process_date``, ``delimiter``, ``has_header``. Charsets are detected
    from the lines unless given.
    """
    if charsets is None:
        charsets = detect_charsets(lines)
    cleaned = clean_lines(decode_lines(lines, charsets))
    recs = read_records(cleaned, files, columns, keep=("process_date",))
    return recs.select(*columns, "process_date")


def load_files(spark: SparkSession, lines: DataFrame, files: DataFrame, table: str,
               dates: list[str] | None = None, keys: str | list[str] | None = None,
               null_sentinel: str | None = None, charsets: DataFrame | None = None,
               verdicts: DataFrame | None = None, report_name: str | None = None) -> LoadResult:
    """Load landed files into ``table``, each into its process-date partition.

    ``files`` lists the files to load with their feed's promises; ``dates``
    defaults to their distinct process dates in ascending order (for an
    incremental load the order decides which date first receives a key).
    When ``verdicts`` (from ``operators.validation``) are given, the load fails
    before writing anything if a requested file was rejected. A requested
    date without any file also fails the load.
    """
    present = sorted(r[0] for r in files.select("process_date").distinct().collect())
    if dates is None:
        dates = present
    dates = validate_process_dates(dates)
    missing = sorted(set(dates) - set(present))
    if missing:
        raise ValueError(f"no file for requested dates {missing}")
    wanted = files.filter(F.col("process_date").isin(dates))
    if verdicts is not None:
        bad = wanted.join(verdicts.filter(F.col("status") != "accepted"), "file_id", "left_semi").limit(5)
        bad_ids = [r[0] for r in bad.select("file_id").collect()]
        if bad_ids:
            raise ValueError(f"requested files were rejected by validation: {bad_ids}")
    schema = table_schema(spark, table)
    records = records_from_lines(lines, wanted, schema.data_columns, charsets)
    n_rows = lines.count() if keys is not None else 0
    return load_records(spark, records, table, dates, keys, null_sentinel, report_name, n_rows)


def load_query(spark: SparkSession, sql: str | dict[str, str], table: str, dates: list[str],
               keys: str | list[str] | None = None, null_sentinel: str | None = None,
               sequential: bool | None = None, safe_cast: bool = False,
               keep_rows: bool = True) -> LoadResult:
    """Load a dated query's result into ``table``, one process date at a time.

    ``sql`` is one text with the ``$FECHA_PROCESO`` marker, or a mapping from
    date to text. Its columns bind by position to the table's data columns
    followed by any partition columns after the date, with explicit casts;
    the date partition is stamped with the batch's date.

    Semantics are sequential: each date is compared with the table as the
    earlier dates left it. When no dated query reads the target (checked on
    Spark's analyzed plan), that equals one batched job over all dates, which
    scans the target's history once instead of once per date; otherwise, or
    when ``sequential`` is true, dates run one after another, one commit each.
    """
    dates = validate_process_dates(dates)
    schema = table_schema(spark, table)
    date_col = schema.partitions[0]
    bound = [c for c in schema.names if c != date_col]
    texts = sql if isinstance(sql, dict) else {d: sql for d in dates}

    def batch_for(d: str) -> DataFrame:
        df = conform(spark.sql(sql_for_date(texts[d], d)), schema, bound, safe=safe_cast)
        return df.withColumn(date_col, F.lit(d))

    key_cols = resolve_keys(keys, schema.data_columns) if keys is not None else None
    if sequential is None:
        sample = {t: d for d, t in texts.items() if d in dates}
        sequential = any(reads_table(spark, sql_for_date(t, d), table) for t, d in sample.items())
    if not sequential:
        # No dated query reads the target, so each date sees the table exactly
        # as the earlier dates leave it only through the rows those dates
        # insert: the batched first-seen filter gives the same result in one job.
        together = query_for_dates(spark, sql, dates) if isinstance(sql, str) and dates else None
        if together is not None:
            union = conform(together, schema, [*bound, date_col], safe=safe_cast)
        else:
            union = reduce(DataFrame.unionByName, [batch_for(d) for d in dates])
        union = union.withColumn(ORDINAL, F.array_position(F.lit(dates), F.col(date_col)))
        n_rows = 0
        if key_cols is not None:
            # The delta reads the batch twice (anti-join, then first ordinal per
            # key). Materialising it runs every dated query once.
            union = materialise(union, "query-batch")
            n_rows = union.count()
            tasks = tasks_for(spark, n_rows + spark.table(table).count())
            union = first_seen(union, spark.table(table), key_cols, ORDINAL, null_sentinel, tasks)
        return insert_batch(spark, union.drop(ORDINAL), table, dates, keep_rows=keep_rows, n_rows=n_rows)
    reports, written = [], None
    for d in dates:
        b = batch_for(d)
        if key_cols is not None:
            b = new_rows(b, spark.table(table), key_cols, null_sentinel)
        res = insert_batch(spark, b, table, [d], keep_rows=keep_rows)
        reports.append(res.report)
        if keep_rows:
            written = res.rows if written is None else written.unionByName(res.rows)
    report = reports[0] if len(reports) == 1 else _union_all(spark, reports)
    return LoadResult(report=report, rows=written)


def reads_table(spark: SparkSession, sql: str, table: str) -> bool:
    """Whether a query reads ``table``, judged on its analyzed logical plan.

    Views are expanded in the analyzed plan, so a view over the table counts. A query
    that reads files by path counts if they may be the table's.
    """
    t = spark.catalog.getTable(table)
    qualified = ".".join([t.catalog or "spark_catalog", *(t.namespace or []), t.name]).lower()
    plan = spark.sql(sql)._jdf.queryExecution().analyzed()
    if qualified in plan.toString().lower():
        return True
    own = resolved_location(spark, table_location(spark, table)) + "/"
    read = [resolved_location(spark, f) + "/" for f in scanned_folders(spark, plan)]
    return any(f.startswith(own) or own.startswith(f) for f in read)


def scanned_folders(spark: SparkSession, plan) -> list[str]:
    """The folders and files that a logical plan scans, subqueries included."""
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    leaves = [leaf for part in (plan, *as_list(plan.subqueriesAll())) for leaf in as_list(part.collectLeaves())]
    files = [leaf.relation() for leaf in leaves if leaf.getClass().getSimpleName() == "LogicalRelation"]
    return [path.toString() for relation in files if relation.getClass().getSimpleName() == "HadoopFsRelation"
            for path in as_list(relation.location().rootPaths())]


def _union_all(spark: SparkSession, dfs: list[DataFrame]) -> DataFrame:
    rows = [r for df in dfs for r in df.collect()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
