"""Loading deliveries continuously as they land.

Arrivals are announced as notices ``(file_id, feed_id, path, landed_at)``,
written as Parquet files into an arrivals folder (one file per drop). A
Structured Streaming query reads the notices; each micro-batch checks its
deliveries (``invalid_date``, ``column_count``; a delivery is read as it
lands, so ``overwritten`` does not apply), reads their lines from the lines
store and appends their records to the target table.

* Progress lives in the query's checkpoint (in the shared folder). A small
  ledger beside it notes each micro-batch before and after its insert, so a
  batch replayed after a crash is neither written twice nor lost
  (``append_once``).
* For incremental loads the set of seen keys is the target table itself,
  which outlives restarts. Inside a micro-batch deliveries are ordered by
  arrival ``(landed_at, file_id)``, so the first delivery bringing a key wins
  whatever the batch boundaries are.
* Arrival statistics are a streaming aggregation with state in the
  checkpoint; late deliveries simply update their process date's row.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.charset import UTF16
from lakeload.operators.charsets import decode_lines, detect_charsets
from lakeload.operators.delta import first_seen
from lakeload.operators.records import clean_lines, read_records
from lakeload.operators.validation import validate_deliveries
from lakeload.sources.catalog import table_schema
from lakeload.sources.landing import deliveries
from lakeload.streaming.snapshots import publish
from lakeload.workspace import materialise, shared_folder

NOTICE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])
ARRIVAL = "__arrival"
LEDGER = {
    "planned": "batch_id long, path string, process_date string, rows_before long, rows_added long",
    "batches": "batch_id long, rows_inserted long",
}


@dataclass
class StreamLoad:
    """Where a continuous load keeps its state."""

    arrivals_dir: str      # folder the arrival notices are dropped into
    checkpoint_dir: str    # streaming checkpoint (progress and state)
    ledger_dir: str        # planned and committed micro-batches, and rejected deliveries


def read_arrivals(spark: SparkSession, arrivals_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of arrival notices."""
    reader = spark.readStream.schema(NOTICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(arrivals_dir)


def _ledger(spark: SparkSession, load: StreamLoad, name: str, batch_id: int) -> DataFrame | None:
    """What the ledger's table ``name`` says of one micro-batch; None before its first entry."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{load.ledger_dir}/{name}")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(LEDGER[name]).parquet(f"{load.ledger_dir}/{name}").filter(F.col("batch_id") == batch_id)


def _record(spark: SparkSession, load: StreamLoad, name: str, rows: list[tuple]) -> None:
    # One file for each entry, so that an entry is there as a whole or not at all.
    spark.createDataFrame(rows, LEDGER[name]).coalesce(1).write.mode("append").parquet(f"{load.ledger_dir}/{name}")


def _rows_per_date(df: DataFrame, date_col: str) -> dict[str, int]:
    return {r[0]: r[1] for r in df.groupBy(date_col).count().collect()}


def append_once(spark: SparkSession, load: StreamLoad, batch_id: int, table: str, date_col: str, rows) -> None:
    """Append a micro-batch to ``table`` exactly once, however often it is replayed.

    ``rows()`` gives the rows. They are stored first, then the ledger notes
    where they lie and how many rows their dates held before. A replay finds
    that note: if the dates have grown by the batch, an earlier attempt wrote
    it. No other writer may add to these dates while a batch runs.
    """
    noted = _ledger(spark, load, "planned", batch_id)
    plan = noted.collect() if noted is not None else []
    if not plan:
        path = f"{shared_folder(spark)}/lakeload/stream-batch-{uuid.uuid4().hex}"
        rows().write.parquet(path)
        added = _rows_per_date(spark.read.schema(spark.table(table).schema).parquet(path), date_col)
        before = _rows_per_date(spark.table(table).filter(F.col(date_col).isin(list(added))), date_col)
        _record(spark, load, "planned", [(batch_id, path, d, before.get(d, 0), n) for d, n in added.items()] or [(batch_id, path, None, 0, 0)])
        plan = _ledger(spark, load, "planned", batch_id).collect()
    plan = [r for r in plan if r.rows_added]
    now = _rows_per_date(spark.table(table).filter(F.col(date_col).isin([r.process_date for r in plan])), date_col)
    if all(now.get(r.process_date, 0) == r.rows_before for r in plan):
        if plan:
            spark.read.schema(spark.table(table).schema).parquet(plan[0].path).write.insertInto(table)
    elif any(now.get(r.process_date, 0) != r.rows_before + r.rows_added for r in plan):
        raise RuntimeError(f"{table} changed while micro-batch {batch_id} was being written: compare it with {plan[0].path}")
    _record(spark, load, "batches", [(batch_id, sum(r.rows_added for r in plan))])


def batch_records(notices: DataFrame, feeds: DataFrame, lines: DataFrame, columns: DataFrame,
                  entity: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Records of a micro-batch's passing deliveries, and its verdicts.

    Records carry ``process_date`` and the arrival rank ``__arrival``.
    """
    dl = deliveries(feeds.filter(F.col("entity") == entity), notices).filter(F.col("entity") == entity)
    # The lines of a micro-batch's deliveries are taken from the store once and
    # kept, since checking and reading them takes several passes. Their lowest and
    # highest id let the scan skip parts of the store.
    low, high = dl.agg(F.min("file_id"), F.max("file_id")).first()
    mine = lines.filter(F.col("file_id").between(low, high)).join(F.broadcast(dl.select("file_id")), "file_id", "left_semi")
    blines = materialise(mine, "arrived-lines")
    cleaned = clean_lines(decode_lines(blines, detect_charsets(blines, dl)))
    verdicts = validate_deliveries(dl, cleaned, columns, check_overwritten=False)
    ok = dl.join(verdicts.filter("status = 'accepted'").select("file_id"), "file_id")
    ok = ok.withColumn(ARRIVAL, F.struct("landed_at", "file_id"))
    cols = table_schema(lines.sparkSession, table).data_columns
    recs = read_records(cleaned, ok, cols, keep=("process_date", ARRIVAL))
    return recs, verdicts


def start_file_load(spark: SparkSession, load: StreamLoad, feeds: DataFrame, lines: DataFrame,
                    columns: DataFrame, entity: str, table: str, keys: list[str] | None = None,
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the continuous load of ``entity`` deliveries into ``table``.

    With ``keys`` only records whose key the table has not seen are appended.
    Returns the running ``StreamingQuery``.
    """
    schema = table_schema(spark, table)
    date_col = schema.partitions[0]
    data_cols = schema.data_columns

    def sink(batch: DataFrame, batch_id: int) -> None:
        done = _ledger(spark, load, "batches", batch_id)
        if done is not None and not done.isEmpty():
            return

        def rows() -> DataFrame:
            recs, verdicts = batch_records(batch, feeds, lines, columns, entity, table)
            verdicts.filter("status = 'rejected'").withColumn("batch_id", F.lit(batch_id)).write.mode(
                "append").parquet(f"{load.ledger_dir}/rejected")
            out = recs.select(*data_cols, F.col("process_date").alias(date_col), ARRIVAL)
            if keys is not None:
                out = first_seen(out, spark.table(table), keys, ARRIVAL)
            return out.select(*schema.names)

        append_once(spark, load, batch_id, table, date_col, rows)

    writer = (
        read_arrivals(spark, load.arrivals_dir, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", load.checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def delivery_stats(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Per delivery: lines that are neither empty nor only a carriage return."""
    cs = detect_charsets(lines, landed)
    empty = (F.length("raw") == 0) | (F.col("raw") == F.lit(b"\r")) | (
        (F.col("charset") == UTF16) & F.col("raw").isin(b"\r\x00", b"\x00\r"))
    per = lines.join(cs.select("file_id", "charset"), "file_id").groupBy("file_id").agg(
        F.count_if(~empty).alias("n_lines"))
    return landed.select("file_id").join(per, "file_id", "left").select(
        "file_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"))


def start_arrival_stats(spark: SparkSession, load: StreamLoad, feeds: DataFrame, stats: DataFrame,
                        output_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Running per-process-date arrival statistics, published after each batch.

    ``stats`` gives ``(file_id, n_lines)`` per delivery (``delivery_stats``);
    it is joined to the stream as a static table. ``snapshots.latest`` reads the
    result from ``output_dir``. The aggregation's state is
    kept in the checkpoint, so a restart neither loses nor double counts.
    """
    d = deliveries(feeds, read_arrivals(spark, load.arrivals_dir, max_files_per_trigger)).filter("date_ok")
    lag = F.datediff(F.to_date("landed_at"), F.to_date("process_date", "yyyyMMdd"))
    agg = d.join(stats, "file_id", "left").groupBy("process_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.coalesce("n_lines", F.lit(0))).cast("bigint").alias("n_lines"),
        F.max("landed_at").alias("last_landed_at"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish(batch, output_dir, batch_id)

    writer = agg.writeStream.outputMode("complete").foreachBatch(sink).option(
        "checkpointLocation", load.checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
