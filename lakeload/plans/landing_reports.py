"""Reports on the landing zone: what arrived, when, and in what shape.

Inputs are the landing-zone tables: ``feeds`` (one row per sender and
entity), ``landed_files`` (one row per delivery) and a lines DataFrame
``(file_id, line_no, raw)`` holding every delivered line as bytes, either the
stored ``file_lines`` table or ``sources.files.read_landed`` on real files.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.charset import UTF16
from lakeload.functions.fields import field_count
from lakeload.operators.charsets import decode_lines, detect_charsets
from lakeload.operators.records import clean_lines, data_lines, first_nonempty_lines, read_records
from lakeload.operators.validation import validate_deliveries
from lakeload.sources.catalog import data_column_counts, header_names, schema_from_columns
from lakeload.sources.landing import deliveries, latest_deliveries

TRAILER = r"^TOTAL REGISTROS:\s*[0-9]+\z"
WINDOW_START = "20240101"
WINDOW_END = "20240331"


def decoded(lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Cleaned, decoded lines of every delivery (``operators.records.clean_lines``)."""
    return clean_lines(decode_lines(lines, detect_charsets(lines, landed_files)))


def file_line_profile(lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Lines, empty lines, longest line and uncompressed bytes per delivery."""
    cs = detect_charsets(lines, landed_files)
    l16 = lines.join(F.broadcast(cs.select("file_id", "charset")), "file_id")  # else a large file would gather in one task
    empty = (F.length("raw") == 0) | (F.col("raw") == F.lit(b"\r")) | (
        (F.col("charset") == UTF16) & F.col("raw").isin(b"\r\x00", b"\x00\r"))
    per = l16.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(empty).alias("n_empty"),
        F.max(F.length("raw")).cast("bigint").alias("max_line_bytes"),
        F.sum(F.length("raw") + F.when(F.col("charset") == UTF16, 2).otherwise(1)).cast("bigint").alias("total_bytes"),
    )
    out = landed_files.select("file_id").join(per, "file_id", "left")
    return out.select("file_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ("n_lines", "n_empty", "max_line_bytes", "total_bytes")])


def field_count_mismatch(lines: DataFrame, feeds: DataFrame, landed_files: DataFrame,
                         columns: DataFrame) -> DataFrame:
    """Record lines whose field count differs from the target's data columns.

    Output: file_id, line_no, n_fields and ``raw``, the line's original bytes
    (the quarantine copy).
    """
    dl = deliveries(feeds, landed_files)
    counts = data_column_counts(columns).withColumnRenamed("table_name", "target_table")
    meta = dl.join(F.broadcast(counts), "target_table").select("file_id", "delimiter", "has_header", "n_data_columns")
    dlines = data_lines(decoded(lines, landed_files), meta)
    n = field_count(F.col("line"), F.col("delimiter"))
    return dlines.select("file_id", "line_no", n.cast("int").alias("n_fields"), "raw", "n_data_columns").filter(
        F.col("n_fields") != F.col("n_data_columns")).drop("n_data_columns")


def feed_header_variants(lines: DataFrame, feeds: DataFrame, landed_files: DataFrame,
                         columns: DataFrame) -> DataFrame:
    """First lines of the files of header-promising feeds, with how often they occur."""
    dl = deliveries(feeds.filter("has_header"), landed_files).filter(F.col("has_header"))
    firsts = first_nonempty_lines(decoded(lines, landed_files)).select("file_id", F.col("first_line").alias("header_text"))
    names = header_names(columns).withColumnRenamed("table_name", "target_table")
    g = dl.join(firsts, "file_id").groupBy("feed_id", "target_table", "delimiter", "header_text").agg(
        F.count(F.lit(1)).alias("n_files"))
    g = g.join(F.broadcast(names), "target_table", "left")
    expected = F.expr("array_join(names, delimiter)")
    return g.select("feed_id", "header_text", "n_files",
                    F.coalesce(F.upper("header_text") == expected, F.lit(False)).alias("matches"))


def trailer_reconciliation(lines: DataFrame, feeds: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Files ending with a record-count trailer, checked against their records."""
    dl = deliveries(feeds, landed_files).select("file_id", "has_header")
    d = decoded(lines, landed_files)
    is_trailer = F.trim("line").rlike(TRAILER)
    per = d.groupBy("file_id").agg(
        F.max_by(F.when(is_trailer, F.regexp_extract(F.trim("line"), r"([0-9]+)\z", 1)),
                 F.when(is_trailer, F.col("line_no"))).alias("declared_text"),
        F.count_if(is_trailer).alias("n_trailers"),
        F.count_if(~F.col("is_empty") & ~is_trailer).alias("n_records"),
        F.count_if(~F.col("is_empty")).alias("n_nonempty"),
    ).filter("n_trailers > 0")
    per = per.join(dl, "file_id")
    counted = F.col("n_records") - F.when(F.col("has_header") & (F.col("n_nonempty") > 0), 1).otherwise(0)
    declared = F.col("declared_text").try_cast("bigint")
    return per.select("file_id", declared.alias("declared"), counted.cast("bigint").alias("counted"),
                      F.coalesce(declared == counted, F.lit(False)).alias("matches"))


def owed_files(feeds: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """``feed_id`` and ``process_date`` of each file that the feeds owe: one a day from ``start`` to ``end``."""
    d0 = date(int(start[:4]), int(start[4:6]), int(start[6:]))
    d1 = date(int(end[:4]), int(end[4:6]), int(end[6:]))
    return feeds.select("feed_id", F.explode(F.sequence(F.lit(d0), F.lit(d1))).alias("d")).select(
        "feed_id", F.date_format("d", "yyyyMMdd").alias("process_date"))


def missing_deliveries(feeds: DataFrame, landed_files: DataFrame, start: str = WINDOW_START,
                       end: str = WINDOW_END) -> DataFrame:
    """Feed and window day pairs for which no delivery arrived."""
    days = owed_files(feeds, start, end)
    got = deliveries(feeds, landed_files).filter("date_ok").select("feed_id", "process_date").distinct()
    return days.join(got, ["feed_id", "process_date"], "left_anti")


def late_deliveries(feeds: DataFrame, landed_files: DataFrame, max_lag: int = 1) -> DataFrame:
    """Deliveries landing more than ``max_lag`` days after their process date."""
    d = deliveries(feeds, landed_files).filter("date_ok")
    lag = F.datediff(F.to_date("landed_at"), F.to_date("process_date", "yyyyMMdd"))
    return d.select("file_id", "feed_id", "process_date", "landed_at", lag.cast("int").alias("lag_days")).filter(
        F.col("lag_days") > max_lag)


def redelivered_paths(lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Paths delivered twice or more, and whether every delivery has the same bytes."""
    per_path = landed_files.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at")).filter("n_deliveries >= 2")
    files = landed_files.select("file_id", "path").join(per_path.select("path", "n_deliveries"), "path")
    per_line = lines.join(files, "file_id").groupBy("path", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("raw").alias("lo"), F.max("raw").alias("hi"),
        F.first("n_deliveries").alias("n_deliveries"))
    diff = per_line.groupBy("path").agg(
        F.bool_and((F.col("n") == F.col("n_deliveries")) & (F.col("lo") == F.col("hi"))).alias("same"))
    return per_path.join(diff, "path", "left").select(
        "path", "n_deliveries", "first_landed_at", "last_landed_at",
        F.coalesce("same", F.lit(True)).alias("same_content"))


def load_validation(lines: DataFrame, feeds: DataFrame, landed_files: DataFrame, columns: DataFrame) -> DataFrame:
    """Verdict (accepted or rejected, with a reason) for every delivery."""
    return validate_deliveries(deliveries(feeds, landed_files), decoded(lines, landed_files), columns)


def sender_scorecard(lines: DataFrame, feeds: DataFrame, landed_files: DataFrame, columns: DataFrame) -> DataFrame:
    """Per feed: deliveries, rejected, late, lines and malformed lines."""
    verdicts = load_validation(lines, feeds, landed_files, columns)
    late = late_deliveries(feeds, landed_files).select("file_id", F.lit(True).alias("late"))
    bad = field_count_mismatch(lines, feeds, landed_files, columns).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("bad"))
    n_lines = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("nl"))
    per_file = (
        landed_files.select("file_id", "feed_id")
        .join(verdicts.select("file_id", "status"), "file_id", "left")
        .join(late, "file_id", "left").join(bad, "file_id", "left").join(n_lines, "file_id", "left")
    )
    per_feed = per_file.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_if(F.col("status") == "rejected").alias("n_rejected"),
        F.count_if(F.col("late").isNotNull()).alias("n_late"),
        F.sum(F.coalesce("nl", F.lit(0))).cast("bigint").alias("n_lines"),
        F.sum(F.coalesce("bad", F.lit(0))).cast("bigint").alias("n_bad_lines"),
    )
    out = feeds.select("feed_id").join(per_feed, "feed_id", "left")
    return out.select("feed_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                   ("n_deliveries", "n_rejected", "n_late", "n_lines", "n_bad_lines")])


def delivery_size_outliers(lines: DataFrame, feeds: DataFrame, landed_files: DataFrame, columns: DataFrame,
                           before: int = 14) -> DataFrame:
    """Accepted deliveries with less than half or more than twice their feed's usual lines.

    Usual is the median of the ``before`` deliveries that precede it by process date,
    then file_id; a feed's first ones are not judged. Lines are counted where they lie,
    so the series that are put in order hold one row per delivery.
    """
    accepted = load_validation(lines, feeds, landed_files, columns).filter("status = 'accepted'").select("file_id")
    sizes = file_line_profile(lines, landed_files).select("file_id", (F.col("n_lines") - F.col("n_empty")).alias("n_lines"))
    files = deliveries(feeds, landed_files).join(accepted, "file_id").join(sizes, "file_id")
    earlier = Window.partitionBy("feed_id").orderBy("process_date", "file_id").rowsBetween(-before, -1)
    series = files.withColumn("earlier", F.sort_array(F.collect_list("n_lines").over(earlier))).filter(F.size("earlier") == before)
    usual = (F.get("earlier", (before - 1) // 2) + F.get("earlier", before // 2)) / 2
    return series.select("file_id", "feed_id", "process_date", "n_lines", usual.alias("usual_lines")).filter(
        (F.col("n_lines") * 2 < F.col("usual_lines")) | (F.col("n_lines") > F.col("usual_lines") * 2))


def approx_line_length_quantiles(lines: DataFrame, landed_files: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line byte length per feed."""
    l = lines.join(landed_files.select("file_id", "feed_id"), "file_id")
    q = l.groupBy("feed_id").agg(F.percentile_approx(F.length("raw"), [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("feed_id", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def accepted_records(lines: DataFrame, feeds: DataFrame, landed_files: DataFrame, columns: DataFrame,
                     entity: str, table: str) -> DataFrame:
    """Records of the accepted deliveries of ``entity``, with process_date and feed_id."""
    dl = deliveries(feeds, landed_files).filter(F.col("entity") == entity)
    verdicts = load_validation(lines, feeds, landed_files, columns)
    ok = dl.join(verdicts.filter("status = 'accepted'").select("file_id"), "file_id")
    cols = schema_from_columns(columns, table).data_columns
    return read_records(decoded(lines, landed_files), ok, cols, keep=("process_date", "feed_id"))


def sender_conflicts(records: DataFrame) -> DataFrame:
    """Persons delivered by two or more feeds for one date with differing values."""
    from lakeload.functions.numbers import id_number

    r = records.select(id_number("id_persona").alias("idn"), "process_date", "feed_id",
                       F.struct("nombre", "dni", "fecha_nac").alias("v")).filter(F.col("idn").isNotNull())
    g = r.groupBy("idn", "process_date").agg(F.count_distinct("feed_id").alias("n_feeds"),
                                             F.count_distinct("v").alias("n_versions"))
    return g.filter("n_feeds >= 2 AND n_versions >= 2").select(
        F.col("idn").alias("id_persona"), "process_date", "n_feeds", "n_versions")


def snapshot_missing_ids(personas: DataFrame, snapshot_records: DataFrame) -> DataFrame:
    """Person id numbers stored in the raw table but absent from a full snapshot."""
    from lakeload.functions.numbers import id_number

    stored = personas.select(id_number("id_persona").alias("id_persona")).filter("id_persona IS NOT NULL").distinct()
    snap = snapshot_records.select(id_number("id_persona").alias("id_persona")).filter("id_persona IS NOT NULL")
    return stored.join(snap, "id_persona", "left_anti")


def last_delivery_of(landed_files: DataFrame, path: str) -> DataFrame:
    """The last delivery of one path (``file_id``)."""
    lf = landed_files.filter(F.col("path") == path)
    return latest_deliveries(lf).filter("is_last").select("file_id")


# Reference SQL (DuckDB dialect) for the reports that need no file content.
_PROCESS_DATE_SQL = "substr(l.path, strpos(f.path_template, 'YYYYMMDD'), 8)"
_VALID_SQL = f"strftime(try_strptime({_PROCESS_DATE_SQL}, '%Y%m%d'), '%Y%m%d') = {_PROCESS_DATE_SQL}"

MISSING_DELIVERIES_SQL = f"""
WITH days AS (
  SELECT strftime(d, '%Y%m%d') AS process_date
  FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
), got AS (
  SELECT DISTINCT l.feed_id, {_PROCESS_DATE_SQL} AS process_date
  FROM landed_files l JOIN feeds f USING (feed_id) WHERE {_VALID_SQL}
)
SELECT f.feed_id, days.process_date FROM feeds f, days
WHERE NOT EXISTS (SELECT 1 FROM got g WHERE g.feed_id = f.feed_id AND g.process_date = days.process_date)
"""

LATE_DELIVERIES_SQL = f"""
SELECT l.file_id, l.feed_id, {_PROCESS_DATE_SQL} AS process_date, l.landed_at,
       CAST(date_diff('day', strptime({_PROCESS_DATE_SQL}, '%Y%m%d')::DATE, l.landed_at::DATE) AS INTEGER) AS lag_days
FROM landed_files l JOIN feeds f USING (feed_id)
WHERE {_VALID_SQL}
  AND date_diff('day', strptime({_PROCESS_DATE_SQL}, '%Y%m%d')::DATE, l.landed_at::DATE) > 1
"""
