"""Loading an entity's landed files from a landing root.

This is the everyday job of the raw zone: take every delivery of the feeds
of one entity, keep the deliveries a load may read (``operators.validation``),
decode them and append their records to the feeds' target table, in full or
incrementally.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.dates import validate_process_dates
from lakeload.operators.charsets import decode_lines
from lakeload.operators.records import clean_lines
from lakeload.operators.validation import validate_deliveries
from lakeload.plans.loads import LoadResult, load_files
from lakeload.sources.files import read_landed, resolved_location
from lakeload.sources.landing import DATE_TOKEN, deliveries, latest_deliveries
from lakeload.workspace import materialise


@dataclass
class LandedLoad:
    result: LoadResult
    verdicts: DataFrame  # file_id, path, process_date, status, reason


def landed_files_of(feeds: DataFrame, landed_files: DataFrame, entity: str) -> DataFrame:
    """Deliveries of the feeds of ``entity`` with their promises."""
    return deliveries(feeds.filter(F.col("entity") == entity), landed_files).filter(
        F.col("entity") == entity
    )


def check_landed(spark: SparkSession, root: str, feeds: DataFrame, landed_files: DataFrame,
                 columns: DataFrame, entity: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Read and validate the files an entity's feeds hold under ``root``.

    Returns ``(deliveries, lines, charsets, verdicts)``. Only the last
    delivery of each path exists on disk; earlier ones are rejected as
    overwritten without being read.
    """
    dl = landed_files_of(feeds, landed_files, entity)
    last = latest_deliveries(dl.select("file_id", "path", "landed_at")).filter("is_last")
    on_disk = dl.join(last.select("file_id"), "file_id", "left_semi")
    lines, charsets = read_landed(spark, on_disk.select("file_id", "path"), root)
    cleaned = clean_lines(decode_lines(lines, charsets))
    verdicts = validate_deliveries(dl, cleaned, columns)
    return dl, lines, charsets, verdicts


def load_landed(spark: SparkSession, root: str, feeds: DataFrame, landed_files: DataFrame,
                columns: DataFrame, entity: str, table: str, keys: str | list[str] | None = None,
                descending: bool = False, null_sentinel: str | None = None,
                until: str | None = None, report_name: str | None = None) -> LandedLoad:
    """Load every accepted delivery of ``entity`` under ``root`` into ``table``.

    Process dates run ascending (or ``descending``); with ``keys`` each date
    inserts only records whose key neither the table nor an earlier date holds.
    ``until`` stops after that process date. Rerunning an incremental load
    resumes it: dates already committed add nothing.
    """
    dl, lines, charsets, verdicts = check_landed(spark, root, feeds, landed_files, columns, entity)
    verdicts = materialise(verdicts, "verdicts")
    accepted = dl.join(verdicts.filter(F.col("status") == "accepted").select("file_id"), "file_id")
    dates = sorted((r[0] for r in accepted.select("process_date").distinct().collect()), reverse=descending)
    if until is not None:
        dates = [d for d in dates if d <= until]
    result = load_files(spark, lines, accepted, table, dates, keys, null_sentinel, charsets, verdicts,
                        report_name=report_name)
    return LandedLoad(result=result, verdicts=verdicts)


def dated_files(spark: SparkSession, template: str, dates: list[str], delimiter: str, has_header: bool) -> DataFrame:
    """One file for each process date, at ``template`` with the date in place of ``YYYYMMDD``."""
    if DATE_TOKEN not in template:
        raise ValueError(f"{template!r} has no {DATE_TOKEN} for the process date")
    location = resolved_location(spark, template)
    return spark.createDataFrame(
        [(i, location.replace(DATE_TOKEN, d), d, delimiter, has_header) for i, d in enumerate(validate_process_dates(dates))],
        "file_id long, path string, process_date string, delimiter string, has_header boolean")


def load_dated_files(spark: SparkSession, template: str, dates: list[str], table: str, delimiter: str = "|",
                     has_header: bool = False, keys: str | list[str] | None = None,
                     null_sentinel: str | None = None) -> LoadResult:
    """Load one file for each process date into ``table``, without any landing tables.

    ``template`` is a file's location in any store that Spark reads, with
    ``YYYYMMDD`` where the date stands; a name ending in ``.gz`` is
    decompressed. Dates load in the given order, which with ``keys`` decides
    the date that first receives a key. A missing file stops the load before
    anything is written.
    """
    files = dated_files(spark, template, dates, delimiter, has_header)
    lines, charsets = read_landed(spark, files)
    return load_files(spark, lines, files, table, dates, keys, null_sentinel, charsets)


def repair_then_load(spark: SparkSession, root: str, feeds: DataFrame, landed_files: DataFrame,
                     columns: DataFrame, entity: str, table: str, out_dir: str) -> LandedLoad:
    """Repair the headers of an entity's files into ``out_dir``, then load them in full.

    Every repaired file starts with the canonical header, so it is read as
    having one; its process date comes from its original path. UTF-16 files
    are not repaired and therefore not loaded.
    """
    from lakeload.operators.charsets import decode_lines as decode
    from lakeload.plans.repair import repair_headers

    dl = landed_files_of(feeds, landed_files, entity)
    last = latest_deliveries(dl.select("file_id", "path", "landed_at")).filter("is_last")
    on_disk = dl.join(last.select("file_id"), "file_id", "left_semi")
    lines, charsets = read_landed(spark, on_disk.select("file_id", "path"), root)
    rep = repair_headers(lines, on_disk, charsets, columns, out_dir)
    repaired = on_disk.join(rep.not_repaired.select("file_id"), "file_id", "left_anti")
    rlines, rcharsets = read_landed(spark, repaired.select("file_id", "path"), out_dir)
    meta = repaired.withColumn("has_header", F.lit(True))
    verdicts = materialise(
        validate_deliveries(meta, clean_lines(decode(rlines, rcharsets)), columns, check_overwritten=False),
        "verdicts")
    accepted = meta.join(verdicts.filter(F.col("status") == "accepted").select("file_id"), "file_id")
    dates = sorted(r[0] for r in accepted.select("process_date").distinct().collect())
    result = load_files(spark, rlines, accepted, table, dates, charsets=rcharsets, verdicts=verdicts)
    return LandedLoad(result=result, verdicts=verdicts)


def load_feeds_concurrently(spark: SparkSession, root: str, feeds: DataFrame, landed_files: DataFrame,
                            columns: DataFrame, entity: str, table: str, keys: str | list[str] | None = None,
                            workers: int = 4) -> LandedLoad:
    """Load all feeds of ``entity`` at the same time into ``table``.

    The feeds are dealt to ``workers`` groups. Each group's deliveries are read,
    decoded, validated and turned into records by their own Spark jobs, submitted
    from parallel threads so the scheduler runs them side by side; the number of
    jobs does not grow with that of feeds. The records are then appended in one
    batched incremental commit: concurrent writers to one table could each
    insert the same new key, a single commit cannot.
    """
    from concurrent.futures import ThreadPoolExecutor

    from lakeload.plans.loads import load_records, records_from_lines
    from lakeload.sources.catalog import table_schema

    cols = table_schema(spark, table).data_columns

    def one(group):
        dl, lines, charsets, verdicts = check_landed(
            spark, root, feeds.filter(F.pmod(F.xxhash64("feed_id"), F.lit(workers)) == group), landed_files, columns, entity)
        verdicts = materialise(verdicts, "verdicts")
        ok = dl.join(verdicts.filter(F.col("status") == "accepted").select("file_id"), "file_id")
        return materialise(records_from_lines(lines, ok, cols, charsets), "feed-records"), verdicts

    with ThreadPoolExecutor(max_workers=workers) as pool:
        parts = list(pool.map(one, range(workers)))
    records = parts[0][0]
    verdicts = parts[0][1]
    for r, v in parts[1:]:
        records, verdicts = records.unionByName(r), verdicts.unionByName(v)
    dates = sorted(r[0] for r in records.select("process_date").distinct().collect())
    result = load_records(spark, records, table, dates, keys, n_rows=records.count())
    return LandedLoad(result=result, verdicts=verdicts)
