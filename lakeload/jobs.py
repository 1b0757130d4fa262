"""Ready-to-run reports over a lake folder.

Each job takes the session and the folder holding the lake's tables (one
Parquet dataset per table: ``feeds``, ``landed_files``, ``file_lines``,
``catalog_columns``, ``raw_personas``, ``raw_domicilios``, ``line_labels``)
and returns a lazy DataFrame.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.operators import charsets as cs
from lakeload.plans import addresses, curated, feed_settings, id_summaries, landing_reports as lr, missing_ids, person_history, persons, pseudonyms, repair
from lakeload.workspace import materialise, shared_folder
from lakeload.operators.files_out import read_files, write_lines
from lakeload.operators.records import read_records
from lakeload.sources.catalog import schema_from_columns
from lakeload.sources.lake import lake_table
from lakeload.sources.landing import deliveries

SNAPSHOT_PATH = "/landing/personas/padron/personas_full_20240131.txt"
DIFF_OLD, DIFF_NEW = "20240109", "20240110"


def _raw(spark, d):
    return {"raw_personas": lake_table(spark, d, "raw_personas"),
            "raw_domicilios": lake_table(spark, d, "raw_domicilios")}


def _landing(spark, d):
    return (lake_table(spark, d, "file_lines"), lake_table(spark, d, "feeds"),
            lake_table(spark, d, "landed_files"), lake_table(spark, d, "catalog_columns"))


# Raw-zone reports
def partition_row_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return persons.partition_row_counts(_raw(spark, lake_dir))


def approx_distinct_ids_per_date(spark: SparkSession, lake_dir: str) -> DataFrame:
    return persons.approx_distinct_ids(_raw(spark, lake_dir))


def null_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    return persons.null_profile(_raw(spark, lake_dir))


def duplicate_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    return persons.duplicate_rows(lake_table(spark, lake_dir, "raw_personas"))


def dni_conflicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return persons.dni_conflicts(lake_table(spark, lake_dir, "raw_personas"))


def padded_id_variants(spark: SparkSession, lake_dir: str) -> DataFrame:
    return persons.padded_id_variants(list(_raw(spark, lake_dir).values()))


def latest_person_record(spark: SparkSession, lake_dir: str) -> DataFrame:
    return persons.latest_person_record(lake_table(spark, lake_dir, "raw_personas"))


def person_value_spans(spark: SparkSession, lake_dir: str) -> DataFrame:
    return persons.person_value_spans(lake_table(spark, lake_dir, "raw_personas"))


def reverted_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    return persons.reverted_changes(lake_table(spark, lake_dir, "raw_personas"))


def partition_diff(spark: SparkSession, lake_dir: str) -> DataFrame:
    return persons.partition_diff(lake_table(spark, lake_dir, "raw_personas"), DIFF_OLD, DIFF_NEW)


def running_distinct_ids(spark: SparkSession, lake_dir: str) -> DataFrame:
    return persons.running_distinct_ids(lake_table(spark, lake_dir, "raw_personas"))


def ids_by_table_presence(spark: SparkSession, lake_dir: str) -> DataFrame:
    r = _raw(spark, lake_dir)
    return persons.ids_by_table_presence(r["raw_personas"], r["raw_domicilios"])


def approx_frequent_dni(spark: SparkSession, lake_dir: str) -> DataFrame:
    return persons.approx_frequent_values(lake_table(spark, lake_dir, "raw_personas"), "dni", 0.01)


def persons_with_address(spark: SparkSession, lake_dir: str) -> DataFrame:
    r = _raw(spark, lake_dir)
    return addresses.persons_with_address(r["raw_personas"], r["raw_domicilios"])


def consolidate_persons(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the best record of every person, from the raw table and the older curated one."""
    tables = (lake_table(spark, lake_dir, t) for t in ("raw_personas", "cur_personas_history"))
    return materialise(person_history.consolidated_persons(*tables), "consolidated-persons")


def person_address_timeline(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write the history of persons and their addresses."""
    r = _raw(spark, lake_dir)
    return materialise(person_history.person_address_timeline(r["raw_personas"], r["raw_domicilios"]), "person-timeline")


def address_asof_person(spark: SparkSession, lake_dir: str) -> DataFrame:
    r = _raw(spark, lake_dir)
    return addresses.address_asof_person(r["raw_personas"], r["raw_domicilios"])


def orphan_addresses(spark: SparkSession, lake_dir: str) -> DataFrame:
    r = _raw(spark, lake_dir)
    return addresses.orphan_addresses(r["raw_personas"], r["raw_domicilios"])


def town_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    return addresses.town_rollup(lake_table(spark, lake_dir, "raw_domicilios"))


def top_towns(spark: SparkSession, lake_dir: str) -> DataFrame:
    return addresses.top_towns(lake_table(spark, lake_dir, "raw_domicilios"))


def address_moves(spark: SparkSession, lake_dir: str) -> DataFrame:
    return addresses.address_moves(lake_table(spark, lake_dir, "raw_domicilios"))


def _store(df: DataFrame, label: str, folder: str | None) -> DataFrame:
    """Write rows to the new ``folder``, or to one in the shared folder, and read them back."""
    if folder is None:
        return materialise(df, label)
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def conformance_failures(spark: SparkSession, lake_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Raw person values that would not convert; the failing rows are written to ``quarantine_dir``."""
    quarantine, _ = curated.conformance_failures(lake_table(spark, lake_dir, "raw_personas"))
    kept = _store(quarantine, "conformance-quarantine", quarantine_dir)
    return kept.groupBy("fecha_proceso", "column_name").agg(
        F.count(F.lit(1)).alias("n_failures"), F.min("failed_value").alias("example"))


# Landing-zone reports
def detect_charsets(spark: SparkSession, lake_dir: str) -> DataFrame:
    lines, _, landed, _ = _landing(spark, lake_dir)
    return cs.detect_charsets(lines, landed).select("file_id", "charset")


def file_line_profile(spark: SparkSession, lake_dir: str) -> DataFrame:
    lines, _, landed, _ = _landing(spark, lake_dir)
    return lr.file_line_profile(lines, landed)


def field_count_mismatch(spark: SparkSession, lake_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lines with a field too few or too many; with their bytes they are written to ``quarantine_dir``."""
    lines, feeds, landed, columns = _landing(spark, lake_dir)
    return _store(lr.field_count_mismatch(lines, feeds, landed, columns), "line-quarantine", quarantine_dir).drop("raw")


def feed_header_variants(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lr.feed_header_variants(*_landing(spark, lake_dir))


def trailer_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    lines, feeds, landed, _ = _landing(spark, lake_dir)
    return lr.trailer_reconciliation(lines, feeds, landed)


def missing_deliveries(spark: SparkSession, lake_dir: str) -> DataFrame:
    _, feeds, landed, _ = _landing(spark, lake_dir)
    return lr.missing_deliveries(feeds, landed)


def late_deliveries(spark: SparkSession, lake_dir: str) -> DataFrame:
    _, feeds, landed, _ = _landing(spark, lake_dir)
    return lr.late_deliveries(feeds, landed)


def redelivered_paths(spark: SparkSession, lake_dir: str) -> DataFrame:
    lines, _, landed, _ = _landing(spark, lake_dir)
    return lr.redelivered_paths(lines, landed)


def load_validation(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lr.load_validation(*_landing(spark, lake_dir))


def infer_feed_settings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Delimiter, header flag and charset of each feed, as its files show them."""
    return feed_settings.infer_feed_settings(*_landing(spark, lake_dir))


def sender_scorecard(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lr.sender_scorecard(*_landing(spark, lake_dir))


def delivery_size_outliers(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lr.delivery_size_outliers(*_landing(spark, lake_dir))


def approx_line_length_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    lines, _, landed, _ = _landing(spark, lake_dir)
    return lr.approx_line_length_quantiles(lines, landed)


def sender_conflicts(spark: SparkSession, lake_dir: str) -> DataFrame:
    lines, feeds, landed, columns = _landing(spark, lake_dir)
    return lr.sender_conflicts(lr.accepted_records(lines, feeds, landed, columns, "personas", "raw_personas"))


def snapshot_missing_ids(spark: SparkSession, lake_dir: str) -> DataFrame:
    lines, feeds, landed, columns = _landing(spark, lake_dir)
    snap_file = lr.last_delivery_of(landed, SNAPSHOT_PATH)
    snap_lines = lines.join(F.broadcast(snap_file), "file_id", "left_semi")  # one row, so that the file is not gathered in one task
    meta = deliveries(feeds, landed.join(snap_file, "file_id", "left_semi"))
    cols = schema_from_columns(columns, "raw_personas").data_columns
    recs = read_records(lr.decoded(snap_lines, landed), meta, cols)
    return lr.snapshot_missing_ids(lake_table(spark, lake_dir, "raw_personas"), recs)


def transcode_to_utf8(spark: SparkSession, lake_dir: str, copies_dir: str | None = None) -> DataFrame:
    """Every landed line as text; UTF-8 copies of all deliveries are written to the new folder ``copies_dir``.

    A copy is named after its delivery's id and path, as a path may be delivered twice.
    """
    lines, _, landed, _ = _landing(spark, lake_dir)
    decoded = materialise(cs.decode_lines(lines, cs.detect_charsets(lines, landed)).select("file_id", "line_no", "text"), "utf8-lines")
    names = landed.select("file_id", F.concat(F.col("file_id").cast("string"), F.lit("/"), F.ltrim("path", F.lit("/"))).alias("name"))
    write_lines(decoded.select("file_id", "line_no", F.encode("text", "UTF-8").alias("raw")), copies_dir or _new_folder(spark, "utf8"), names)
    return decoded


# Header repair over the stored landing zone
def _last_deliveries(spark, lake_dir, entity=None):
    from lakeload.sources.landing import latest_deliveries

    lines, feeds, landed, columns = _landing(spark, lake_dir)
    if entity is not None:
        feeds = feeds.filter(F.col("entity") == entity)
    dl = deliveries(feeds, landed).filter(F.col("feed_id").isNotNull() & F.col("entity").isNotNull())
    last = latest_deliveries(landed).filter("is_last").select("file_id")
    files = dl.join(last, "file_id", "left_semi")
    scoped = lines.join(F.broadcast(files.select("file_id")), "file_id", "left_semi")
    return scoped, files, cs.detect_charsets(scoped, files), columns


def _new_folder(spark, label):
    return f"{shared_folder(spark)}/lakeload/{label}-{uuid.uuid4().hex}"


def _repair(spark, lake_dir, match, out_dir=None):
    lines, files, charsets, columns = _last_deliveries(spark, lake_dir)
    return repair.repair_headers(lines, files, charsets, columns, out_dir or _new_folder(spark, "repaired"), match)


def repair_headers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Repair every landed file (substring rule) into a new folder; its lines."""
    return _repair(spark, lake_dir, "contains").lines


def repair_headers_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Repair every landed file and return the bytes of each file written, decompressed."""
    folder = _new_folder(spark, "repaired")
    _repair(spark, lake_dir, "contains", folder)
    return read_files(spark, folder).withColumnRenamed("name", "path")


def repair_headers_token(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Repair every landed file with the whole-word rule; its lines."""
    return _repair(spark, lake_dir, "token").lines


def header_lines_dropped(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Lines the substring header rule removes, with the name that matched."""
    from lakeload.plans.repair import repair_lines

    lines, files, charsets, columns = _last_deliveries(spark, lake_dir)
    return repair_lines(lines, files, charsets, columns, "contains").dropped


# Ad hoc queries over the raw zone
PREVIEW_SQL = """
SELECT id_persona, nombre, dni, fecha_nac, fecha_proceso FROM {table}
ORDER BY fecha_proceso DESC, id_persona ASC NULLS LAST, nombre ASC NULLS LAST,
         dni ASC NULLS LAST, fecha_nac ASC NULLS LAST
"""

PREVIEW_DUCKDB_SQL = PREVIEW_SQL.format(table="raw_personas") + "LIMIT 20"


def _view(spark: SparkSession, lake_dir: str, name: str) -> str:
    view = f"{name}_{uuid.uuid4().hex[:12]}"
    lake_table(spark, lake_dir, name).createOrReplaceTempView(view)
    return view


def preview_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The first 20 rows of raw_personas, newest partition first."""
    from lakeload.plans.query import preview

    return preview(spark, PREVIEW_SQL.format(table=_view(spark, lake_dir, "raw_personas")))


def export_query_csv(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Export all of raw_personas as CSV into a new folder and read it back."""
    from lakeload.operators.sinks import read_exported_csv
    from lakeload.plans.query import export_query_csv as export

    view = _view(spark, lake_dir, "raw_personas")
    path = _new_folder(spark, "export")
    sql = f"SELECT * FROM {view}"
    options = export(spark, sql, path)
    return read_exported_csv(spark, path, spark.sql(sql).schema, options)


def identity_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Person ids grouped by shared identity numbers, however long the chain."""
    from lakeload.plans.clusters import identity_clusters as clusters

    return clusters(lake_table(spark, lake_dir, "raw_personas"))


def line_kind_classifier(spark: SparkSession, lake_dir: str, quality_dir: str | None = None) -> DataFrame:
    """Predicted kind of every landed line (data, header, blank, trailer, malformed).

    Agreement with held-out labels, in all and for each kind, is written to ``quality_dir``.
    """
    from lakeload.plans.line_kinds import classify_lines

    lines, feeds, landed, columns = _landing(spark, lake_dir)
    found = classify_lines(lines, feeds, landed, columns, lake_table(spark, lake_dir, "line_labels"))
    _store(found.quality, "line-kind-quality", quality_dir)
    return found.predictions


def recover_missing_ids(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stored person records without an id, and whom they belong to."""
    return missing_ids.recover_missing_ids(lake_table(spark, lake_dir, "raw_personas"))


def export_pseudonymised(spark: SparkSession, lake_dir: str, secret: str = "registro-2024") -> DataFrame:
    """Export the current persons under pseudonyms into a new folder and read it back."""
    from lakeload.operators.sinks import read_exported_csv

    path = _new_folder(spark, "pseudonyms")
    raw = _raw(spark, lake_dir)
    options = pseudonyms.export_pseudonymised(raw["raw_personas"], raw["raw_domicilios"], secret, path)
    schema = StructType.fromDDL("pseudonym string, birth_year int, localidad string")
    return read_exported_csv(spark, path, schema, options)


def active_persons(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct persons received in the 7 and 30 days up to each date, from stored summaries."""
    folder = _new_folder(spark, "id-summaries")
    id_summaries.summarise_dates(_raw(spark, lake_dir), folder)
    return id_summaries.active_ids(spark, folder, [7, 30])
