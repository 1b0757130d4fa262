"""Loads that find each column through the file's header.

Senders reorder columns and misspell their names. Here the words of a file's header go
one to one to the table's data columns with the least sum of edit distances, whatever
their case. A header stays in doubt, and its file is listed instead of loaded, if

* it has more or fewer words than the table has data columns, or there is none;
* several assignments have the least sum (a word given twice, for example);
* a word is further from its column's name than a third of the name's length.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.assignment import least_cost_assignment
from lakeload.functions.fields import split_fields
from lakeload.operators.charsets import decode_lines
from lakeload.operators.records import clean_lines, data_lines, first_nonempty_lines
from lakeload.plans.landing_loads import dated_files
from lakeload.plans.loads import LoadResult, load_records
from lakeload.sources.catalog import table_schema
from lakeload.sources.files import read_landed
from lakeload.workspace import materialise


@dataclass
class HeaderLoad:
    result: LoadResult
    doubtful: DataFrame  # path, process_date, header, doubt


def match_words(distances: list[list[int]] | None, lengths: list[int]) -> tuple[list[int] | None, str | None]:
    """The place of each column's word in the header, or why the header is in doubt.

    ``distances`` holds, for each column, its name's distance to every word.
    """
    if distances is None:
        return None, "no header"
    if len(distances[0]) != len(distances):
        return None, "number of words"
    places, only = least_cost_assignment(distances)
    if not only:
        return None, "several assignments"
    if any(3 * row[place] > length for row, place, length in zip(distances, places, lengths)):
        return None, "unlike the columns"
    return places, None


def bind_headers(cleaned: DataFrame, files: DataFrame, columns: list[str]) -> DataFrame:
    """``files`` with ``header``, the ``places`` of ``columns`` in it, and ``doubt``.

    ``cleaned`` comes from ``operators.records.clean_lines``. Only each file's first
    non-empty line is compared, so this works on one row per file.
    """
    words = F.transform(split_fields(F.col("first_line"), F.col("delimiter")), lambda w: F.lower(F.coalesce(w, F.lit(""))))
    distances = F.array(*[F.transform(words, lambda w: F.levenshtein(w, F.lit(c.lower()))) for c in columns])
    match = F.udf(lambda distances, lengths: match_words(distances, lengths), "places array<int>, doubt string")
    found = match(F.when(F.col("first_line").isNotNull(), distances), F.array(*[F.lit(len(c)) for c in columns]))
    return files.join(first_nonempty_lines(cleaned), "file_id", "left").withColumn("found", found).select(
        *files.columns, F.col("first_line").alias("header"), "found.places", "found.doubt")


def load_files_by_header(spark: SparkSession, template: str, dates: list[str], table: str, delimiter: str = "|",
                         keys: str | list[str] | None = None, null_sentinel: str | None = None) -> HeaderLoad:
    """Load one file for each process date into ``table``, its columns bound by header.

    ``template``, ``dates`` and ``keys`` are those of ``load_dated_files``. Dates whose
    file is in doubt are reported with no rows; all doubtful files are in ``doubtful``.
    """
    files = dated_files(spark, template, dates, delimiter, has_header=True)
    lines, charsets = read_landed(spark, files)
    cleaned = clean_lines(decode_lines(lines, charsets))
    columns = table_schema(spark, table).data_columns
    bound = materialise(bind_headers(cleaned, files, columns), "headers")
    clear = bound.filter("doubt IS NULL").select("file_id", "process_date", "delimiter", "has_header", "places")
    fields = split_fields(F.col("line"), F.col("delimiter"))
    records = data_lines(cleaned, clear).select(
        *[F.get(fields, F.get("places", i)).alias(c) for i, c in enumerate(columns)], "process_date")
    return HeaderLoad(load_records(spark, records, table, dates, keys, null_sentinel),
                      bound.filter("doubt IS NOT NULL").select("path", "process_date", "header", "doubt"))
