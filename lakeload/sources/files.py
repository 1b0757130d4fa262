"""Reading landed files as numbered lines of raw bytes.

Landed files are plain or gzip-compressed delimited text in one of several
charsets. Before a charset is known, a file can only be handled as bytes, so
the common currency of the library is a *lines* DataFrame::

    (file_id BIGINT, line_no BIGINT, raw BINARY)

with ``line_no`` counting from 1 and ``raw`` the line's bytes without its
line terminator. This module builds it from files with Spark's text source,
which splits files across tasks, decompresses by suffix and passes bytes
through untouched.

Line numbers are computed without ordering a whole file in one task: each
input split counts its lines, a prefix sum over the (small) table of splits
gives each split's first line number, and each line adds its position inside
its split. A file of any size is therefore numbered by as many tasks as it
has splits. (Gzip files cannot be split and are read by one task each.)
"""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.workspace import materialise

NEWLINE = "\n"
# UTF-16LE newline: 0A 00. Given as text, the reader encodes it as those bytes.
NEWLINE_UTF16LE = "\n\u0000"


def _local_uri_to_path(uri):
    # URI escapes are decoded; a literal "+" is kept (form decoding would
    # turn it into a space).
    no_scheme = F.regexp_replace(uri, r"^file:(//)?", "")
    return F.url_decode(F.replace(no_scheme, F.lit("+"), F.lit("%2B")))


def resolved_location(spark: SparkSession, location: str) -> str:
    """A folder as scanned files name it: with its store's scheme and host, or a
    plain path if it is local, and without a slash at the end."""
    if not location:
        return ""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return re.sub(r"^file:(//)?(?=/)", "", full).rstrip("/")


def scan_lines(spark: SparkSession, paths: list[str], line_sep: str = NEWLINE) -> DataFrame:
    """Lines of the given files, not numbered yet: ``(path, block_start, row_id, raw)``."""
    return (
        spark.read.option("lineSep", line_sep)
        .text(paths)
        .select(
            _local_uri_to_path(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").cast("binary").alias("raw"),
        )
    )


def read_lines(spark: SparkSession, paths: list[str], line_sep: str = NEWLINE) -> DataFrame:
    """Lines of the given files: ``(path, line_no, raw)``.

    ``path`` is the file's location as given (local paths are matched without
    their ``file:`` scheme). Bytes are kept exactly; only the separator is
    removed. A file that ends with a separator yields no extra empty line.
    Empty files yield no rows.
    """
    if not paths:
        return spark.createDataFrame([], "path string, line_no bigint, raw binary")
    return number_within_splits(scan_lines(spark, paths, line_sep))


def number_within_splits(scanned: DataFrame, key: str = "path", store: bool = False) -> DataFrame:
    """Turn ``(key, block_start, row_id, raw)`` into ``(key, line_no, raw)``.

    ``row_id`` must increase by one per row inside a split, as
    ``monotonically_increasing_id`` does when taken right after the scan. With
    ``store`` the splits are counted once, however often the lines are read.
    """
    splits = scanned.groupBy(key, "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy(key).orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        key, "block_start", "first_row_id",
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("lines_before"),
    )
    if store:
        splits = materialise(splits, "splits")
    # One row per split goes to the lines, which stay in the tasks that read them.
    return scanned.join(F.broadcast(splits), [key, "block_start"]).select(
        key,
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "raw",
    )



def read_landed(spark: SparkSession, files: DataFrame, root: str = "") -> tuple[DataFrame, DataFrame]:
    """Lines and charsets of landed files stored under ``root``.

    ``files`` gives ``file_id`` and ``path`` (the landing path, appended to
    ``root``, which may be in any store that Spark reads). Returns ``(lines, charsets)``: ``(file_id, line_no, raw)`` and
    ``(file_id, charset, big_endian)``.

    Files are first read with a one-byte newline, which is exact for every
    charset but UTF-16. Charsets are detected from those lines; the few UTF-16
    files are then read again with the two-byte UTF-16 newline. Only the list
    of file paths (metadata, one row per file) reaches the driver, and it is
    broadcast back to name the lines of each path.
    """
    from lakeload.operators.charsets import detect_charsets

    located = files.select("file_id", F.concat(F.lit(resolved_location(spark, root)), F.col("path")).alias("path"))
    by_path = located.collect()
    paths = sorted({r.path for r in by_path})
    by_path = spark.createDataFrame(by_path, "file_id long, path string")

    def stored(group: list[str], sep: str) -> DataFrame:
        # Decompress and split every file once; later stages read this copy.
        scanned = scan_lines(spark, group, sep).join(F.broadcast(by_path), "path").drop("path")
        return number_within_splits(materialise(scanned, "lines"), "file_id", store=True)

    if not paths:
        lines8 = spark.createDataFrame([], "file_id bigint, line_no bigint, raw binary")
    else:
        lines8 = stored(paths, NEWLINE)
    charsets = materialise(detect_charsets(lines8, by_path), "charsets")
    utf16 = charsets.filter(F.col("charset") == "UTF-16").join(by_path, "file_id")
    utf16_rows = utf16.select("file_id", "path", "big_endian").collect()
    le = [r.path for r in utf16_rows if not r.big_endian]
    be = [r.path for r in utf16_rows if r.big_endian]
    lines = lines8.join(F.broadcast(utf16.select("file_id")), "file_id", "left_anti") if utf16_rows else lines8
    for group, sep in ((le, NEWLINE_UTF16LE), (be, "\u0000\n")):
        if group:
            lines = lines.unionByName(stored(group, sep))
    return lines, charsets
