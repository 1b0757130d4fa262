"""Charset detection and decoding of landed files.

Rule, first match wins, judged on the file's content (its lines, each
followed by a newline):

1. UTF-16      the content starts with the bytes FF FE or FE FF;
2. US-ASCII    every byte is below 0x80 (an empty file included);
3. UTF-8       the whole content is valid UTF-8 (a leading EF BB BF allowed);
4. ISO-8859-1  anything else.

Detection is one aggregation over the lines, grouped by file and combined
map-side, so a large file costs one partial aggregate per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.charset import (
    ASCII, BOM_UTF16BE, BOM_UTF16LE, LATIN1, UTF16, UTF8,
    decode_raw, is_ascii, starts_with_bytes, strip_bom,
)


def detect_charsets(lines: DataFrame, files: DataFrame | None = None, key: str = "file_id") -> DataFrame:
    """``(key, charset, big_endian)`` for every file.

    ``lines`` is a lines DataFrame (``key, line_no, raw``). ``files``, when
    given, lists every file (``key`` column) so that files without lines are
    reported too (as US-ASCII).
    """
    # Only booleans are aggregated: bytes would make Spark sort all lines first.
    first_line = F.col("line_no") == 1
    per_file = lines.groupBy(key).agg(
        F.bool_or(first_line & starts_with_bytes(F.col("raw"), BOM_UTF16LE)).alias("little"),
        F.bool_or(first_line & starts_with_bytes(F.col("raw"), BOM_UTF16BE)).alias("big"),
        F.bool_and(is_ascii(F.col("raw"))).alias("ascii"),
        F.bool_and(F.is_valid_utf8("raw")).alias("utf8"),
    )
    if files is not None:
        per_file = files.select(key).distinct().join(per_file, key, "left")
    charset = (
        F.when(F.col("little") | F.col("big"), F.lit(UTF16))
        .when(F.coalesce(F.col("ascii"), F.lit(True)), F.lit(ASCII))
        .when(F.col("utf8"), F.lit(UTF8))
        .otherwise(F.lit(LATIN1))
    )
    return per_file.select(
        key, charset.alias("charset"),
        F.coalesce("big", F.lit(False)).alias("big_endian"),
    )


def decode_lines(lines: DataFrame, charsets: DataFrame, key: str = "file_id") -> DataFrame:
    """Lines with their text: ``lines`` columns plus ``charset`` and ``text``.

    ``text`` is ``raw`` decoded with the file's charset, without the
    byte-order mark that may open line 1. Everything else, a final carriage
    return included, is kept. Charsets, one row per file, go to the lines: a file
    of any size stays spread over the tasks that read it.
    """
    df = lines.join(F.broadcast(charsets), key)
    no_bom = strip_bom(F.col("raw"), F.col("charset"), F.col("line_no") == 1)
    return df.withColumn("text", decode_raw(no_bom, F.col("charset"), F.col("big_endian")))
