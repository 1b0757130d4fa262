"""The reading rule: from decoded lines to records of a target table.

* a line's final carriage return is dropped and empty lines are skipped;
* when the feed promises a header, the first non-empty line is skipped;
* the rest is split on the feed's delimiter (double quotes may enclose it);
* fields bind by position to the target's data columns: missing trailing
  fields are NULL and surplus ones are dropped; an empty field is NULL and
  text is otherwise kept exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.charset import strip_cr
from lakeload.functions.fields import split_fields

OPENING = 20
# Bytes that a line without text may have: a byte-order mark and a carriage return.
MARKS = 4


def clean_lines(decoded: DataFrame) -> DataFrame:
    """Decoded lines with ``line`` (no final CR) and ``is_empty``.

    The text passes through a generator, so that filters and splits use it as it is
    and do not decode the line anew. Longer lines are known to hold text by their bytes,
    so filters that only ask for that come before the decoding.
    """
    line = strip_cr(F.col("text"))
    is_empty = line == ""
    if "raw" in decoded.columns:
        is_empty = F.when(F.octet_length("raw") > MARKS, F.lit(False)).otherwise(is_empty)
    return decoded.withColumn("is_empty", is_empty).select(*decoded.columns, F.explode(F.array(line)).alias("line"), "is_empty")


def _of_first_nonempty(lines: DataFrame, key: str, value: Column) -> DataFrame:
    """``value``, an aggregate, over the opening lines of each file, or over the others where those are all empty.

    So only a few lines of most files are decoded and put in order.
    """
    filled = lines.filter(~F.col("is_empty"))
    near = filled.filter(F.col("line_no") <= OPENING).groupBy(key).agg(value)
    far = filled.filter(F.col("line_no") > OPENING).join(F.broadcast(near.select(key)), key, "left_anti").groupBy(key).agg(value)
    return near.unionByName(far)


def first_nonempty_lines(lines: DataFrame, key: str = "file_id") -> DataFrame:
    """``(key, first_line_no, first_line)``: each file's first non-empty line."""
    first = F.min_by(F.struct("line_no", "line"), "line_no").alias("f")
    return _of_first_nonempty(lines, key, first).select(
        key, F.col("f.line_no").alias("first_line_no"), F.col("f.line").alias("first_line"))


def first_nonempty_numbers(lines: DataFrame, key: str = "file_id") -> DataFrame:
    """``(key, first_line_no)`` of the same lines, without carrying their text."""
    return _of_first_nonempty(lines, key, F.min("line_no").alias("first_line_no"))


def data_lines(lines: DataFrame, files: DataFrame, key: str = "file_id") -> DataFrame:
    """Non-empty lines that carry records, with the file's ``delimiter``.

    ``lines`` comes from ``clean_lines``; ``files`` gives ``key``,
    ``delimiter`` and ``has_header`` per file. What is known of each file goes to
    its lines, so that a large file does not gather in one task.
    """
    firsts = first_nonempty_numbers(lines, key)
    df = lines.filter(~F.col("is_empty")).join(F.broadcast(files), key).join(F.broadcast(firsts), key, "left")
    is_header = F.col("has_header") & (F.col("line_no") == F.col("first_line_no"))
    return df.filter(~is_header)


def read_records(lines: DataFrame, files: DataFrame, columns: list[str], key: str = "file_id",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of ``columns`` (all text) from cleaned lines, one per data line.

    Output: ``key``, ``line_no``, the ``keep`` columns of ``files`` and one
    string column per name in ``columns``.
    """
    meta = files.select(key, "delimiter", "has_header", *keep)
    df = data_lines(lines, meta, key)
    fields = split_fields(F.col("line"), F.col("delimiter"))
    return df.select(
        key, "line_no", *keep,
        *[F.get(fields, i).alias(c) for i, c in enumerate(columns)],
    )
