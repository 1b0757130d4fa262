"""Roots in every spelling and delimiters beyond the usual ones, on made-up files."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeload.functions.fields import split_fields
from lakeload.sources.files import read_landed


def test_roots_with_slash_or_scheme_give_the_same_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a+b c.txt").write_bytes(b"1^x\n2^y\n")
    files = spark.createDataFrame([(7, "/in/a+b c.txt")], "file_id long, path string")
    for root in (f"{tmp_path}", f"{tmp_path}/", f"file:{tmp_path}", f"file://{tmp_path}/"):
        lines, _ = read_landed(spark, files, root)
        assert sorted((r.file_id, r.line_no, bytes(r.raw)) for r in lines.collect()) == [(7, 1, b"1^x"), (7, 2, b"2^y")]
    with pytest.raises(AnalysisException):
        read_landed(spark, files.withColumn("path", F.lit("/in/missing.txt")), str(tmp_path))


@pytest.mark.parametrize("delimiter", list("^|,;\t#.]\\-~ ") + ["¦"])
def test_any_delimiter(spark, delimiter):
    line = f'a{delimiter}"b{delimiter}""c"{delimiter}{delimiter}d'
    row = spark.createDataFrame([(line, delimiter)], "line string, d string").select(
        split_fields(F.col("line"), F.col("d")).alias("by_column"), split_fields(F.col("line"), delimiter).alias("by_value")).first()
    assert row.by_column == row.by_value == ["a", f'b{delimiter}"c', None, "d"]
