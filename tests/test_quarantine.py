"""Quarantined rows can be read back from the folder that the caller names."""

from lakeload import jobs


def test_quarantined_lines_keep_their_bytes(spark, lake, tmp_path):
    folder = str(tmp_path / "lines")
    found = jobs.field_count_mismatch(spark, lake, folder)
    kept = spark.read.parquet(folder)
    stored = spark.read.parquet(f"{lake}/file_lines.parquet").select("file_id", "line_no", "raw")
    assert kept.count() == found.count() > 0
    assert kept.select("file_id", "line_no", "raw").exceptAll(stored).isEmpty()


def test_rows_that_fail_to_convert_are_kept(spark, lake, tmp_path):
    folder = str(tmp_path / "rows")
    report = jobs.conformance_failures(spark, lake, folder)
    assert spark.read.parquet(folder).count() == report.agg({"n_failures": "sum"}).first()[0] > 0
