"""Steps whose work for each task, or for each line, must not grow with the lake."""

from pyspark.sql import functions as F

from lakeload.operators import delta
from lakeload.operators.charsets import decode_lines, detect_charsets
from lakeload.operators.records import clean_lines, first_nonempty_lines, first_nonempty_numbers
from lakeload.operators.sinks import append


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_first_line_after_many_blank_ones(spark):
    text = spark.range(1, 61).selectExpr("id % 2 AS file_id", "id AS line_no", "if(id > 50 OR id = 2, concat('x', id), '') AS text")
    got = first_nonempty_lines(clean_lines(text)).collect()
    assert sorted((r.file_id, r.first_line_no, r.first_line) for r in got) == [(0, 2, "x2"), (1, 51, "x51")]


def test_late_lines_are_decoded_only_for_files_without_early_text(spark):
    made_up = [(1, 1, b"\xef\xbb\xbf\r"), (1, 2, b"\xc3\xb1"), (2, 1, b"\xff\xfe\r\x00"), (2, 2, b"a\x00b\x00"), (3, 1, b"\r")]
    made_up += [(4, n, b"") for n in range(1, 30)] + [(4, 30, b"late text")]
    lines = spark.createDataFrame(made_up, "file_id long, line_no long, raw binary")
    found = first_nonempty_numbers(clean_lines(decode_lines(lines, detect_charsets(lines))))
    assert sorted((r.file_id, r.first_line_no) for r in found.collect()) == [(1, 2), (2, 2), (4, 30)]
    late = plan(found).split("\n+- ")[-1]
    assert late.index("generate") < late.index("join leftanti")


def test_a_large_date_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delta, "ROWS_TOGETHER", 100)
    spark.sql(f"CREATE TABLE large_date (a STRING, d STRING) USING parquet PARTITIONED BY (d) LOCATION '{tmp_path}/large_date'")
    rows = spark.range(4000).selectExpr("'same' AS a", "if(id % 10 = 0, '20240102', '20240101') AS d")
    report = append(rows, "large_date", "d", ["20240101", "20240102"], n_rows=4000)
    assert {r.process_date: r.rows_inserted for r in report.collect()} == {"20240101": 3600, "20240102": 400}
    files = spark.table("large_date").groupBy(F.col("_metadata.file_path")).count().collect()
    spark.sql("DROP TABLE large_date")
    assert len(files) > 20 and max(r["count"] for r in files) < 400


def test_shuffle_partitions_that_are_merged_do_not_count_as_tasks(spark, monkeypatch):
    monkeypatch.setattr(delta, "ROWS_TOGETHER", 10)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", 100_000)
        tasks = spark.sparkContext.defaultParallelism + 1
        assert delta.tasks_for(spark, 10 * tasks) == tasks
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_larger_loads_use_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(delta, "ROWS_TOGETHER", 10)
    tasks = delta.tasks_for(spark, 300)
    assert tasks == 30 and delta.tasks_for(spark, 20) is None
    rows = spark.range(200).select(F.when(F.col("id") % 7 > 0, F.col("id") % 50).cast("string").alias("a"), (F.col("id") % 2).cast("string").alias("b"), (F.col("id") % 3).alias("ord"))
    stored = spark.createDataFrame([("1", "1"), (None, "0")], "a string, b string")
    for sentinel in (None, "null"):
        usual, dealt = (delta.first_seen(rows, stored, ["a", "b"], "ord", sentinel, t) for t in (None, tasks))
        assert sorted(map(str, usual.collect())) == sorted(map(str, dealt.collect())) != []
        assert "], 30" in plan(dealt) and "], 30" not in plan(usual)
