"""Loads from a path template, and continuous loads that fail midway, on made-up files."""

import gzip
import uuid
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from lakeload.operators.charsets import detect_charsets
from lakeload.plans.landing_loads import load_dated_files
from lakeload.streaming import landing


@pytest.fixture
def people(spark, tmp_path):
    name = f"people_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (id STRING, name STRING, day STRING) USING parquet PARTITIONED BY (day) LOCATION '{tmp_path}/table'")
    yield name
    spark.sql(f"DROP TABLE {name}")


def rows(spark, table):
    return sorted(map(tuple, spark.table(table).collect()))


def test_dates_load_in_the_order_given(spark, tmp_path, people):
    for day, text in (("20240101", "id^name\n1^Ana\n2^Íñigo\n"), ("20240102", "id^name\n2^Bo\n3^Cy\n"), ("20240103", "id^name\n3^Di\n")):
        (tmp_path / f"people_{day}.txt").write_bytes(text.encode("latin-1"))
        (tmp_path / f"people_{day}.txt.gz").write_bytes(gzip.compress(text.encode("latin-1")))
    days = ["20240103", "20240101", "20240102"]
    with pytest.raises(AnalysisException):
        load_dated_files(spark, f"{tmp_path}/people_YYYYMMDD.txt", [*days, "20240104"], people, "^", True)
    assert rows(spark, people) == []
    load_dated_files(spark, f"file://{tmp_path}/people_YYYYMMDD.txt", days, people, "^", True, keys=["id"])
    assert rows(spark, people) == [("1", "Ana", "20240101"), ("2", "Íñigo", "20240101"), ("3", "Di", "20240103")]
    load_dated_files(spark, f"{tmp_path}/people_YYYYMMDD.txt.gz", days, people, "^", True)
    assert spark.table(people).count() == 3 + 5


@pytest.mark.parametrize("keys", [None, ["id"]])
@pytest.mark.parametrize("lost", ["planned", "batches"])
def test_a_failed_batch_is_neither_lost_nor_repeated(spark, tmp_path, people, monkeypatch, keys, lost):
    feeds = spark.createDataFrame([(1, "people", "a", "/in/YYYYMMDD.txt", "|", False, False, "people")],
                                  "feed_id long, entity string, sender string, path_template string, delimiter string, has_header boolean, compressed boolean, target_table string")
    columns = spark.createDataFrame([("people", i, c, "string", c == "day") for i, c in enumerate(("id", "name", "day"), 1)],
                                    "table_name string, ordinal int, column_name string, data_type string, is_partition boolean")
    lines = spark.createDataFrame([(f, n, raw) for f, n, raw in ((1, 1, b"1|Ana"), (1, 2, b"1|Ana"), (2, 1, b"1|Ana"), (2, 2, b"2|Bo"))], "file_id long, line_no long, raw binary")
    load = landing.StreamLoad(*(f"{tmp_path}/{d}" for d in ("arrivals", "checkpoint", "ledger")))
    for i in (1, 2):
        spark.createDataFrame([(i, 1, "/in/20240101.txt", datetime(2024, 1, i))], landing.NOTICE_SCHEMA).coalesce(1).write.mode("append").parquet(load.arrivals_dir)
    record = landing._record

    def fail(spark, load, name, entries):
        if name == lost:
            raise OSError("made up: the connection was lost")
        record(spark, load, name, entries)

    def run():
        landing.start_file_load(spark, load, feeds, lines, columns, "people", people, keys, max_files_per_trigger=1).awaitTermination()

    monkeypatch.setattr(landing, "_record", fail)
    with pytest.raises(Exception, match="made up"):
        run()
    monkeypatch.setattr(landing, "_record", record)
    run()
    ana, bo = ("1", "Ana", "20240101"), ("2", "Bo", "20240101")
    assert rows(spark, people) == ([ana, ana, ana, bo] if keys is None else [ana, ana, bo])


def test_charsets_need_no_sort_of_the_lines(spark):
    lines = spark.createDataFrame([(1, 1, b"\xff\xfea\x00"), (2, 1, b"\xfe\xff\x00a"), (3, 1, b"a"), (3, 2, b"\xff\xfe")], "file_id long, line_no long, raw binary")
    found = detect_charsets(lines)
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.file_id: (r.charset, r.big_endian) for r in found.collect()} == {1: ("UTF-16", False), 2: ("UTF-16", True), 3: ("ISO-8859-1", False)}
