"""Dated queries that read the table they fill run date by date, however they name it."""

import uuid

import pytest

from lakeload.plans.loads import load_query, reads_table


@pytest.fixture
def target(spark, tmp_path):
    name = f"totals_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (n BIGINT, day STRING) USING parquet PARTITIONED BY (day) LOCATION '{tmp_path}/table'")
    yield name
    spark.sql(f"DROP TABLE {name}")


def test_paths_and_subqueries_count(spark, tmp_path, target):
    spark.range(3).selectExpr("id AS n", "'20240101' AS day").write.insertInto(target)
    spark.range(3).write.parquet(f"{tmp_path}/table2")
    stored, beside = f"parquet.`{tmp_path}/table`", f"parquet.`{tmp_path}/table2`"
    for sql in (f"SELECT n FROM {target}", f"SELECT n FROM {stored}", f"SELECT n FROM parquet.`file:{tmp_path}/table/day=20240101`",
                f"SELECT id FROM {beside} WHERE id IN (SELECT n FROM {stored})", f"SELECT (SELECT max(n) FROM {stored})"):
        assert reads_table(spark, sql, target), sql
    assert not reads_table(spark, f"SELECT id FROM {beside} WHERE id IN (SELECT id FROM {beside})", target)


def test_each_date_sees_the_earlier_ones(spark, tmp_path, target):
    spark.range(3).selectExpr("id AS n", "'20231231' AS day").write.insertInto(target)
    load_query(spark, f"SELECT count(*) FROM parquet.`{tmp_path}/table` WHERE day < $FECHA_PROCESO", target, ["20240101", "20240102", "20240103"])
    assert sorted((r.day, r.n) for r in spark.table(target).filter("day > 20240000").collect()) == [("20240101", 3), ("20240102", 4), ("20240103", 5)]
