"""Replaced rows, resumed runs, dated queries in one plan, and inferred feed settings."""

import collections
import itertools
import os
import string
import uuid

import pytest
from pyspark.sql import functions as F

from lakeload import jobs
from lakeload.plans.query import query_for_dates, sql_for_date
from tests import brute
from tests import compare as C


@pytest.fixture
def current(spark, tmp_path):
    name = f"t{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (id BIGINT, v STRING, day STRING, line BIGINT) USING parquet LOCATION '{tmp_path}/current'")
    return name


QUERIES = [
    
    "SELECT count(*) AS n, max(nombre) AS m FROM people WHERE fecha_proceso <= '$FECHA_PROCESO'",
    "SELECT a.id_persona, localidad FROM (SELECT DISTINCT id_persona FROM people WHERE fecha_proceso = '$FECHA_PROCESO') a JOIN addresses b ON a.id_persona = b.id_persona AND b.fecha_proceso = '$FECHA_PROCESO'",
    "SELECT '$FECHA_PROCESO' AS day, 1 AS one",
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_one_plan_for_all_dates_equals_one_query_each(spark, scale):
    lake = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    for view, name in (("people", "raw_personas"), ("addresses", "raw_domicilios")):
        spark.read.parquet(f"{lake}/{name}.parquet").createOrReplaceTempView(view)
    dates = ["20231205", "20231201", "20240103", "20300101"]
    for sql in QUERIES:
        got = query_for_dates(spark, sql, dates)
        want = [(*r, d) for d in dates for r in spark.sql(sql_for_date(sql, d)).collect()]
        assert C.spark_rows(got) == C.canon(want), sql


def test_plan_does_not_grow_with_the_dates(spark, lake):
    spark.read.parquet(f"{lake}/raw_personas.parquet").createOrReplaceTempView("people")
    size = lambda n: query_for_dates(spark, QUERIES[0], [f"202401{d:02}" for d in range(1, n + 1)])._jdf.queryExecution().optimizedPlan().toString().count("\n")
    assert size(1) == size(31)
    assert query_for_dates(spark, "SELECT 'x$FECHA_PROCESO'", ["20240101"]) is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_settings_equal_a_plain_reading(spark, scale):
    feeds, landed, columns = (brute.read(scale, t) for t in ("feeds", "landed_files", "catalog_columns"))
    widths = columns[~columns.is_partition].groupby("table_name").column_name.nunique()
    files = brute.decoded_files(scale)
    want = []
    for f in feeds.itertuples():
        fits, heads, charsets = collections.Counter(), [], collections.Counter()
        for file_id in landed[landed.feed_id == f.feed_id].file_id:
            charset, texts = files.get(file_id, ("US-ASCII", []))
            charsets[charset] += charset != "US-ASCII"
            texts = [t for _, t in texts if t]
            heads += [not any(c in string.digits for c in texts[0])] if texts else []
            for c in "\t!#$%&'()*+,-./:;<=>?@[\\]^_`{|}~":
                fits[c] += sum(t.count(c) >= widths[f.target_table] - 1 and len(brute.split_line(t, c)) == widths[f.target_table] for t in texts)
        best = min(fits, key=lambda c: (-fits[c], c))
        delimiter = best if fits[best] else None
        header = 2 * sum(heads) > len(heads) if heads else None
        charset = min((c for c in charsets if charsets[c]), key=lambda c: (-charsets[c], c), default="US-ASCII")
        want.append((f.feed_id, delimiter, header, charset, delimiter == f.delimiter and header == f.has_header))
    got = C.spark_rows(jobs.infer_feed_settings(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)))
    assert got == C.canon(want), C.diff(C.canon(want), got)
