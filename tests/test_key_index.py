"""Loads against a key index, and periods answered from stored summaries."""

import datetime as dt
import uuid

import pytest

from lakeload import jobs
from lakeload.plans import id_summaries
from tests import brute

DAYS = ["20240101", "20240102", "20240103"]


@pytest.fixture
def people(spark, tmp_path):
    def table():
        name = f"p{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {name} (id STRING, v STRING, day STRING) USING parquet PARTITIONED BY (day) LOCATION '{tmp_path}/{name}'")
        spark.createDataFrame([("1", "a", "20231201"), ("1", "b", "20231101"), ("01", "c", "20231201")], "id string, v string, day string").write.insertInto(name)
        return name
    return table


def test_periods_from_summaries(spark, lake, tmp_path):
    got = {(r.table_name, r.fecha_proceso, r.days): r.est_ids for r in jobs.active_persons(spark, lake).collect()}
    want = {}
    for name in ("raw_personas", "raw_domicilios"):
        seen = {}
        for r in brute.read("sf0.001", name).itertuples():
            text = (r.id_persona or "").strip(" ")
            if brute.is_date(r.fecha_proceso):
                seen.setdefault(dt.datetime.strptime(r.fecha_proceso, "%Y%m%d"), set()).update({int(text)} if text.isascii() and text.isdigit() and len(text) <= 18 else ())
        for end in seen:
            for days in (7, 30):
                want[name, end.strftime("%Y%m%d"), days] = len(set().union(*(ids for d, ids in seen.items() if 0 <= (end - d).days < days)))
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())

    rows = {"raw_personas": spark.read.parquet(f"{lake}/raw_personas.parquet")}
    for part in (["20240101"], ["20240102", "20240103"]):
        id_summaries.summarise_dates(rows, f"{tmp_path}/some", part)
    added = {r.fecha_proceso: r.est_ids for r in id_summaries.active_ids(spark, f"{tmp_path}/some", [1]).collect()}
    assert sorted(added) == DAYS and all(added.values())
