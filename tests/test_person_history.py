"""Consolidated persons and timelines, against SQL and by their laws."""

import os
import uuid

import pytest

from lakeload import jobs
from lakeload.plans import person_history as history
from lakeload.sources.lake import lake_table
from tests import compare as C


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.consolidate_persons, history.CONSOLIDATED_PERSONS_SQL),
                                      (jobs.person_address_timeline, history.PERSON_ADDRESS_TIMELINE_SQL)])
def test_equals_sql(spark, scale, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    found = job(spark, folder)
    got, want = C.spark_rows(found), C.duckdb_rows(folder, sql, found.columns)
    assert want and got == want, C.diff(want, got)


def test_missing_fields_erase_nothing(spark):
    raw = spark.createDataFrame([("1", "Ana", "5", None, "20240101"), ("01", "null", "0", "2000-01-02", "20240102"), ("1", "Bea", None, None, "20240101"),
                                 ("1", " Bea", None, None, "20240101"), ("2", None, None, None, "20240101"), (None, "Cy", "7", None, "20240101")],
                                "id_persona string, nombre string, dni string, fecha_nac string, fecha_proceso string")
    old = spark.createDataFrame([(1, "Di", 9, None, "20231231"), (3, "Nombre  pendiente", None, None, "20231231")],
                                "id_persona long, nombre string, dni long, fecha_nac date, fecha_proceso string")
    got = {r[0]: tuple(map(str, r[1:])) for r in history.consolidated_persons(raw, old).collect()}
    nothing = ("None",) * 6
    assert got == {1: ("Bea", "20240101", "5", "20240101", "2000-01-02", "20240102"), 2: nothing, 3: nothing}


def test_periods_leave_no_gap_and_neighbours_differ(spark, lake):
    periods = {}
    for r in jobs.person_address_timeline(spark, lake).orderBy("id_persona", "valid_from").collect():
        periods.setdefault(r.id_persona, []).append(r)
    for own in periods.values():
        assert own[-1].valid_to is None
        assert all(a.valid_to == b.valid_from and a[3:] != b[3:] for a, b in zip(own, own[1:]))


@pytest.fixture
def population(spark, tmp_path):
    name = f"population_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (town STRING, age_group INT, n_persons BIGINT, day STRING) USING parquet PARTITIONED BY (day) LOCATION '{tmp_path}/table'")
    yield name
    spark.sql(f"DROP TABLE {name}")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_population_equals_sql(spark, scale, population):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    load = history.load_population(spark, *(lake_table(spark, folder, t) for t in ("raw_personas", "raw_domicilios")), population)
    got, want = C.spark_rows(spark.table(population)), C.duckdb_rows(folder, history.POPULATION_SQL, ["town", "age_group", "n_persons", "fecha_proceso"])
    assert want and got == want, C.diff(want, got)
    assert sum(r.rows_inserted for r in load.report.collect()) == len(want)


def test_ages_and_towns_as_of_each_date(spark, population):
    people = spark.createDataFrame([("1", "Ana", None, "2012-02-29", "20220228"), ("2", "Bo", None, "01/01/2030", "20220301"), ("3", "Cy", None, None, "20221301")],
                                   "id_persona string, nombre string, dni string, fecha_nac string, fecha_proceso string")
    places = spark.createDataFrame([("01", "a", "1", " Lugo", None, "20220227"), ("1", "b", "2", "VIGO", None, "20220301"), ("4", "b", "2", "VIGO", None, "20220301")],
                                   "id_persona string, calle string, numero string, localidad string, cod_postal string, fecha_proceso string")
    load = history.load_population(spark, people, places, population)
    assert sorted(map(tuple, spark.table(population).collect()), key=str) == sorted([("lugo", 0, 1, "20220228"), ("vigo", 10, 1, "20220301"), (None, None, 1, "20220301")], key=str)
    assert {r.process_date: r.rows_inserted for r in load.report.collect()} == {"20220227": 0, "20220228": 1, "20220301": 2}
