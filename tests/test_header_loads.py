"""Columns found through headers, on made-up files, and the assignment behind them."""

import itertools
import random
import uuid

import pytest

from lakeload.functions.assignment import least_cost_assignment
from lakeload.plans.header_loads import load_files_by_header


def test_assignments_equal_all_permutations():
    rng = random.Random(3)
    for trial in range(600):
        n = trial % 6
        costs = [[rng.randrange(1 + trial % 9) for _ in range(n)] for _ in range(n)]
        totals = {p: sum(costs[i][c] for i, c in enumerate(p)) for p in itertools.permutations(range(n))}
        places, only = least_cost_assignment(costs)
        assert totals[tuple(places)] == min(totals.values())
        assert only == (list(totals.values()).count(min(totals.values())) == 1)


@pytest.fixture
def people(spark, tmp_path):
    name = f"people_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (code STRING, name STRING, town STRING, day STRING) USING parquet PARTITIONED BY (day) LOCATION '{tmp_path}/table'")
    yield name
    spark.sql(f"DROP TABLE {name}")


FILES = {
    "20240101": "code;name;town\n1;Ana;Lugo\n",
    "20240102": "\r\nTWON;CODE;NAM\r\nVigo;2;\"Bo; B\"\r\n\r\nVigo;3\r\n",  # swapped letters are two edits, too far for a name of four
    "20240103": "TOWNS;CODE;NAM\r\nVigo;2;\"Bo; B\"\r\n\r\nVigo;3\r\n",
    "20240104": "code;name\n4;Cy\n",
    "20240105": "name;name;town\n5;Di;Lugo\n",
    "20240106": "",
    "20240107": "5;Di;Lugo\n",
}


def test_columns_follow_the_header(spark, tmp_path, people):
    for day, text in FILES.items():
        (tmp_path / f"people_{day}.txt").write_text(text, newline="")
    load = load_files_by_header(spark, f"{tmp_path}/people_YYYYMMDD.txt", list(FILES), people, ";")
    want = [("1", "Ana", "Lugo", "20240101"), ("2", "Bo; B", "Vigo", "20240103"), ("3", None, "Vigo", "20240103")]
    assert sorted(map(tuple, spark.table(people).collect())) == want == sorted(map(tuple, load.result.rows.collect()))
    assert {r.process_date: r.rows_inserted for r in load.result.report.collect()} == {d: sum(w[3] == d for w in want) for d in FILES}
    doubts = {r.process_date: r.doubt for r in load.doubtful.collect()}
    assert doubts.pop("20240107") in ("several assignments", "unlike the columns")
    assert doubts == {"20240102": "unlike the columns", "20240104": "number of words", "20240105": "several assignments", "20240106": "no header"}
