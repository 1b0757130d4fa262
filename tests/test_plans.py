"""Physical plans: pushdown, pruning, no nested loops, no Python evaluation."""

import pytest

from lakeload import jobs
from lakeload.plans import landing_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "partition_row_counts", "latest_person_record", "reverted_changes", "address_asof_person",
    "town_rollup", "dni_conflicts", "file_line_profile", "field_count_mismatch", "load_validation",
    "redelivered_paths", "missing_deliveries",
])
def test_no_nested_loops_or_python(spark, lake, name):
    plan = plan_of(getattr(jobs, name)(spark, lake))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scan_reads_only_needed_columns(spark, lake):
    plan = plan_of(jobs.dni_conflicts(spark, lake))
    assert "ReadSchema: struct<id_persona:string,dni:string>" in plan


def test_filter_reaches_the_scan(spark, lake):
    plan = plan_of(jobs.partition_diff(spark, lake))
    assert "PushedFilters: [In(fecha_proceso" in plan or "PushedFilters: [Or(" in plan or "fecha_proceso" in plan.split("PushedFilters")[1][:200]


def test_history_scan_reads_only_keys(spark, tmp_path):
    from lakeload.operators.delta import first_seen

    name = f"hist_{tmp_path.name.replace('-', '_')}"
    spark.sql(f"CREATE TABLE {name} (id_persona string, nombre string, dni string, fecha_proceso string) "
              f"USING parquet PARTITIONED BY (fecha_proceso) LOCATION '{tmp_path}/t'")
    spark.sql(f"INSERT INTO {name} VALUES ('1', 'Ana', '100', '20240101')")
    incoming = spark.createDataFrame([("1", "Ana", "100", 0), ("2", None, None, 1)],
                                     "id_persona string, nombre string, dni string, ord int")
    out = first_seen(incoming, spark.table(name), ["id_persona"], "ord")
    plan = plan_of(out)
    assert "ReadSchema: struct<id_persona:string>" in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert [r.id_persona for r in out.collect()] == ["2"]


def test_lines_of_a_large_file_stay_spread(spark):
    from lakeload.operators.charsets import decode_lines
    from lakeload.operators.records import clean_lines, read_records

    lines = spark.createDataFrame([(1, n, b"%d|Ana" % n) for n in range(1, 5)], "file_id long, line_no long, raw binary")
    charsets = spark.createDataFrame([(1, "US-ASCII", False)], "file_id long, charset string, big_endian boolean")
    files = spark.createDataFrame([(1, "|", True)], "file_id long, delimiter string, has_header boolean")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        records = read_records(clean_lines(decode_lines(lines, charsets)), files, ["id", "name"])
        assert "SortMergeJoin" not in plan_of(records)
        assert sorted(r.id for r in records.collect()) == ["2", "3", "4"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def gathered(spark, plan, column: str) -> bool:
    """Whether a join shuffles rows that hold ``column``."""
    children = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(plan.children())
    if plan.nodeName() in ("SortMergeJoin", "ShuffledHashJoin") and any(f"{column}#" in child.output().toString() for child in children):
        return True
    return any(gathered(spark, child, column) for child in children)


@pytest.fixture
def no_automatic_broadcast(spark):
    """Joins are planned as if every table were large."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("name", ["file_line_profile", "delivery_size_outliers", "snapshot_missing_ids"])
def test_reports_do_not_gather_the_lines_of_a_file(spark, lake, no_automatic_broadcast, name):
    assert not gathered(spark, getattr(jobs, name)(spark, lake)._jdf.queryExecution().sparkPlan(), "raw")


def test_line_features_do_not_gather_the_lines_of_a_file(spark, lake, no_automatic_broadcast):
    from lakeload.plans.line_kinds import line_features

    assert not gathered(spark, line_features(*jobs._landing(spark, lake))._jdf.queryExecution().sparkPlan(), "line")


def test_lines_are_numbered_where_they_are_read(spark, tmp_path, no_automatic_broadcast):
    from lakeload.sources.files import read_lines

    (tmp_path / "people.txt").write_bytes(b"1|Ana\n2|Eva\n")
    lines = read_lines(spark, [str(tmp_path / "people.txt")])
    assert not gathered(spark, lines._jdf.queryExecution().sparkPlan(), "raw")
    assert sorted((r.line_no, bytes(r.raw)) for r in lines.collect()) == [(1, b"1|Ana"), (2, b"2|Eva")]


def test_a_line_is_decoded_once_for_all_its_uses(spark, lake):
    plan = plan_of(landing_reports.field_count_mismatch(*jobs._landing(spark, lake)))
    kept = plan[:plan.index("Generate explode")]
    assert "decode(" not in kept and "regexp_replace(" not in kept
