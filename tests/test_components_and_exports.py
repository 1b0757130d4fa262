"""Clusters of long chains, lossless exports and kinds that a lake lacks, on made-up rows."""

import random
import uuid

from pyspark.sql import functions as F

from lakeload.operators.components import connected_components
from lakeload.operators.sinks import export_csv, read_exported_csv
from lakeload.plans.clusters import identity_clusters
from lakeload.plans.line_kinds import classify_lines
from lakeload.sources.lake import lake_table
from lakeload.workspace import shared_folder


def test_long_chains_are_one_cluster(spark):
    rising = list(range(1, 1001))
    falling = [2001, *range(3000, 2001, -1)]
    mixed = random.Random(1).sample(range(4001, 5001), 1000)
    rows, number = [], 10_000_000
    for chain in (rising, falling, mixed):
        for a, b in zip(chain, chain[1:]):
            number += 1
            rows += [(str(a), str(number)), (str(b), str(number))]
    rows += [("9001", None), ("9002", "SIN DNI"), (None, "10000001")]
    got = {(r.cluster_id, r.cluster_size) for r in identity_clusters(spark.createDataFrame(rows, "id_persona string, dni string")).collect()}
    assert got == {(1, 1000), (2001, 1000), (4001, 1000), (9001, 1), (9002, 1)}


def test_edges_without_links(spark):
    edges = spark.createDataFrame([(1, 1), (2, None), (5, 4), (4, 5)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(4, 4), (5, 4)}
    assert connected_components(edges.limit(0)).count() == 0


def test_csv_export_loses_nothing(spark):
    texts = [None, "", "\\N", "\\\\N", "\\", "null", '""', '"', "a,b", " edge ", "line\nbreak", "line\r\nbreak", "\\\"", "tab\t", "ñ"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    path = f"{shared_folder(spark)}/lakeload/export-{uuid.uuid4().hex}"
    back = read_exported_csv(spark, path, df.schema, export_csv(df, path))
    assert dict(map(tuple, back.collect())) == dict(enumerate(texts))


def test_line_kinds_without_blank_lines(spark, lake):
    lines = lake_table(spark, lake, "file_lines").filter(F.length(F.trim(F.col("raw").cast("string"))) > 1)
    labels = lake_table(spark, lake, "line_labels").filter("kind != 'blank'").join(lines.select("file_id", "line_no"), ["file_id", "line_no"], "left_semi")
    found = classify_lines(lines, *(lake_table(spark, lake, t) for t in ("feeds", "landed_files", "catalog_columns")), labels)
    every = found.quality.filter("kind = 'all'").first()
    assert every.n_labeled > 0 and every.recall >= 0.97
