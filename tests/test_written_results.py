"""Files and figures that jobs write beside the rows they return."""

import gzip
import os

import pytest

from lakeload import jobs
from tests import brute
from tests import compare as C

SCALES = ["sf0.001", "odd"]


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_repaired_files_byte_for_byte(spark, scale):
    paths, want = brute.read(scale, "landed_files").set_index("file_id").path, {}
    for file_id, _, raw in brute.repair(scale)[0]:  # in line order
        want[paths[file_id]] = want.get(paths[file_id], b"") + raw + b"\n"
    got = {r.path: bytes(r.content) for r in jobs.repair_headers_files(spark, folder(scale)).collect()}
    assert got == want


def test_quality_of_line_kinds_is_stored(spark, lake, tmp_path):
    jobs.line_kind_classifier(spark, lake, f"{tmp_path}/quality")
    quality = {r.kind: r.recall for r in spark.read.parquet(f"{tmp_path}/quality").collect()}
    assert quality["all"] >= 0.97 and {"data", "header", "blank", "trailer"} <= set(quality)
