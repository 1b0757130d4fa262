"""Records without an id, and pseudonymised exports, against plain-Python versions."""

import collections
import datetime as dt
import glob
import hashlib
import os
import re
import subprocess
import sys

import pytest

from lakeload import jobs
from lakeload.functions.text import ACCENTED_UPPER, FOLDED_UPPER
from lakeload.plans import addresses, persons, pseudonyms
from tests import brute
from tests import compare as C

SCALES = ["sf0.001", "odd"]


def number(text, low, high):
    text = (text or "").strip(" ")
    return int(text) if re.fullmatch(f"[0-9]{{{low},{high}}}", text) else None


def born(text):
    for pattern, form in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d\d/\d\d/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(pattern, (text or "").strip(" "), re.ASCII):
            try:
                return dt.datetime.strptime(text.strip(" "), form).date()
            except ValueError:
                return None
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_recovered_ids(spark, scale):
    rows = brute.read(scale, "raw_personas")
    rows = rows.astype(object).where(rows.notna(), None).to_dict("records")
    by_number, by_name, want = collections.defaultdict(set), collections.defaultdict(set), []

    def keys(r):
        name = re.sub(" {2,}", " ", (r["nombre"] or "").upper().translate(str.maketrans(ACCENTED_UPPER, FOLDED_UPPER)).strip(" "))
        who = (name, born(r["fecha_nac"])) if name not in ("", "NOMBRE PENDIENTE") and born(r["fecha_nac"]) else None
        return number((r["dni"] or "").strip(" ").replace(".", ""), 7, 8) or None, who

    for r in rows:
        owner = number(r["id_persona"], 1, 18)
        if owner is not None:
            dni, who = keys(r)
            by_number[dni].add(owner)
            by_name[who].add(owner)
    for r in rows:
        if number(r["id_persona"], 1, 18) is None:
            dni, who = keys(r)
            found = (dni and by_number.get(dni)) or (who and by_name.get(who)) or set()
            want.append((r["nombre"], r["dni"], r["fecha_nac"], r["fecha_proceso"], min(found) if len(found) == 1 else None, len(found)))
    got = C.spark_rows(jobs.recover_missing_ids(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)))
    assert want and got == C.canon(want), C.diff(C.canon(want), got)


@pytest.mark.parametrize("scale", SCALES)
def test_export_holds_pseudonyms_only(spark, scale):
    lake = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    birthdays = dict(C.duckdb_rows(lake, persons.LATEST_PERSON_RECORD_SQL, ["id_persona", "fecha_nac"]))
    want = []
    for person, town in C.duckdb_rows(lake, addresses.PERSONS_WITH_ADDRESS_SQL, ["id_persona", "localidad"]):
        day = born(birthdays[person])
        want.append((hashlib.sha256(f"registro-2024:{person}".encode()).hexdigest(), day and day.year, re.sub(" {2,}", " ", (town or "").strip(" ")).upper() or None))
    got = C.spark_rows(jobs.export_pseudonymised(spark, lake))
    assert got == C.canon(want), C.diff(C.canon(want), got)


def test_refused_exports(spark, lake, tmp_path):
    people, homes = (spark.read.parquet(f"{lake}/{t}.parquet") for t in ("raw_personas", "raw_domicilios"))
    with pytest.raises(ValueError):
        pseudonyms.export_pseudonymised(people, homes, "", f"{tmp_path}/new")
    with pytest.raises(Exception, match="(?i)exists"):
        pseudonyms.export_pseudonymised(people, homes, "made-up-secret", str(tmp_path))


def test_the_secret_is_written_nowhere(lake, tmp_path):
    secret = "made-up-secret-for-this-test"
    run = f"""
from pyspark.sql import SparkSession
from lakeload.plans.pseudonyms import export_pseudonymised
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false").config("spark.eventLog.dir", "file://{tmp_path}").getOrCreate()
people, homes = (spark.read.parquet(f"{lake}/{{t}}.parquet") for t in ("raw_personas", "raw_domicilios"))
export_pseudonymised(people, homes, "-".join(["made-up", "secret", "for", "this", "test"]), "{tmp_path}/out")
"""
    done = subprocess.run([sys.executable, "-c", run], capture_output=True, timeout=300, cwd=os.getcwd())
    assert done.returncode == 0, done.stderr[-2000:]
    files = [f for f in glob.glob(f"{tmp_path}/**", recursive=True) if os.path.isfile(f)]
    texts = [open(f, "rb").read() for f in files] + [done.stdout, done.stderr]
    assert any(b"SparkListenerSQLExecutionStart" in t for t in texts)
    assert not any(secret.encode() in t for t in texts)
