"""Operators on small rows built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeload.functions.dates import birth_date, is_calendar_date, validate_process_dates
from lakeload.functions.fields import field_count, split_fields
from lakeload.functions.numbers import dni_number, dni_value, id_number
from lakeload.functions.text import name_key, town_key
from lakeload.operators.charsets import decode_lines, detect_charsets
from lakeload.operators.conform import conform
from lakeload.operators.delta import first_seen, new_rows, resolve_keys
from lakeload.sources.catalog import TableSchema

COLS = "id_persona string, nombre string, dni string"

# Three daily deliveries of a made-up person registry: person 1 unchanged,
# person 2 with a NULL and then the text null, person 3 changed and changed
# back, person 4 repeated inside a day, person 5 sharing name and number
# with person 1, person 6 differing from them only in case.
DAYS = {
    "20220101": [("1", "Ana", "100"), ("2", "Luis", None), ("3", "Eva", "300")],
    "20220102": [("1", "Ana", "100"), ("2", "Luis", None), ("3", "Eva", "301"), ("4", "Sol", "400"),
                 ("4", "Sol", "400"), ("5", "Ana", "100")],
    "20220103": [("3", "Eva", "300"), ("2", "Luis", "null"), ("4", "Sol", "400"), ("6", "ana", "100")],
}


def batch(spark, order):
    rows = [(*r, d, i) for i, d in enumerate(order) for r in DAYS[d]]
    return spark.createDataFrame(rows, COLS + ", fecha_proceso string, ord int")


def per_date(df, order):
    got = {r[0]: r[1] for r in df.groupBy("fecha_proceso").count().collect()}
    return [got.get(d, 0) for d in order]


@pytest.mark.parametrize("keys, sentinel, order, expected", [
    (["id_persona"], None, ["20220101", "20220102", "20220103"], [3, 3, 1]),
    (["nombre", "dni"], None, ["20220101", "20220102", "20220103"], [3, 3, 2]),
    (["nombre", "dni"], "null", ["20220101", "20220102", "20220103"], [3, 3, 1]),
    ("*", None, ["20220101", "20220102", "20220103"], [3, 4, 2]),
    ("*", "null", ["20220101", "20220102", "20220103"], [3, 4, 1]),
    ("*", None, ["20220102", "20220101", "20220103"], [6, 1, 2]),
])
def test_first_seen_matches_date_by_date(spark, keys, sentinel, order, expected):
    keys = resolve_keys(keys, ["id_persona", "nombre", "dni"])
    empty = spark.createDataFrame([], COLS)
    got = first_seen(batch(spark, order), empty, keys, "ord", sentinel)
    assert per_date(got, order) == expected
    # Loading the same days again inserts nothing.
    again = first_seen(batch(spark, order), got.select("id_persona", "nombre", "dni"), keys, "ord", sentinel)
    assert again.count() == 0


def test_new_rows_history_covers_every_partition(spark):
    incoming = spark.createDataFrame([("1", "Ana", "100"), ("9", None, None), ("9", None, None)], COLS)
    existing = spark.createDataFrame([("1", "Ana", "999")], COLS)
    out = new_rows(incoming, existing, ["id_persona"]).collect()
    assert sorted(r.id_persona for r in out) == ["9", "9"]


def test_unknown_key_is_rejected():
    with pytest.raises(ValueError):
        resolve_keys(["fecha_proceso"], ["id_persona", "nombre"])


def test_split_fields_quotes_and_empties(spark):
    df = spark.createDataFrame([
        ('1,"Pérez Gil, Ana",,null,"say ""hi"""',),
        ("a|b||",),
        ("",),
        ('x,"unclosed,y',),
        ("1;" + "N" * 6000 + ";3",),
    ], "line string")
    rows = df.select(split_fields(F.col("line"), ",").alias("c"), split_fields(F.col("line"), "|").alias("p"),
                     split_fields(F.col("line"), ";").alias("s"), field_count(F.col("line"), ",").alias("n")).collect()
    assert rows[0].c == ["1", "Pérez Gil, Ana", None, "null", 'say "hi"']
    assert rows[1].p == ["a", "b", None, None]
    assert rows[2].n == 1
    assert rows[3].c == ["x", '"unclosed', "y"]
    assert len(rows[4].s[1]) == 6000


def test_number_and_date_readings(spark):
    df = spark.createDataFrame([
        (" 000000000123 ", "40.123.456", "1990-02-28"),
        ("12a", "00000000", "31/02/1990"),
        ("1234567890123456789", "SIN DNI", "29/02/2000"),
        (None, "1234567", "2000-1-5"),
        ("123\n", "123456789", None),
    ], "i string, d string, f string")
    rows = df.select(id_number("i").alias("i"), dni_value("d").alias("v"), dni_number("d").alias("n"),
                     birth_date("f").alias("b")).collect()
    assert [r.i for r in rows] == [123, None, None, None, None]
    assert [r.v for r in rows] == [40123456, 0, None, 1234567, 123456789]
    assert [r.n for r in rows] == [40123456, None, None, 1234567, None]
    assert [r.b for r in rows] == [dt.date(1990, 2, 28), None, dt.date(2000, 2, 29), None, None]


def test_process_dates():
    assert validate_process_dates(["20220103", "20220101"]) == ["20220103", "20220101"]
    for bad in (["20240232"], ["2024011"], ["20240101", "20240101"]):
        with pytest.raises(ValueError):
            validate_process_dates(bad)


def test_calendar_date_column(spark):
    df = spark.createDataFrame([("20240229",), ("20230229",), ("2024013",), (None,)], "d string")
    assert [r[0] for r in df.select(is_calendar_date("d")).collect()] == [True, False, False, False]


def test_text_keys(spark):
    df = spark.createDataFrame([("  Muñoz   Pérez ",), ("ÁNGEL  ",), ("   ",)], "t string")
    rows = df.select(name_key("t").alias("k"), town_key("t").alias("w")).collect()
    assert [r.k for r in rows] == ["MUNOZ PEREZ", "ANGEL", ""]
    assert [r.w for r in rows] == ["muñoz pérez", "ángel", None]


def test_charset_detection_and_decoding(spark):
    files = {
        1: [b"id|nombre", b"1|Ana"],
        2: [b"\xef\xbb\xbfid|nombre", b"1|Mu\xc3\xb1oz\r"],
        3: [b"id|nombre", b"1|Mu\xf1oz"],
        4: ["﻿id|nombre".encode("utf-16-le"), "1|Muñoz\r".encode("utf-16-le")],
        5: [b"1|x\x85"],
    }
    rows = [(f, i, r) for f, rs in files.items() for i, r in enumerate(rs, start=1)]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, raw binary")
    all_files = spark.createDataFrame([(f,) for f in [*files, 6]], "file_id long")
    cs = {r.file_id: r.charset for r in detect_charsets(lines, all_files).collect()}
    assert cs == {1: "US-ASCII", 2: "UTF-8", 3: "ISO-8859-1", 4: "UTF-16", 5: "ISO-8859-1", 6: "US-ASCII"}
    text = {(r.file_id, r.line_no): r.text for r in decode_lines(lines, detect_charsets(lines)).collect()}
    assert text[(2, 1)] == "id|nombre" and text[(2, 2)] == "1|Muñoz\r"
    assert text[(3, 2)] == "1|Muñoz" and text[(4, 1)] == "id|nombre" and text[(4, 2)] == "1|Muñoz\r"


def test_read_lines_keeps_bytes_and_numbers_lines(spark, tmp_path):
    import gzip

    from lakeload.sources.files import NEWLINE_UTF16LE, read_lines

    # Made-up files: a BOM, CRLF endings, a blank line, a lone CR, and names
    # with a space and a plus sign.
    plain = tmp_path / "a b+c.txt"
    plain.write_bytes(b"\xef\xbb\xbfid|x\r\n1|Mu\xf1oz\r\n\r\n2|a\rb\n")
    packed = tmp_path / "d.txt.gz"
    with gzip.open(packed, "wb") as g:
        g.write(b"h\n1\n2\n")
    wide = tmp_path / "w.txt"
    wide.write_bytes("id|n\n1|Muñoz\n".encode("utf-16-le"))
    got = {(r.path.split("/")[-1], r.line_no): bytes(r.raw)
           for r in read_lines(spark, [str(plain), str(packed)]).collect()}
    assert got[("a b+c.txt", 2)] == b"1|Mu\xf1oz\r"
    assert got[("a b+c.txt", 3)] == b"\r"
    assert got[("a b+c.txt", 4)] == b"2|a\rb"
    assert got[("d.txt.gz", 3)] == b"2"
    assert len(got) == 7
    w = {r.line_no: bytes(r.raw) for r in read_lines(spark, [str(wide)], NEWLINE_UTF16LE).collect()}
    assert w == {1: "id|n".encode("utf-16-le"), 2: "1|Muñoz".encode("utf-16-le")}


def test_repeated_input_names_bind_by_position(spark):
    schema = TableSchema("t", (("a", "int"), ("b", "string"), ("day", "string")), ("day",))
    out = conform(spark.sql("SELECT '1' AS x, 2 AS x, '20240101' AS `odd.name`"), schema)
    assert out.dtypes == [("a", "int"), ("b", "string"), ("day", "string")]
    assert [tuple(r) for r in out.collect()] == [(1, "2", "20240101")]
