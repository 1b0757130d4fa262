"""Landing-zone reports against plain-Python readings of the stored lines."""

import os
import re
import statistics
from collections import Counter

import pytest

from lakeload import jobs
from tests import brute
from tests import compare as C

SCALES = ["sf0.001", "odd"]


def lake(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_detect_charsets(spark, scale):
    lines = brute.file_contents(brute.read(scale, "file_lines"))
    landed = brute.read(scale, "landed_files")
    want = C.canon((int(f), brute.charset_of(lines.get(int(f), []))) for f in landed.file_id)
    assert C.spark_rows(jobs.detect_charsets(spark, lake(scale))) == want


@pytest.mark.parametrize("scale", SCALES)
def test_transcode_round_trip(spark, scale):
    got = {(r.file_id, r.line_no): r.text for r in jobs.transcode_to_utf8(spark, lake(scale)).collect()}
    lines = brute.file_contents(brute.read(scale, "file_lines"))
    for fid, raws in lines.items():
        cs = brute.charset_of(raws)
        be = raws and raws[0][:2] == b"\xfe\xff"
        for i, r in enumerate(raws, start=1):
            assert got[(fid, i)] == brute.decode_line(r, cs, i == 1, be)


@pytest.mark.parametrize("scale", SCALES)
def test_load_validation(spark, scale):
    want = brute.validation(scale)
    got = C.spark_rows(jobs.load_validation(spark, lake(scale)))
    assert got == C.canon(want.astype(object).where(want.notna(), None).itertuples(index=False))


@pytest.mark.parametrize("scale", SCALES)
def test_file_line_profile(spark, scale):
    lines = brute.file_contents(brute.read(scale, "file_lines"))
    want = []
    for f in brute.read(scale, "landed_files").file_id:
        raws = lines.get(int(f), [])
        u16 = brute.charset_of(raws) == "UTF-16"
        empties = {b"", b"\r"} | ({b"\r\x00", b"\x00\r"} if u16 else set())
        want.append((int(f), len(raws), sum(r in empties for r in raws), max((len(r) for r in raws), default=0),
                     sum(len(r) + (2 if u16 else 1) for r in raws)))
    assert C.spark_rows(jobs.file_line_profile(spark, lake(scale))) == C.canon(want)


def _expected_columns(scale):
    cat = brute.read(scale, "catalog_columns")
    return cat[~cat.is_partition].groupby("table_name").column_name.nunique().to_dict()


@pytest.mark.parametrize("scale", SCALES)
def test_field_count_mismatch(spark, scale):
    feeds = brute.read(scale, "feeds").set_index("feed_id")
    landed = brute.read(scale, "landed_files").set_index("file_id")
    ncols = _expected_columns(scale)
    want = []
    for fid, (cs, texts) in brute.decoded_files(scale).items():
        f = feeds.loc[landed.loc[fid].feed_id]
        body = [(n, t) for n, t in texts if t != ""]
        if f.has_header:
            body = body[1:]
        for n, t in body:
            k = len(brute.split_line(t, f.delimiter))
            if k != ncols[f.target_table]:
                want.append((fid, n, k))
    assert C.spark_rows(jobs.field_count_mismatch(spark, lake(scale))) == C.canon(want)


@pytest.mark.parametrize("scale", SCALES)
def test_trailer_reconciliation(spark, scale):
    feeds = brute.read(scale, "feeds").set_index("feed_id")
    landed = brute.read(scale, "landed_files").set_index("file_id")
    want = []
    for fid, (cs, texts) in brute.decoded_files(scale).items():
        trailers = [t.strip(" ") for _, t in texts if re.fullmatch(r"TOTAL REGISTROS:\s*[0-9]+", t.strip(" "))]
        if not trailers:
            continue
        declared = int(re.search(r"([0-9]+)$", trailers[-1]).group(1))
        nonempty = [t for _, t in texts if t != ""]
        records = [t for t in nonempty if not re.fullmatch(r"TOTAL REGISTROS:\s*[0-9]+", t.strip(" "))]
        counted = len(records) - (1 if feeds.loc[landed.loc[fid].feed_id].has_header and nonempty else 0)
        want.append((fid, declared, counted, declared == counted))
    assert C.spark_rows(jobs.trailer_reconciliation(spark, lake(scale))) == C.canon(want)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_header_variants(spark, scale):
    feeds = brute.read(scale, "feeds").set_index("feed_id")
    landed = brute.read(scale, "landed_files")
    cat = brute.read(scale, "catalog_columns")
    files = brute.decoded_files(scale)
    counts = Counter()
    for r in landed.itertuples():
        f = feeds.loc[r.feed_id]
        texts = [t for _, t in files.get(r.file_id, ("", []))[1] if t != ""]
        if f.has_header and texts:
            counts[(r.feed_id, texts[0])] += 1
    want = []
    for (feed, text), n in counts.items():
        f = feeds.loc[feed]
        names = [c.upper() for c in cat[(cat.table_name == f.target_table) & ~cat.is_partition]
                 .sort_values("ordinal").column_name]
        want.append((feed, text, n, text.upper() == f.delimiter.join(names)))
    assert C.spark_rows(jobs.feed_header_variants(spark, lake(scale))) == C.canon(want)


@pytest.mark.parametrize("scale", SCALES)
def test_redelivered_paths(spark, scale):
    landed = brute.read(scale, "landed_files")
    lines = brute.file_contents(brute.read(scale, "file_lines"))
    want = []
    for path, g in landed.groupby("path"):
        if len(g) < 2:
            continue
        contents = [tuple(lines.get(int(f), [])) for f in g.file_id]
        want.append((path, len(g), g.landed_at.min().to_pydatetime(), g.landed_at.max().to_pydatetime(),
                     len(set(contents)) == 1))
    assert C.spark_rows(jobs.redelivered_paths(spark, lake(scale))) == C.canon(want)


@pytest.mark.parametrize("scale", SCALES)
def test_sender_conflicts(spark, scale):
    recs = brute.records(scale, "personas")
    landed = brute.read(scale, "landed_files").set_index("file_id")
    groups = {}
    for r in recs.astype(object).where(recs.notna(), None).to_dict("records"):
        idp = r["id_persona"]
        if idp is None or not re.fullmatch(r"[0-9]{1,18}", idp.strip(" ")):
            continue
        g = groups.setdefault((int(idp.strip(" ")), r["process_date"]), (set(), set()))
        g[0].add(int(landed.loc[r["file_id"]].feed_id))
        g[1].add((r["nombre"], r["dni"], r["fecha_nac"]))
    want = [(k[0], k[1], len(f), len(v)) for k, (f, v) in groups.items() if len(f) >= 2 and len(v) >= 2]
    assert C.spark_rows(jobs.sender_conflicts(spark, lake(scale))) == C.canon(want)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_rank_error(spark, scale):
    lines = brute.read(scale, "file_lines").merge(brute.read(scale, "landed_files")[["file_id", "feed_id"]])
    got = {r.feed_id: r for r in jobs.approx_line_length_quantiles(spark, lake(scale)).collect()}
    for feed, g in lines.groupby("feed_id"):
        lengths = [len(bytes(x)) for x in g.raw]
        n = len(lengths)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[feed], col)
            assert sum(x <= v for x in lengths) / n >= q - 0.01
            assert sum(x < v for x in lengths) / n <= q + 0.01


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_five_percent(spark, scale):
    exact = {(r.table_name, r.fecha_proceso): r.n_distinct_ids
             for r in jobs.partition_row_counts(spark, lake(scale)).collect()}
    for r in jobs.approx_distinct_ids_per_date(spark, lake(scale)).collect():
        e = exact[(r.table_name, r.fecha_proceso)]
        assert abs(r.est_ids - e) <= 0.05 * e


def test_identity_clusters(spark, lake):
    assert C.spark_rows(jobs.identity_clusters(spark, lake)) == C.canon(brute.identity_clusters("sf0.001"))


@pytest.mark.parametrize("match", ["contains", "token"])
def test_repair_lines_and_dropped(spark, lake, match):
    want_lines, want_dropped = brute.repair("sf0.001", match)
    rep = jobs._repair(spark, lake, match)
    assert C.spark_rows(rep.lines) == C.canon(want_lines)
    assert C.spark_rows(rep.dropped) == C.canon(want_dropped)


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_missing_ids(spark, scale):
    feeds = brute.read(scale, "feeds").set_index("feed_id")
    landed = brute.read(scale, "landed_files")
    snap = landed[landed.path == jobs.SNAPSHOT_PATH].sort_values(["landed_at", "file_id"]).iloc[-1]
    f = feeds.loc[snap.feed_id]
    texts = [t for _, t in brute.decoded_files(scale)[int(snap.file_id)][1] if t != ""]
    if f.has_header:
        texts = texts[1:]

    def idn(v):
        return int(v.strip(" ")) if v is not None and re.fullmatch(r"[0-9]{1,18}", v.strip(" ")) else None

    in_snap = {idn(brute.split_line(t, f.delimiter)[0]) for t in texts}
    stored = {idn(v) for v in brute.read(scale, "raw_personas").id_persona}
    want = C.canon((i,) for i in stored - in_snap if i is not None)
    assert C.spark_rows(jobs.snapshot_missing_ids(spark, lake(scale))) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_kind_quality(spark, scale):
    from lakeload.plans.line_kinds import classify_lines
    from lakeload.sources.lake import lake_table

    d = lake(scale)
    res = classify_lines(*(lake_table(spark, d, n) for n in
                           ("file_lines", "feeds", "landed_files", "catalog_columns", "line_labels")))
    q = {r.kind: r for r in res.quality.collect()}
    assert q["all"].recall >= 0.97
    for kind in ("header", "blank", "trailer"):
        if kind in q:
            assert q[kind].recall >= 0.9
    if "malformed" in q:
        assert q["malformed"].recall >= 0.5
    assert res.predictions.count() == lake_table(spark, d, "file_lines").count()


@pytest.mark.parametrize("scale", SCALES)
def test_sender_scorecard(spark, scale):
    import datetime as dt

    feeds = brute.read(scale, "feeds").set_index("feed_id")
    landed = brute.read(scale, "landed_files")
    verdicts = brute.validation(scale).set_index("file_id")
    contents = brute.file_contents(brute.read(scale, "file_lines"))
    ncols = _expected_columns(scale)
    decoded = brute.decoded_files(scale)
    card = {int(f): [0, 0, 0, 0, 0] for f in feeds.index}
    for r in landed.itertuples():
        c = card[int(r.feed_id)]
        f = feeds.loc[r.feed_id]
        c[0] += 1
        c[1] += verdicts.loc[r.file_id].status == "rejected"
        d = brute.process_date(r.path, f.path_template)
        if brute.is_date(d) and (r.landed_at.date() - dt.datetime.strptime(d, "%Y%m%d").date()).days > 1:
            c[2] += 1
        c[3] += len(contents.get(int(r.file_id), []))
        body = [t for _, t in decoded.get(int(r.file_id), ("", []))[1] if t != ""]
        if f.has_header:
            body = body[1:]
        c[4] += sum(len(brute.split_line(t, f.delimiter)) != ncols[f.target_table] for t in body)
    want = C.canon((f, *map(int, v)) for f, v in card.items())
    assert C.spark_rows(jobs.sender_scorecard(spark, lake(scale))) == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_delivery_size_outliers(spark, scale):
    lines = brute.file_contents(brute.read(scale, "file_lines"))
    verdicts = brute.validation(scale)
    files = verdicts[verdicts.status == "accepted"].merge(brute.read(scale, "landed_files")[["file_id", "feed_id"]], on="file_id")
    want = []
    for feed, group in files.sort_values(["process_date", "file_id"]).groupby("feed_id"):
        sizes = []
        for f in group.itertuples():
            raws = lines.get(f.file_id, [])
            wide = {b"\r\x00", b"\x00\r"} if brute.charset_of(raws) == "UTF-16" else set()
            sizes.append(sum(r not in {b"", b"\r"} | wide for r in raws))
            usual = statistics.median(sizes[-15:-1]) if len(sizes) > 14 else sizes[-1]
            if not usual / 2 <= sizes[-1] <= usual * 2:
                want.append((f.file_id, feed, f.process_date, sizes[-1], float(usual)))
    assert C.spark_rows(jobs.delivery_size_outliers(spark, lake(scale))) == C.canon(want)
    assert want or scale == "odd"
