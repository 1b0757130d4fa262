"""Plain-Python versions of the lake rules, used as oracles on small inputs.

They read the parquet tables with pandas and apply each rule line by line,
with no Spark involved, so the Spark jobs can be checked against them.
"""

import csv
import datetime as dt
import os

import pandas as pd

UTF16_BOMS = (b"\xff\xfe", b"\xfe\xff")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read(scale: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir(scale), f"{name}.parquet"))


def file_contents(lines: pd.DataFrame) -> dict[int, list[bytes]]:
    out: dict[int, list[bytes]] = {}
    for fid, grp in lines.sort_values(["file_id", "line_no"]).groupby("file_id"):
        out[int(fid)] = [bytes(r) for r in grp.raw]
    return out


def charset_of(raws: list[bytes]) -> str:
    if raws and raws[0][:2] in UTF16_BOMS:
        return "UTF-16"
    content = b"".join(r + b"\n" for r in raws)
    if all(b < 0x80 for b in content):
        return "US-ASCII"
    try:
        content.decode("utf-8")
        return "UTF-8"
    except UnicodeDecodeError:
        return "ISO-8859-1"


def decode_line(raw: bytes, charset: str, first: bool, big_endian: bool = False) -> str:
    if charset == "UTF-16":
        if first and raw[:2] in UTF16_BOMS:
            raw = raw[2:]
        return raw.decode("utf-16-be" if big_endian else "utf-16-le")
    if charset == "UTF-8":
        if first and raw.startswith(b"\xef\xbb\xbf"):
            raw = raw[3:]
        return raw.decode("utf-8")
    if charset == "US-ASCII":
        return raw.decode("ascii")
    return raw.decode("latin-1")


def split_line(line: str, delimiter: str) -> list:
    fields = next(csv.reader([line], delimiter=delimiter, quotechar='"', doublequote=True))
    if line == "":
        fields = [""]
    return [None if f == "" else f for f in fields]


def process_date(path: str, template: str) -> str:
    i = template.index("YYYYMMDD")
    return path[i:i + 8]


def is_date(s: str) -> bool:
    try:
        return dt.datetime.strptime(s, "%Y%m%d").strftime("%Y%m%d") == s
    except ValueError:
        return False


def decoded_files(scale: str):
    """file_id -> (charset, [(line_no, text without BOM and final CR)])."""
    lines = read(scale, "file_lines")
    out = {}
    for fid, raws in file_contents(lines).items():
        cs = charset_of(raws)
        be = bool(raws) and raws[0][:2] == b"\xfe\xff"
        texts = []
        for i, r in enumerate(raws, start=1):
            t = decode_line(r, cs, i == 1, be)
            if t.endswith("\r"):
                t = t[:-1]
            texts.append((i, t))
        out[fid] = (cs, texts)
    return out


def validation(scale: str, overwritten: bool = True) -> pd.DataFrame:
    feeds = read(scale, "feeds").set_index("feed_id")
    landed = read(scale, "landed_files")
    cat = read(scale, "catalog_columns")
    ncols = cat[~cat.is_partition].groupby("table_name").column_name.nunique().to_dict()
    files = decoded_files(scale)
    last = landed.sort_values(["landed_at", "file_id"]).groupby("path").file_id.last().to_dict()
    rows = []
    for r in landed.itertuples():
        f = feeds.loc[r.feed_id]
        pdate = process_date(r.path, f.path_template)
        reason = None
        if overwritten and last[r.path] != r.file_id:
            reason = "overwritten"
        elif not is_date(pdate):
            reason = "invalid_date"
        else:
            texts = [t for _, t in files.get(r.file_id, ("", []))[1] if t != ""]
            if texts and len(split_line(texts[0], f.delimiter)) != ncols[f.target_table]:
                reason = "column_count"
        rows.append((r.file_id, r.path, pdate, "accepted" if reason is None else "rejected", reason))
    return pd.DataFrame(rows, columns=["file_id", "path", "process_date", "status", "reason"])


def records(scale: str, entity: str, overwritten: bool = True) -> pd.DataFrame:
    """Records of accepted files of ``entity`` with process_date and file_id."""
    feeds = read(scale, "feeds").set_index("feed_id")
    landed = read(scale, "landed_files").set_index("file_id")
    cat = read(scale, "catalog_columns")
    verdicts = validation(scale, overwritten)
    files = decoded_files(scale)
    out = []
    for v in verdicts[verdicts.status == "accepted"].itertuples():
        f = feeds.loc[landed.loc[v.file_id].feed_id]
        if f.entity != entity:
            continue
        cols = list(cat[(cat.table_name == f.target_table) & ~cat.is_partition].sort_values("ordinal").column_name)
        texts = [(n, t) for n, t in files.get(v.file_id, ("", []))[1] if t != ""]
        if f.has_header:
            texts = texts[1:]
        for n, t in texts:
            fields = split_line(t, f.delimiter)
            fields = (fields + [None] * len(cols))[: len(cols)]
            out.append(dict(zip(cols, fields), process_date=v.process_date, file_id=v.file_id, line_no=n))
    return pd.DataFrame(out)


def incremental(recs: pd.DataFrame, history: pd.DataFrame, keys: list[str], dates: list[str],
                sentinel: str | None = None) -> pd.DataFrame:
    """Date-by-date incremental load: one anti-join per date against everything loaded so far."""
    def key(row):
        return tuple((sentinel if row[k] is None or (isinstance(row[k], float) and pd.isna(row[k])) and sentinel
                      else ("<NULL>" if row[k] is None or (isinstance(row[k], float) and pd.isna(row[k])) else row[k]))
                     for k in keys)
    seen = {key(r) for r in history.to_dict("records")}
    out = []
    for d in dates:
        batch = recs[recs.process_date == d].to_dict("records")
        new = [r for r in batch if key(r) not in seen]
        for r in new:
            seen.add(key(r))
        out.extend(new)
    return pd.DataFrame(out, columns=recs.columns)


def repair(scale: str, match: str = "contains") -> tuple[list[tuple], list[tuple]]:
    """Repaired lines ``(file_id, line_no, raw)`` and dropped lines ``(file_id, line_no, raw, matched)``."""
    import re

    feeds = read(scale, "feeds").set_index("feed_id")
    landed = read(scale, "landed_files")
    cat = read(scale, "catalog_columns")
    raw_lines = file_contents(read(scale, "file_lines"))
    last = landed.sort_values(["landed_at", "file_id"]).groupby("path").file_id.last()
    out, dropped = [], []
    for fid in last.values:
        fid = int(fid)
        f = feeds.loc[landed.set_index("file_id").loc[fid].feed_id]
        names = [c.upper() for c in cat[(cat.table_name == f.target_table) & ~cat.is_partition]
                 .sort_values("ordinal").column_name]
        raws = raw_lines.get(fid, [])
        cs = charset_of(raws)
        if cs == "UTF-16":
            continue
        enc = {"UTF-8": "utf-8", "US-ASCII": "ascii", "ISO-8859-1": "latin-1"}[cs]
        out.append((fid, 1, f.delimiter.join(names).encode(enc)))
        n = 1
        for i, r in enumerate(raws, start=1):
            t = decode_line(r, cs, i == 1)
            if t.endswith("\r"):
                t = t[:-1]
            if match == "contains":
                hit = next((x for x in names if x in t), None)
            else:
                words = {w.upper() for w in re.findall(r"[^\W]+", t)}
                hit = next((x for x in names if x in words), None)
            if hit is None:
                n += 1
                out.append((fid, n, t.encode(enc)))
            else:
                dropped.append((fid, i, r, hit))
    return out, dropped


def identity_clusters(scale: str) -> list[tuple]:
    """Union-find over ids sharing a linkable identity number."""
    import re

    df = read(scale, "raw_personas")
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_dni: dict[int, int] = {}
    for idp, dni in zip(df.id_persona, df.dni):
        if idp is None or not re.fullmatch(r"[0-9]{1,18}", idp.strip(" ")):
            continue
        i = int(idp.strip(" "))
        parent.setdefault(i, i)
        if dni is None:
            continue
        d = dni.strip(" ").replace(".", "")
        if not re.fullmatch(r"[0-9]{7,8}", d) or set(d) == {"0"}:
            continue
        d = int(d)
        if d in by_dni:
            a, b = find(i), find(by_dni[d])
            parent[max(a, b)] = min(a, b)
        else:
            by_dni[d] = i
    roots = {i: find(i) for i in parent}
    sizes: dict[int, int] = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return [(i, r, sizes[r]) for i, r in roots.items()]
