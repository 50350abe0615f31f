"""Extract cleaning and file verdicts against a plain-Python version of the
same rules (Python codecs and the csv module) on the small extract table."""

import collections
import csv
import datetime as dt
import re

import pytest

from ledgerkit.plans import loads
from ledgerkit.plans.common import Inputs

NULLS = {"", "nan", "NaN", "NULL", "null", "NA", "N/A", "n/a", "None", "#N/A", "<NA>"}
TABLES = ("ft_balance_f", "ft_posting_f", "md_account_d", "md_currency_d", "md_exchange_rate_d",
          "md_ledger_account_s")
KEYS = {"ft_balance_f": ("on_date", "account_rk"), "md_account_d": ("data_actual_date", "account_rk"),
        "md_currency_d": ("currency_rk", "data_actual_date"), "md_exchange_rate_d": ("data_actual_date", "currency_rk"),
        "md_ledger_account_s": ("ledger_account", "start_date")}


def encoding_of(lines):
    data = b"\n".join(lines)
    try:
        data.decode("utf-8")
        return "utf-8-sig" if data.startswith(b"\xef\xbb\xbf") else "utf-8"
    except UnicodeDecodeError:
        return "cp1251" if b"\x98" not in data else "latin-1"


def parse_date(v):
    if v is None:
        return None
    v = re.sub(r" \d{1,2}:\d{1,2}:\d{1,2}$", "", v)
    for pat, order in ((r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{1,2})\.(\d{1,2})\.(\d{4})", "dmy"),
                       (r"(\d{1,2})-(\d{1,2})-(\d{4})", "dmy"), (r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy"),
                       (r"(\d{1,2})\.(\d{1,2})\.(\d{2})", "dmy2")):
        m = re.fullmatch(pat, v)
        if m:
            a, b, c = (int(x) for x in m.groups())
            y, mo, d = (a, b, c) if order == "ymd" else (c + 2000 if order == "dmy2" else c, b, a)
            try:
                return dt.date(y, mo, d).isoformat()
            except ValueError:
                return None
    return None


def clean(raw):
    if raw is None or raw in NULLS:
        return None
    s = raw.strip()
    return None if s == "nan" else s


def table_of(name):
    base = name.rsplit("/", 1)[-1]
    for t in TABLES:
        if base == f"{t}.csv" or base.startswith(f"{t}_"):
            return t
    return None


def brute_force(rows):
    files = collections.defaultdict(list)
    for r in rows:
        files[r.file_name].append((r.line_no, bytes(r.line)))
    cleaned, verdicts = {}, {}
    for name, lines in files.items():
        table = table_of(name)
        if table is None:
            continue
        lines.sort()
        raw = [b for _, b in lines]
        enc = encoding_of(raw)
        texts = [b.decode("utf-8-sig" if i == 0 and enc == "utf-8-sig" else
                          ("utf-8" if enc.startswith("utf-8") else enc)) for i, b in enumerate(raw)]
        texts = [t[:-1] if t.endswith("\r") else t for t in texts]
        parsed = [next(csv.reader([t], delimiter=";", quotechar='"')) if t else [""] for t in texts]
        names = [h.strip().lower() for h in parsed[0]]
        data = [(lines[i][0], f) for i, f in enumerate(parsed) if i > 0]
        ok = [(n, f) for n, f in data if len(f) == len(names)]
        bad_count = len(ok) != len(data)
        restored = {}
        for j, c in enumerate(names):
            if "date" in c or "dt" in c:
                continue
            vals = [clean(f[j]) for _, f in ok]
            nn = [v for v in vals if v is not None]
            numeric = all(re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v) for v in nn)
            floaty = any(v is None or "." in v for v in vals)
            whole = all(re.fullmatch(r"[+-]?(\d+(\.0*)?|\.0+)", v) for v in nn)
            restored[j] = numeric and floaty and whole and bool(vals)
        per_line = []
        for n, f in ok:
            out = []
            for j, c in enumerate(names):
                v = clean(f[j])
                if "date" in c or "dt" in c:
                    v = parse_date(v)
                else:
                    if restored[j]:
                        v = "0" if v is None else str(int(float(v))) if abs(float(v)) < 1e15 else v.split(".")[0]
                    if "code" in c and v is not None and len(v) < 3:
                        v = v.rjust(3, "0")
                out.append(v)
                cleaned[(name, n, c)] = v
            per_line.append(tuple(out))
        distinct = set(per_line)
        bad_key = False
        if table in KEYS:
            idx = [names.index(k) if k in names else None for k in KEYS[table]]
            keys = collections.Counter(tuple(row[i] if i is not None else None for i in idx) for row in distinct)
            bad_key = any(c > 1 or None in k for k, c in keys.items())
        failed = bad_count or bad_key
        verdicts[name] = ("Error", None) if failed else ("Success", len(distinct))
    return cleaned, verdicts


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, brute_force(Inputs(spark, data_dir).extract_lines.collect())


def test_clean_values_match(spark, case):
    data_dir, expected = case
    got = {(r.file_name, r.line_no, r.column_name): r.value
           for r in loads.clean_extract_values(spark, data_dir).collect()}
    assert got == expected[0]


def test_file_verdicts_match(spark, case):
    data_dir, expected = case
    got = {r.file_name: (r.status, r.row_count) for r in loads.load_csv_extracts(spark, data_dir).collect()}
    assert got == expected[1]
