"""Plain-Python statements of the queries, run over a table folder, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

DATE = re.compile(r"\d{4}-\d{2}-\d{2}")
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)")


def load(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def fetches(root):
    s = load(root, "snapshots").drop_duplicates("fetch_id")
    return s.sort_values(["source_id", "fetched_at", "fetch_id"])


def split_lines(text: str) -> list[str]:
    pieces = re.split(r"\r?\n", text)
    return pieces[:-1] if pieces[-1] == "" else pieces


def decode(body: bytes) -> str:
    if body.startswith(b"\xef\xbb\xbf"):
        body = body[3:]
    return body.decode("utf-8", errors="replace")


def parse_date(s):
    if s is None or not DATE.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def parse_value(s):
    if s is None or not NUMBER.fullmatch(s):
        return None
    v = Decimal(s).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 15 else None


def parse_line(line):
    fields = line.split(",")
    d = parse_date(fields[0])
    v = parse_value(fields[1]) if len(fields) > 1 else None
    corrupt = len(fields) != 2 or (fields[0] != "" and d is None) or (len(fields) > 1 and fields[1] != "" and v is None)
    return d, v, (line if corrupt else None)


def observations(body: bytes):
    out = []
    for i, line in enumerate(split_lines(decode(body))):
        if i == 0 or line == "":
            continue
        out.append((i,) + parse_line(line))
    return out


def validate(body: bytes):
    raw = body[3:] if body.startswith(b"\xef\xbb\xbf") else body
    lines = split_lines(decode(body))
    n_rows = max(len(lines) - 1, 0)
    if len(raw) == 0:
        return "empty", n_rows
    try:
        raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", n_rows
    header = lines[0].split(",") if lines else []
    if len(header) != 2 or header[0] not in ("DATE", "observation_date"):
        return "bad_header", n_rows
    if n_rows == 0:
        return "no_rows", n_rows
    pat = re.compile(r"\d{4}-\d{2}-\d{2},(\.|[+-]?(\d+\.?\d*|\.\d+))?")
    dates = []
    for line in lines[1:]:
        if not pat.fullmatch(line) or parse_date(line[:10]) is None:
            return "bad_line", n_rows
        dates.append(line[:10])
    if any(b <= a for a, b in zip(dates, dates[1:])):
        return "dates_not_increasing", n_rows
    return None, n_rows


def valid_fetches(root):
    f = fetches(root)
    f = f[f.content.notna()].copy()
    f["reason"] = [validate(bytes(c))[0] for c in f.content]
    return f[f.reason.isna()]


def latest_valid(root):
    v = valid_fetches(root)
    return v.sort_values(["fetched_at", "fetch_id"]).groupby("source_id").tail(1)


def normalized(body: bytes) -> bytes:
    if body.startswith(b"\xef\xbb\xbf"):
        body = body[3:]
    body = body.replace(b"\r\n", b"\n")
    return body[:-1] if body.endswith(b"\n") else body


def object_key(dataset, asset):
    name = (dataset if asset is None else asset) + ".csv"
    return f"{dataset}/dataset/{name.split('/', 1)[-1].replace(' ', '_').lower()}"


def md5(b):
    return hashlib.md5(b).hexdigest()


def log_loss(p, y):
    p = min(max(p, 0.001), 0.999)
    return -(math.log(p) if y else math.log(1 - p))
