"""A plain-Python reading of the drop files, line by line, as an independent check of the Spark
parser. It is only fit for test-sized inputs."""

from __future__ import annotations

import csv
import datetime as dt
import re

from starloom.functions.names import normalize_header
from starloom.sources.tables import DROPPED_COLUMNS, SOURCE_COLUMN_NAMES, SOURCE_TYPES, STAGED_COLUMNS, TIME_COLUMNS

NULLS = {"", "NA", "N/A", "NULL", "nan"}
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME_RE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})")


def fields(text: str) -> list[str]:
    return next(csv.reader([text])) if text else [""]


def parse_time(text):
    if text is None:
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    mo, d, y, h, mi = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


def read_feed(rows):
    """rows: (file_name, line_no, raw bytes). Returns header fields, quarantine and good lines."""
    headers, data = {}, []
    for f, n, raw in rows:
        text = bytes(raw).decode("latin-1")
        if n == 1:
            headers[f] = fields(text)
        elif len(raw) > 0:
            data.append((f, n, text))
    header_rows = []
    layouts = {}
    for f, titles in headers.items():
        names = [normalize_header(t) for t in titles]
        for i, (t, c) in enumerate(zip(titles, names)):
            header_rows.append((f, i + 1, t, c, c in SOURCE_COLUMN_NAMES, names.count(c) > 1))
        layout = {}
        for i, c in enumerate(names):
            if c in SOURCE_COLUMN_NAMES and c not in layout:
                layout[c] = i
        layouts[f] = (len(titles), layout)
    quarantine, good = [], []
    for f, n, text in data:
        width, layout = layouts.get(f, (None, {}))
        parts = fields(text)
        if width is None or len(parts) != width:
            quarantine.append((f, n, "field_count", text))
            continue
        values, bad = {}, False
        for c in SOURCE_COLUMN_NAMES:
            v = parts[layout[c]] if c in layout else None
            if v is None or v in NULLS:
                values[c] = None
                continue
            t = SOURCE_TYPES[c]
            if t == "bigint":
                if not INT_RE.fullmatch(v) or not -(2**63) <= int(v) < 2**63:
                    bad = True
                    continue
                values[c] = int(v)
            elif t == "double":
                if not DEC_RE.fullmatch(v):
                    bad = True
                    continue
                values[c] = float(v)
            else:
                values[c] = v
        if bad:
            quarantine.append((f, n, "bad_value", text))
        else:
            good.append((f, n, values))
    return header_rows, quarantine, good


def stage(good):
    """Keep the last line per order line id by (file, line); parse times; drop two columns."""
    latest = {}
    for f, n, values in sorted(good, key=lambda g: (g[0], g[1])):
        latest[values["order_item_id"]] = values
    out = []
    for values in latest.values():
        row = dict(values)
        for c in TIME_COLUMNS:
            row[c] = parse_time(row[c])
        for c in DROPPED_COLUMNS:
            row.pop(c)
        out.append(tuple(row[c] for c in STAGED_COLUMNS))
    return out
