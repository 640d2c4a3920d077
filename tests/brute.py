"""A plain-Python model of the document pipeline, one document at a time.

It follows the stated rules literally -- parse, validate, flatten, convert,
then load documents one by one in load order into a dictionary -- so that the
Spark plans, which do the same work as joins and aggregates, can be checked
against it on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq

RATES_FILE = "fx_rates.json"
DECIMAL_TEXT = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")
DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
Q18 = Decimal(1).scaleb(-18)


def read(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _reject_constant(name):
    raise ValueError(name)


def parse(payload: str):
    try:
        return json.loads(payload, parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None


def status(doc, parsed_ok: bool) -> str:
    if not parsed_ok:
        return "bad_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("base"), str) or doc["base"] == "":
        return "bad_base"
    rates = doc.get("rates")
    if not isinstance(rates, dict) or not rates:
        return "bad_rates"
    if not any(isinstance(v, dict) and v for v in rates.values()):
        return "no_rows"
    return "ok"


def judge(payload: str) -> tuple[str, object]:
    try:
        doc = json.loads(payload, parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_constant)
        ok = True
    except (ValueError, TypeError):
        doc, ok = None, False
    return status(doc, ok), doc


def rate_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, str):
        return value
    return json.dumps(value)


def flatten(doc) -> list[tuple[str, str, str, str | None]]:
    out = []
    for day, members in doc["rates"].items():
        if isinstance(members, dict):
            for symbol, value in members.items():
                out.append((day, doc["base"], symbol, rate_text(value)))
    return out


def strict_date(text: str):
    if not DATE_TEXT.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def to_decimal(text, scale: int = 18):
    if text is None or not DECIMAL_TEXT.fullmatch(text):
        return None
    return Decimal(text.strip()).quantize(Decimal(1).scaleb(-scale))


def conform(doc, scale: int = 18):
    """Typed rows of a document, or None when a value does not convert."""
    rows = []
    for day, base, symbol, text in flatten(doc):
        date = strict_date(day)
        rate = to_decimal(text, scale)
        if date is None or (text is not None and rate is None):
            return None
        rows.append((date, base, symbol, rate))
    return rows


def latest_landings(landings: list[dict]) -> list[dict]:
    best = {}
    for r in landings:
        k = r["file_path"]
        if k not in best or (r["file_mtime"], r["payload_id"]) > (best[k]["file_mtime"], best[k]["payload_id"]):
            best[k] = r
    return list(best.values())


def rates_files(landings: list[dict]) -> list[dict]:
    return [r for r in landings if r["file_path"].rsplit("/", 1)[-1] == RATES_FILE]


def accepted(landing: dict):
    """Typed rows when the incremental load accepts the landing, else None."""
    st, doc = judge(landing["payload"])
    if st != "ok":
        return None
    rows = conform(doc)
    if rows is None or any(r[3] is None for r in rows):
        return None
    return rows


def load_in_order(landings: list[dict], staging: dict | None = None) -> dict:
    """Sequential upserts: key -> (rate, payload_id)."""
    staging = {} if staging is None else staging
    for landing in sorted(landings, key=lambda r: (r["file_mtime"], r["payload_id"])):
        rows = accepted(landing)
        if rows is None:
            continue
        for date, base, symbol, rate in rows:
            staging[(date, base, symbol)] = (rate, landing["payload_id"])
    return staging


def changes(rows: dict, lags=(1, 7)) -> dict:
    """key -> (rate, change per lag) with rows-not-days lags within each pair."""
    series = {}
    for (date, base, symbol), rate in rows.items():
        series.setdefault((base, symbol), []).append((date, rate))
    out = {}
    for (base, symbol), points in series.items():
        points.sort(key=lambda p: p[0])
        for i, (date, rate) in enumerate(points):
            diffs = []
            for n in lags:
                prev = points[i - n][1] if i >= n else None
                diffs.append(None if prev is None or rate is None else rate - prev)
            out[(date, base, symbol)] = (rate, *diffs)
    return out


def read_line(line: str, scale: int = 18):
    """Typed fields of one NDJSON line, or None when the line is unreadable."""
    try:
        obj = json.loads(line, parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    d = obj.get("fx_date")
    out["fx_date"] = None if d is None else (strict_date(d) if isinstance(d, str) else None)
    if d is not None and out["fx_date"] is None:
        return None
    for f in ("base", "symbol"):
        v = obj.get(f)
        out[f] = v if v is None or isinstance(v, str) else rate_text(v)
    r = obj.get("rate")
    out["rate"] = None if r is None else to_decimal(rate_text(r), scale)
    if r is not None and out["rate"] is None:
        return None
    ts = obj.get("load_ts")
    if ts is None:
        out["load_ts"] = None
    else:
        try:
            parsed = dt.datetime.fromisoformat(ts)
        except (TypeError, ValueError):
            return None
        if parsed.tzinfo is None:
            return None
        out["load_ts"] = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return out


def read_files(lines: list[dict], scale: int = 18) -> list[dict]:
    """Rows of the processed files that load whole; blank lines skipped."""
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_path"], []).append(r)
    out = []
    for path, rows in by_file.items():
        typed = []
        for r in rows:
            if r["line"].strip() == "":
                continue
            t = read_line(r["line"], scale)
            if t is None:
                typed = None
                break
            typed.append({"file_path": path, "line_no": r["line_no"], **t})
        out.extend(typed or [])
    return out
