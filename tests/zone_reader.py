"""A plain-Python statement of the landing-zone rules, for comparison."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import regex

ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
WORD = r"[\p{L}\p{Nd}\p{M}_]"


def parse_instant(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    base, frac, offset = m.groups()
    micros = int(((frac or ".")[1:] + "000000")[:6])
    try:
        value = dt.datetime.fromisoformat(base + ("+00:00" if offset == "Z" else offset))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(microsecond=micros)


def matches(title, keyword="data"):
    if not isinstance(title, str):
        return False
    pattern = rf"(?<!{WORD}){regex.escape(keyword)}(?!{WORD})"
    return regex.search(pattern, title, flags=regex.IGNORECASE) is not None


def zone(folder: str) -> list[dict]:
    """Valid lines: distinct, one leading byte-order mark and JSON white space removed."""
    lines = pd.read_parquet(f"{folder}/landing_lines.parquet").drop_duplicates(["file_name", "line_no"])
    out = []
    for r in lines.itertuples():
        text = r.line[1:] if r.line.startswith("﻿") else r.line
        text = text.strip(" \t\n\r")
        if not text:
            continue
        try:
            value = json.loads(text)
        except ValueError:
            continue
        day = r.day.date() if hasattr(r.day, "date") else r.day
        out.append({"source": r.source, "day": day, "file_name": r.file_name, "line_no": r.line_no,
                    "payload": text, "value": value, "written_at": r.written_at})
    return out


def typed(folder: str) -> list[dict]:
    api = dict(pd.read_parquet(f"{folder}/feeds.parquet")[["source", "api"]].itertuples(index=False))
    rows = []
    for z in zone(folder):
        if z["source"] not in api or not isinstance(z["value"], dict):
            continue
        v, a = z["value"], api[z["source"]]
        row = dict(z, api=a)
        if a == "range":
            row["offer_id"] = v.get("id") if isinstance(v.get("id"), str) else None
            row["title"] = v.get("title") if isinstance(v.get("title"), str) else None
            row["offer_ts"] = parse_instant(v.get("created_at"))
            row["country_codes"] = None
        else:
            row["offer_id"] = v.get("objectID") if isinstance(v.get("objectID"), str) else None
            row["title"] = v.get("name") if isinstance(v.get("name"), str) else None
            ts = v.get("published_at_timestamp")
            ok = isinstance(ts, int) and not isinstance(ts, bool)
            row["offer_ts"] = dt.datetime.fromtimestamp(ts, dt.timezone.utc) if ok else None
            offices = v.get("offices")
            row["country_codes"] = [
                o["country_code"] for o in offices
                if isinstance(o, dict) and isinstance(o.get("country_code"), str)
            ] if isinstance(offices, list) else []
        rows.append(row)
    return rows
