"""A plain-Python reading of delivered feed lines, used to check the Spark parser."""

from __future__ import annotations

import csv
import datetime as dt
import re

from rebound.functions.parsing import NULL_TOKENS
from rebound.schema import PURCHASE_COLUMNS, PURCHASE_TYPES

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def fields(text: str) -> list[str]:
    return next(csv.reader([text])) if text != "" else [""]


def typed(name: str, raw: str | None):
    kind = PURCHASE_TYPES[name].simpleString()
    if name == "is_returned":
        return 1 if raw is not None and raw.strip().lower() in ("1", "true", "yes") else 0
    if raw is None or raw in NULL_TOKENS:
        return None
    if kind == "double":
        t = raw.strip()
        return float(t) if DECIMAL.fullmatch(t) else None
    if kind == "int":
        t = raw.strip()
        if INTEGER.fullmatch(t) and -(2**31) <= int(t) < 2**31:
            return int(t)
        return None
    if kind == "date":
        t = raw.strip(" ")
        if not ISO.fullmatch(t):
            return None
        try:
            return dt.date.fromisoformat(t)
        except ValueError:
            return None
    return raw


def parse(lines: list[tuple]) -> list[tuple]:
    """lines: (file_name, file_modified, line_number, line).  Returns parsed feed rows."""
    files: dict[str, dict] = {}
    for name, modified, number, line in lines:
        f = files.setdefault(name, {"modified": modified, "lines": {}})
        f["lines"][number] = line
    offset = 0
    out = []
    for name in sorted(files, key=lambda n: (files[n]["modified"], n)):
        body = files[name]["lines"]
        header = [h.strip().lower().replace(" ", "_") for h in fields(body.get(1, "").removesuffix("\r"))]
        position = {}
        for i, h in enumerate(header):
            if h in PURCHASE_COLUMNS and h not in position:
                position[h] = i
        for number in sorted(body):
            text = body[number].removesuffix("\r")
            if number == 1 or text == "":
                continue
            values = fields(text)
            raw = {c: (values[position[c]] if c in position and position[c] < len(values) else None) for c in PURCHASE_COLUMNS}
            out.append((name, number, offset + number, *[typed(c, raw[c]) for c in PURCHASE_COLUMNS]))
        offset += max(body)
    return out
