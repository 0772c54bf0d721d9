"""A plain-Python reading of the stage CSV rules, used as a brute-force check of the Spark parser."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
import datetime as dt


def split_records(text: str) -> list[str]:
    """Records end at a newline outside a quoted field; a quote within an unquoted field is text."""
    records, start, i = [], 0, 0
    while i < len(text):
        j = i
        while text[j:j + 1] == " ":
            j += 1
        if text[j:j + 1] == '"':
            j += 1
            while j < len(text) and (text[j] != '"' or text[j + 1:j + 2] == '"'):
                j += 2 if text[j] == '"' else 1
            closed = j < len(text)
            j += 1
            while text[j:j + 1] == " ":
                j += 1
            if closed and text[j:j + 1] in (",", "\n", ""):
                i = j
        while i < len(text) and text[i] not in ",\n":
            i += 1
        if text[i:i + 1] == "\n":
            records.append(text[start:i])
            start = i + 1
        i += 1
    if start < len(text):
        records.append(text[start:])
    return records


def split_fields(record: str) -> list[str | None]:
    out, i, n = [], 0, len(record)
    while True:
        j = i
        while j < n and record[j] == " ":
            j += 1
        value, end = None, None
        if j < n and record[j] == '"':
            k, buf = j + 1, []
            while k < n:
                if record[k] == '"':
                    if k + 1 < n and record[k + 1] == '"':
                        buf.append('"')
                        k += 2
                        continue
                    break
                buf.append(record[k])
                k += 1
            closed = k < n
            k += 1
            while k < n and record[k] == " ":
                k += 1
            if closed and (k >= n or record[k] == ","):
                value, end = "".join(buf), k
        if end is None:
            comma = record.find(",", i)
            end = n if comma < 0 else comma
            value = record[i:end].strip(" ") or None
        out.append(None if value in ("NULL", "null") else value)
        if end >= n:
            return out
        i = end + 1


def parse_file(text: str):
    records = split_records(text)
    header = split_fields(records[0]) if records else []
    return header, [split_fields(r) for r in records[1:]]


DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def fits(value: str | None, type_name: str) -> bool:
    if value is None or type_name == "string":
        return True
    if type_name == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False
        try:
            dt.date.fromisoformat(value)
            return True
        except ValueError:
            return False
    if type_name == "bigint":
        return bool(re.fullmatch(r"[+-]?[0-9]+", value)) and -(2 ** 63) <= int(value) < 2 ** 63
    p, s = map(int, re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", type_name).groups())
    if not DECIMAL.match(value):
        return False
    try:
        rounded = Decimal(value).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False
    return len(str(abs(rounded)).split(".")[0].lstrip("0")) <= p - s
