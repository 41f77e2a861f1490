"""Decode the first sheet of one XLSX workbook into rows of cell text.

A workbook is a ZIP of XML parts and cannot be split, so one task decodes
one file; Spark parallelises across files (see :mod:`sheetflow.sources.workbooks`).
Only the standard library is used: ``zipfile`` and ``xml.etree.iterparse``.

Cell text rules:

* shared, inline and rich strings: their exact text (runs concatenated)
* booleans: ``TRUE`` / ``FALSE``; error cells: their code, e.g. ``#N/A``
* formulas: their cached value, typed as the cell says
* numbers: plain decimals without trailing zeros, as few digits as identify
  the double, so equal values give equal text
* date-formatted numbers: ``YYYY-MM-DD HH:MM:SS`` of the nearest second, taking
  the workbook's 1900 or 1904 date system into account
* a number or date that is none, or out of range: the stored text, as a string
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from decimal import Decimal

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(45, 48))
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')

# Kinds reported per cell, used for type inference.
STRING, INT, FLOAT, DATE, BOOL, ERROR = "string", "int", "float", "date", "bool", "error"


#: What the ZIP and XML readers raise for damaged content, and what bad references within it lead to.
_DAMAGE = (
    zipfile.BadZipFile, zlib.error, ET.ParseError, OSError, EOFError, ValueError, LookupError, ArithmeticError,
    RuntimeError, TypeError, AttributeError,
)


class UnreadableWorkbook(Exception):
    """The content is not a readable workbook (empty, corrupt, or without a sheet)."""


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


# Characters XML cannot carry are written as _xHHHH_ in spreadsheet strings (a literal
# "_x" sequence is itself written as _x005F_x...).
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _text_of(elem) -> str:
    """Concatenated text of the ``t`` runs of a string item, skipping phonetic runs."""
    parts = []
    for child in elem:
        if child.tag == _NS + "t":
            parts.append(child.text or "")
        elif child.tag == _NS + "r":
            for t in child.iter(_NS + "t"):
                parts.append(t.text or "")
    text = "".join(parts)
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _shows_date(code: str) -> bool:
    """Whether a custom number format displays a date or time."""
    return any(ch in "ymdhs" for ch in _QUOTED.sub("", code).lower())


def _styles(z: zipfile.ZipFile, path: str) -> list[bool]:
    """Per cell style index, whether it displays numbers as dates."""
    if path not in z.namelist():
        return []
    root = ET.fromstring(z.read(path))
    custom = {}
    fmts = root.find(_NS + "numFmts")
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId"))] = _shows_date(f.get("formatCode") or "")
    out = []
    xfs = root.find(_NS + "cellXfs")
    for xf in (xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId") or 0)
        out.append(custom.get(fid, fid in _BUILTIN_DATE_FORMATS))
    return out


def _resolve(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    parts = base.split("/")[:-1] + target.split("/")
    out = []
    for p in parts:
        if p == "..":
            if out:
                out.pop()
        elif p not in ("", "."):
            out.append(p)
    return "/".join(out)


def _serial_to_text(value: float, date1904: bool) -> str:
    if date1904:
        base = dt.datetime(1904, 1, 1)
    elif value < 60:
        base = dt.datetime(1899, 12, 31)  # before the fictitious 1900-02-29
    else:
        base = dt.datetime(1899, 12, 30)
    when = base + dt.timedelta(seconds=math.floor(value * 86_400 + 0.5))
    return when.isoformat(" ")


def number_text(value: float) -> tuple[str, str]:
    text = format(Decimal(repr(value)), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return ("0" if text == "-0" else text), INT if value.is_integer() else FLOAT


def open_workbook(content: bytes):
    """``(zip, sheet name, sheet part, date1904, styles, shared strings)`` of the first sheet."""
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    first = wb.find(_NS + "sheets")[0]
    pr = wb.find(_NS + "workbookPr")
    date1904 = pr is not None and (pr.get("date1904") or "").lower() in ("1", "true")
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(_PKG_REL_NS + "Relationship") if r.get("Target")}

    def part(ending: str) -> str:
        return next((_resolve("xl/workbook.xml", t) for t in targets.values() if t.endswith(ending)), f"xl/{ending}")

    shared = []
    if part("sharedStrings.xml") in z.namelist():
        for _, si in ET.iterparse(z.open(part("sharedStrings.xml"))):
            if si.tag == _NS + "si":
                shared.append(_text_of(si))
                si.clear()
    sheet = _resolve("xl/workbook.xml", targets[first.get(_REL_NS + "id")])
    return z, first.get("name"), sheet, date1904, _styles(z, part("styles.xml")), shared


def read_rows(content: bytes):
    """``(sheet_name, rows)``; rows are ``(row_number, cells, kinds)`` for rows with a cell.

    Raises :class:`UnreadableWorkbook` for content that is not a workbook,
    including a sheet part that is truncated or not well-formed XML.
    """
    rows = []
    try:
        z, name, part, date1904, styles, shared = open_workbook(content)
        next_row = 1
        for _, row in ET.iterparse(z.open(part)):
            if row.tag != _NS + "row":
                continue
            number = int(row.get("r") or next_row)
            next_row = number + 1
            cells: dict[int, tuple[str, str]] = {}
            pos = 0
            for c in row.iter(_NS + "c"):
                ref = c.get("r")
                pos = _col_index(ref) if ref else pos
                cell = _cell(c, shared, styles, date1904)
                if cell is not None:
                    cells[pos] = cell
                pos += 1
            row.clear()
            if cells:
                width = max(cells) + 1
                rows.append((
                    number,
                    [cells[i][0] if i in cells else None for i in range(width)],
                    [cells[i][1] if i in cells else None for i in range(width)],
                ))
    except _DAMAGE as e:
        raise UnreadableWorkbook(str(e)) from e
    return name, rows


def _cell(c, shared, styles, date1904):
    t = c.get("t") or "n"
    if t == "inlineStr":
        is_ = c.find(_NS + "is")
        return (_text_of(is_), STRING) if is_ is not None else None
    v = c.find(_NS + "v")
    if v is None or v.text is None:
        return None
    text = v.text
    if t == "s":
        return shared[int(text)], STRING
    if t in ("str", "inlineStr"):
        return text, STRING
    if t == "b":
        return ("TRUE" if text.strip() in ("1", "true") else "FALSE"), BOOL
    if t == "e":
        return text, ERROR
    s = c.get("s")
    is_date = s is not None and int(s) < len(styles) and styles[int(s)]
    try:
        value = float(text)
        if not math.isfinite(value):
            return text, STRING
        return (_serial_to_text(value, date1904), DATE) if is_date else number_text(value)
    except (ValueError, OverflowError):  # no number, or no date of the calendar
        return text, STRING
