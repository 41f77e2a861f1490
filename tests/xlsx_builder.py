"""Assemble small XLSX workbooks for tests (no spreadsheet library is needed).

All cell values built with this are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def col_name(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def cell_xml(ref: str, cell) -> str:
    """``cell`` is ('s', text) shared, ('is', text) inline, ('rich', [runs]), ('n', number),
    ('d', serial) date-formatted, ('b', bool), ('e', code), ('f', formula, cached, type)."""
    kind = cell[0]
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{cell[1]}</v></c>'
    if kind == "is":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(cell[1])}</t></is></c>'
    if kind == "rich":
        runs = "".join(f"<r><t xml:space=\"preserve\">{escape(t)}</t></r>" for t in cell[1])
        return f'<c r="{ref}" t="inlineStr"><is>{runs}</is></c>'
    if kind == "n":
        return f'<c r="{ref}"><v>{cell[1]}</v></c>'
    if kind == "d":
        return f'<c r="{ref}" s="1"><v>{cell[1]}</v></c>'
    if kind == "b":
        return f'<c r="{ref}" t="b"><v>{1 if cell[1] else 0}</v></c>'
    if kind == "e":
        return f'<c r="{ref}" t="e"><v>{escape(cell[1])}</v></c>'
    if kind == "f":
        t = f' t="{cell[3]}"' if cell[3] else ""
        return f'<c r="{ref}"{t}><f>{escape(cell[1])}</f><v>{escape(str(cell[2]))}</v></c>'
    raise ValueError(kind)


def workbook(sheets: list[tuple[str, list[tuple[int, dict[int, tuple]]]]], shared: list[str] = (),
             date1904: bool = False) -> bytes:
    """``sheets``: (name, rows); rows are (row number, {column index: cell})."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
        sheet_el = "".join(
            f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets)
        )
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}>{pr}<sheets>{sheet_el}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        rels += '<Relationship Id="rS" Type="sharedStrings" Target="sharedStrings.xml"/>'
        rels += '<Relationship Id="rT" Type="styles" Target="styles.xml"/>'
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {NS}><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/>'
            '</numFmts><cellXfs count="2"><xf/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>',
        )
        sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        for i, (_, rows) in enumerate(sheets):
            body = "".join(
                f'<row r="{n}">' + "".join(cell_xml(f"{col_name(c)}{n}", v) for c, v in sorted(cells.items()))
                + "</row>"
                for n, cells in rows
            )
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()
