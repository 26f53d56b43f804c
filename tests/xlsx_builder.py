"""Writes small ``.xlsx`` workbooks for the decoder tests, with the choices that vary
between exporters: shared or inline strings, cell references or none, extra sheets, the
1904 date system, and sheets listed in another order than their parts."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col_name(index: int) -> str:
    name = ""
    index += 1
    while index:
        index, rest = divmod(index - 1, 26)
        name = chr(65 + rest) + name
    return name


def _sheet_xml(rows, shared: list[str] | None, with_refs: bool) -> str:
    out = [f'<worksheet xmlns="{MAIN}"><sheetData>']
    for r, row in enumerate(rows, start=1):
        out.append(f'<row r="{r}">')
        for c, value in enumerate(row):
            if value is None:
                continue
            ref = f' r="{_col_name(c)}{r}"' if with_refs else ""
            if isinstance(value, str):
                if shared is not None:
                    if value not in shared:
                        shared.append(value)
                    out.append(f'<c{ref} t="s"><v>{shared.index(value)}</v></c>')
                else:
                    out.append(f'<c{ref} t="inlineStr"><is><t xml:space="preserve">'
                               f'{escape(value)}</t></is></c>')
            else:
                out.append(f"<c{ref}><v>{value!r}</v></c>")
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def workbook(sheets: list[tuple[str, list[list]]], shared_strings: bool = True,
             with_refs: bool = True, date1904: bool = False) -> bytes:
    """A workbook whose sheets appear in the given order; the first is stored in the
    *last* sheet part, so a reader must follow the relationships."""
    shared: list[str] | None = [] if shared_strings else None
    parts = {}
    count = len(sheets)
    for i, (_, rows) in enumerate(sheets):
        parts[f"xl/worksheets/sheet{count - i}.xml"] = _sheet_xml(rows, shared, with_refs)
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    listed = "".join(f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                     for i, (name, _) in enumerate(sheets))
    book = f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{listed}</sheets></workbook>'
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{count - i}.xml"/>'
        for i in range(count)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        for name, xml in parts.items():
            z.writestr(name, xml)
        if shared is not None:
            items = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
    return buffer.getvalue()
