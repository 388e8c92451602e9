"""Hand-written workbook parts for tests, independent of any writer."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

STYLES = (
    HEAD + f'<styleSheet xmlns="{NS}"><numFmts count="3">'
    '<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[h]:mm:ss"/>'
    '<numFmt numFmtId="166" formatCode="&quot;day&quot; 0.00"/></numFmts>'
    '<cellStyleXfs count="1"><xf numFmtId="14"/></cellStyleXfs>'
    '<cellXfs count="6"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="21"/>'
    '<xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs></styleSheet>'
)


def workbook(
    sheets: list[tuple[str, str]],
    shared: list[str] | None = None,
    date1904: bool = False,
    order: list[int] | None = None,
    extra: dict[str, str] | None = None,
) -> bytes:
    """Zip a workbook whose sheets are (name, sheetData inner XML).

    ``order`` lists the sheets' part numbers so workbook order can differ
    from part order.
    """
    order = order or list(range(1, len(sheets) + 1))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", HEAD + '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("_rels/.rels", HEAD + f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
                   f'Type="{R}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
        entries = "".join(
            f'<sheet name="{name}" sheetId="{k + 1}" r:id="rId{order[k]}"/>' for k, (name, _) in enumerate(sheets)
        )
        z.writestr("xl/workbook.xml", HEAD + f'<workbook xmlns="{NS}" xmlns:r="{R}">{pr}<sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{order[k]}" Type="{R}/worksheet" Target="worksheets/sheet{order[k]}.xml"/>'
            for k in range(len(sheets))
        )
        rels += f'<Relationship Id="rId90" Type="{R}/styles" Target="styles.xml"/>'
        if shared is not None:
            rels += f'<Relationship Id="rId91" Type="{R}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
            items = "".join(shared)
            z.writestr("xl/sharedStrings.xml", HEAD + f'<sst xmlns="{NS}">{items}</sst>')
        z.writestr("xl/_rels/workbook.xml.rels", HEAD + f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/styles.xml", STYLES)
        for k, (_, data) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{order[k]}.xml", HEAD + f'<worksheet xmlns="{NS}"><sheetData>{data}</sheetData></worksheet>')
        for name, text in (extra or {}).items():
            z.writestr(name, text)
    return buf.getvalue()


def grid_sheet(rows: dict[int, dict[int, str]]) -> str:
    """sheetData XML of inline-string cells {row: {col: text}}."""
    out = []
    for r in sorted(rows):
        cells = "".join(
            f'<c r="{chr(64 + c)}{r}" t="inlineStr"><is><t xml:space="preserve">{escape(t)}</t></is></c>'
            for c, t in sorted(rows[r].items())
        )
        out.append(f'<row r="{r}">{cells}</row>')
    return "".join(out)
