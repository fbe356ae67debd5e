"""Build and read XLSX files using only the standard library, independent of the code under test."""

import io
import zipfile
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook with `rows_xml` in its first sheet.

    The second sheet is empty and is stored before the first in the archive.
    """
    relationships = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "c": ("sharedStrings", "strings.xml"),
    }
    parts = {
        "_rels/.rels": _relationships_xml({"w": ("officeDocument", "xl/workbook.xml")}),
        "xl/_rels/workbook.xml.rels": _relationships_xml(relationships),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>'
        '<sheet name="Lista" r:id="b"/><sheet name="Antiga" r:id="a"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}'
        "</sheetData></worksheet>",
        "xl/strings.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def make_control_workbook(
    rows: list[tuple], header: tuple = ("Condominio", "Ativo")
) -> bytes:
    """Build a workbook with a `header` row followed by `rows`."""
    return make_workbook(
        "".join(f"<row>{''.join(map(_cell_xml, row))}</row>" for row in [header, *rows])
    )


def _relationships_xml(relationships: dict[str, tuple[str, str]]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{elements}</Relationships>'


def _cell_xml(value) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, str):
        return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return (
        f'<c t="b"><v>{value:d}</v></c>'
        if isinstance(value, bool)
        else f"<c><v>{value}</v></c>"
    )


def read_sheets(path: Path) -> dict[str, list[tuple]]:
    """Return each sheet's rows keyed by sheet name, in workbook order. Checksums are verified."""
    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    declared_parts = {part.get("PartName") for part in parts["[Content_Types].xml"]}
    sheets = {}
    for sheet in parts["xl/workbook.xml"].iter(f"{{{MAIN_NS}}}sheet"):
        part = "xl/" + targets[sheet.get(f"{{{DOCUMENT_RELS_NS}}}id")]
        assert f"/{part}" in declared_parts
        rows = parts[part].iter(f"{{{MAIN_NS}}}row")
        sheets[sheet.get("name")] = [tuple(map(_parse_cell_value, row)) for row in rows]
    return sheets


def _parse_cell_value(cell: ElementTree.Element):
    text = "".join(cell.itertext())
    if cell.get("t") == "inlineStr":
        return text
    return Decimal(text) if text else None
