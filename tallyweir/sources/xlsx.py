"""Parse the first sheet of an .xlsx workbook inside a task, since Spark has no built-in Excel reader."""

import array
import datetime
import io
import math
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

TEXT, NUMBER, DATE = "s", "n", "d"
MAX_SHEET_ROWS = 1_048_576

# Built-in ECMA-376 number formats that display a calendar date.
_DATE_FORMAT_IDS = frozenset([*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)])
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_ESCAPED_CONTROL_PATTERN = re.compile("_x(00[01][0-9A-Fa-f]|005[Ff])_")
_CELL_REF_PATTERN = re.compile(r"([A-Z]{1,3})([0-9]+)")


def iter_first_sheet_rows(
    content: bytes,
) -> Iterator[tuple[int, list[str | None], list[str | None]]]:
    """Yield ``(row_idx, values, value_types)`` for each non-empty row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "").get(
            "officeDocument", "xl/workbook.xml"
        )
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        relationships = _read_relationships(archive, workbook_path)
        sheet = workbook.find("{*}sheets/{*}sheet")
        sheet_path = relationships[
            next(value for name, value in sheet.attrib.items() if name.endswith("}id"))
        ]
        cell_reader = _CellReader(archive, workbook, relationships)
        row_idx = -1
        for row in _iter_elements(
            archive, sheet_path, lambda tag: tag == cell_reader.namespace + "row"
        ):
            row_idx = int(row.get("r", row_idx + 2)) - 1
            values, value_types = cell_reader.read_row(row)
            if values:
                yield row_idx, values, value_types


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag_filter: Callable[[str], bool]
) -> Iterator[Element]:
    """Stream the matching elements of an XML part, removing parsed elements from the tree to bound memory use."""
    parents, matched = [], None
    with archive.open(part_path) as part:
        for event, element in ElementTree.iterparse(part, ("start", "end")):
            if matched is not None and element is not matched:
                continue
            if event == "start":
                parents.append(element)
                matched = element if tag_filter(element.tag) else None
                continue
            if parents.pop() is matched:
                yield matched
                matched = None
            if parents:
                parents[-1].remove(element)


def _read_optional_part(archive: zipfile.ZipFile, part_path: str) -> Element:
    return ElementTree.fromstring(
        archive.read(part_path) if part_path in archive.namelist() else "<absent/>"
    )


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    targets = {}
    for rel in _read_optional_part(
        archive, posixpath.join(folder, "_rels", f"{name}.rels")
    ):
        target = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = target
    return targets


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles whose number format includes a day or a year."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.get("numFmtId"))] = (
            "d" in format_code or "y" in format_code
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


class _PackedStrings:
    """Indexed strings in one buffer. A large statement has millions; ``str`` objects take several times the memory."""

    def __init__(self, texts: Iterable[str]):
        self.data = bytearray()
        self.bounds = array.array("q", [0])
        for text in texts:
            self.data += text.encode()
            self.bounds.append(len(self.data))
        self.places = range(len(self.bounds) - 1)

    def __getitem__(self, index: int) -> str:
        position = self.places[index]
        return self.data[self.bounds[position] : self.bounds[position + 1]].decode()


class _CellReader:
    """Resolves cells against their workbook's shared strings, styles and date system."""

    def __init__(
        self, archive: zipfile.ZipFile, workbook: Element, relationships: dict[str, str]
    ):
        self.namespace = workbook.tag.removesuffix("workbook")
        strings_path = relationships.get("sharedStrings", "xl/sharedStrings.xml")
        items = _iter_elements(
            archive, strings_path, lambda tag: tag.rpartition("}")[2] == "si"
        )
        self.strings = _PackedStrings(
            map(self._rich_text, items if strings_path in archive.namelist() else ())
        )
        self.date_styles = _find_date_styles(
            _read_optional_part(archive, relationships.get("styles", "xl/styles.xml"))
        )
        self.from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )

    def read_row(self, row: Element) -> tuple[list[str | None], list[str | None]]:
        values, value_types, column = [], [], 0
        for cell in row.findall(self.namespace + "c"):
            column = (
                _parse_column_number(cell.get("r"))
                if "r" in cell.attrib
                else column + 1
            )
            value, value_type = self._read_cell(cell)
            if value:
                padding = [None] * (column - len(values))
                values += padding
                value_types += padding
                values[column - 1], value_types[column - 1] = value, value_type
        return values, value_types

    def _read_cell(self, cell: Element) -> tuple[str | None, str]:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return (
                "".join(map(self._rich_text, cell.findall(self.namespace + "is"))),
                TEXT,
            )
        raw_value = cell.findtext(self.namespace + "v")
        if not raw_value or cell_type in ("str", "e"):
            return raw_value, TEXT
        if cell_type == "s":
            return self.strings[int(raw_value)], TEXT
        if cell_type == "d":
            return raw_value.partition("T")[0], DATE
        iso_date = (
            self._day(float(raw_value))
            if cell.get("s", "0") in self.date_styles
            else None
        )
        return (iso_date, DATE) if iso_date else (raw_value, NUMBER)

    def _rich_text(self, item: Element) -> str:
        runs = [item, *item.findall(self.namespace + "r")]
        text = "".join(run.findtext(self.namespace + "t", "") for run in runs)
        return _ESCAPED_CONTROL_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)

    def _day(self, serial: float) -> str | None:
        # Excel's 1900 date system treats 1900 as a leap year, so serial 60 is the nonexistent 29 February.
        epoch = (
            datetime.date(1904, 1, 1)
            if self.from_1904
            else datetime.date(1899, 12, 31 if serial < 60 else 30)
        )
        if not 0 <= serial < (datetime.date.max - epoch).days + 1:
            return None
        return (epoch + datetime.timedelta(days=math.floor(serial))).isoformat()


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in _CELL_REF_PATTERN.fullmatch(cell_ref)[1]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
