"""Plain Python reference implementations of the jobs, for testing logic that is hard to express in SQL.

Files and pairs are processed one at a time.
"""

import collections
import csv
import datetime
import io
import re
from collections.abc import Iterable
from decimal import ROUND_HALF_EVEN, Decimal
from typing import NamedTuple

from tests.support import read_records

CSV_COLUMNS = (
    "date",
    "amount",
    "name",
    "currency",
    "category",
    "tags",
    "account",
    "notes",
)
_STRPTIME_FORMATS = {
    "d MMM yyyy": "%d %b %Y",
    "dd/MM/yyyy": "%d/%m/%Y",
    "yyyy.MM.dd": "%Y.%m.%d",
}


class MatchKey(NamedTuple):
    account_id: str
    date: datetime.date
    cents: int
    name_key: str


class StatementRecord(NamedTuple):
    position: int
    date: datetime.date | None
    date_raw: str
    cents: int | None
    name: str


def name_key(name: str | None) -> str:
    return " ".join((name or "").upper().split())


def payee(name: str | None) -> str:
    return name_key(re.sub("[0-9]", "", name or ""))


def amount(cents: int) -> Decimal:
    return Decimal(cents).scaleb(-2)


def _parse_date(text: str, date_format: str) -> datetime.date | None:
    try:
        return datetime.datetime.strptime(text.strip(), date_format).date()
    except ValueError:
        return None


def parse_iso_date(text: str | None) -> datetime.date | None:
    return _parse_date(text, "%Y-%m-%d") if len((text or "").strip()) == 10 else None


def amount_cents(text: str | None) -> int | None:
    text = (text or "").strip().replace(",", "")
    is_number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    if not is_number or Decimal(text).copy_abs() >= 10**15:
        return None
    return int(Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_EVEN) * 100)


def _parse_amount(value: str | None, cell_type: str | None) -> int:
    if cell_type == "n":
        return amount_cents(value) or 0
    digits = re.sub("[.,]", "", value or "").replace("Rp", "").strip()
    return int(digits) if re.fullmatch("[+-]?[0-9]{1,17}", digits) else 0


def parse_sheet_records(
    cells: dict[tuple[int, int], tuple[str, str]], profile: dict
) -> list[StatementRecord]:
    """Parse statement records from a sheet given as ``(row, column) -> (value, cell_type)``."""
    rows = collections.defaultdict(dict)
    for (row_idx, column), (value, _) in sorted(cells.items()):
        rows[row_idx].setdefault(value.strip(), column)
    header_idx = min(
        (
            row_idx
            for row_idx in rows
            if len(rows[row_idx].keys() & profile["header_keywords"]) > 1
        ),
        default=0,
    )
    columns_by_label = rows.get(header_idx, {})

    def get_cell(row_idx: int, field: str) -> tuple:
        return cells.get(
            (row_idx, columns_by_label.get(profile[f"{field}_label"])), ("", None)
        )

    return [
        StatementRecord(
            row_idx,
            _parse_date(date_raw, _STRPTIME_FORMATS[profile["date_format"]])
            or parse_iso_date(date_raw),
            date_raw,
            _parse_amount(*get_cell(row_idx, "incoming"))
            - _parse_amount(*get_cell(row_idx, "outgoing")),
            get_cell(row_idx, "name")[0],
        )
        for row_idx in range(
            header_idx + 1, max(rows, default=0) + 1, profile["rows_per_record"]
        )
        if (date_raw := get_cell(row_idx, "date")[0])
    ]


def parse_csv_lines(content: str) -> tuple[bool, list[dict]]:
    """Return whether the CSV has the three required columns, and its data rows as dicts."""
    buffer = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    header, *lines = [fields for fields in csv.reader(buffer) if fields] or [[]]
    columns = [
        {"date*": "date", "amount*": "amount"}.get(label, label) for label in header
    ]
    rows = [
        dict.fromkeys(CSV_COLUMNS, "") | dict(reversed(list(zip(columns, fields))))
        for fields in lines
    ]
    return {"date", "amount", "name"} <= set(columns), rows


def parse_csv_records(
    content: str, refuse: bool = True
) -> list[StatementRecord] | None:
    """Parse a CSV into records. Return ``None`` if a required column is missing and ``refuse`` is true."""
    has_required_columns, lines = parse_csv_lines(content)
    records = [
        StatementRecord(
            position,
            parse_iso_date(line["date"]),
            line["date"],
            amount_cents(line["amount"]),
            line["name"],
        )
        for position, line in enumerate(lines, start=1)
    ]
    return records if has_required_columns or not refuse else None


def edit_distance(one: str, other: str) -> int:
    previous_row = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        current_row = [i]
        for j, other_char in enumerate(other):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (char != other_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node that appears in an edge to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components


class ReferenceLedger:
    """In-memory ledger that loads the input tables from a directory and imports statements sequentially."""

    def __init__(self, folder: str):
        self.folder = folder
        self.profiles = {profile["bank"]: profile for profile in self["bank_profiles"]}
        self.converted = {file["path"]: file["content"] for file in self["csv_files"]}
        self.accounts = {
            account["name"].lower(): account["id"]
            for account in sorted(
                self["accounts"], key=lambda account: -account["position"]
            )
            if account["name"] is not None
        }
        sorted_categories = sorted(
            self["categories"], key=lambda category: category["position"]
        )
        self.category_ids = {
            category["name"]: category["id"]
            for category in sorted_categories
            if category["id"]
        }
        self.entry_keys = {
            entry["id"]: MatchKey(
                entry["account_id"], entry["date"], cents, name_key(entry["name"])
            )
            for entry in self["ledger_entries"]
            if entry["date"]
            and (
                cents := abs(entry["signed_amount_cents"] or entry["amount_cents"] or 0)
            )
        }
        self.known = set(self.entry_keys.values())

    def __getitem__(self, name: str) -> list[dict]:
        return read_records(self.folder, name)

    def row_keys(self) -> dict[tuple[int, int], MatchKey]:
        """Return the match key of each importable row in ``import_rows``."""
        return {
            (row["import_id"], row["row_idx"]): MatchKey(
                row["account_id"], date, abs(cents), name_key(row["name"])
            )
            for row in self["import_rows"]
            if (date := parse_iso_date(row["date"]))
            and (cents := amount_cents(row["amount"]))
        }

    def account_of(self, file: dict) -> str | None:
        return (
            None
            if file["account_name"] is None
            else self.accounts.get(file["account_name"].lower())
        )

    def listed(self, layout: str | None = "records") -> list[dict]:
        """Return the inbox statements sorted by path, each with its ``profile`` and ``output_path``."""
        statements = []
        for file in sorted(self["workbooks"], key=lambda file: file["path"]):
            path_match = re.fullmatch(r"inbox/([^/]+)/([^/.][^/]*)\.xlsx", file["path"])
            if (
                path_match
                and path_match[1] in self.profiles
                and layout in (None, self.profiles[path_match[1]]["layout"])
            ):
                output_path = f"results/{path_match[1]}/{path_match[2]}_converted.csv"
                statements.append(
                    {
                        **file,
                        "profile": self.profiles[path_match[1]],
                        "output_path": output_path,
                    }
                )
        return statements

    def category_id(self, name: str, rules: Iterable[tuple]) -> str | None:
        key = name_key(name)
        matching_categories = [
            category
            for _, pattern, category in sorted(rules)
            if key and re.search(pattern, key)
        ]
        return (
            self.category_ids.get(matching_categories[0])
            if matching_categories
            else None
        )

    def book(
        self, account_id: str, records: list[StatementRecord]
    ) -> list[tuple[MatchKey, StatementRecord]]:
        """Import one statement and return the ``(key, record)`` pairs that were not already in the ledger."""
        valid_records = [record for record in records if record.date and record.cents]
        keyed_records = [
            (
                MatchKey(
                    account_id, record.date, abs(record.cents), name_key(record.name)
                ),
                record,
            )
            for record in valid_records
        ]
        new_records = [
            (key, record) for key, record in keyed_records if key not in self.known
        ]
        self.known.update(key for key, _ in new_records)
        return new_records
