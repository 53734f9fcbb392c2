"""Small edge-case input tables with nulls, duplicates, skewed keys and corrupt data.

All names, passwords, accounts and files here are synthetic test data, and the corruption is deliberate.
"""

import datetime
import functools
import json
import random

from tests import workbook_maker
from tests.support import NOON, day

NO_BREAK = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
GIFT = "\N{WRAPPED PRESENT}"
CAFE = "Caf\N{LATIN SMALL LETTER E WITH ACUTE}"

NAMES = [
    *(
        None,
        "",
        " \t",
        "NA",
        "null",
        "123",
        "#note",
        "back\\slash\\",
        'say "hi", twice',
        "two\r\nlines",
        "cr\ronly",
    ),
    *(
        "Kopi Senja",
        " kopi  SENJA\n",
        f"Kopi{NO_BREAK}Senja{EM_SPACE}",
        "Kopi Senj",
        "Kopi Sen",
        "Kopi Senja 17",
    ),
    *(
        f"{CAFE} {GIFT}{GIFT}",
        f"{CAFE.upper()} ",
        "Shopee biaya transfer",
        "TOKOPEDIA",
        "Gaji bulan ini",
        "Samsat",
    ),
    *(
        "Traveloka hotel",
        "Warung Lama Sekali " * 40,
        "Warung Lama Sekali " * 39 + "Warung Lima Sekali",
    ),
    *(f"Pindah tf{i:012d}" for i in range(4)),
]
DATES = [
    None,
    "",
    " ",
    "2025-02-30",
    "2025-4-1",
    "0000-01-01",
    "2025-04-01 10:00",
    f" 2025-04-02{NO_BREAK}",
]
AMOUNTS = [
    *(
        None,
        "",
        "n/a",
        "NaN",
        "inf",
        "(5.00)",
        "Rp5",
        "1_000",
        "0",
        "-0.004",
        "0.005",
        "1e15",
        "5e",
        ".",
    ),
    *("0.125", "-0.135", "+25", " -2,5.00\t", "2.5E1", ".5", "7."),
]
MONEY_CELLS = [
    *(
        (text, "s")
        for text in (
            "",
            " ",
            "-",
            "1,000",
            "12.5",
            "(45.99)",
            "Rp 1.000,00",
            "Rp-25.00",
            "9" * 18,
        )
    ),
    *((text, "n") for text in ("25", "0.125", "-1E1", "1000")),
]
SHEET_DATES = [
    "2 apr 2025",
    " 02  APR\t2025",
    "31 Feb 2025",
    "02 Mei 2025",
    "2 Apr 25",
    "002 Apr 2025",
    " ",
    "",
    None,
]
ACCOUNT_NAMES = [CAFE, CAFE.upper(), "savings", "Savings ", "Nobody", None]
CATEGORY_IDS = [None, None, "", "food", "food", "fees", "gone"]

HEADERS_BY_BANK = {
    "kavira": ["No", "Date", "Remarks", "In (IDR)", "Out (IDR)", "Balance (IDR)"],
    "tesuna": ["Seq", "Booked On", "Particulars", "Paid In", "Paid Out", "Total"],
}
PASSWORDS = {"kavira": "made-up", "tesuna": f"made-up {CAFE}", "orbela": None}


def profiles() -> list[dict]:
    def make_records_profile(bank: str, rows_per_record: int, date_format: str) -> dict:
        role_labels = zip(
            ("date", "name", "incoming", "outgoing", "balance"),
            HEADERS_BY_BANK[bank][1:],
        )
        return {
            "bank": bank,
            "password": PASSWORDS[bank],
            "layout": "records",
            "header_keywords": HEADERS_BY_BANK[bank],
            "rows_per_record": rows_per_record,
            "date_format": date_format,
            "currency": "IDR",
            "account_label": bank.title(),
            **{f"{role}_label": label for role, label in role_labels},
        }

    renames = [
        ("When", "date*"),
        ("Sum", "amount*"),
        ("Who", "name"),
        ("Who", "notes"),
        ("tags", "currency"),
    ]
    column_mapping = [
        {"source": source, "target": target} for source, target in renames
    ]
    mapped_profile = {
        "bank": "orbela",
        "layout": "mapped",
        "column_mapping": column_mapping,
    }
    return [
        make_records_profile("kavira", 2, "d MMM yyyy"),
        make_records_profile("tesuna", 3, "yyyy.MM.dd"),
        mapped_profile,
    ]


def _generate_sheet_rows(
    rng: random.Random, bank: str, num_records: int
) -> list[tuple[int, list, list]]:
    def text_cells(*values: str | None) -> list[tuple]:
        return [(value, None if value is None else "s") for value in values]

    def money_cell(default: str | None) -> tuple:
        return (
            rng.choice(MONEY_CELLS) if rng.random() < 0.25 else text_cells(default)[0]
        )

    if bank not in HEADERS_BY_BANK:
        grid = [
            rng.choice(
                [
                    text_cells(" When", "Who", "Sum", "tags", "Who", "date"),
                    text_cells("Sum", None, "date*"),
                    [],
                ]
            )
        ]
        grid += [
            text_cells(rng.choice(DATES), rng.choice(NAMES), rng.choice(AMOUNTS), "IDR")
            for _ in range(num_records)
        ]
        grid += [text_cells("", None), text_cells(None, " ")]
    else:
        labels = HEADERS_BY_BANK[bank]
        padded_labels = [f"{label}{NO_BREAK}" for label in labels] + labels[1:2]
        header = rng.choice(
            [
                labels,
                labels,
                labels,
                padded_labels,
                labels[:2],
                [label.upper() for label in labels],
            ]
        )
        grid = rng.choice(
            [
                [],
                [text_cells("Bank")],
                [text_cells(labels[0], "1", labels[0]), [], text_cells("")],
            ]
        ) + [text_cells(*header)]
        for i in range(num_records):
            date = day(rng.randrange(4))
            date_text = date.strftime("%d %b %Y" if bank == "kavira" else "%Y.%m.%d")
            date_cell = rng.choice(
                [
                    *text_cells(date_text, date_text, rng.choice(SHEET_DATES)),
                    (str(date), "d"),
                ]
            )
            cells = [*text_cells(str(i)), date_cell, *text_cells(rng.choice(NAMES))]
            grid.append(
                [
                    *cells,
                    money_cell(None),
                    money_cell("25.00"),
                    money_cell(f"{9000 - 25 * i:,}.00"),
                ]
            )
            num_detail_rows = (1 if bank == "kavira" else 2) + (rng.random() < 0.05)
            grid += [
                rng.choice([[], text_cells(None, "10:00", rng.choice(NAMES))])
                for _ in range(num_detail_rows)
            ]
    return [
        (row_idx, *map(list, zip(*cells)))
        for row_idx, cells in enumerate(grid)
        if cells
    ]


@functools.cache
def inbox() -> dict[str, tuple[str, list]]:
    """Map each uploaded path to its expected status and the rows of its first worksheet."""
    rng = random.Random(1)
    stems = ["a", "_b", "c 100%", "d.e", "f=[1]", CAFE, "g", "h", "long" * 70]
    paths = [
        f"inbox/{bank}/{stem}.xlsx" for bank in ("kavira", "tesuna") for stem in stems
    ]
    paths += [
        "inbox/kavira/.i.xlsx",
        "inbox/kavira/j.XLSX",
        "inbox/kavira/old/k.xlsx",
        "l.xlsx",
        "inbox/orbela/a.xlsx",
    ]
    files = {}
    for i, path in enumerate(paths):
        bank = (path.split("/") + [None])[1]
        files[path] = (
            "decrypted" if i % 3 == 0 and bank in HEADERS_BY_BANK else "plain",
            _generate_sheet_rows(rng, bank, 12),
        )
    files["inbox/kavira/copy.xlsx"] = files["inbox/kavira/_b.xlsx"]
    files["inbox/kavira/blank.xlsx"] = ("plain", [])
    files |= {
        f"inbox/{bank}/locked.xlsx": ("wrong_password", [])
        for bank in ("kavira", "orbela", "unknown")
    }
    return files | {
        f"inbox/kavira/{stem}.xlsx": ("unreadable", [])
        for stem in ("empty", "html", "zip", "cut", "torn")
    }


def _generate_workbooks(spark, rng: random.Random) -> list[tuple]:
    valid_bytes = workbook_maker.build_text_workbook([["made up"]])
    encrypted_bytes = workbook_maker.encrypt_workbook(
        spark, valid_bytes, "another made-up password"
    )
    unreadable_by_stem = {
        "empty": b"",
        "html": b"<html>",
        "zip": workbook_maker.zip_parts({"a": "b"}),
        "cut": valid_bytes[:-40],
    }
    unreadable_by_stem |= {"torn": encrypted_bytes[:-600], "locked": encrypted_bytes}
    rows = []
    for i, (path, (status, sheet)) in enumerate(inbox().items()):
        content = unreadable_by_stem.get(
            path.split("/")[-1][:-5], workbook_maker.workbook(sheet, inline=i % 2 == 0)
        )
        if status == "decrypted":
            content = workbook_maker.encrypt_workbook(
                spark, content, PASSWORDS[path.split("/")[1]]
            )
        account_name = rng.choice([CAFE, CAFE, *ACCOUNT_NAMES])
        rows.append(
            (
                path,
                account_name,
                NOON + datetime.timedelta(hours=rng.randrange(99)),
                content,
            )
        )
    return rows


def _generate_csv_files(rng: random.Random) -> list[tuple]:
    def format_field(value: str | None) -> str:
        value = value or ""
        return (
            '"' + value.replace('"', '""') + '"'
            if set(value) & set('",\r\n') or rng.random() < 0.1
            else value
        )

    def generate_csv(header: str) -> str:
        lines = [header]
        for _ in range(15):
            values = dict(zip(("date", "amount", "name"), _format_transaction(rng)))
            values |= {
                "tags": rng.choice(["", "a|b", " a ||a|", "A"]),
                "currency": rng.choice(["IDR", " IDR", ""]),
            }
            fields = [
                format_field(values.get(label.strip('"*')))
                for label in header.split(",")
            ]
            lines.append(
                ",".join(
                    rng.choice([fields] * 8 + [fields[:2], [*fields, '5" disk'], []])
                )
            )
        line_ending = rng.choice(["\n", "\r\n"])
        return (
            rng.choice(["", "\N{BYTE ORDER MARK}", "\n"])
            + line_ending.join(lines)
            + rng.choice(["", line_ending])
        )

    standard_header = "date*,amount*,name,currency,category,tags,account,notes"
    headers = [
        standard_header,
        standard_header,
        "date,amount,name",
        'tags,"name",x,amount*,date,name',
        "date*,amount*,tags",
        "Date",
    ]
    contents = {
        f"results/other/{i}.csv": generate_csv(header)
        for i, header in enumerate(headers * 2)
    }
    contents |= {
        "results/kavira/a_converted.csv": generate_csv(standard_header),
        "results/kavira/g_converted.csv": "",
    }
    contents |= {
        "results/kavira/html_converted.csv": generate_csv(standard_header),
        "results/tesuna/h_converted.csv": standard_header,
    }
    return [
        (path, rng.choice([CAFE, *ACCOUNT_NAMES]), NOON, content)
        for path, content in contents.items()
    ]


def _generate_transaction(
    rng: random.Random,
) -> tuple[str, datetime.date, int, str | None]:
    """Generate a skewed transaction: about a third share one account and amount, with only a few names and dates."""
    if rng.random() < 0.35:
        return (
            "a0",
            day(rng.choice([0, 0, 0, 1, 2, 4, 5])),
            -2500,
            rng.choice(NAMES[11:17]),
        )
    date = day(rng.choice([0, 1, 2, 3, 31, 62, 95, 200]) + rng.randrange(2))
    cents = rng.choice([-2500, -2500, -2500, 2500, -100, -900_000])
    return (
        rng.choice(["a0", "a0", "a1", "a2", "a3", "a4"]),
        date,
        cents,
        rng.choice(NAMES),
    )


def _format_transaction(rng: random.Random, transaction: tuple | None = None) -> tuple:
    _, date, cents, name = transaction or _generate_transaction(rng)
    date_text = rng.choice(DATES) if rng.random() < 0.1 else str(date)
    return (
        date_text,
        rng.choice(AMOUNTS) if rng.random() < 0.2 else f"{cents / 100:.2f}",
        name,
    )


def _generate_ledger(rng: random.Random) -> list[tuple]:
    entries = []
    for i in rng.sample(range(400), 400):
        account_id, date, cents, name = _generate_transaction(rng)
        signed_cents, unsigned_cents = rng.choice(
            [(cents, abs(cents))] * 8
            + [(None, abs(cents)), (0, abs(cents)), (None, None)]
        )
        date = None if rng.random() < 0.03 else date
        metadata = (rng.choice(CATEGORY_IDS), rng.choice([None, 1, 2, 3, 99]), NOON)
        entries.append(
            (f"e{i}", account_id, date, name, signed_cents, unsigned_cents, *metadata)
        )
    for day_offset in (-150, -120, -90, -89, -59, 0, 30, 91, 122, 153):
        entries.append(
            (
                f"rent{day_offset}",
                "a1",
                day(day_offset),
                "Rent",
                -50_000,
                50_000,
                None,
                1,
                NOON,
            )
        )
    return entries + [
        (f"own{i}", "a5", day(i), "Own", -7, 7, None, None, NOON) for i in range(3)
    ]


def _generate_import_rows(rng: random.Random) -> list[tuple]:
    rows = [(50, i, "a1", str(day(i)), "-0.07", "own", NOON) for i in range(3)]
    rows += [(51, 0, "a1", None, None, None, NOON)]
    for row_idx in rng.sample(range(500), 400):
        transaction = _generate_transaction(rng)
        import_id = transaction[1].month + rng.choice([-3, -3, -2, 10, 20])
        received_at = NOON + datetime.timedelta(hours=12 * rng.randrange(4))
        rows.append(
            (
                import_id,
                row_idx,
                transaction[0],
                *_format_transaction(rng, transaction),
                received_at,
            )
        )
    return rows + rows[:40] + rows[5:6] * 30


def _generate_changes(rng: random.Random) -> list[tuple]:
    changes = [
        (
            change_id,
            rng.choice(
                [
                    None,
                    "unknown",
                    "e1",
                    "e1",
                    f"e{rng.randrange(30)}",
                    f"e{rng.randrange(30)}",
                ]
            ),
            rng.choice(["set_category"] * 5 + ["rename"]),
            rng.choice(CATEGORY_IDS),
            NOON + datetime.timedelta(hours=rng.randrange(3)),
        )
        for change_id in range(120)
    ]
    deleted_ids = ["e2", "e2", "e3", "own0", "own1", "own2", None, "unknown"]
    changes += [
        (200 + i, entry_id, "delete", None, NOON)
        for i, entry_id in enumerate(deleted_ids)
    ]
    return changes + changes[::4]


def _generate_pages(rng: random.Random, ledger: list[tuple]) -> list[tuple]:
    def generate_item() -> dict:
        entry_id, _, date, name, signed_cents, unsigned_cents, category_id, *_ = (
            rng.choice(ledger[:25])
        )
        fields = {
            "id": entry_id,
            "date": date and str(date),
            "name": name,
            "category_id": category_id,
        }
        fields |= {
            "signed_amount_cents": signed_cents,
            "amount_cents": unsigned_cents,
            "extra": [{"id": 1}],
        }
        overrides = rng.choice(
            [
                {},
                {},
                {},
                {"id": None},
                {"id": ""},
                {"id": "fresh"},
                {"date": rng.choice(DATES)},
            ]
        )
        return {
            key: value
            for key, value in (fields | overrides).items()
            if value is not None or rng.random() < 0.5
        }

    pages = []
    for page_id in range(90):
        endpoint = ("transactions", "accounts", "categories")[page_id % 3]
        items = [generate_item() for _ in range(rng.randrange(1, 7))]
        pagination = {
            "total_pages": rng.choice([1, 3, None]),
            "total_count": rng.randrange(5),
        }
        payloads = [
            items,
            {endpoint: items, "pagination": pagination},
            {endpoint: [], "data": items, "pagination": pagination},
        ]
        payloads += [
            {endpoint: None, "data": items},
            {endpoint: items[:1], "data": items},
            {endpoint: items[0]},
        ]
        bodies = [
            f" {json.dumps(payload)}\n"
            for payload in [*payloads, {"data": "none"}, [], None]
        ]
        bodies += [
            None,
            "",
            "<html>",
            bodies[1][:-9],
            bodies[1] + "}",
            bodies[0].replace('"', "'"),
        ]
        fetched_at = NOON + datetime.timedelta(hours=rng.randrange(2))
        body = (
            bodies[page_id // 3]
            if page_id // 3 < len(bodies)
            else rng.choice(bodies[:3])
        )
        pages.append(
            (
                page_id,
                page_id % 8,
                endpoint,
                rng.choice(["a0", "a0", None]),
                page_id % 5,
                fetched_at,
                body,
            )
        )
    return pages


def tables(spark) -> dict[str, list]:
    rng = random.Random(7)
    banks = ["kavira"] * 14 + ["tesuna"] * 5 + ["orbela"] * 5 + ["unknown"]
    sheets = {
        f"archive/{bank}/{i}.xlsx": _generate_sheet_rows(rng, bank, 8)
        for i, bank in enumerate(banks)
    }
    sheets |= {
        "archive/kavira/../../../up.xlsx": _generate_sheet_rows(
            random.Random(1), "kavira", 90
        ),
        "archive/kavira/none": [],
    }
    sheets |= {
        f"archive/kavira/again/{i}.xlsx": sheets["archive/kavira/1.xlsx"]
        for i in range(10)
    }
    sheet_rows = [
        (source_file, *row) for source_file, rows in sheets.items() for row in rows
    ]
    ledger = _generate_ledger(rng)
    categories = [
        ("fees", "Fees"),
        ("old", "Food"),
        ("food", "Food"),
        ("", "Food"),
        (None, "Travel"),
    ]
    categories += [("shop", "Shopping"), ("food", None), ("pay", "salary")]
    return {
        "workbooks": _generate_workbooks(spark, rng),
        "statement_files": [
            (
                path,
                path.split("/")[1],
                rng.choice([CAFE] * 4 + ACCOUNT_NAMES),
                NOON.replace(hour=rng.randrange(2)),
            )
            for path in sheets
        ],
        "sheet_rows": sheet_rows + sheet_rows[::7] + [("orphan.xlsx", 0, ["x"], ["s"])],
        "csv_files": _generate_csv_files(rng),
        "import_rows": _generate_import_rows(rng),
        "ledger_entries": ledger,
        "ledger_changes": _generate_changes(rng),
        "import_withdrawals": [
            (i, import_id, None, NOON)
            for i, import_id in enumerate([1, 99, 1, None, 777, 51])
        ]
        * 2,
        "api_pages": _generate_pages(rng, ledger),
        "accounts": [
            ("a9", CAFE.lower(), 5),
            ("a0", CAFE, 1),
            ("a1", "Savings", 2),
            ("a2", None, 0),
        ],
        "categories": [
            (position, *category) for position, category in enumerate(categories)
        ],
        "category_rules": [
            (30, "^KOPI S.*A$", "Food"),
            (10, "BIAYA|ONGKOS", "Fees"),
            (20, "SHOPEE|TOKO", "Shopping"),
            (40, "HOTEL|^$", "Travel"),
            (50, "[0-9]{3}$", "Numbered"),
            (60, "NEVER", "Fees"),
        ],
        "bank_profiles": profiles(),
    }
