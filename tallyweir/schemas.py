"""Input table schemas. Timestamps are UTC and stored without a time zone."""

INPUT_SCHEMAS = {
    # Uploaded files, as ``inbox/<bank>/<stem>.xlsx``, with the account name entered at upload.
    "workbooks": "path string, account_name string, arrived_at timestamp_ntz, content binary",
    # Archived statements and their sheet rows. A row may be delivered more than once.
    "statement_files": "source_file string, bank string, account_name string, arrived_at timestamp_ntz",
    "sheet_rows": "source_file string, row_idx bigint, cells array<string>, kinds array<string>",
    # Statements previously converted to CSV.
    "csv_files": "path string, account_name string, arrived_at timestamp_ntz, content string",
    # Unvalidated rows submitted for import. A row may be delivered more than once.
    "import_rows": (
        "import_id bigint, row_idx bigint, account_id string, date string, amount string, name string, "
        "received_at timestamp_ntz"
    ),
    "ledger_entries": (
        "id string, account_id string, date date, name string, signed_amount_cents bigint, amount_cents bigint, "
        "category_id string, import_id bigint, created_at timestamp_ntz"
    ),
    # Requested deletes and category updates, in any order. A change may be delivered more than once.
    "ledger_changes": (
        "change_id bigint, entry_id string, change_type string, category_id string, requested_at timestamp_ntz"
    ),
    # Requests to roll back an import. A request may be delivered more than once.
    "import_withdrawals": "request_id bigint, import_id bigint, reason string, requested_at timestamp_ntz",
    # Saved JSON responses from a ledger service.
    "api_pages": (
        "page_id bigint, fetch_id bigint, endpoint string, account_id string, page_no int, "
        "fetched_at timestamp_ntz, body string"
    ),
    "accounts": "id string, name string, position bigint",
    "categories": "position bigint, id string, name string",
    "category_rules": "priority bigint, pattern string, category string",
    "bank_profiles": (
        "bank string, password string, layout string, header_keywords array<string>, date_label string, "
        "name_label string, incoming_label string, outgoing_label string, balance_label string, "
        "rows_per_record int, date_format string, currency string, account_label string, "
        "column_mapping array<struct<source: string, target: string>>"
    ),
}
