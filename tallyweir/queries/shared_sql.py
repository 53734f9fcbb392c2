"""Shared CTEs and expressions for the DuckDB reference queries, written for clarity rather than scale."""

from tallyweir.operators.rules import BUILTIN_RULES

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\p{Z}]"
DEDUP_KEY = "account_id, date, cents, name_key"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace, treating null as an empty string."""
    return f"regexp_replace(coalesce({expr}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def collapse_whitespace_sql(expr: str) -> str:
    """Return SQL that trims a string and collapses each run of whitespace to a single space."""
    return f"regexp_replace({trim_sql(expr)}, '{_WHITESPACE_PATTERN}+', ' ', 'g')"


def name_key(expr: str) -> str:
    """Return SQL that normalizes a name's whitespace and case for use as a matching key."""
    return f"upper({collapse_whitespace_sql(expr)})"


def iso_date_sql(expr: str) -> str:
    """Return SQL that parses a string as a yyyy-MM-dd date."""
    trimmed = trim_sql(expr)
    is_well_formed = (
        rf"regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d') and {trimmed} >= '0001'"
    )
    return f"case when {is_well_formed} then try_cast({trimmed} as date) end"


def decimal_to_cents_sql(expr: str, max_digits: int = 15) -> str:
    """Return SQL that converts a decimal string to cents, rounding half to even."""
    number = f"try_cast({expr} as decimal({max_digits + 18}, 18))"
    rounded = "floor(c) + (c - floor(c) > 0.5 or c - floor(c) = 0.5 and floor(c) % 2 != 0)::int"
    is_well_formed = (
        rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"case when {is_well_formed} then [{rounded} for c in [{number} * 100]][1]::bigint end"


def amount_cents(expr: str) -> str:
    """Return SQL that parses a raw import amount into cents."""
    return decimal_to_cents_sql(f"replace({trim_sql(expr)}, ',', '')")


def cents_to_amount_sql(cents: str) -> str:
    """Return SQL that converts cents to a decimal amount."""
    return f"(({cents})::decimal(30, 0) * 0.01)::decimal(18, 2)"


def _money_cell_sql(field: str) -> str:
    digits = trim_sql(
        f"replace(regexp_replace({field}_cell, '[,.]', '', 'g'), 'Rp', '')"
    )
    return rf"""case when {field}_kind = 'n' then {decimal_to_cents_sql(f"{field}_cell", 16)}
        when regexp_full_match({digits}, '[+-]?\d{{1,17}}') then try_cast({digits} as bigint) end"""


_NAME_WITHOUT_DIGITS_SQL = "regexp_replace(name, '[0-9]', '', 'g')"

ENTRIES_CTE = f"""entries as (
    select *, abs(coalesce(nullif(signed_amount_cents, 0), amount_cents, 0)) as cents,
        {name_key("name")} as name_key, {name_key(_NAME_WITHOUT_DIGITS_SQL)} as payee
    from ledger_entries
)"""

CHECKED_CTE = f"""parsed as (
    select distinct import_id, row_idx, account_id, received_at, {trim_sql("date")} as date_text,
        {iso_date_sql("date")} as date, {amount_cents("amount")} as signed_cents, {trim_sql("name")} as name
    from import_rows
), checked as (
    select *, abs(signed_cents) as cents, {name_key("name")} as name_key,
        case when date_text = '' then 'blank_date' when date is null then 'bad_date'
            when signed_cents is null then 'bad_amount' when signed_cents = 0 then 'zero_amount' end as reason
    from parsed
), importable as (select * from checked where reason is null)"""

LABELLED_CTE = f"""{ENTRIES_CTE}, {CHECKED_CTE}, labelled as (
    select checked.*, case when reason is not null then 'rejected' when known then 'duplicate' else 'new' end as status
    from checked left join (select distinct {DEDUP_KEY}, true as known from entries) using ({DEDUP_KEY})
)"""

SPANS_CTE = """spans as (
    select import_id, account_id, min(date) as first_date, max(date) as last_date from importable group by all
)"""

CATEGORY_IDS_CTE = """category_ids as (
    select name as rule_category, arg_max(id, position) as rule_category_id from categories where id != '' group by name
)"""

USER_RULES_CTE = "rules as (select * from category_rules)"
_BUILTIN_RULE_VALUES = ", ".join(str(tuple(rule)) for rule in BUILTIN_RULES)
BUILTIN_RULES_CTE = (
    f"rules (priority, pattern, category) as (values {_BUILTIN_RULE_VALUES})"
)

CLASSIFIED_CTE = f"""{ENTRIES_CTE}, {CATEGORY_IDS_CTE}, hits as (
    select name_key, priority, category
    from (select distinct name_key from entries where name_key != '') join rules on regexp_matches(name_key, pattern)
), classified as (
    select * from entries
    left join (
        select name_key, min(priority) as rule_priority, arg_min(category, priority) as rule_category
        from hits group by name_key
    ) using (name_key)
    left join category_ids using (rule_category)
)"""

RESOLVED_CTE = """resolved as (
    select source_file, account_name, arg_min(id, position) as account_id, count(id) as matches
    from statement_files left join accounts on lower(name) = lower(account_name)
    group by all
)"""

HEADERS_CTE = f"""sheets as (
    select distinct source_file, row_idx, cells, kinds, [{trim_sql("cell")} for cell in cells] as texts from sheet_rows
), header_places as (
    select source_file, bank, min(row_idx) filter (len(list_intersect(texts, header_keywords)) >= 2) as found_idx
    from statement_files join bank_profiles using (bank) left join sheets using (source_file)
    where layout = 'records'
    group by all
), headers as (
    select p.source_file, bank, coalesce(found_idx, 0) as header_idx, found_idx is not null as found,
        coalesce(texts, []) as labels
    from header_places p left join sheets s on s.source_file = p.source_file and row_idx = coalesce(found_idx, 0)
)"""

# DuckDB requires constant format strings, so list each date format that the banks use.
_PROFILE_DATE_CASES_SQL = " ".join(
    f"when '{spark_format}' then case when regexp_full_match({collapse_whitespace_sql('date_cell')}, '{pattern}') "
    f"then try_strptime({collapse_whitespace_sql('date_cell')}, '{strptime_format}')::date end"
    for spark_format, strptime_format, pattern in [
        ("d MMM yyyy", "%d %b %Y", r"\d\d? \w{3} \d{4}"),
        ("dd/MM/yyyy", "%d/%m/%Y", r"\d\d/\d\d/\d{4}"),
        ("yyyy.MM.dd", "%Y.%m.%d", r"\d{4}\.\d\d\.\d\d"),
    ]
)
_RECORD_CELLS_SQL = ", ".join(
    f"cells[list_position(labels, {field}_label)] as {field}_cell, "
    f"kinds[list_position(labels, {field}_label)] as {field}_kind"
    for field in ("date", "name", "incoming", "outgoing", "balance")
)

RECORDS_CTE = f"""{HEADERS_CTE}, picked as (
    select source_file, row_idx, bank, currency, account_label, date_format, rows_per_record,
        (row_idx - header_idx - 1) % rows_per_record as depth, {_RECORD_CELLS_SQL}
    from sheets join headers using (source_file) join bank_profiles using (bank)
    where row_idx > header_idx
), table_rows as (
    select *, coalesce(name_cell, '') as name,
        coalesce(case date_format {_PROFILE_DATE_CASES_SQL} end, {iso_date_sql("date_cell")}) as date,
        {_money_cell_sql("incoming")} as incoming, {_money_cell_sql("outgoing")} as outgoing,
        {_money_cell_sql("balance")} as balance, coalesce(incoming, 0) - coalesce(outgoing, 0) as signed_cents
    from picked
), records as (select * from table_rows where depth = 0 and date_cell != '')"""

_MAPPED_CELLS_SQL = ", ".join(
    f"coalesce(cells[list_position(labels, '{label}')], '') as {label.rstrip('*')}"
    for label in (
        "date*",
        "amount*",
        "name",
        "currency",
        "category",
        "tags",
        "account",
        "notes",
    )
)

MAPPED_LINES_CTE = f"""mapped_headers as (
    select source_file, bank,
        [coalesce([pair.target for pair in column_mapping if pair.source = heading][1], heading)
            for heading in [{trim_sql("cell")} for cell in cells]] as labels
    from statement_files join bank_profiles using (bank)
    left join (select distinct source_file, cells from sheet_rows where row_idx = 0) using (source_file)
    where layout = 'mapped'
), mapped_lines as (
    select distinct source_file, row_idx, bank, {_MAPPED_CELLS_SQL}
    from sheet_rows join mapped_headers using (source_file)
    where row_idx > 0 and len([cell for cell in cells if cell != '']) > 0
)"""

PAGE_ITEMS_CTE = """bodies as (
    select *, case when json_valid(body) then body::json end as doc from api_pages
), page_lists as (
    select *, coalesce(
        case when json_type(doc) = 'ARRAY' then doc end,
        case when json_array_length(doc -> endpoint) > 0 then doc -> endpoint end,
        case when json_array_length(doc -> 'data') > 0 then doc -> 'data' end
    )::json[] as items
    from bodies
), page_items as (
    select page_id, fetch_id, endpoint, account_id, page_no, fetched_at, (place - 1)::int as item_idx,
        item ->> 'id' as id, item ->> 'date' as date, item ->> 'name' as name,
        try_cast(item ->> 'signed_amount_cents' as bigint) as signed_amount_cents,
        try_cast(item ->> 'amount_cents' as bigint) as amount_cents, item ->> 'category_id' as category_id
    from (select *, unnest(items) as item, generate_subscripts(items, 1) as place from page_lists)
)"""
