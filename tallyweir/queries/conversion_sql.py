"""DuckDB reference queries for ``conversion``, excluding those that require opening a workbook."""

from tallyweir.queries.shared_sql import (
    HEADERS_CTE,
    MAPPED_LINES_CTE,
    RECORDS_CTE,
    amount_cents,
    cents_to_amount_sql,
    iso_date_sql,
)

STATEMENT_FILE_PLAN = r"""
with named as (
    select path, regexp_extract(path, '^inbox/([^/]+)/([^/.][^/]*)\.xlsx$', ['bank', 'stem']) as part from workbooks
), planned as (
    select path, bank, 'results/' || bank || '/' || part.stem || '_converted.csv' as output_path
    from named left join bank_profiles on part.bank = bank
)
select *, case when bank is null then 'ignore' when output_path in (select path from csv_files) then 'skip'
    else 'convert' end as action
from planned
"""

HEADER_DETECTION = f"""
with {HEADERS_CTE}
select source_file, header_idx, found, labels,
    [keyword for keyword in header_keywords if not list_contains(labels, keyword)] as missing_keywords
from headers join bank_profiles using (bank)
"""

CONVERT_STATEMENT_SHEETS = f"""
with {RECORDS_CTE}
select source_file, row_idx, coalesce(date::text, date_cell) as date, {cents_to_amount_sql("signed_cents")} as amount, name,
    currency, '' as category, '' as tags, account_label as account, '' as notes
from records where bank = 'kavira'
"""

CONVERT_MAPPED_STATEMENTS = (
    f"with {MAPPED_LINES_CTE} select * exclude (bank) from mapped_lines"
)

CONVERT_BY_BANK_PROFILE = f"""
with {RECORDS_CTE}, {MAPPED_LINES_CTE}
select source_file, row_idx, bank, date, date_cell as date_raw, {cents_to_amount_sql("signed_cents")} as amount, name, currency
from records
union all
select source_file, row_idx, bank, {iso_date_sql("date")}, date, {cents_to_amount_sql(amount_cents("amount"))}, name, currency
from mapped_lines
"""
